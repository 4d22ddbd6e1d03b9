"""Tests that streaming views are unaffected by batch boundaries, batch order, crashes and restarts."""

from pathlib import Path

import pyarrow as pa
import pytest

from stackwatch.operators.silences import OPEN_END_MICROS
from stackwatch.sources.tables import create_small_dataframe, table_path
from stackwatch.streaming import ingest, periods, safety
from tests.building import at, to_records
from tests.comparing import assert_same_rows, expected_result

MESSAGES_TABLE = "broker_messages"


@pytest.mark.parametrize(
    "view",
    [ingest.SensorStore, periods.Dropouts, periods.PeriodStatistics, safety.TripLatch],
)
def test_view_is_empty_when_source_is_empty(spark, tmp_path, view):
    (tmp_path / "landing").mkdir()
    assert (
        view(spark, f"{tmp_path}/store")
        .run(f"{tmp_path}/landing", f"{tmp_path}/checkpoint")
        .isEmpty()
    )


def test_sensor_store_partitions_by_date_and_quarantines_bad_messages(
    spark, odd_data, tmp_path
):
    store = ingest.SensorStore(spark, f"{tmp_path}/store")
    store.run(table_path(odd_data, MESSAGES_TABLE), f"{tmp_path}/checkpoint")
    table_dir = store.table.folder
    assert {"event_date=2025-06-04", "event_date=2025-06-05"} <= {
        path.name for path in Path(table_dir).iterdir()
    }

    replayed_df = store.run(
        table_path(odd_data, MESSAGES_TABLE), f"{tmp_path}/another-checkpoint"
    )
    assert_same_rows(replayed_df, expected_result("ingest_sensor_store", odd_data))
    assert_same_rows(
        store.quarantine.read(), expected_result("quarantine_bad_messages", odd_data)
    )


def test_late_heartbeat_splits_gap_without_scanning_older_partitions(spark, tmp_path):
    view = periods.Dropouts(spark, str(tmp_path))
    seconds_per_hour = 3600

    def ingest_heartbeats(*seconds: float) -> None:
        heartbeats = [
            {"plant": "north", "el": "EL1", "event_time": at(second)}
            for second in seconds
        ]
        view.absorb(
            create_small_dataframe(
                spark, heartbeats, "plant string, el string, event_time timestamp"
            )
        )

    ingest_heartbeats(*range(0, 240 * seconds_per_hour, seconds_per_hour))
    candidate_gaps_df = view.ending_from((237 * seconds_per_hour + 2) * 10**6)
    assert candidate_gaps_df.count() == 3
    assert {
        Path(file).parent.name
        for file in candidate_gaps_df.inputFiles()
        if "event_date" in file
    } == {"event_date=1970-01-10"}

    ingest_heartbeats(
        237 * seconds_per_hour + 2,
        238 * seconds_per_hour - 3,
        239 * seconds_per_hour + 10,
    )
    gaps = [
        (row["silent_from"], row["silent_seconds"])
        for row in to_records(view.read(), "silent_from")
    ]
    assert len(gaps) == 240
    assert gaps[-3:] == [
        (at(237 * seconds_per_hour + 2), 3595.0),
        (at(238 * seconds_per_hour), 3600.0),
        (at(239 * seconds_per_hour), 10.0),
    ]


def test_late_message_reloads_gaps_only_for_its_own_unit(spark, tmp_path, either_way):
    view = periods.Dropouts(spark, str(tmp_path))
    seconds_per_day = 86_400
    n_days = {"late": 10, "punctual": 10, "lagging": 3}
    history = [
        {"plant": "north", "el": el, "event_time": at(n * seconds_per_day)}
        for el in n_days
        for n in range(n_days[el])
    ]
    view.absorb(
        create_small_dataframe(
            spark, history, "plant string, el string, event_time timestamp"
        )
    )

    def get_affected_gaps(**seconds_by_unit: int):
        heartbeats = [
            {"plant": "north", "el": el, "at": second * 10**6}
            for el, second in seconds_by_unit.items()
        ]
        return view.within_reach(
            create_small_dataframe(
                spark, heartbeats, "plant string, el string, at long"
            )
        )

    in_order_times = {"punctual": 10 * seconds_per_day, "lagging": 3 * seconds_per_day}
    assert not any(
        "event_date" in file
        for file in get_affected_gaps(**in_order_times).inputFiles()
    )
    closed_gaps = to_records(
        get_affected_gaps(late=7 * seconds_per_day + 5, **in_order_times).filter(
            f"until < {OPEN_END_MICROS}"
        ),
        "until",
    )
    assert [(row["el"], row["until"] // 10**6) for row in closed_gaps] == [
        ("late", 8 * seconds_per_day),
        ("late", 9 * seconds_per_day),
    ]


def test_dropout_batch_can_be_retried_after_partial_write(spark, tmp_path, monkeypatch):
    view = periods.Dropouts(spark, str(tmp_path))

    def ingest_heartbeats(*seconds: float) -> None:
        heartbeats = [
            {"plant": "north", "el": "EL1", "event_time": at(second)}
            for second in seconds
        ]
        view.absorb(
            create_small_dataframe(
                spark, heartbeats, "plant string, el string, event_time timestamp"
            )
        )

    ingest_heartbeats(0, 100)
    with monkeypatch.context() as patch:
        patch.setattr(view.table, "upsert", lambda df: None)
        ingest_heartbeats(50, 200, 300)
    ingest_heartbeats(50, 200, 300)
    gaps = [
        (row["silent_from"], row["silent_seconds"])
        for row in to_records(view.read(), "silent_from")
    ]
    assert gaps == [(at(0), 50.0), (at(50), 50.0), (at(100), 100.0), (at(200), 100.0)]
