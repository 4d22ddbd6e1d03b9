"""Verify that injected test faults appear in the subsequent message traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwatch.functions.rules import (
    OBSERVATION_SECONDS,
    fault_signatures,
    null_to_false,
    is_current_spike,
    matching_condition_names,
)
from stackwatch.functions.times import period_start, add_seconds
from stackwatch.functions.topics import is_status_topic, topic_level
from stackwatch.operators.joins import prefilter
from stackwatch.operators.messages import valid_messages
from stackwatch.operators.relational import union_all
from stackwatch.operators.series import Series, running_max, last_non_null, total
from stackwatch.schemas import (
    ARRIVAL_ORDER,
    LIVE_SENSORS,
    PLANT_SENSORS,
    UNIT_KEY,
    UNIT_SENSORS,
    WHOLE_PLANT,
)
from stackwatch.sources.scratch import materialize


def verify_faults(
    routed_commands: DataFrame,
    messages: DataFrame,
    seconds: float = OBSERVATION_SECONDS,
) -> DataFrame:
    """For each injected fault, count the unit's messages in the next ``seconds`` and check that the signature matched.

    This avoids a range join between commands and messages. Each command inserts probe rows among the messages,
    at the start and end of its observation window, and these capture the running counts and last values.
    """
    injections = materialize(
        routed_commands.filter("active").select(
            "command_id", *UNIT_KEY, "fault", "received_at"
        )
    )
    candidates = materialize(_filter_candidate_messages(injections, messages, seconds))
    received_at = F.col("received_at")
    value = F.col("value")
    sensor = F.col("sensor")
    # A probe has a null message ID, so it sorts before messages with the same timestamp.
    timeline = Series.of(
        union_all([candidates, _build_probes(injections, seconds)]),
        UNIT_KEY,
        ARRIVAL_ORDER,
    ).running(
        heard=total(F.col("message_id").isNotNull().cast("int")),
        spiked_at=running_max(
            F.when((sensor == "stack_current") & is_current_spike(value), received_at)
        ),
        **{
            name: last_non_null(F.when(sensor == name, F.struct(received_at, value)))
            for name in LIVE_SENSORS
        },
    )

    def get_observed_value(sensor_name: str, probe_type: str) -> Column:
        return F.expr(
            f"max({sensor_name}.value) FILTER (WHERE probe = '{probe_type}' AND {sensor_name}.received_at >= since) AS {sensor_name}"
        )

    observations = (
        timeline.rows.filter(F.col("probe").isNotNull())
        .groupBy("command_id", F.col("tested").alias("el"), "plant", "fault")
        .agg(
            F.expr(
                "sum(CASE probe WHEN 'end' THEN heard WHEN 'start' THEN -heard END) AS n_messages"
            ),
            F.expr("bool_or(probe = 'end' AND spiked_at >= since) AS spiked"),
            *[get_observed_value(name, "end") for name in UNIT_SENSORS],
            *[get_observed_value(name, "plant") for name in PLANT_SENSORS],
        )
    )
    signatures = {
        **fault_signatures(F.col("spiked")),
        "telemetry_dropout": F.col("n_messages") == 0,
    }
    passed = null_to_false(
        F.array_contains(matching_condition_names(signatures), F.col("fault"))
    )
    return observations.select(
        "command_id", "el", "plant", "fault", "n_messages", passed.alias("passed")
    )


def count_results_by_fault(results: DataFrame) -> DataFrame:
    """Count the passed and failed ``verify_faults`` checks for each fault."""
    passed = F.col("passed")
    return results.groupBy("fault").agg(
        F.count_if(passed).alias("passes"), F.count_if(~passed).alias("failures")
    )


def _filter_candidate_messages(
    injections: DataFrame, messages: DataFrame, seconds: float
) -> DataFrame:
    """Return valid messages from the tested units and their plants, in the two periods an observation window can overlap.

    A hash prefilter avoids decoding most other messages. The semi join that follows removes any false positives.
    """
    period = period_start("received_at", seconds)
    topic = F.col("topic")
    unit_periods = injections.select(
        *UNIT_KEY, F.explode(F.array(period, add_seconds(period, seconds)))
    )
    plant_messages = prefilter(
        messages, [topic_level(topic, 2), period], unit_periods.drop("el")
    )
    sender_periods = unit_periods.withColumn(
        "el", F.explode(F.array("el", F.lit(WHOLE_PLANT)))
    )
    sender_periods = materialize(sender_periods.toDF(*UNIT_KEY, "period").distinct())
    candidates = (
        valid_messages(plant_messages)
        .withColumn("period", period)
        .join(sender_periods, sender_periods.columns, "left_semi")
    )
    sensor = F.when(~is_status_topic(topic), F.col("sensor"))
    return candidates.select(*UNIT_KEY, *ARRIVAL_ORDER, sensor.alias("sensor"), "value")


def _build_probes(injections: DataFrame, seconds: float) -> DataFrame:
    def build_probe(probe_type: str, el: Column, timestamp: Column) -> Column:
        return F.struct(
            F.lit(probe_type).alias("probe"),
            el.alias("el"),
            timestamp.alias("received_at"),
        )

    unit = F.col("el")
    start = F.col("received_at")
    end = add_seconds("received_at", seconds)
    probes = F.array(
        build_probe("start", unit, start),
        build_probe("end", unit, end),
        build_probe("plant", F.lit(WHOLE_PLANT), end),
    )
    return injections.select(
        "command_id",
        "plant",
        "fault",
        unit.alias("tested"),
        start.alias("since"),
        F.inline(probes),
    )
