"""Process control channel commands that activate and clear test faults."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwatch.operators.joins import lookup_join
from stackwatch.operators.series import Series
from stackwatch.schemas import COMMAND_ARRIVAL_ORDER, DEFAULT_SEVERITY, WHOLE_PLANT
from stackwatch.sources.scratch import materialize

ALL_FAULTS = "*"
_ADDRESS_COLUMNS = ("plant", "unit_name")
_ACTION_COLUMNS = ("fault_name", "active")


def route_commands(
    commands: DataFrame, units: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Expand each command into one row per registered unit and known fault that it targets.

    ``PLANT`` addresses all units of a plant, and ``*`` clears all faults. Both are added as aliases
    in the unit and fault lookup tables, which turns the fan-out into two equi-joins.
    """
    active = F.col("active")
    severity = F.when(
        active, F.coalesce("severity", F.lit(DEFAULT_SEVERITY))
    ).otherwise(0.0)
    with_units = lookup_join(
        _addressed(commands),
        _unit_name_lookup(units),
        _ADDRESS_COLUMNS,
        spread_by=["command_id"],
    )
    routed = lookup_join(
        with_units,
        _fault_name_lookup(catalog),
        _ACTION_COLUMNS,
        spread_by=["command_id"],
    )
    return routed.select(
        "command_id",
        "el",
        "fault",
        "plant",
        "received_at",
        active,
        severity.alias("severity"),
    )


def ignored_commands(
    commands: DataFrame, units: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the commands that target an unknown unit or fault, unchanged except for an added ``reason``."""

    def flag_known_keys(lookup: DataFrame, target_col: str, flag_col: str) -> DataFrame:
        return lookup.drop(target_col).distinct().withColumn(flag_col, F.lit(True))

    with_original = _addressed(commands.withColumn("command", F.struct("*")))
    unit_checked = lookup_join(
        with_original,
        flag_known_keys(_unit_name_lookup(units), "el", "has_unit"),
        _ADDRESS_COLUMNS,
        ["command_id"],
        "left",
    )
    checked = lookup_join(
        unit_checked,
        flag_known_keys(_fault_name_lookup(catalog), "fault", "has_fault"),
        _ACTION_COLUMNS,
        ["command_id"],
        "left",
    )
    reason = F.when(F.col("has_unit").isNull(), "unknown_unit").when(
        F.col("has_fault").isNull(), "unknown_fault"
    )
    return checked.select("command.*", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def fault_intervals(routed: DataFrame) -> DataFrame:
    """Return the intervals in which each fault was active on each unit, split at every severity change."""
    keys = ["el", "fault"]
    state = F.when(F.col("active"), F.col("severity"))
    history = (
        Series.of(materialize(routed), keys, COMMAND_ARRIVAL_ORDER)
        .previous(_before=state)
        .rows
    )
    changes = materialize(history.filter(~state.eqNullSafe(F.col("_before"))))
    intervals = (
        Series.of(changes, keys, COMMAND_ARRIVAL_ORDER)
        .following(end_at="received_at")
        .rows
    )
    return intervals.filter("active").select(
        "command_id",
        "el",
        "plant",
        "fault",
        "severity",
        F.col("received_at").alias("start_at"),
        "end_at",
    )


def _addressed(commands: DataFrame) -> DataFrame:
    renamed = commands.withColumnsRenamed({"el": "unit_name", "fault": "fault_name"})
    return renamed.withColumn("active", F.coalesce("active", F.lit(True)))


def _unit_name_lookup(units: DataFrame) -> DataFrame:
    aliases = F.array_distinct(F.array("el", F.lit(WHOLE_PLANT)))
    return units.select("plant", "el", F.explode(aliases).alias("unit_name"))


def _fault_name_lookup(catalog: DataFrame) -> DataFrame:
    def action_struct(name: Column, active: bool) -> Column:
        return F.struct(name.alias("fault_name"), F.lit(active).alias("active"))

    actions = F.array(
        action_struct(F.col("fault"), True),
        action_struct(F.col("fault"), False),
        action_struct(F.lit(ALL_FAULTS), False),
    )
    return catalog.select("fault").distinct().select("fault", F.inline(actions))
