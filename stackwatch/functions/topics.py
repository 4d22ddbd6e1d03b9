"""The broker's topic layout: ``electrolyser/<plant>/<unit>/<sensor path>`` and its relatives."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from stackwatch.schemas import PLANT_SENSORS

TOPIC_ROOT = "electrolyser"
STATUS_LEVEL = "status"


def topic_level(topic: Column, position: int) -> Column:
    """Return the topic level at a 1-based position. The topic must have at least that many levels."""
    return F.substring_index(F.substring_index(topic, "/", position), "/", -1)


def is_plant_topic(topic: Column) -> Column:
    """Return whether the topic is under ``TOPIC_ROOT`` and has at least three levels."""
    return topic.startswith(f"{TOPIC_ROOT}/") & (
        F.substring_index(topic, "/", 2) != topic
    )


def is_status_topic(topic: Column) -> Column:
    return topic.endswith(f"/{STATUS_LEVEL}")


def is_envelope_topic(topic: Column) -> Column:
    return topic.startswith("sites/") & topic.rlike(r"\Asites/[^/]*/envelope\z")


def matches_topic_filter(topic: Column, topic_filter: str) -> Column:
    """Return whether the topic matches an MQTT filter: ``+`` matches one level, a trailing ``#`` all remaining ones."""
    levels = topic_filter.split("/")
    is_multilevel = levels[-1] == "#"
    patterns = [
        "[^/]*+" if level == "+" else re.escape(level)
        for level in (levels[:-1] if is_multilevel else levels)
    ]
    if not patterns:
        return topic.isNotNull()
    return topic.rlike(
        r"\A" + "/".join(patterns) + (r"(?:/|\z)" if is_multilevel else r"\z")
    )


def unit_topic(plant: Column, unit: Column, path: Column) -> Column:
    return F.concat_ws("/", F.lit(TOPIC_ROOT), plant, unit, path)


def sensor_topic(plant: Column, unit: Column, sensor: Column, path: Column) -> Column:
    """Build a sensor's topic. Plant sensors omit the unit level, and a null path falls back to the sensor name."""
    return unit_topic(
        plant, F.when(~sensor.isin(*PLANT_SENSORS), unit), F.coalesce(path, sensor)
    )


def parse_cell_number(sensor: Column) -> Column:
    """Extract N from a sensor name of the form ``cell_N_voltage``, or return null for other names."""
    return F.regexp_extract(sensor, r"\Acell_([0-9]{1,9})_voltage\z", 1).try_cast("int")
