"""Broker audits: publish authorization, subscription traffic and delivery quality."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwatch.functions.times import seconds_between
from stackwatch.functions.topics import (
    parse_cell_number,
    matches_topic_filter,
    sensor_topic,
    topic_level,
)
from stackwatch.operators.joins import lookup_join
from stackwatch.operators.messages import readings, valid_messages
from stackwatch.operators.series import Series, running_max, row_count
from stackwatch.schemas import ARRIVAL_ORDER
from stackwatch.sources.scratch import materialize


def filter_by_topic(messages: DataFrame, topic_filters: Sequence[str]) -> DataFrame:
    """Return the batch or streaming messages whose topic matches any of a small set of filters."""
    return messages.filter(
        reduce(
            or_,
            [
                matches_topic_filter(F.col("topic"), topic_filter)
                for topic_filter in topic_filters
            ],
        )
    )


def add_filter_patterns(filters: DataFrame) -> DataFrame:
    """Add a ``pattern`` struct with the wildcard positions (the shape) and text of each ``topic_filter``."""
    levels = F.split("topic_filter", "/")
    is_open = F.element_at(levels, -1) == "#"
    prefix_levels = F.slice(levels, 1, F.size(levels) - is_open.cast("int"))
    return filters.withColumn(
        "pattern",
        _pattern_struct(
            is_open,
            F.transform(prefix_levels, lambda level: level == "+"),
            prefix_levels,
        ),
    )


def expand_topic_patterns(
    topics: DataFrame, patterns: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Expand each ``topic`` into every matching ``pattern`` whose wildcard shape occurs in ``patterns``.

    This avoids comparing every topic with every filter: there are few shapes, and matching becomes an equi-join
    on ``pattern``. With ``on``, a topic only uses the shapes of filters with the same values in those columns.
    """

    def depth_key(is_open: Column, depth: Column) -> Column:
        return F.struct(is_open.alias("_is_open"), depth.alias("_depth"))

    wildcard_mask = F.col("pattern.wild")
    shapes = patterns.select(
        *on,
        depth_key(F.col("pattern.is_open"), F.size(wildcard_mask)).alias("_reach"),
        wildcard_mask.alias("_wild")
    )
    levels = F.split("topic", "/")
    prefix_keys = F.transform(
        F.sequence(F.lit(0), F.size(levels)),
        lambda depth: depth_key(F.lit(True), depth),
    )
    keyed_topics = topics.withColumn(
        "_reach",
        F.explode(F.array_append(prefix_keys, depth_key(F.lit(False), F.size(levels)))),
    )
    masked_levels = F.zip_with(
        F.slice(levels, 1, F.size("_wild")),
        "_wild",
        lambda level, is_wildcard: F.when(is_wildcard, "+").otherwise(level),
    )
    joined = lookup_join(
        keyed_topics, shapes.distinct(), [*on, "_reach"], spread_by=["topic"]
    )
    return joined.select(
        *topics.columns,
        _pattern_struct(F.col("_reach._is_open"), F.col("_wild"), masked_levels).alias(
            "pattern"
        )
    )


def _pattern_struct(is_open: Column, wildcard_mask: Column, levels: Column) -> Column:
    return F.struct(
        is_open.alias("is_open"),
        wildcard_mask.alias("wild"),
        F.array_join(levels, "/").alias("text"),
    )


def find_unauthorized_messages(messages: DataFrame, grants: DataFrame) -> DataFrame:
    """Return the messages whose publisher had no write grant on the topic, with a ``reason`` column."""
    sender_keys = ["publisher", "topic"]
    message_log = messages.select("message_id", "received_at", *sender_keys)
    with_publisher = message_log.filter(F.col("publisher").isNotNull())
    grants = grants.withColumnRenamed("username", "publisher")
    write_grants = add_filter_patterns(grants.filter(F.col("permission") == "write"))
    senders = materialize(with_publisher.select(*sender_keys).distinct())
    granted_patterns = write_grants.select("publisher", "pattern").distinct()
    candidate_patterns = expand_topic_patterns(senders, write_grants, on=["publisher"])
    allowed = lookup_join(
        candidate_patterns,
        granted_patterns,
        granted_patterns.columns,
        ["topic"],
        "left_semi",
    )
    known_publishers = grants.select(
        "publisher", F.lit("topic_not_granted").alias("reason")
    ).distinct()
    # Nearly all senders are allowed, so that side grows with the fleet and must not be broadcast.
    unmatched = senders.join(allowed.hint("merge"), sender_keys, "left_anti")
    denied = lookup_join(unmatched, known_publishers, ["publisher"], ["topic"], "left")
    unauthorized = lookup_join(
        with_publisher,
        materialize(denied.fillna({"reason": "unknown_publisher"})),
        sender_keys,
        ["message_id"],
    )
    anonymous = message_log.filter(F.col("publisher").isNull()).withColumn(
        "reason", F.lit("anonymous")
    )
    return anonymous.unionByName(unauthorized)


def subscription_traffic(messages: DataFrame, grants: DataFrame) -> DataFrame:
    """Count the messages, topics and payload bytes matched by the filter of each distinct read grant."""
    read_grants = grants.filter(F.col("permission") == "read").select(
        "username", "topic_filter"
    )
    subscriptions = add_filter_patterns(read_grants.distinct())
    per_topic = messages.groupBy("topic").agg(
        F.count("*").alias("n_messages"),
        F.sum(F.octet_length("payload")).alias("payload_bytes"),
        F.max("received_at").alias("last_received_at"),
    )
    per_pattern = (
        expand_topic_patterns(per_topic, subscriptions)
        .groupBy("pattern")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.count("*").alias("n_topics"),
            F.sum("payload_bytes").alias("payload_bytes"),
            F.max("last_received_at").alias("last_received_at"),
        )
    )
    per_subscription = lookup_join(
        subscriptions, materialize(per_pattern), ["pattern"], ["username"], "left"
    )
    return per_subscription.drop("pattern").fillna(0)


def topic_layout(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each (topic, unit, sensor) in the readings with the expected topic for that sensor."""
    observed = (
        readings(messages)
        .groupBy("topic", "el", "sensor")
        .agg(F.count("*").alias("n_messages"))
    )
    topic, sensor = F.col("topic"), F.col("sensor")
    expected = sensor_topic(
        topic_level(topic, 2), F.col("el"), sensor, F.col("topic_path")
    )
    return lookup_join(observed, catalog, ["sensor"], ["topic"], "left").select(
        topic,
        "el",
        sensor,
        topic_level(topic, 2).alias("plant"),
        topic_level(topic, 3).alias("device"),
        parse_cell_number(sensor).alias("cell_no"),
        expected.alias("expected_topic"),
        (topic == expected).alias("is_expected"),
        "n_messages",
    )


def history_by_suffix(messages: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Return readings on topics with any of the suffixes, with a row number and running maximum in arrival order."""
    topic = F.col("topic")
    matching = readings(messages.filter(reduce(or_, map(topic.endswith, suffixes))))
    history = Series.of(
        materialize(matching.select(topic, "event_time", "value", *ARRIVAL_ORDER)),
        ["topic"],
        ARRIVAL_ORDER,
    )
    running_aggs = {
        "history_no": row_count(),
        "peak_so_far": running_max(F.col("value")),
    }
    return history.aggregate(
        running=running_aggs, overall={"_rows": row_count()}
    ).rows.select(
        "message_id",
        F.coalesce(
            *[F.when(topic.endswith(suffix), suffix) for suffix in suffixes]
        ).alias("suffix"),
        topic,
        "history_no",
        "event_time",
        "value",
        "peak_so_far",
        (F.col("history_no") == F.col("_rows")).alias("is_latest"),
    )


def audit_deliveries(messages: DataFrame) -> DataFrame:
    """Compute delivery metrics per topic, including the number of redeliveries.

    Out-of-order messages, delay, sequence gaps and restarts are measured on first deliveries only.
    """
    first_deliveries = materialize(
        valid_messages(messages)
        .groupBy("event_time", "sequence_id", "topic", "payload")
        .agg(
            F.count("*").alias("deliveries"),
            F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
        )
        .select("topic", "event_time", "sequence_id", "deliveries", "first.*")
    )
    by_arrival = (
        Series.of(first_deliveries, ["topic"], ARRIVAL_ORDER)
        .running(newest=running_max(F.col("event_time")))
        .rows
    )
    delivery_stats = by_arrival.groupBy("topic").agg(
        F.sum("deliveries").alias("n_messages"),
        F.sum(F.col("deliveries") - 1).alias("redeliveries"),
        F.count_if(F.col("event_time") < F.col("newest")).alias("out_of_order"),
        F.max(seconds_between("event_time", "received_at")).alias("max_delay_seconds"),
    )
    event_order = ["event_time", "sequence_id"]
    by_event_time = Series.of(
        first_deliveries.select("topic", *event_order),
        ["topic"],
        event_order,
        drop_copies=True,
    ).previous(before="sequence_id")
    sequence_delta = F.col("sequence_id").cast("decimal(20,0)") - F.col("before")
    sequence_stats = by_event_time.rows.groupBy("topic").agg(
        F.sum(F.when(sequence_delta > 1, sequence_delta - 1).otherwise(0))
        .try_cast("bigint")
        .alias("missing_sequences"),
        F.count_if(F.col("sequence_id") < F.col("before")).alias("restarts"),
    )
    return delivery_stats.join(sequence_stats, "topic")
