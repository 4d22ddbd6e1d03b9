"""Lookup joins that broadcast only tables measured to be small, and salt hot keys otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwatch.llm.plumbing import (
    document_key,
    get_shuffle_partitions,
    unique_column_name,
)

MAX_BROADCAST_CONF_KEY = "spark.stackwatch.corpus.maxBroadcastBytes"

_DEFAULT_MAX_BROADCAST_BYTES = 32 * 2**20
_ESTIMATED_ROW_BYTES = 128
# A key is salted once its row count exceeds both this fraction of an average partition and this minimum.
_HOT_SHARE, _MIN_HOT_ROWS = 0.5, 64


def with_join_hint(lookup: DataFrame, extra_bytes: Column | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small, or a sort-merge join hint otherwise.

    ``extra_bytes`` gives the size of a row's arrays and strings.
    """
    return (
        F.broadcast(lookup)
        if is_broadcastable(lookup, extra_bytes)
        else lookup.hint("merge")
    )


def is_broadcastable(lookup: DataFrame, extra_bytes: Column | None = None) -> bool:
    """Return whether the estimated size of a materialized table is within the broadcast threshold."""
    row_bytes = (
        F.lit(_ESTIMATED_ROW_BYTES)
        if extra_bytes is None
        else _ESTIMATED_ROW_BYTES + F.coalesce(extra_bytes, F.lit(0))
    )
    max_bytes = int(
        lookup.sparkSession.conf.get(
            MAX_BROADCAST_CONF_KEY, str(_DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def join_to_documents(
    documents: DataFrame,
    lookup: DataFrame,
    struct_col: str,
    how: str,
    extra_bytes: Column | None = None,
) -> DataFrame:
    """Join a materialized ``lookup``, with one row per document ``key``, to the documents as the struct ``struct_col``."""
    key_col = unique_column_name(documents, "key")
    right_df = with_join_hint(lookup, extra_bytes).select(
        F.col("key").alias(key_col), F.struct("*").alias(struct_col)
    )
    return documents.join(right_df, document_key() == F.col(key_col), how).drop(key_col)


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    extra_bytes: Column | None = None,
) -> DataFrame:
    """Join a skewed DataFrame to a materialized ``lookup`` whose ``uses`` column holds the row count per key.

    A small lookup is broadcast, and a large one falls back to ``join_salted``.
    """
    if is_broadcastable(lookup, extra_bytes):
        return df.join(F.broadcast(lookup), list(keys), how)
    return join_salted(df, lookup, keys, salt_cols, how)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join, salting the rows of keys with many ``uses`` and replicating their lookup rows once per salt."""
    avg_partition_rows = (
        lookup.agg(F.sum("uses")).first()[0] or 0
    ) / get_shuffle_partitions(df.sparkSession)
    n_salts = F.greatest(
        F.ceil(F.col("uses") / max(_MIN_HOT_ROWS, _HOT_SHARE * avg_partition_rows)),
        F.lit(1),
    )
    # Safe to broadcast: by definition there are at most two hot keys per partition.
    hot_keys = lookup.select(*keys, n_salts.alias("_salts")).filter("_salts > 1")
    salt = F.coalesce(F.pmod(F.xxhash64(*salt_cols), F.col("_salts")), F.lit(0))
    salted_df = df.join(F.broadcast(hot_keys), list(keys), "left").withColumn(
        "_salt", salt
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt", "_salts"
    )
