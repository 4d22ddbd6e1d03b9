"""Small relational building blocks shared by the other operators."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwatch.functions.arrays import to_double_array
from stackwatch.schemas import RUN_COLUMNS


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order_by``. Hot keys are pre-aggregated before the shuffle."""
    return _keep_one_per_key(F.max_by, df, keys, order_by)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``."""
    return _keep_one_per_key(F.min_by, df, keys, order_by)


def _keep_one_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    columns = df.columns
    non_key_struct = F.struct(*[name for name in columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        agg_func(non_key_struct, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.selectExpr(
        *[f"`{name}`" if name in keys else f"_row.`{name}`" for name in columns]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_with_total(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by key and add a grand total row with a null key. Unlike rollup, this adds it even for empty input."""
    return union_all([df.groupBy(key).agg(*aggregates), df.agg(*aggregates)])


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it once per row.

    With a plain projection, predicate pushdown could copy the expression into every filter on one of its fields.
    """
    return df.select("*", F.inline(F.array(struct)))


def melt(df: DataFrame, columns: Sequence[str], *id_columns: Column) -> DataFrame:
    """Unpivot numeric columns to one row per ``value``, with ``position`` as the index of its source column."""
    packed = df.select(*id_columns, to_double_array(columns).alias("_values"))
    return packed.select(
        "*", F.posexplode_outer("_values").alias("position", "value")
    ).drop("_values")


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any missing columns, before a Spark job starts."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def run_column(df: DataFrame) -> str:
    """Return the name of the run identifier column in a table of recorded rows."""
    for name in RUN_COLUMNS:
        if name in df.columns:
            return name
    raise ValueError(f"the table has none of the run columns {', '.join(RUN_COLUMNS)}")


def row_key(df: DataFrame) -> list[str]:
    """Return the key columns that identify a recorded row and sort the table in recording order."""
    return [run_column(df), "run_time"]
