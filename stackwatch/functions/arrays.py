"""Helpers for building and searching array columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine numeric columns into a single array of doubles."""
    values = ", ".join(f"double(`{name}`)" for name in columns)
    return F.expr(f"array({values})")


def double_array_literal(values: Sequence[float | None]) -> Column:
    """Build an array literal of doubles from a single SQL expression, regardless of its length."""
    elements = ", ".join(
        "double(NULL)" if value is None else f"double('{value!r}')" for value in values
    )
    return F.expr(f"array({elements})")


def count_matching_prefix(
    array: Column, predicate: Callable[[Column], Column], max_size: int
) -> Column:
    """Count the elements matching ``predicate`` using binary search. The matches must form a prefix of the array."""
    steps = [2**power for power in reversed(range(max(max_size, 1).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            predicate(F.get(array, count + step - 1)), count + step
        ).otherwise(count)

    return F.aggregate(F.lit(steps), F.lit(0), advance)
