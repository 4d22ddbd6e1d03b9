"""Deterministic pseudo-random values that depend only on a seed and the row key.

Unlike ``rand(seed)``, these are stable across repartitioning and task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def row_seed(seed: int, keys: Sequence[str]) -> Column:
    """Hash the seed and key columns into a 64-bit seed for each row."""
    return F.xxhash64(F.lit(seed), *keys)


def uniform(seed: Column, salt: str) -> Column:
    """Sample uniformly from the open interval (0, 1). Different salts give independent samples."""
    return (F.shiftrightunsigned(F.xxhash64(seed, F.lit(salt)), 12) + 0.5) / float(
        2**52
    )


def standard_normal(seed: Column, salt: str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(uniform(seed, f"{salt} radius")))
    return radius * F.cos(2 * math.pi * uniform(seed, f"{salt} angle"))
