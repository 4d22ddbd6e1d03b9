"""Small synthetic corpora for tests."""

import random
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwatch.llm.lookups import MAX_BROADCAST_CONF_KEY
from stackwatch.sources.tables import create_small_dataframe
from tests.building import setting

# Names that collide with the operators' output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "key _key node line size score spans _spans found _found _plan _draw _time _cuts _repeats _surplus".split()
CONFLICTING_COLUMNS += [
    "uses",
    "digest",
    "_verdict",
    "place",
    "number",
    "block",
    "first",
    "count",
    "a.b",
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text[, source])`` rows and add ``CONFLICTING_COLUMNS``."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    df = create_small_dataframe(
        spark, records, "doc_id long, text string, source string"
    ).repartition(3)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_same_columns(
    result_df: DataFrame, documents_df: DataFrame, rows: list[dict]
) -> None:
    assert result_df.dtypes == documents_df.dtypes
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def mutate_words(rng: random.Random, words: Sequence[str], count: int) -> list[str]:
    mutated = list(words)
    for index, word in zip(
        rng.sample(range(len(words)), count), random_words(rng, count)
    ):
        mutated[index] = word
    return mutated


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def smallest_reachable(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    components = [{node} for node in range(n_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]


@contextmanager
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so that small lookup tables use the same code path as large ones."""
    with setting(spark, MAX_BROADCAST_CONF_KEY, "0"), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        yield
