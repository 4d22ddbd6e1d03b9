"""Detect and remove benchmark contamination in training documents.

Each document's words are streamed through a suffix automaton of the benchmark items, which tracks the longest
match at every word. The corpus is never shuffled. A benchmark too large for one automaton is partitioned into
several of bounded size. A prefilter over all their word windows then rules out most documents, and only the
candidates are scanned by each automaton in turn, so the corpus is read twice regardless of the number of automata.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwatch.llm.batches import (
    ALPHANUMERIC_TABLE,
    Words,
    to_code_point_offsets,
    group_into_lists,
    join_texts,
    apply_text_udf,
    to_struct_array,
    slice_texts_by_bytes,
    text_start_offsets,
)
from stackwatch.llm.plumbing import (
    evaluate_once,
    sanitize_text,
    prepare_workers,
    unique_column_name,
    remove_spans,
)
from stackwatch.llm.suffix_automaton import ItemAutomaton
from stackwatch.llm.window_filter import WindowFilter
from stackwatch.sources.arrow_files import resolve_arrow_location
from stackwatch.sources.files import Location, file_writer
from stackwatch.sources.scratch import materialize, scratch_folder

_SPAN_SCHEMA = "struct<first_word: int, end_word: int, start: int, end: int>"
_FINDINGS_SCHEMA = f"struct<n_words: long, spans: array<{_SPAN_SCHEMA}>, item_ids: array<string>, reforms: boolean>"
_PREFILTER_SCHEMA = "struct<n_words: long, suspect: boolean>"


@dataclass(frozen=True)
class OverlapLimits:
    """Thresholds for a leak: a shared run of ``max_words`` words, or of the fraction ``max_item_coverage`` of an item.

    ``automaton_bytes`` bounds the benchmark text per automaton, and ``filter_bytes`` bounds the prefilter used when
    there are several automata. Both limit per-process memory and do not affect results.
    """

    max_words: int = 10
    max_item_coverage: float = 1.0
    automaton_bytes: int = 2 * 2**20
    filter_bytes: int = 64 * 2**20

    def __post_init__(self):
        if self.max_words < 1 or not 0 < self.max_item_coverage <= 1:
            raise ValueError(
                "a leak needs at least one word, and a coverage above 0 and up to 1"
            )

    def window_sizes(self, n_words: np.ndarray) -> np.ndarray:
        """Return the number of consecutive words that counts as a leak for each item length."""
        return np.minimum(
            self.max_words, np.ceil(self.max_item_coverage * n_words)
        ).astype(np.int64)


@dataclass(frozen=True)
class _BenchmarkMatchers:
    """Loaders for a benchmark's automata, plus a broadcast window prefilter when there is more than one."""

    automata: list[Callable[[], ItemAutomaton]]
    windows: Broadcast | None


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, limits: OverlapLimits = OverlapLimits()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the leaked ``spans`` and their sorted ``item_ids`` for each input row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A to Z lower-cased. Spans are disjoint and carry both word and code point offsets. Texts are
    never truncated; null and empty texts have no words, in either input. Item ids are reported as strings, with
    null as the empty string, and duplicate ids are reported once.
    """
    findings_df = _with_findings(
        documents.select("doc_id", "text"), "found", _build_matchers(benchmark, limits)
    )
    n_hit = _count_span_words(F.col("found.spans")).alias("n_hit")
    return findings_df.select(
        "doc_id", "found.n_words", n_hit, "found.spans", "found.item_ids"
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: OverlapLimits = OverlapLimits(),
    max_hit_share: float = 0.5,
) -> DataFrame:
    """Remove leaked spans from the documents. Clean rows, including null and empty texts, are unchanged.

    A document is dropped if more than ``max_hit_share`` of its words are leaked, or if removing its spans
    would create a new leak. The result therefore contains no leaks.
    """
    findings_col = unique_column_name(documents, "found")
    residual_col = unique_column_name(documents, "left")
    matchers = _build_matchers(benchmark, limits)
    spans = F.col(findings_col)["spans"]
    cleaned_df = (
        _with_findings(documents, findings_col, matchers)
        .filter(
            _count_span_words(spans) <= max_hit_share * F.col(findings_col)["n_words"]
        )
        .filter(~F.col(findings_col)["reforms"])
        .withColumn("text", remove_spans(F.col("text"), spans))
    )
    if matchers.windows:
        # No single automaton saw all the removed spans, so rescan the modified texts for new leaks.
        rescanned_df = _with_findings(
            materialize(cleaned_df.filter(F.size(spans) > 0)), residual_col, matchers
        )
        cleaned_df = cleaned_df.filter(F.size(spans) == 0).union(
            rescanned_df.filter(F.size(F.col(residual_col)["spans"]) == 0).drop(
                residual_col
            )
        )
    return cleaned_df.drop(findings_col)


def _build_matchers(benchmark: DataFrame, limits: OverlapLimits) -> _BenchmarkMatchers:
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), sanitize_text(F.col("text")).alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + F.octet_length("item_id"))).first()[0]
        or 1
    )
    n_partitions = math.ceil(total_bytes / limits.automaton_bytes)
    broadcast = benchmark.sparkSession.sparkContext.broadcast
    if n_partitions == 1:
        broadcast_automaton = broadcast(_automaton(items.toArrow(), limits))
        return _BenchmarkMatchers([lambda: broadcast_automaton.value], None)
    prepare_workers(benchmark.sparkSession)
    items = materialize(
        items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), n_partitions))
    )
    window_filter = _build_window_filter(
        items, min(total_bytes, limits.filter_bytes), limits
    )
    return _BenchmarkMatchers(
        _build_and_store_automata(items, n_partitions, limits), broadcast(window_filter)
    )


def _automaton(items: pa.Table, limits: OverlapLimits) -> ItemAutomaton:
    words = Words.of(join_texts(items["text"].combine_chunks()), ALPHANUMERIC_TABLE)
    return ItemAutomaton(
        items["item_id"].to_pylist(), words, limits.window_sizes(words.counts).tolist()
    )


def _build_and_store_automata(
    items: DataFrame, n_partitions: int, limits: OverlapLimits
) -> list[Callable[[], ItemAutomaton]]:
    """Build one automaton per partition on the executors, write them to shared storage and return their loaders."""

    def build_automaton(partition: pa.Table) -> pa.Table:
        return pa.table(
            {
                "part": partition["part"][:1],
                "automaton": [pickle.dumps(_automaton(partition, limits))],
            }
        )

    folder = f"{scratch_folder(items.sparkSession)}/automata"
    automata_df = (
        items.repartition(n_partitions, "part")
        .groupBy("part")
        .applyInArrow(build_automaton, "part long, automaton binary")
    )
    file_writer(automata_df).partitionBy("part").parquet(folder)
    location = Location(items.sparkSession, folder)
    return [
        partial(_load_automaton, f"{location.uri}/{name}")
        for name in sorted(location.subfolders("part=*"))
    ]


@lru_cache(maxsize=1)
def _load_automaton(folder: str) -> ItemAutomaton:
    filesystem, path = resolve_arrow_location(folder)
    return pickle.loads(
        pq.read_table(path, filesystem=filesystem)["automaton"][0].as_py()
    )


def _build_window_filter(
    items: DataFrame, n_bytes: int, limits: OverlapLimits
) -> WindowFilter:
    """Build a filter of the items' word windows per partition, then merge the filters with ``treeReduce``."""

    def build_partition_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        window_filter = WindowFilter(n_bytes)
        for texts in (
            chunk for batch in batches for chunk in slice_texts_by_bytes(batch["text"])
        ):
            words = Words.of(join_texts(texts), ALPHANUMERIC_TABLE)
            window_filter.add(words, limits.window_sizes(words.counts))
        yield pa.record_batch({"windows": [pickle.dumps(window_filter)]})

    filters_df = items.select("text").mapInArrow(
        build_partition_filter, "windows binary"
    )
    return filters_df.rdd.map(lambda row: pickle.loads(row["windows"])).treeReduce(
        WindowFilter.merge
    )


def _with_findings(
    df: DataFrame, output_col: str, matchers: _BenchmarkMatchers
) -> DataFrame:
    spark = df.sparkSession
    text = F.col("text")
    broadcast_filter = matchers.windows

    def scan_with(load_automaton: Callable[[], ItemAutomaton]) -> Column:
        return evaluate_once(
            apply_text_udf(
                spark,
                lambda texts: _scan_texts(load_automaton(), texts),
                text,
                _FINDINGS_SCHEMA,
            )
        )

    if not broadcast_filter:
        return df.withColumn(output_col, scan_with(*matchers.automata))
    prefilter_col = unique_column_name(df, "screen")
    new_findings_col = unique_column_name(df, "more")
    prefilter_result = apply_text_udf(
        spark,
        lambda texts: _prefilter_texts(broadcast_filter.value, texts),
        text,
        _PREFILTER_SCHEMA,
    )
    prefiltered_df = df.withColumn(
        prefilter_col, evaluate_once(prefilter_result)
    ).withColumn(output_col, _empty_findings(F.col(prefilter_col)["n_words"]))
    is_candidate = F.col(prefilter_col)["suspect"]
    candidates_df = prefiltered_df.filter(is_candidate).drop(prefilter_col)
    for load_automaton in matchers.automata:
        # Materialize the candidates between passes so an executor holds only one automaton in memory at a time.
        candidates_df = materialize(candidates_df).withColumn(
            new_findings_col, scan_with(load_automaton)
        )
        candidates_df = candidates_df.withColumn(
            output_col, _merge_findings(F.col(output_col), F.col(new_findings_col))
        ).drop(new_findings_col)
    return (
        prefiltered_df.filter(~is_candidate)
        .drop(prefilter_col)
        .union(materialize(candidates_df))
    )


def _prefilter_texts(window_filter: WindowFilter, texts: pa.Array) -> pa.Array:
    words = Words.of(join_texts(texts), ALPHANUMERIC_TABLE)
    return to_struct_array(n_words=words.counts, suspect=window_filter.suspects(words))


def _scan_texts(automaton: ItemAutomaton, texts: pa.Array) -> pa.Array:
    data = join_texts(texts)
    words = Words.of(data, ALPHANUMERIC_TABLE)
    word_to_text = words.text_numbers()
    word_ranges = []
    windows_by_text = defaultdict(set)
    for end_word, size, state in automaton.occurrences(words):
        first_word = end_word - size
        while word_ranges and word_ranges[-1][1] > first_word:
            first_word = min(first_word, word_ranges.pop()[0])
        word_ranges.append((first_word, end_word))
        windows_by_text[word_to_text[first_word]].add((size, state))
    first_word, end_word = np.array(word_ranges, np.int64).reshape(-1, 2).T
    span_to_text = word_to_text[first_word]
    byte_ranges = np.stack([words.starts[first_word], words.ends[end_word - 1]])
    starts, ends = to_code_point_offsets(data, byte_ranges)
    word_offsets = words.bounds[span_to_text]
    spans = to_struct_array(
        first_word=first_word - word_offsets,
        end_word=end_word - word_offsets,
        start=starts,
        end=ends,
    )
    item_ids = pa.array(
        [automaton.items_with(windows_by_text[i]) for i in range(len(texts))],
        pa.list_(pa.string()),
    )
    has_new_leak = np.isin(
        np.arange(len(texts)),
        _find_leaks_after_removal(
            automaton, data, np.unique(span_to_text), byte_ranges
        ),
    )
    return to_struct_array(
        n_words=words.counts,
        spans=group_into_lists(spans, span_to_text, len(texts)),
        item_ids=item_ids,
        reforms=has_new_leak,
    )


def _find_leaks_after_removal(
    automaton: ItemAutomaton,
    data: bytes,
    text_indices: np.ndarray,
    byte_ranges: np.ndarray,
) -> np.ndarray:
    """Return the ``text_indices`` of texts where removing ``byte_ranges`` joins the adjacent words into a new leak."""
    offsets = text_start_offsets(data)
    retained_ranges = np.sort(
        np.r_[offsets[text_indices], offsets[text_indices + 1], byte_ranges.ravel()]
    ).reshape(-1, 2)
    remaining_words = Words.of(
        b"".join([data[:1], *(data[start:end] for start, end in retained_ranges)]),
        ALPHANUMERIC_TABLE,
    )
    return text_indices[
        remaining_words.text_numbers()[
            [end - 1 for end, _, _ in automaton.occurrences(remaining_words)]
        ]
    ]


def _empty_findings(n_words: Column) -> Column:
    spans = F.array().cast(f"array<{_SPAN_SCHEMA}>")
    item_ids = F.array().cast("array<string>")
    fields = {
        "n_words": n_words,
        "spans": spans,
        "item_ids": item_ids,
        "reforms": F.lit(False),
    }
    return F.struct(*[value.alias(field) for field, value in fields.items()])


def _merge_findings(left: Column, right: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        merged_span = last_span.withField(
            "end_word", F.greatest(last_span["end_word"], span["end_word"])
        )
        merged_span = merged_span.withField(
            "end", F.greatest(last_span["end"], span["end"])
        )
        merged_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged_span)
        return F.when(
            span["first_word"] < last_span["end_word"], merged_spans
        ).otherwise(F.array_append(acc, span))

    sorted_spans = F.array_sort(F.concat(left["spans"], right["spans"]))
    spans = F.aggregate(
        sorted_spans, F.array().cast(f"array<{_SPAN_SCHEMA}>"), merge_span
    )
    item_ids = F.array_sort(F.array_union(left["item_ids"], right["item_ids"]))
    return (
        left.withField("spans", spans)
        .withField("item_ids", item_ids)
        .withField("reforms", F.lit(False))
    )


def _count_span_words(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end_word"] - span["first_word"],
    )
