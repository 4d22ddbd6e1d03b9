"""Exact substring deduplication: use suffix arrays to remove every *window* (50 bytes by default) that also occurs
in an earlier document.

A corpus-wide suffix array would not fit on one machine, so it is sharded such that equal windows are co-located.
A window's *anchor* is its minimizer (the minimum hash of its shorter substrings), and its *home* is the first chunk
of the corpus containing that anchor. Both depend only on the window's bytes. Windows whose anchor occurs in a single
document cannot be duplicates and are not shuffled. The rest are routed to the shard of their home in long segments,
since adjacent windows usually share a home. Each shard sorts its suffixes, and those whose common prefix covers a
full window are duplicates.

Hot anchors and homes that are too large for one shard are salted across several, each of which is deduplicated
locally. The remaining windows go through a second pass that uses whole windows as anchors. Every window then equals
one in its home, so replicating the home to each of its shards is sufficient, and the result is exact barring a
64-bit hash collision in that pass.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwatch.llm.batches import (
    map_batches,
    counts_to_offsets,
    positions_in_runs,
    concat_ranges,
    slice_batch_by_bytes,
    run_starts,
    mix64,
)
from stackwatch.llm.buckets import (
    PACKET_SCHEMA,
    Packing,
    compute_bucket_count,
    each_bucket,
    make_structured_array,
    coalesce_arrays,
)
from stackwatch.llm.lookups import join_to_documents, with_join_hint, join_skewed
from stackwatch.llm.plumbing import (
    bind_once,
    document_key,
    unique_column_name,
    workspace,
)
from stackwatch.llm.suffix_array import build_lcp_array, build_suffix_array
from stackwatch.sources.scratch import materialize, releasing_scratch, scratch_folder

MIN_BYTES = 50

_PIECE_WINDOWS, _WORD_BYTES = 2**14, 8
_HASHED_BYTES, _LOT_ANCHORS = 2**17, 10**6
# The anchors take more space than the corpus files, so process them in multiple passes to limit disk usage.
_ANCHOR_PASSES = 2
# An anchor found in at least this many chunks of one batch is hot (``is_crowded``). Its hash serves as its home.
_HOT_ANCHOR_THRESHOLD = 8
_SORTING_BYTES_PER_BYTE = 48
_MIN_SHARD_BYTES = 2**15
_MAX_RANK = 2**63 - 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The window range [``start``, ``end``) in a chunk, which is identified by its document's rank and a hash (``piece``).
_LOCATION_FIELDS = [("rank", "i8"), ("piece", "i4"), ("start", "u2"), ("end", "u2")]
_ANCHOR_DTYPE = np.dtype([("anchor", "u8"), ("is_crowded", "?"), *_LOCATION_FIELDS])
_ROUTE_DTYPE = np.dtype([("home", "i8"), ("is_crowded", "?"), *_LOCATION_FIELDS])
_ROUTE_SCHEMA = "rank long, piece int, start int, end int, home long, is_home boolean, is_crowded boolean"
_KEY_TYPE = "struct<unnamed: boolean, doc_id: long, variant: long>"
_RESULT_SCHEMA = f"key {_KEY_TYPE}, start int, end int, undecided binary"


def find_repeated_bytes(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the duplicate ``spans`` and the remaining bytes (``kept``) for each input row.

    A UTF-8 byte is a duplicate if it is part of a ``min_bytes``-long substring that also occurs in a document with a
    smaller id. Spans are maximal runs of such bytes, from ``start`` to ``end`` (exclusive). Texts are never
    truncated; null and empty texts have zero bytes. Null ids sort last. Rows with the same id are not deduplicated
    against each other, and repeats within a single text are ignored.
    """
    with_spans_df = _with_spans(documents.select("doc_id", "text"), "found", min_bytes)
    spans = F.coalesce("found.spans", F.array())
    kept_bytes = bind_once(_text_bytes(), lambda data: _remove_byte_spans(data, spans))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return with_spans_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        spans.alias("spans"),
        kept_bytes.alias("kept"),
    )


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove the spans found by ``find_repeated_bytes`` from each row's text, keeping partially covered characters."""
    column_name = unique_column_name(documents, "cuts")
    spans = F.col(column_name)["spans"]
    deduplicated = bind_once(
        _text_bytes(),
        lambda data: _remove_byte_spans(data, _align_to_char_boundaries(data, spans)),
    )
    text = F.when(spans.isNotNull(), deduplicated.cast("string")).otherwise(
        F.col("text")
    )
    return (
        _with_spans(documents, column_name, min_bytes)
        .withColumn("text", text)
        .drop(column_name)
    )


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _remove_byte_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    kept_parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(kept_parts, "").cast("binary")


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    def find_nearest_boundary(offset: Column, step: int) -> Column:
        candidates = F.sequence(offset, offset + 3 * step)
        boundaries = F.filter(
            candidates,
            lambda pos: ~F.substring(data, pos + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            ),
        )
        return F.coalesce(F.get(boundaries, 0), offset)

    def shrink_span(span: Column) -> Column:
        start = find_nearest_boundary(span["start"], 1)
        end = find_nearest_boundary(span["end"], -1)
        return F.struct(start.alias("start"), end.alias("end"))

    return F.transform(spans, shrink_span)


def _with_spans(documents: DataFrame, column_name: str, min_bytes: int) -> DataFrame:
    if min_bytes < _WORD_BYTES:
        raise ValueError(f"repeats must be at least {_WORD_BYTES} bytes long")
    with workspace(documents.sparkSession) as output_dir:
        results_df = _RepeatSearch(min_bytes, is_last=False).run(
            _split_into_chunks(documents, min_bytes)
        )
        undecided_df = results_df.filter("undecided IS NOT NULL").selectExpr(
            "key", "start AS offset", "undecided AS data"
        )
        if not undecided_df.isEmpty():
            results_df = results_df.union(
                _RepeatSearch(min_bytes, is_last=True).run(
                    materialize(undecided_df.distinct())
                )
            )
        spans_df = materialize(
            _merge_overlapping_ranges(results_df.filter("undecided IS NULL")),
            folder=output_dir,
        )
    return join_to_documents(
        documents, spans_df, column_name, "left", 32 * F.size("spans")
    )


def _split_into_chunks(documents: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into bounded-size chunks that overlap so that each window is contained in exactly one chunk."""

    def split_text(data: Column) -> Column:
        def make_chunk(offset: Column) -> Column:
            content = F.substring(data, offset + 1, _PIECE_WINDOWS + min_bytes - 1)
            return F.struct(offset.alias("offset"), content.alias("data"))

        return F.transform(
            F.sequence(F.lit(0), F.length(data) - min_bytes, F.lit(_PIECE_WINDOWS)),
            make_chunk,
        )

    eligible_df = documents.filter(F.octet_length("text") >= min_bytes).select(
        document_key().alias("key"), "text"
    )
    return eligible_df.select("key", F.inline(bind_once(_text_bytes(), split_text)))


def _merge_overlapping_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge overlapping ranges into ``spans`` per ``key``. A gap occurs where as many ranges have ended as started."""
    grouped_df = ranges_df.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")
    )
    grouped_df = grouped_df.select(
        "key",
        *[F.sort_array(f"ranges.{bound}").alias(bound) for bound in ("start", "end")],
    )
    starts = F.filter(
        "start", lambda start, i: F.coalesce(start > F.get("end", i - 1), F.lit(True))
    )
    ends = F.filter(
        "end", lambda end, i: F.coalesce(end < F.get("start", i + 1), F.lit(True))
    )
    spans = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return grouped_df.select("key", spans.alias("spans"))


@dataclass(frozen=True)
class _RepeatSearch:
    """A single deduplication pass over text chunks with the columns ``key``, ``offset`` and ``data``."""

    window_bytes: int
    is_last: bool

    @property
    def anchor_bytes(self) -> int:
        return (
            self.window_bytes
            if self.is_last
            else max(_WORD_BYTES, 3 * self.window_bytes // 5)
        )

    def run(self, chunks_df: DataFrame) -> DataFrame:
        """Return duplicate byte ranges, plus ranges that need another pass, with their bytes in ``undecided``."""
        rank = F.coalesce("key.doc_id", F.lit(_MAX_RANK))
        chunk_hash = F.hash("key.variant", "offset", F.length("data"))
        chunks_df = chunks_df.withColumns({"rank": rank, "piece": chunk_hash})
        data = F.substring(
            "data",
            F.col("start") + 1,
            F.col("end") - F.col("start") + self.window_bytes - 1,
        )
        segment_columns = {"offset": F.col("offset") + F.col("start"), "data": data}
        output_dir = scratch_folder(chunks_df.sparkSession)
        with releasing_scratch():
            routed_df = chunks_df.join(
                with_join_hint(self._routes(chunks_df)), ["rank", "piece"]
            )
            segments_df = materialize(
                routed_df.withColumns(segment_columns).drop("piece", "start", "end")
            )
            return materialize(
                each_bucket(
                    _assign_buckets(segments_df), self._sort_shard, _RESULT_SCHEMA
                ),
                folder=output_dir,
            )

    def _routes(self, chunks_df: DataFrame) -> DataFrame:
        """Return the segments of windows whose anchors occur in multiple documents, each with its home."""
        spark = chunks_df.sparkSession
        n_passes = 1 if self.is_last else _ANCHOR_PASSES
        n_bytes = chunks_df.agg(F.sum(F.length("data"))).first()[0] or 0
        n_anchors = 2 * n_bytes / (self.window_bytes - self.anchor_bytes + 2)
        anchor_packing = Packing.sized(spark, _ANCHOR_DTYPE, n_anchors / n_passes)
        route_packing = Packing.sized(spark, _ROUTE_DTYPE, n_anchors)

        def emit_anchors(
            pass_index: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[dict]:
            anchor_arrays = (
                self._anchors(rows)
                for batch in batches
                for rows in slice_batch_by_bytes(batch, "data", _HASHED_BYTES)
            )
            for anchor_batch in coalesce_arrays(anchor_arrays, _LOT_ANCHORS):
                if len(
                    pass_anchors := anchor_batch.compress(
                        anchor_batch["anchor"] % n_passes == pass_index
                    )
                ):
                    yield anchor_packing.pack(
                        *_combine_and_salt_anchors(
                            pass_anchors,
                            math.inf if self.is_last else _HOT_ANCHOR_THRESHOLD,
                        )
                    )

        def emit_routes(anchors: np.ndarray) -> Iterator[dict]:
            routes = _route_anchors(anchors)
            yield route_packing.pack(routes, _chunk_ids(routes))

        def compute_routes(pass_index: int) -> DataFrame:
            anchors_df = map_batches(
                chunks_df.select("rank", "piece", "data"),
                partial(emit_anchors, pass_index),
                PACKET_SCHEMA,
            )
            return materialize(anchor_packing.each_bucket(anchors_df, emit_routes))

        output_dir = scratch_folder(spark)
        with releasing_scratch():
            routes_df = reduce(DataFrame.union, map(compute_routes, range(n_passes)))
            return materialize(
                route_packing.each_bucket(
                    routes_df, _merge_into_segments, _ROUTE_SCHEMA
                ),
                folder=output_dir,
            )

    def _anchors(self, chunks: pa.RecordBatch) -> np.ndarray:
        """Return one record for each run of consecutive windows with the same anchor."""
        text, bounds = _concat_bytes(chunks["data"])
        word_hashes = (
            np.ndarray(len(text) - _WORD_BYTES + 1, "<u8", text, strides=1)
            * _HASH_MULTIPLIER
        )
        word_hashes ^= word_hashes >> np.uint64(32)
        min_hashes = np.zeros(len(text) - self.anchor_bytes + 1, np.uint64)
        for offset in range(0, self.anchor_bytes, _WORD_BYTES):
            min_hashes += word_hashes[min(offset, self.anchor_bytes - _WORD_BYTES) :][
                : len(min_hashes)
            ]
            min_hashes *= _HASH_MULTIPLIER
        covered = 1
        while step := min(covered, self.window_bytes - self.anchor_bytes + 1 - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        last_run_ends = bounds[1:] - self.window_bytes + 1
        is_edge = np.r_[True, min_hashes[1:] != min_hashes[:-1], True]
        is_edge[bounds[:-1]] = is_edge[last_run_ends] = True
        edges = np.flatnonzero(is_edge)
        row_indices = np.searchsorted(bounds, edges[:-1], "right") - 1
        valid_runs = np.flatnonzero(edges[:-1] < last_run_ends[row_indices])
        starts, ends, row_indices = (
            edges[valid_runs],
            edges[valid_runs + 1],
            row_indices[valid_runs],
        )
        id_fields = {
            name: chunks[name].to_numpy()[row_indices] for name in ("rank", "piece")
        }
        chunk_starts = bounds[row_indices]
        return make_structured_array(
            _ANCHOR_DTYPE,
            anchor=min_hashes[starts],
            start=starts - chunk_starts,
            end=ends - chunk_starts,
            **id_fields,
        )

    def _sort_shard(self, segments: pa.RecordBatch) -> Iterator[dict]:
        """Yield ranges duplicated from earlier documents in this shard, then those that may match in other shards."""
        lengths = pc.binary_length(segments["data"]).to_numpy()
        ranks = segments["rank"].to_numpy()
        bounds = counts_to_offsets(lengths)
        is_window_start = self._starts_window(lengths)
        is_duplicate = self._earliest_holders(segments["data"], ranks) < np.repeat(
            ranks, lengths
        )
        may_match_elsewhere = np.repeat(
            segments["is_split"].to_numpy(zero_copy_only=False) & (not self.is_last),
            lengths,
        )
        for mask, is_decided in (
            (is_duplicate, True),
            (~is_duplicate & may_match_elsewhere, False),
        ):
            starts, ends = (
                np.flatnonzero(np.diff(mask & is_window_start, prepend=False))
                .reshape(-1, 2)
                .T
            )
            ends = ends + self.window_bytes - 1
            row_indices = np.searchsorted(bounds, starts, "right") - 1
            starts = starts - bounds[row_indices]
            ends = ends - bounds[row_indices]
            offsets = segments["offset"].to_numpy()
            ranges = zip(row_indices.tolist(), starts.tolist(), ends.tolist())
            content = [
                None if is_decided else segments["data"][i].as_py()[start:end]
                for i, start, end in ranges
            ]
            columns = {"key": segments["key"].take(row_indices), "undecided": content}
            yield {
                **columns,
                "start": starts + offsets[row_indices],
                "end": ends + offsets[row_indices],
            }

    def _earliest_holders(self, data: pa.Array, ranks: np.ndarray) -> np.ndarray:
        """For each byte of the segments, return the minimum rank among suffixes that start with the same window.

        Such suffixes are adjacent in the suffix array. Identical segments are deduplicated before it is built.
        """
        encoded = data.dictionary_encode()
        (text, bounds), codes = (
            _concat_bytes(encoded.dictionary),
            encoded.indices.to_numpy(),
        )
        lengths = np.diff(bounds)
        segment_ranks = np.full(len(encoded.dictionary), _MAX_RANK)
        np.minimum.at(segment_ranks, codes, ranks)
        suffix_array = build_suffix_array(text, self.window_bytes)
        group_starts = np.flatnonzero(
            build_lcp_array(text, suffix_array, self.window_bytes) < self.window_bytes
        )
        min_ranks = np.where(
            self._starts_window(lengths), np.repeat(segment_ranks, lengths), _MAX_RANK
        )
        min_ranks[suffix_array] = np.repeat(
            np.minimum.reduceat(min_ranks[suffix_array], group_starts),
            np.diff(group_starts, append=len(text)),
        )
        return min_ranks.take(concat_ranges(bounds[codes], lengths[codes]))

    def _starts_window(self, lengths: np.ndarray) -> np.ndarray:
        return positions_in_runs(lengths) <= np.repeat(
            lengths - self.window_bytes, lengths
        )


def _concat_bytes(data: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(data.to_pylist()), np.uint8), counts_to_offsets(
        pc.binary_length(data).to_numpy()
    )


def _chunk_ids(locations: np.ndarray) -> np.ndarray:
    return (mix64(locations["rank"]) + locations["piece"].astype(np.uint64)).view(
        np.int64
    )


def _combine_and_salt_anchors(
    anchors: np.ndarray, hot_threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records to shuffle and their partition keys, salted so that a hot anchor does not skew one bucket.

    Each chunk emits an anchor once, covering its first through last window with that anchor. For a hot anchor, one
    chunk keeps the anchor as its key to mark it as hot in that bucket. The other records are already flagged, so
    they can go to any bucket.
    """
    order = np.argsort(anchors["anchor"])
    equals_next = np.diff(anchors["anchor"][order]) == 0
    duplicate_indices = np.sort(
        order[np.r_[False, equals_next] | np.r_[equals_next, False]]
    )
    duplicate_indices = duplicate_indices[
        np.argsort(anchors["anchor"][duplicate_indices], kind="stable")
    ]
    duplicates = anchors.take(duplicate_indices)
    keys = anchors["anchor"].copy()
    is_emitted = np.ones(len(anchors), bool)
    chunk_ids = _chunk_ids(duplicates).view(np.uint64)
    group_starts = run_starts(duplicates["anchor"] + chunk_ids)
    emitted = duplicate_indices[group_starts]
    chunk_counts = np.diff(
        run_starts(duplicates["anchor"][group_starts]), append=len(group_starts)
    )
    is_emitted[duplicate_indices], is_emitted[emitted] = False, True
    anchors["start"][emitted] = np.minimum.reduceat(duplicates["start"], group_starts)
    anchors["end"][emitted] = np.maximum.reduceat(duplicates["end"], group_starts)
    anchors["is_crowded"][emitted] = np.repeat(
        chunk_counts >= hot_threshold, chunk_counts
    )
    salted = group_starts[
        anchors["is_crowded"][emitted] & (positions_in_runs(chunk_counts) > 0)
    ]
    keys[duplicate_indices[salted]] = chunk_ids[salted]
    return anchors.compress(is_emitted), keys[is_emitted]


def _route_anchors(anchors: np.ndarray) -> np.ndarray:
    """Return routes for the anchors that are hot or occur in documents of different ranks."""
    order = np.argsort(anchors["anchor"])
    equals_next = np.diff(anchors["anchor"][order]) == 0
    anchors = anchors.take(
        order[
            np.r_[False, equals_next]
            | np.r_[equals_next, False]
            | anchors["is_crowded"][order]
        ]
    )
    group_starts = run_starts(anchors["anchor"])
    ranks = anchors["rank"]
    group_sizes = np.diff(group_starts, append=len(anchors))
    min_ranks = np.minimum.reduceat(ranks, group_starts)
    is_hot = np.logical_or.reduceat(anchors["is_crowded"], group_starts)
    candidate_homes = np.where(
        ranks == np.repeat(min_ranks, group_sizes), _chunk_ids(anchors), _MAX_RANK
    )
    homes = np.where(
        is_hot,
        anchors["anchor"][group_starts].view(np.int64),
        np.minimum.reduceat(candidate_homes, group_starts),
    )
    shared_indices = np.flatnonzero(
        np.repeat(
            is_hot | (min_ranks < np.maximum.reduceat(ranks, group_starts)), group_sizes
        )
    )
    shared_indices = shared_indices[np.argsort(ranks[shared_indices])]
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)[shared_indices]
    locations = {name: anchors[name][shared_indices] for name, _ in _LOCATION_FIELDS}
    return make_structured_array(
        _ROUTE_DTYPE, home=homes[group_ids], is_crowded=is_hot[group_ids], **locations
    )


def _merge_into_segments(routes: np.ndarray) -> Iterator[dict]:
    """Merge adjacent or overlapping window runs that have the same chunk and home.

    Adjacent hot runs are also merged and routed by their minimum anchor, so their duplicates get the same route.
    """
    chunk_ids = _chunk_ids(routes)
    homes = np.where(routes["is_crowded"], 0, routes["home"])
    order = np.lexsort((routes["start"], homes, chunk_ids))
    routes, chunk_ids, homes = routes.take(order), chunk_ids[order], homes[order]
    # Offset each (chunk, home) group past the previous one so that a single running maximum works for all groups.
    group_offsets = (
        counts_to_offsets((chunk_ids[1:] != chunk_ids[:-1]) | (homes[1:] != homes[:-1]))
        << 16
    )
    max_ends = np.maximum.accumulate(group_offsets + routes["end"])
    segment_starts = np.flatnonzero(
        np.r_[True, (group_offsets + routes["start"])[1:] > max_ends[:-1]]
    )
    yield {
        **{
            name: np.minimum.reduceat(routes[name], segment_starts)
            for name in ("rank", "piece", "start", "home")
        },
        **{
            name: np.maximum.reduceat(routes[name], segment_starts)
            for name in ("end", "is_crowded")
        },
        "is_home": homes[segment_starts] == chunk_ids[segment_starts],
    }


def _assign_buckets(segments_df: DataFrame) -> DataFrame:
    """Assign each segment a ``bucket`` by its home, salting homes larger than half a bucket across several."""
    n_bytes = segments_df.agg(F.sum(F.length("data"))).first()[0] or 0
    n_shards = compute_bucket_count(
        segments_df.sparkSession, n_bytes * _SORTING_BYTES_PER_BYTE
    )
    n_parts = F.ceil(
        F.sum(F.length("data")) / max(_MIN_SHARD_BYTES, n_bytes / n_shards / 2)
    )
    home_stats_df = segments_df.groupBy("home").agg(
        F.least(n_parts, F.lit(n_shards)).alias("parts"), F.count("*").alias("uses")
    )
    salts = F.when(F.col("is_home"), F.sequence(F.lit(0), F.col("parts") - 1))
    salts = salts.otherwise(
        F.array(F.pmod(F.xxhash64("key", "offset"), F.col("parts")))
    )
    assigned_df = join_skewed(
        segments_df,
        materialize(home_stats_df.filter("parts > 1")),
        ["home"],
        ["key", "offset"],
        "left",
    )
    assigned_df = assigned_df.withColumn("part", F.explode_outer(salts))
    bucket = (
        F.pmod(F.xxhash64("home"), F.lit(n_shards)) + F.coalesce("part", F.lit(0))
    ) % n_shards
    assigned_df = assigned_df.withColumns(
        {"is_split": F.isnotnull("parts") | F.col("is_crowded"), "bucket": bucket}
    )
    return assigned_df.drop("home", "is_home", "is_crowded", "uses", "parts", "part")
