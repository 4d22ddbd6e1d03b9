"""Find similar lines by grouping on shared anchors, shuffling a few anchors at a time to bound disk usage."""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwatch.llm.batches import (
    map_batches,
    positions_in_runs,
    to_struct_array,
    run_starts,
    mix64,
)
from stackwatch.llm.buckets import (
    PACKET_SCHEMA,
    Packing,
    make_structured_array,
    coalesce_arrays,
)
from stackwatch.llm.components import merge_groups
from stackwatch.llm.line_signatures import (
    N_ANCHORS,
    N_PLACES,
    NO_ANCHOR,
    SIGNATURE_FIELD,
    count_matching_bins,
    min_matching_bins,
)
from stackwatch.sources.scratch import materialize

_ANCHORS_PER_SHUFFLE = 4
_ANCHOR_GROUP_FIELDS = [f"share_{i}" for i in range(N_ANCHORS // _ANCHORS_PER_SHUFFLE)]
_HEADER_DTYPE = np.dtype(
    [("digest", "<i8"), SIGNATURE_FIELD, ("length", "<i4"), ("rank", "u1")]
)
_ANCHOR_DTYPE = np.dtype([("anchor", "<u4"), ("place", "u1")])
_OPAQUE_HEADER_DTYPE = np.dtype(f"V{_HEADER_DTYPE.itemsize}")
_ENTRY_DTYPE = np.dtype([("head", _OPAQUE_HEADER_DTYPE), *_ANCHOR_DTYPE.descr])
_LOT_ENTRIES, _ROWS_PER_PAIR = 200_000, 8
# Skew is estimated from a sample with this many lines per full bucket. Sampling only affects how work is partitioned.
_SAMPLED_PER_CELL, _MAX_CROWDS = 256, 100_000

SERIALIZED_SKETCH_SCHEMA = f"struct<heads: binary, {', '.join(f'{field}: binary' for field in _ANCHOR_GROUP_FIELDS)}>"


def serialize_sketches(
    sketches: np.ndarray,
    digests: np.ndarray,
    lengths: np.ndarray,
    text_indices: np.ndarray,
    n_texts: int,
) -> pa.StructArray:
    """Serialize each text's sketches into a ``SERIALIZED_SKETCH_SCHEMA`` struct.

    There is one anchor field per shuffle, so each shuffle reads only the anchors it needs.
    """
    headers = make_structured_array(
        _HEADER_DTYPE,
        digest=digests,
        length=lengths,
        signature=sketches["signature"],
        rank=sketches["rank"],
    )
    anchors = np.empty((len(sketches), N_ANCHORS), _ANCHOR_DTYPE)
    anchors["anchor"], anchors["place"] = sketches["anchors"], sketches["places"]
    text_offsets = np.searchsorted(text_indices, np.arange(n_texts + 1))

    def to_binary_per_text(rows: np.ndarray) -> pa.Array:
        buffers = map(pa.py_buffer, (text_offsets * rows.shape[1], rows.tobytes()))
        return pa.Array.from_buffers(pa.large_binary(), n_texts, [None, *buffers])

    anchor_groups = dict(
        zip(
            _ANCHOR_GROUP_FIELDS,
            map(
                to_binary_per_text,
                np.hsplit(anchors.view(np.uint8), len(_ANCHOR_GROUP_FIELDS)),
            ),
        )
    )
    return to_struct_array(
        heads=to_binary_per_text(headers[:, None].view(np.uint8)), **anchor_groups
    )


def find_similar_line_edges(
    sketches_df: DataFrame, similarity_pct: int, max_bucket_size: int
) -> DataFrame:
    """Return ``(digest, other)`` edges that connect all lines with a shared anchor and matching signatures.

    ``sketches_df`` has the fields of ``SERIALIZED_SKETCH_SCHEMA`` as columns. An anchor with more than
    ``max_bucket_size`` lines is split into slices, and each pair of slices is compared in its own bucket.
    """
    n_sketches = (
        sketches_df.agg(F.sum(F.length("heads"))).first()[0] or 0
    ) // _HEADER_DTYPE.itemsize
    skew_info = _find_skewed_anchors(
        sketches_df, max(max_bucket_size, N_ANCHORS * n_sketches // _MAX_CROWDS)
    )
    packing = Packing.sized(
        sketches_df.sparkSession, _ENTRY_DTYPE, _ANCHORS_PER_SHUFFLE * n_sketches
    )

    def pack_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in coalesce_arrays(
            (
                _split_skewed_anchors(_build_anchor_entries(*batch.columns), *skew_info)
                for batch in batches
            ),
            _LOT_ENTRIES,
        ):
            yield packing.pack(chunk, chunk["anchor"])

    def find_group_edges(group_field: str) -> DataFrame:
        packets_df = map_batches(
            sketches_df.select("heads", group_field), pack_by_anchor, PACKET_SCHEMA
        )
        edges_df = packing.each_bucket(
            packets_df,
            lambda entries: [_find_signature_edges(entries, similarity_pct)],
            "digest long, other long",
        )
        return materialize(edges_df)

    return reduce(DataFrame.union, map(find_group_edges, _ANCHOR_GROUP_FIELDS))


def _from_binary(values: pa.Array, dtype: np.dtype) -> np.ndarray:
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset :]
    return np.frombuffer(values.buffers()[2][offsets[0] : offsets[len(values)]], dtype)


def _build_anchor_entries(
    headers: pa.Array, anchors: pa.Array, stride: int = 1
) -> np.ndarray:
    """Build one entry per anchor in an anchor group, for each distinct sketch whose digest is a multiple of ``stride``."""
    headers = _from_binary(headers, _HEADER_DTYPE)
    anchors = _from_binary(anchors, _ANCHOR_DTYPE).reshape(-1, _ANCHORS_PER_SHUFFLE)
    sampled_rows = np.flatnonzero(headers["digest"] % stride == 0)
    distinct_rows = sampled_rows[
        np.unique(
            (headers["digest"] + headers["rank"])[sampled_rows], return_index=True
        )[1]
    ]
    entries = np.empty((len(distinct_rows), anchors.shape[1]), _ENTRY_DTYPE)
    entries["head"] = headers.view(_OPAQUE_HEADER_DTYPE)[distinct_rows, None]
    entries["anchor"], entries["place"] = (
        anchors["anchor"][distinct_rows],
        anchors["place"][distinct_rows],
    )
    return entries.take(np.flatnonzero(entries["anchor"] != NO_ANCHOR))


def _find_skewed_anchors(
    sketches_df: DataFrame, max_bucket_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted anchors estimated to exceed ``max_bucket_size`` distinct lines, and the slice count for each."""
    stride = max(1, max_bucket_size // _SAMPLED_PER_CELL)

    def sample_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for entries in (
            _build_anchor_entries(batch["heads"], batch[field], stride)
            for batch in batches
            for field in _ANCHOR_GROUP_FIELDS
        ):
            yield {
                "anchor": entries["anchor"].astype(np.int64),
                "digest": entries["head"].view(_HEADER_DTYPE)["digest"].copy(),
            }

    sample_df = map_batches(
        sketches_df.select("heads", *_ANCHOR_GROUP_FIELDS),
        sample_anchors,
        "anchor long, digest long",
    )
    counts_df = sample_df.distinct().groupBy("anchor").count()
    skewed = (
        counts_df.filter(F.col("count") * stride > max_bucket_size)
        .toArrow()
        .sort_by("anchor")
    )
    return skewed["anchor"].to_numpy(), -(
        -2 * stride * skewed["count"].to_numpy() // max_bucket_size
    )


def _split_skewed_anchors(
    entries: np.ndarray, skewed_anchors: np.ndarray, slice_counts: np.ndarray
) -> np.ndarray:
    """Salt skewed anchors by slice pair, replicating each entry once for every other slice it must be compared with."""
    is_skewed = np.isin(entries["anchor"], skewed_anchors)
    if not is_skewed.any():
        return entries
    n_slices = slice_counts[
        np.searchsorted(skewed_anchors, entries["anchor"][is_skewed])
    ]
    replicas = np.repeat(entries[is_skewed], n_slices)
    other_slice = positions_in_runs(n_slices)
    own_slice = replicas["head"].view(_HEADER_DTYPE)["digest"] % np.repeat(
        n_slices, n_slices
    )
    replicas["anchor"] ^= mix64(
        np.minimum(own_slice, other_slice) << 32 | np.maximum(own_slice, other_slice)
    ).astype(np.uint32)
    return np.concatenate([entries[~is_skewed], replicas[own_slice != other_slice]])


def _find_signature_edges(entries: np.ndarray, similarity_pct: int) -> dict:
    keys = (
        entries["anchor"].astype(np.int64) << 31
        | entries["head"].view(_HEADER_DTYPE)["length"]
    )
    order = np.argsort(keys)
    keys, length_mask = keys[order], 2**31 - 1
    upper_bounds = keys & ~length_mask | np.minimum(
        100 * (keys & length_mask) // max(1, similarity_pct), length_mask
    )
    next_in_window = keys[1:] <= upper_bounds[:-1]
    has_candidate = np.r_[next_in_window, False] | np.r_[False, next_in_window]
    entries = entries.take(order[has_candidate])
    window_ends = np.searchsorted(
        keys[has_candidate], upper_bounds[has_candidate], "right"
    )
    headers = entries["head"].view(_HEADER_DTYPE)
    signatures = headers["signature"].copy()
    min_matches = min_matching_bins(similarity_pct)[headers["rank"]]
    lengths = headers["length"].astype(np.float32)
    prefix_lengths = lengths * entries["place"] / N_PLACES
    suffix_lengths = lengths - prefix_lengths
    max_edits = lengths * (1 - similarity_pct / 100 + 2 / N_PLACES)

    def select_similar_pairs(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
        # The length differences before and after the anchor give a lower bound on the edit distance.
        min_edits = np.abs(prefix_lengths[shorter] - prefix_lengths[longer]) + np.abs(
            suffix_lengths[shorter] - suffix_lengths[longer]
        )
        candidates = np.flatnonzero(min_edits <= max_edits[longer])
        shorter = shorter[candidates]
        longer = longer[candidates]
        return candidates[
            count_matching_bins(
                signatures.take(shorter, axis=0), signatures.take(longer, axis=0)
            )
            >= min_matches[longer]
        ]

    digests = headers["digest"].copy()
    root_digests = digests[cluster_within_windows(window_ends, select_similar_pairs)]
    return {
        "digest": digests[digests != root_digests],
        "other": root_digests[digests != root_digests],
    }


def cluster_within_windows(
    window_ends: np.ndarray,
    select_pairs: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Cluster rows and return the index of the first row in each row's cluster.

    Each row is merged with the later rows before its entry in ``window_ends`` that ``select_pairs`` accepts.
    Runs of rows already in the same cluster are skipped, so large groups of near-duplicates take few iterations.
    """
    roots = rows = np.arange(len(window_ends))
    candidates = run_ends = rows + 1
    pairs, n_pairs = [np.empty((2, 0), np.int64)], 0
    while (is_active := candidates < window_ends[rows]).any():
        rows = rows[is_active]
        candidates = candidates[is_active]
        matched = select_pairs(rows, candidates)
        pairs.append(np.stack([rows[matched], candidates[matched]]))
        # Merging touches every row, so buffer enough pairs to amortize the cost.
        if (n_pairs := n_pairs + len(matched)) > len(window_ends) // _ROWS_PER_PAIR:
            roots = merge_groups(roots, *np.hstack(pairs))
            pairs = pairs[:1]
            n_pairs = 0
            run_bounds = np.r_[run_starts(roots), len(roots)]
            run_ends = np.repeat(run_bounds[1:], np.diff(run_bounds))
        candidates[matched] = run_ends[candidates[matched]] - 1
        candidates += 1
    return merge_groups(roots, *np.hstack(pairs))
