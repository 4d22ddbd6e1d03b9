"""Find word n-grams (*seeds*) shared between texts and merge them into anchors for chaining.

There is one seed per word in the corpus, so seeds and their matches are shuffled in packed form. Each seed is matched
only to its first occurrence, so the work scales with the number of seeds rather than the pairs of texts sharing them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwatch.llm.batches import (
    map_batches,
    counts_to_offsets,
    hash_ranges,
    concat_ranges,
    slice_batch_by_bytes,
    run_starts,
    mix64,
)
from stackwatch.llm.buckets import (
    PACKET_SCHEMA,
    Packing,
    make_structured_array,
    coalesce_arrays,
)
from stackwatch.llm.chaining import FLOAT_TOLERANCE, Anchor, build_chains
from stackwatch.sources.scratch import materialize, releasing_scratch, scratch_folder

# In a search region (``field``), a seed of ``length`` words starts at each word from ``first`` to ``last`` inclusive.
SEARCH_REGION_TYPE = "struct<first: int, last: int, length: int>"
_ANCHORS_TYPE = "array<struct<at: int, source_at: int, length: int>>"
_CANDIDATE_SCHEMA = (
    f"node long, source long, anchors {_ANCHORS_TYPE}, field {SEARCH_REGION_TYPE}"
)

_SEED_DTYPE = np.dtype(
    [
        ("seed", "u8"),
        ("at", "i4"),
        ("length", "u2"),
        ("is_crowded", "?"),
        ("node", "i8"),
    ]
)
_MATCH_DTYPE = np.dtype(
    [
        ("source", "i8"),
        ("source_at", "i4"),
        ("at", "i4"),
        ("length", "u2"),
        ("node", "i8"),
    ]
)
_HASHED_BYTES, _LOT_SEEDS = 2**18, 10**6
# A seed that occurs at least this many times in one batch is hot (``is_crowded``).
_HOT_SEED_THRESHOLD = 64


@dataclass(frozen=True)
class PassageRules:
    """Match thresholds: a passage needs at least ``min_words`` words, with the fraction ``min_identity`` unedited.

    Every n-gram of ``seed_words`` words is a seed. A 50-word passage with 10 edits may have no more than 4 consecutive
    unchanged words. Use longer seeds for a corpus in which almost every 4-gram has occurred before.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 4

    def __post_init__(self):
        if not 2 <= self.seed_words <= self.min_words < 2**16:
            raise ValueError(
                "a seed needs two words and must fit into min_words, which may be 65,535 at most"
            )

    @property
    def edits(self) -> int:
        """Maximum number of edits allowed in a minimum-length passage."""
        return int((1 - self.min_identity) * self.min_words + FLOAT_TOLERANCE)

    @property
    def seeds(self) -> int:
        """Number of seeds in a minimum-length passage."""
        return self.min_words - self.seed_words + 1

    @property
    def telling_seeds(self) -> int:
        """Minimum seed matches with one source to attempt alignment: half of those that survive worst-case edits."""
        return max(1, (self.seeds - self.edits * self.seed_words) // 2)


def leads(texts_df: DataFrame, rules: PassageRules, n_passes: int = 1) -> DataFrame:
    """Generate candidates by matching the seeds of texts with the columns ``node``, ``words`` (packed) and ``fields``.

    Each row is either a chain of ``anchors`` against an earlier ``source``, or a search region (``field``) to reseed.
    The seeds are shuffled in ``n_passes`` disjoint subsets to limit disk usage.
    """
    spark = texts_df.sparkSession
    region_sizes = F.transform(
        "fields", lambda region: region["last"] - region["first"] + 1
    )
    n_seeds = (
        texts_df.select(F.explode(region_sizes).alias("size"))
        .agg(F.sum("size"))
        .first()[0]
        or 0
    )
    seed_packing = Packing.sized(
        spark, _SEED_DTYPE, n_seeds / n_passes, compressed=True
    )
    match_packing = Packing.sized(spark, _MATCH_DTYPE, n_seeds, compressed=True)

    def compute_matches(pass_index: int) -> DataFrame:
        def emit_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            text_batches = (
                rows
                for batch in batches
                for rows in slice_batch_by_bytes(batch, "words", _HASHED_BYTES)
            )
            for seed_batch in coalesce_arrays(
                (_extract_seeds(rows, pass_index, n_passes) for rows in text_batches),
                _LOT_SEEDS,
            ):
                seeds = _preaggregate_hot_seeds(seed_batch)
                yield seed_packing.pack(seeds, seeds["seed"])

        def emit_matches(seeds: np.ndarray) -> Iterator[dict]:
            matches = _match_first_occurrences(seeds)
            yield match_packing.pack(matches, matches["node"])

        return materialize(
            seed_packing.each_bucket(
                map_batches(texts_df, emit_seeds, PACKET_SCHEMA), emit_matches
            )
        )

    output_dir = scratch_folder(spark)
    with releasing_scratch():
        matches_df = reduce(DataFrame.union, map(compute_matches, range(n_passes)))
        return materialize(
            match_packing.each_bucket(
                matches_df,
                lambda matches: _build_candidates(matches, rules),
                _CANDIDATE_SCHEMA,
            ),
            folder=output_dir,
        )


def _extract_seeds(texts: pa.RecordBatch, pass_index: int, n_passes: int) -> np.ndarray:
    words = np.frombuffer(b"".join(texts["words"].to_pylist()), "<u4")
    bounds = counts_to_offsets(pc.binary_length(texts["words"]).to_numpy() // 4)
    row_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(texts["fields"]).to_numpy()
    )
    first, last, length = (
        values.to_numpy() for values in texts["fields"].flatten().flatten()
    )
    counts = np.maximum(
        np.minimum(last, np.diff(bounds)[row_indices] - length) - first + 1, 0
    )
    word_offsets = concat_ranges(first, counts)
    row_indices = np.repeat(row_indices, counts)
    length = np.repeat(length, counts)
    starts = bounds[row_indices] + word_offsets
    seed_hashes = hash_ranges(mix64(words), starts, starts + length).view(np.uint64)
    selected = np.flatnonzero(seed_hashes.astype(np.uint32) % n_passes == pass_index)
    nodes = texts["node"].to_numpy()[row_indices[selected]]
    return make_structured_array(
        _SEED_DTYPE,
        seed=seed_hashes[selected],
        at=word_offsets[selected],
        length=length[selected],
        node=nodes,
    )


def _group_shared_seeds(
    seeds: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group seeds that occur at least ``min_count`` times.

    Return the record indices ordered by seed, the size of each group, and the index of each group's first occurrence.
    """
    order = np.argsort(seeds["seed"])
    group_sizes = np.diff(run_starts(seeds["seed"][order]), append=len(order))
    indices = order[np.repeat(group_sizes >= min_count, group_sizes)]
    group_sizes = group_sizes[group_sizes >= min_count]
    group_starts = counts_to_offsets(group_sizes)[:-1]
    nodes = seeds["node"][indices]
    in_first_text = nodes == np.repeat(
        np.minimum.reduceat(nodes, group_starts), group_sizes
    )
    sort_keys = np.where(
        in_first_text,
        seeds["at"][indices].astype(np.int64) << 32 | indices,
        np.iinfo(np.int64).max,
    )
    return (
        indices,
        group_sizes,
        np.minimum.reduceat(sort_keys, group_starts) & 0xFFFFFFFF,
    )


def _preaggregate_hot_seeds(seeds: np.ndarray) -> np.ndarray:
    """Salt hot seeds to avoid skewing one bucket.

    Occurrences of a hot seed are matched to the earliest text in this batch that contains it. Only that text's records
    are also emitted unsalted, to be matched against the rest of the corpus.
    """
    indices, group_sizes, first_indices = _group_shared_seeds(
        seeds, _HOT_SEED_THRESHOLD
    )
    first_nodes = np.repeat(seeds["node"][first_indices], group_sizes)
    representatives = seeds.take(indices[seeds["node"][indices] == first_nodes])
    representatives["is_crowded"] = True
    seeds["seed"][indices] += mix64(first_nodes + 1)
    return np.concatenate([seeds, representatives])


def _match_first_occurrences(seeds: np.ndarray) -> np.ndarray:
    """Match each seed in a later text to its first occurrence.

    For a hot seed, the first text is also matched to itself, since salted occurrences may not have been matched to it.
    """
    indices, group_sizes, first_indices = _group_shared_seeds(seeds, 2)
    is_hot = np.logical_or.reduceat(
        seeds["is_crowded"][indices], counts_to_offsets(group_sizes)[:-1]
    )
    occurrences = seeds.take(indices)
    first_occurrences = seeds.take(np.repeat(first_indices, group_sizes))
    selected = np.flatnonzero(
        (occurrences["node"] > first_occurrences["node"])
        | np.repeat(is_hot, group_sizes)
    )
    selected = selected[np.argsort(occurrences["node"][selected])]
    locations = {name: occurrences[name][selected] for name in ("node", "at", "length")}
    return make_structured_array(
        _MATCH_DTYPE,
        source=first_occurrences["node"][selected],
        source_at=first_occurrences["at"][selected],
        **locations,
    )


def _build_candidates(matches: np.ndarray, rules: PassageRules) -> Iterator[dict]:
    """Yield the candidate chains and search regions for one bucket of matches.

    A *position* packs the local text index (high 32 bits) and word offset, so ranges in different texts never touch.
    """
    nodes, text_indices = np.unique(matches["node"], return_inverse=True)
    positions = text_indices << 32 | matches["at"]
    is_cross_text = matches["source"] != matches["node"]
    sources, shifts, starts, ends = _find_supported_anchors(
        matches[is_cross_text], positions[is_cross_text], rules
    )

    candidates, order = [], np.lexsort((starts, sources))
    order = order[_is_required_anchor(starts, ends, rules)[order]]
    anchors = np.column_stack(
        [starts & 0xFFFFFFFF, (starts & 0xFFFFFFFF) + shifts, ends - starts]
    )[order].tolist()
    for first, end in pairwise(
        [
            *np.flatnonzero(_is_group_start(sources[order], starts[order] >> 32)),
            len(order),
        ]
    ):
        pair = starts[order[first]] >> 32, sources[order[first]]
        candidates += [
            (*pair, chain)
            for chain in build_chains(Anchor(*anchor) for anchor in anchors[first:end])
        ]
    chain_texts, chain_sources, chains = (
        [candidate[i] for candidate in candidates] for i in range(3)
    )
    yield {
        "node": nodes[chain_texts],
        "source": chain_sources,
        "anchors": chains,
        "field": [None] * len(candidates),
    }

    chain_ranges = [
        (
            (text_index << 32) + chain[0].at,
            (text_index << 32) + chain[-1].at + chain[-1].length,
        )
        for text_index, _, chain in candidates
    ]
    for (first, last), seed_length in (
        (
            _find_uncovered_ranges(np.unique(positions), starts, ends, rules),
            rules.min_words,
        ),
        (
            _find_fragmented_ranges(
                *np.array(sorted(chain_ranges), np.int64).reshape(-1, 2).T, rules
            ),
            rules.seed_words,
        ),
    ):
        regions = [
            (*span, seed_length)
            for span in zip((first & 0xFFFFFFFF).tolist(), (last & 0xFFFFFFFF).tolist())
        ]
        nulls = [None] * len(regions)
        yield {
            "node": nodes[first >> 32],
            "source": nulls,
            "anchors": nulls,
            "field": regions,
        }


def _is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    return np.r_[
        True, np.any([column[1:] != column[:-1] for column in columns], axis=0)
    ][: len(columns[0])]


def _find_supported_anchors(
    matches: np.ndarray, starts: np.ndarray, rules: PassageRules
) -> tuple[np.ndarray, ...]:
    """Merge matches into anchors and return the source, shift, start and end of those with enough nearby seeds."""
    sources, shifts, ends = (
        matches["source"],
        matches["source_at"] - matches["at"],
        starts + matches["length"],
    )
    order = np.lexsort(
        (starts, starts >> 32 << 32 | shifts.astype(np.int64) + 2**31, sources)
    )
    sources, shifts, starts, ends = (
        values[order] for values in (sources, shifts, starts, ends)
    )
    group_starts = np.flatnonzero(
        _is_group_start(sources, shifts, starts >> 32) | (starts > np.roll(ends, 1))
    )
    sources, shifts, starts, ends = (
        sources[group_starts],
        shifts[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )

    band_ids = np.cumsum(
        _is_group_start(sources, starts >> 32)
        | (shifts - np.roll(shifts, 1) > rules.edits)
    )
    order = np.lexsort((starts, band_ids))
    is_cluster_start = _is_group_start(band_ids[order]) | (
        starts[order] - np.roll(ends[order], 1) > rules.min_words
    )
    cluster_ids = np.cumsum(is_cluster_start)
    n_seeds = np.bincount(cluster_ids, (ends - starts)[order] - rules.seed_words + 1)
    supported = order[n_seeds[cluster_ids] >= rules.telling_seeds]
    return sources[supported], shifts[supported], starts[supported], ends[supported]


def _is_required_anchor(
    starts: np.ndarray, ends: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Return a mask of the anchors to keep.

    Anchors of at least ``min_words`` only need to cover the text, so one is redundant if its two neighbours touch.
    """
    is_required = ends - starts < rules.min_words
    covering = []
    for i in np.flatnonzero(~is_required)[np.argsort(starts[~is_required])]:
        if (
            len(covering) > 1
            and starts[i] <= ends[covering[-2]]
            and ends[i] >= ends[covering[-1]]
        ):
            covering.pop()
        covering.append(i)
    is_required[covering] = True
    return is_required


def _find_uncovered_ranges(
    matched_positions: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rules: PassageRules,
) -> tuple[np.ndarray, np.ndarray]:
    """Find start ranges of minimum-length passages whose seeds nearly all match but that no single anchor covers.

    Only in these ranges can an exact duplicate, or its first occurrence, be missed because its seeds matched
    other texts.
    """
    min_matches = rules.seeds - rules.telling_seeds + 1
    last = matched_positions[: max(0, len(matched_positions) - min_matches + 1)]
    first = np.maximum(
        matched_positions[min_matches - 1 :] - rules.seeds + 1, last >> 32 << 32
    )
    candidate_starts = np.unique(concat_ranges(first, np.maximum(last - first + 1, 0)))
    order = np.argsort(starts)
    max_ends = np.r_[0, np.maximum.accumulate(ends[order])][
        np.searchsorted(starts[order], candidate_starts, "right")
    ]
    candidate_starts = candidate_starts[max_ends < candidate_starts + rules.min_words]
    return _merge_ranges(candidate_starts, candidate_starts, gap=1)


def _find_fragmented_ranges(
    starts: np.ndarray, ends: np.ndarray, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    """Find ranges where several short chains add up to a passage, as when earlier texts quote parts of it."""
    is_short = ends - starts < rules.min_words
    merged_starts, merged_ends = _merge_ranges(
        starts[is_short], ends[is_short], gap=rules.min_words // 2
    )
    is_long = merged_ends - merged_starts >= rules.min_words - rules.edits
    return merged_starts[is_long], merged_ends[is_long] - rules.seed_words


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray, gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ranges that are at most ``gap`` apart. The input must be sorted by start."""
    group_starts = np.flatnonzero(
        np.r_[True, starts[1:] - np.maximum.accumulate(ends)[:-1] > gap][: len(starts)]
    )
    return starts[group_starts], np.maximum.reduceat(ends, group_starts)
