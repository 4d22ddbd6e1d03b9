"""Suffix array construction by two-stage sorting, and longest common prefix (LCP) arrays.

A suffix is *S-type* if it is smaller than the suffix that starts one byte later, and *L-type* otherwise. Only S-type
suffixes, about half of the total, are sorted by comparing bytes. An L-type suffix is a byte followed by a smaller
suffix, so its position can be induced in a single ascending scan of the first-byte buckets.

Suffixes are compared up to a given ``depth``, treating the text as zero-padded.
"""

import numpy as np

from stackwatch.llm.batches import counts_to_offsets, positions_in_runs, run_starts

_WORD_BYTES, _ALPHABET = 8, 256


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``text``, sorted by at least their first ``depth`` bytes."""
    if not len(text):
        return np.zeros(0, np.int64)
    starts = run_starts(text)
    run_lengths = np.diff(starts, append=len(text))
    s_suffixes = np.flatnonzero(
        np.repeat(np.r_[text[starts[:-1]] < text[starts[1:]], False], run_lengths)
    )
    return _induced_sort(
        text,
        _sort_suffixes_by_prefix(_words(text, depth), s_suffixes, depth),
        positions_in_runs(run_lengths),
    )


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor, capped at ``depth``. The first entry is 0."""
    words = _words(text, depth)
    lcp = np.zeros(len(suffix_array), np.int32)
    still_equal = np.ones(len(suffix_array[1:]), bool)
    for offset in range(0, depth, _WORD_BYTES):
        keys = words[offset:].take(suffix_array)
        differences = keys[1:] ^ keys[:-1]
        mismatches = np.flatnonzero(still_equal & (differences != 0))
        differing_bytes = (
            differences[mismatches]
            .astype(">u8")
            .view(np.uint8)
            .reshape(-1, _WORD_BYTES)
            != 0
        )
        lcp[mismatches + 1], still_equal[mismatches] = (
            offset + differing_bytes.argmax(axis=1),
            False,
        )
    lcp[1:][still_equal] = depth
    return np.minimum(lcp, depth)


def _words(text: np.ndarray, depth: int) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian integer, which preserves lexicographic order."""
    padded = np.concatenate([text, np.zeros(depth + _WORD_BYTES, np.uint8)])
    return np.ndarray(len(text) + depth, ">u8", padded, strides=1).astype(np.uint64)


def _sort_suffixes_by_prefix(
    words: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes by their first eight bytes, then break ties eight bytes at a time up to ``depth``."""
    order = suffixes[np.argsort(words[suffixes])]
    keys = words[order]
    is_boundary = keys[1:] != keys[:-1]
    for offset in range(_WORD_BYTES, depth, _WORD_BYTES):
        keys = words[offset:].take(order)
        if len(mismatches := np.flatnonzero((keys[1:] != keys[:-1]) & ~is_boundary)):
            group_ids = counts_to_offsets(is_boundary)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[mismatches]] = True
            indices = np.flatnonzero(needs_sort[group_ids])
            sorted_indices = indices[np.lexsort((keys[indices], group_ids[indices]))]
            order[indices], keys[indices] = order[sorted_indices], keys[sorted_indices]
            is_boundary |= keys[1:] != keys[:-1]
    return order


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, run_positions: np.ndarray
) -> np.ndarray:
    """Induce the full suffix array from the sorted S-type suffixes, which follow the L-type ones in each bucket."""
    bounds = counts_to_offsets(np.bincount(text, minlength=_ALPHABET))
    order = np.empty(len(text), np.int64)

    def append(suffixes: np.ndarray, cursors: np.ndarray) -> None:
        first_bytes = text[suffixes]
        counts = np.bincount(first_bytes, minlength=_ALPHABET)
        order[np.repeat(cursors, counts) + positions_in_runs(counts)] = suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        cursors += counts

    append(s_suffixes, bounds[1:] - np.bincount(text[s_suffixes], minlength=_ALPHABET))
    heads = bounds[:-1].copy()
    append(np.array([len(text) - 1]), heads)
    for byte in np.flatnonzero(np.diff(bounds)):
        # The bucket head holds only the last position of each L-type run so far. Append the rest, nearest the end first.
        run_ends = order[bounds[byte] : heads[byte]]
        distances = positions_in_runs(run_positions[run_ends]) + 1
        append(
            (np.repeat(run_ends, run_positions[run_ends]) - distances)[
                np.argsort(distances, kind="stable")
            ],
            heads,
        )
        predecessors = order[bounds[byte] : bounds[byte + 1]] - 1
        append(predecessors[(text[predecessors] > byte) & (predecessors >= 0)], heads)
    return order
