"""Collinear chaining of exact matches between two texts, and alignment of the chains into fuzzy passages."""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np

from stackwatch.llm.edit_distance import edit_distance

# Gap penalty per word skipped in either text. A matched word scores 1.
_GAP_COST = 0.1
_MAX_GAP_WORDS = 100
FLOAT_TOLERANCE = 1e-9
# A passage extends past its last seed if this many consecutive words match after a short gap.
_MIN_RESYNC_WORDS = 3
_RESYNC_OFFSETS = sorted(
    product(range(5), repeat=2), key=lambda skip: (max(skip), abs(skip[0] - skip[1]))
)[1:]


class Anchor(NamedTuple):
    """An exact match of ``length`` words, starting at word ``at`` in the text and ``source_at`` in the source."""

    at: int
    source_at: int
    length: int


class Passage(NamedTuple):
    first_word: int
    end_word: int
    source_first_word: int
    source_end_word: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(
            self.end_word - self.first_word,
            self.source_end_word - self.source_first_word,
        )


def build_chains(seeds: Iterable[Anchor]) -> list[list[Anchor]]:
    """Partition the matches into collinear chains, highest score first, in O(n log n).

    The gap cost separates into one term per anchor, so a sweep over the text can find each anchor's best
    predecessor using a Fenwick tree of prefix maxima indexed by source end position.
    """
    anchors = _merge_adjacent_seeds(seeds)
    if len(anchors) == 1:
        return [anchors]
    source_ends = sorted({anchor.source_at + anchor.length for anchor in anchors})
    pending = sorted(
        range(len(anchors)),
        key=lambda index: -anchors[index].at - anchors[index].length,
    )
    tree = [(0.0, -1)] * (len(source_ends) + 1)
    scores = []
    predecessors = []
    for anchor in anchors:
        while anchors[pending[-1]].at + anchors[pending[-1]].length <= anchor.at:
            start, source_start, length = anchors[ended_index := pending.pop()]
            entry = (
                scores[ended_index] + _GAP_COST * (start + source_start + 2 * length),
                ended_index,
            )
            node = bisect_right(source_ends, source_start + length)
            while node < len(tree):
                tree[node] = max(tree[node], entry)
                node += node & -node
        best = tree[0]
        node = bisect_right(source_ends, anchor.source_at)
        while node:
            best = max(best, tree[node])
            node = node & (node - 1)
        prefix_score = best[0] - _GAP_COST * (anchor.at + anchor.source_at)
        scores.append(anchor.length + max(0.0, prefix_score))
        predecessors.append(
            best[1]
            if prefix_score > 0 and _is_within_max_gap(anchors[best[1]], anchor)
            else -1
        )
    chains, visited = [], {-1}
    for index in sorted(range(len(anchors)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def _is_within_max_gap(earlier: Anchor, later: Anchor) -> bool:
    return (
        max(later.at - earlier.at, later.source_at - earlier.source_at) - earlier.length
        <= _MAX_GAP_WORDS
    )


def _merge_adjacent_seeds(seeds: Iterable[Anchor]) -> list[Anchor]:
    """Merge adjacent or overlapping seeds on the same diagonal and return the anchors in text order."""
    merged: list[Anchor] = []
    for diagonal, start, length in sorted(
        (source_start - start, start, length) for start, source_start, length in seeds
    ):
        if (
            merged
            and (last := merged[-1]).source_at - last.at == diagonal
            and start <= last.at + last.length
        ):
            merged[-1] = Anchor(
                last.at, last.source_at, max(last.length, start + length - last.at)
            )
        else:
            merged.append(Anchor(start, start + diagonal, length))
    return sorted(merged)


def align_chain(
    text: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Anchor],
    min_identity: float,
) -> list[Passage]:
    """Align a chain into passages. Each anchor, extended to a maximal exact match, is contained in one of them."""
    blocks: list[Anchor] = []
    for start, source_start, _ in chain:
        if not (
            blocks
            and start - blocks[-1].at
            == source_start - blocks[-1].source_at
            < blocks[-1].length
        ):
            blocks.append(_extend_exact_match(text, source, start, source_start))
    reverse_matches = _find_following_matches(
        text[::-1], source[::-1], _reverse_anchor(blocks[0], text, source)
    )
    preceding_blocks = [
        _reverse_anchor(block, text, source) for block in reverse_matches
    ]
    blocks = [
        *reversed(preceding_blocks),
        *blocks,
        *_find_following_matches(text, source, blocks[-1]),
    ]
    passages: list[Passage] = []
    for start, source_start, length in (block for block in blocks if block.length):
        if passages:
            last = passages[-1]
            overlap = max(0, last.end_word - start, last.source_end_word - source_start)
            if overlap < length:
                gaps = (
                    text[last.end_word : start + overlap],
                    source[last.source_end_word : source_start + overlap],
                )
                edits = last.edits + edit_distance(*gaps)
                extended = last._replace(
                    end_word=start + length,
                    source_end_word=source_start + length,
                    edits=edits,
                )
                if extended.identity >= min_identity:
                    passages[-1] = extended
                    continue
        passages.append(
            Passage(start, start + length, source_start, source_start + length, 0)
        )
    return passages


def has_enough_word_overlap(
    text: np.ndarray, source: np.ndarray, min_words: int, min_identity: float
) -> bool:
    """Check whether any window of at least ``min_words`` shares enough words with the source, ignoring word order."""
    order = text.argsort(kind="stable")
    positions = np.arange(len(text))
    sorted_source = np.sort(source)
    sorted_text = text[order]
    source_counts = sorted_source.searchsorted(
        sorted_text, "right"
    ) - sorted_source.searchsorted(sorted_text)
    # Each occurrence in the source can match only one in the text, which matters when the text repeats a word often.
    lagged_positions = positions - source_counts
    is_matchable = lagged_positions < sorted_text.searchsorted(sorted_text)
    if (
        len(text) < min_words
        or np.count_nonzero(is_matchable) < min_words * min_identity - FLOAT_TOLERANCE
    ):
        return False
    # Any passage contains a span shorter than twice ``min_words`` with at most its proportional share of edits. A word
    # that occurs k times in the source counts as matched only in windows that start after its kth previous occurrence.
    first_windows = (
        np.maximum(
            np.where(is_matchable, -1, order.take(lagged_positions, mode="clip")),
            order - min_words,
        )
        + 1
    )
    match_counts = (
        np.bincount(first_windows, minlength=len(text) + 1)[:-1].cumsum() - positions
    )
    if match_counts.max() < min_words * (1 - 2 * (1 - min_identity)) - FLOAT_TOLERANCE:
        return False
    in_source = np.zeros(len(text) + 1)
    in_source[1:][order] = source_counts > 0
    prefix_slack = (in_source - min_identity).cumsum()
    return bool(
        (
            prefix_slack[min_words:] + FLOAT_TOLERANCE
            >= np.minimum.accumulate(prefix_slack[:-min_words])
        ).any()
    )


def can_extend_anchor(
    text: np.ndarray,
    source: np.ndarray,
    anchor: Anchor,
    min_words: int,
    min_identity: float,
) -> bool:
    """Check whether ``longest_through`` could reach ``min_words``, based on word counts on each side of the anchor."""
    block = _extend_exact_match(text.data, source.data, anchor.at, anchor.source_at)
    left_slack = _edit_slack_bounds(
        text[: block.at][::-1], source[: block.source_at][::-1], min_identity
    )
    right_slack = _edit_slack_bounds(
        text[block.at + block.length :],
        source[block.source_at + block.length :],
        min_identity,
    )
    right_suffix_max = np.append(
        np.maximum.accumulate(right_slack[::-1])[::-1], -np.inf
    )
    total_slack = left_slack + right_suffix_max.take(
        min_words - block.length - np.arange(len(left_slack)), mode="clip"
    )
    return bool(
        total_slack.max() + (1 - min_identity) * block.length >= -2 * FLOAT_TOLERANCE
    )


def _edit_slack_bounds(
    text: np.ndarray, source: np.ndarray, min_identity: float
) -> np.ndarray:
    """Return the edit budget minus a lower bound on the edits needed, for each length of the longer of two prefixes.

    At best, the nth occurrence of a word in the text matches its nth occurrence in the source. The edit count
    never decreases as an alignment is extended.
    """
    order = text.argsort(kind="stable")
    source_order = source.argsort(kind="stable")
    sorted_text = text[order]
    sorted_source = source[source_order]
    lengths = np.arange(max(len(text), len(source)) + 1)
    match_indices = (
        sorted_source.searchsorted(sorted_text)
        + lengths[: len(text)]
        - sorted_text.searchsorted(sorted_text)
    )
    is_matched = match_indices < sorted_source.searchsorted(sorted_text, "right")
    min_prefix_lengths = (
        np.maximum(order[is_matched], source_order[match_indices[is_matched]]) + 1
    )
    unmatched_counts = (
        lengths - np.bincount(min_prefix_lengths, minlength=len(lengths)).cumsum()
    )
    return (1 - min_identity) * lengths - np.maximum.accumulate(unmatched_counts)


def longest_through(
    text: Sequence[int], source: Sequence[int], anchor: Anchor, min_identity: float
) -> Passage:
    """Return the longest passage containing ``anchor``, regardless of how its edits are distributed.

    The passage meets ``min_identity`` and starts and ends with matching words.
    """
    block = _extend_exact_match(text, source, anchor.at, anchor.source_at)
    n_shared_words = (Counter(text) & Counter(source)).total()
    max_edits = int(
        n_shared_words * (1 - min_identity) / min_identity + FLOAT_TOLERANCE
    )
    left = _find_extensions(
        text[: block.at][::-1], source[: block.source_at][::-1], max_edits
    )
    right = _find_extensions(
        text[block.at + block.length :],
        source[block.source_at + block.length :],
        max_edits,
    )
    left, right = (
        _prune_extensions(extensions, min_identity) for extensions in (left, right)
    )
    lengths, source_lengths, edits = (
        (left[:, None] + right + (block.length, block.length, 0)).reshape(-1, 3).T
    )
    valid_indices = np.flatnonzero(
        edits
        <= (1 - min_identity) * np.maximum(lengths, source_lengths) + FLOAT_TOLERANCE
    )
    best = valid_indices[np.lexsort((edits[valid_indices], -lengths[valid_indices]))[0]]
    start, source_start = (block.at, block.source_at) - left[best // len(right), :2]
    end = start + lengths[best]
    source_end = source_start + source_lengths[best]
    return Passage(*map(int, (start, end, source_start, source_end, edits[best])))


def _prune_extensions(extensions: np.ndarray, min_identity: float) -> np.ndarray:
    """For each length in the text, keep the extension with the fewest edits and the one with the most edit slack."""
    lengths, source_lengths, edits = extensions.T
    best_indices = []
    for cost in (edits, edits - (1 - min_identity) * source_lengths):
        order = np.lexsort((edits, cost, lengths))
        best_indices.append(order[np.diff(lengths[order], prepend=-1) > 0])
    return extensions[np.union1d(*best_indices)]


def _find_extensions(
    text: Sequence[int], source: Sequence[int], max_edits: int
) -> np.ndarray:
    """Return a (text length, source length, edits) row for each candidate pair of prefixes.

    The candidates are the empty pair and all pairs within ``max_edits`` that end in the same word.
    """
    columns = np.arange(len(source) + 1)
    is_match = np.equal.outer(text, source)
    table = np.empty((len(text) + 1, len(columns)), np.int64)
    # Each cell stores the edit distance minus its column index, so a run of insertions becomes a running minimum.
    table[0], table[:, 0] = 0, np.arange(len(table))
    for row_index, (prev_row, row, matches) in enumerate(
        zip(table, table[1:], is_match), 1
    ):
        np.minimum(prev_row[:-1] - matches, prev_row[1:] + 1, out=row[1:])
        np.minimum.accumulate(row, out=row)
        if row_index > max_edits and (row + columns).min() > max_edits:
            is_match = is_match[:row_index]
            break
    positions, source_positions = np.nonzero(is_match)
    extensions = np.column_stack(
        [
            positions + 1,
            source_positions + 1,
            table[positions, source_positions] + source_positions,
        ]
    )
    return np.vstack([[0, 0, 0], extensions[extensions[:, 2] <= max_edits]])


def _extend_exact_match(
    text: Sequence[int], source: Sequence[int], start: int, source_start: int
) -> Anchor:
    diagonal, end = source_start - start, start
    limit = min(len(text), len(source) - diagonal)
    while start > max(0, -diagonal) and text[start - 1] == source[start - 1 + diagonal]:
        start -= 1
    while end < limit and text[end] == source[end + diagonal]:
        end += 1
    return Anchor(start, start + diagonal, end - start)


def _reverse_anchor(
    block: Anchor, text: Sequence[int], source: Sequence[int]
) -> Anchor:
    return Anchor(
        len(text) - block.at - block.length,
        len(source) - block.source_at - block.length,
        block.length,
    )


def _find_following_matches(
    text: Sequence[int], source: Sequence[int], block: Anchor
) -> Iterator[Anchor]:
    """Yield the exact matches that follow ``block``, each separated from the previous one by a short gap."""
    while True:
        for gap, source_gap in _RESYNC_OFFSETS:
            start = block.at + block.length + gap
            source_start = block.source_at + block.length + source_gap
            lookahead = text[start : start + _MIN_RESYNC_WORDS]
            if (
                len(lookahead) == _MIN_RESYNC_WORDS
                and lookahead == source[source_start : source_start + _MIN_RESYNC_WORDS]
            ):
                block = _extend_exact_match(text, source, start, source_start)
                yield block
                break
        else:
            return
