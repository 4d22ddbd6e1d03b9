"""Levenshtein distance between two strings or lists."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_PIECE_BYTES, _CHUNK_BYTES = 12, 4
_BANDED_BYTES = 1024
_BLOCK_BYTES = 512
_BEAM_EDITS = 128
_MIN_LANES, _ALL_LANES_BYTES = 4, 2**24


def edit_distance(first: Sequence[Hashable], second: Sequence[Hashable]) -> int:
    """Return the minimum number of insertions, deletions and substitutions that turn one sequence into the other.

    Strips the common prefix and suffix, then runs Myers' bit-parallel algorithm, which encodes each column
    of the DP table as bit vectors of its positive (``vp``) and negative (``vn``) vertical deltas.
    """
    second, first = sorted(_strip_common_affixes(first, second), key=len)
    match_masks: dict[Hashable, int] = defaultdict(int)
    for position, symbol in enumerate(first):
        match_masks[symbol] |= 1 << position
    vp, vn = _advance_dp_column(
        (1 << len(first)) - 1, 0, len(first), match_masks, second
    )
    return len(second) + vp.bit_count() - vn.bit_count()


def _advance_dp_column(
    vp: int, vn: int, height: int, match_masks: Mapping, symbols: Sequence
) -> tuple[int, int]:
    """Return a DP column's vertical deltas after consuming ``symbols``. The top cell increases by one per symbol.

    ``hp`` and ``hn`` mark positive and negative horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    column_mask = (1 << height) - 1
    for symbol in symbols:
        matches = match_masks[symbol] | vn
        d0 = (((matches & vp) + vp) ^ vp) | matches
        hp = (vn | ~(d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp = (hn | ~(d0 | hp)) & column_mask
        vn = hp & d0 & column_mask
    return vp, vn


def is_within_distance(first: bytes, second: bytes, max_edits: int) -> bool:
    """Return whether ``edit_distance`` is at most ``max_edits``. Cheap bounds short-circuit most cases."""
    if abs(len(first) - len(second)) > max_edits:
        return False
    if _distance_upper_bound(first, second, max_edits) <= max_edits:
        return True
    if len(first) > _BANDED_BYTES:
        return any(
            _has_beam_alignment(first, second, max_edits, beam_width)
            for beam_width in sorted({min(_BEAM_EDITS, max_edits), max_edits})
        )
    return (
        _count_missing_chunks(first, second, max_edits) <= max_edits
        and edit_distance(first, second) <= max_edits
    )


def is_within_distance_batch(
    first: bytes, candidates: Sequence[bytes], max_edits: Sequence[int]
) -> list[bool]:
    """Evaluate ``is_within_distance`` for ``first`` against each candidate, in batches when that is faster."""
    n_lanes = _ALL_LANES_BYTES // (
        (len(first) + 1) * (max(max_edits, default=0) // 8 + 32)
    )
    if min(len(candidates), n_lanes) < _MIN_LANES:
        return [
            is_within_distance(first, candidate, limit)
            for candidate, limit in zip(candidates, max_edits)
        ]
    batches = (
        slice(start, start + n_lanes) for start in range(0, len(candidates), n_lanes)
    )
    return np.concatenate(
        [
            _is_within_distance_banded(
                first, candidates[batch], np.array(max_edits[batch])
            )
            for batch in batches
        ]
    ).tolist()


def _is_within_distance_banded(
    first: bytes, candidates: Sequence[bytes], max_edits: np.ndarray
) -> np.ndarray:
    """Run Hyyrö's banded bit-parallel algorithm, packing each pair's diagonal band into a lane of one big integer.

    Bit ``b`` of a lane represents diagonal ``min_diag + b``, and the lane's top bit stays clear to stop carries. The
    distance is the offset of the last cell's diagonal from the main diagonal, plus the number of increments along it.
    """
    lengths = np.array([len(candidate) for candidate in candidates])
    lane_bytes = (int(max_edits.max()) + 2) // 8 + 1
    final_diag = np.clip(len(first) - lengths, -max_edits, max_edits)
    min_diag = (final_diag - max_edits) // 2
    steps = np.arange(lengths.max())[:, None]
    bits = np.arange(8 * lane_bytes)
    symbols = np.frombuffer(
        b"".join(candidate.ljust(len(steps)) for candidate in candidates), np.uint8
    )

    match_masks = np.zeros((256, 16 * lane_bytes + len(first) + len(steps) + 8), bool)
    match_masks[
        np.frombuffer(first, np.uint8), 8 * lane_bytes + np.arange(len(first))
    ] = True
    shifted_masks = np.stack(
        [
            np.packbits(match_masks[:, shift : shift - 8], axis=1, bitorder="little")
            for shift in range(8)
        ]
    )
    starts = 8 * lane_bytes + steps + min_diag
    offsets = (
        (starts & 7) * 256 + symbols.reshape(len(candidates), len(steps)).T
    ) * shifted_masks.shape[2] + (starts >> 3)
    all_matches = sliding_window_view(shifted_masks.ravel(), lane_bytes)[offsets]

    lane_mask = _bits_to_int(np.tile(bits < 8 * lane_bytes - 1, len(candidates)))
    vn = _bits_to_int(bits < -min_diag[:, None])
    vp, d0_per_step = vn ^ lane_mask, []
    for row in all_matches:
        matches = int.from_bytes(row.tobytes(), "little") | vn
        d0 = ((((matches & vp) + vp) ^ vp) | matches) & lane_mask
        hp = vn | (d0 | vp) ^ lane_mask
        d0_shifted = d0 >> 1 & lane_mask
        vp = d0 & vp | (d0_shifted | hp) ^ lane_mask
        vn = d0_shifted & hp
        d0_per_step.append(d0.to_bytes(row.size, "little"))
    final_bits = 8 * lane_bytes * np.arange(len(candidates)) + final_diag - min_diag
    is_zero_delta = (
        np.frombuffer(b"".join(d0_per_step), np.uint8).reshape(
            -1, lane_bytes * len(candidates)
        )[:, final_bits >> 3]
        >> (final_bits & 7)
        & 1
    )
    return (
        np.abs(len(first) - lengths)
        + ((is_zero_delta == 0) & (steps < lengths)).sum(axis=0)
        <= max_edits
    )


def _has_beam_alignment(
    first: bytes, second: bytes, max_edits: int, beam_width: int
) -> bool:
    """Return whether an alignment within ``max_edits`` exists that always stays within ``beam_width`` of the best.

    The DP table is filled one block of columns at a time, pruning rows that cannot lead to such an alignment. A narrow
    beam runs in linear time. A width of ``max_edits`` is exact, and exits early once the edit budget is exceeded.
    """
    row_symbols = np.frombuffer(first, np.uint8)
    length_diff = len(first) - len(second)
    top, costs = 0, np.zeros(1, np.int64)
    for start in range(0, len(second), _BLOCK_BYTES):
        block = second[start : start + _BLOCK_BYTES]
        end = start + len(block)
        bottom = min(
            len(first),
            end + (max_edits + length_diff) // 2,
            top + len(costs) + len(block) + beam_width,
        )
        deltas = np.r_[np.diff(costs), np.ones(bottom - top + 1 - len(costs), np.int64)]
        match_masks = {
            symbol: _bits_to_int(row_symbols[top:bottom] == symbol)
            for symbol in set(block)
        }
        vp, vn = _advance_dp_column(
            _bits_to_int(deltas > 0),
            _bits_to_int(deltas < 0),
            len(deltas),
            match_masks,
            block,
        )
        costs = np.cumsum(
            np.r_[
                costs[0] + len(block),
                _int_to_bits(vp, len(deltas)) - _int_to_bits(vn, len(deltas)),
            ]
        )
        lower_bounds = costs + np.abs(end + length_diff - np.arange(top, bottom + 1))
        active_rows = np.flatnonzero(
            lower_bounds <= min(max_edits, lower_bounds.min() + beam_width)
        )
        if not len(active_rows):
            return False
        top, costs = (
            top + int(active_rows[0]),
            costs[active_rows[0] : active_rows[-1] + 1],
        )
    return True


def _bits_to_int(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _int_to_bits(value: int, n_bits: int) -> np.ndarray:
    packed = np.frombuffer(value.to_bytes(n_bits // 8 + 1, "little"), np.uint8)
    return np.unpackbits(packed, count=n_bits, bitorder="little").astype(np.int64)


def _count_missing_chunks(first: bytes, second: bytes, max_edits: int) -> int:
    """Count chunks of ``first`` absent from ``second`` at every offset ``max_edits`` allows. Each requires an edit."""
    length_diff = len(second) - len(first)
    lookbehind = (max_edits - length_diff) // 2
    lookahead = (max_edits + length_diff) // 2 + _CHUNK_BYTES
    starts = range(0, len(first), _CHUNK_BYTES)
    return [
        second.find(
            first[start : start + _CHUNK_BYTES],
            max(0, start - lookbehind),
            start + lookahead,
        )
        for start in starts
    ].count(-1)


def _distance_upper_bound(first: bytes, second: bytes, target: int) -> int:
    """Return an upper bound on the distance, recursively splitting at shared substrings to try to reach ``target``."""
    first, second = _strip_common_affixes(first, second)
    trivial_bound = max(len(first), len(second))
    middle = len(first) // 2
    if trivial_bound <= target or middle < _PIECE_BYTES:
        return trivial_bound
    if (
        anchor := second.find(
            first[middle : middle + _PIECE_BYTES],
            max(0, middle - target - _PIECE_BYTES),
        )
    ) < 0:
        return trivial_bound
    left_bound = _distance_upper_bound(first[:middle], second[:anchor], target // 2)
    return left_bound + _distance_upper_bound(
        first[middle:], second[anchor:], target // 2
    )


def _strip_common_affixes(
    first: Sequence, second: Sequence
) -> tuple[Sequence, Sequence]:
    for _ in range(2):
        prefix_length = _common_prefix_length(first, second)
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    return first, second


def _common_prefix_length(first: Sequence, second: Sequence) -> int:
    lengths = range(1, min(len(first), len(second)) + 1)
    return bisect_left(
        lengths, True, key=lambda length: first[:length] != second[:length]
    )
