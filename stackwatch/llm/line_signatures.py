"""MinHash sketches of byte n-grams that approximate the edit similarity of lines.

An edit changes only the n-grams that overlap it. A line's *anchors* are a few long n-grams; a similar line almost
always shares one at roughly the same position. Its *signature* stores three bits for each of 128 short n-grams, sampled
section by section, and filters out lines that share an anchor by chance. Longer lines share more n-grams by chance,
so lines are grouped into length classes (the ``rank`` field), and higher classes use longer n-grams.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stackwatch.llm.batches import counts_to_offsets, concat_ranges, mix64

N_ANCHORS, N_PLACES = 32, 256
NO_ANCHOR = 0
SIGNATURE_FIELD = ("signature", "<u8", (3, 2))
_ANCHOR_FIELDS = [("anchors", "<u4", N_ANCHORS), ("places", "u1", N_ANCHORS)]
SKETCH_DTYPE = np.dtype(
    [("line", "<i4"), ("rank", "u1"), SIGNATURE_FIELD, *_ANCHOR_FIELDS]
)

_LENGTH_CLASS_BOUNDS = np.array([20, 48, 128, 1024, 8192])
_SIGNATURE_NGRAM_SIZES = np.array([3, 3, 4, 4, 5, 6])
_ANCHOR_NGRAM_SIZES = np.array([5, 7, 9, 11, 11, 11])
# With this few sections, edits that shift n-grams into the next section invalidate fewer than scattered edits would.
_SECTION_COUNTS = np.array([1, 1, 3, 6, 6, 6])
_BINS, _BITS = 128, 3
# Prune pairs whose matching bin count is this many standard deviations below the mean at the similarity threshold.
_TOLERANCE_STDDEVS = 2
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_DENSIFICATION_ORDER = mix64(np.arange(_BINS**2)).reshape(_BINS, -1).argsort(axis=0)
_CACHE_BLOCK_BYTES = 2**16


def get_length_classes(lengths: np.ndarray) -> np.ndarray:
    return np.searchsorted(_LENGTH_CLASS_BOUNDS, lengths, "right")


def sketches(lines: pa.Array, similarity_pct: int) -> np.ndarray:
    """Compute ``SKETCH_DTYPE`` records for non-empty lines, in input order.

    Each line gets one sketch per length class, from its own class up to that of the longest possible similar line.
    """
    lengths = pc.binary_length(lines).to_numpy().astype(np.int64)
    texts = lines.to_numpy(zero_copy_only=False)
    min_class = get_length_classes(lengths)
    max_class = get_length_classes(100 * lengths // max(1, similarity_pct))
    result = np.zeros((max_class - min_class + 1).sum(), SKETCH_DTYPE)
    result["line"], result["rank"] = np.repeat(
        np.arange(len(lines)), max_class - min_class + 1
    ), concat_ranges(min_class, max_class - min_class + 1)
    for length_class in np.unique(result["rank"]).tolist():
        rows = np.flatnonzero(result["rank"] == length_class)
        block_ids = np.cumsum(lengths[result["line"][rows]]) // _CACHE_BLOCK_BYTES
        for block_rows in np.split(rows, np.flatnonzero(np.diff(block_ids)) + 1):
            line_indices = result["line"][block_rows]
            block_sketches = _sketch_length_class(
                texts[line_indices], lengths[line_indices], length_class
            )
            (
                result["signature"][block_rows],
                result["anchors"][block_rows],
                result["places"][block_rows],
            ) = block_sketches
    return result


def _sketch_length_class(
    lines: np.ndarray, lengths: np.ndarray, length_class: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute signatures, anchors and anchor positions. N-grams wrap around each line, giving one per byte."""
    signature_ngram_size = int(_SIGNATURE_NGRAM_SIZES[length_class])
    anchor_ngram_size = int(_ANCHOR_NGRAM_SIZES[length_class])
    data = b"".join(
        [
            *(
                line
                + (line[:anchor_ngram_size] * anchor_ngram_size)[:anchor_ngram_size]
                for line in lines
            ),
            bytes(16),
        ]
    )
    line_offsets = counts_to_offsets(lengths + anchor_ngram_size)
    words = np.ndarray(line_offsets[-1] + 8, "<u8", data, strides=(1,)).copy()

    hashes = _hash_ngrams(words, signature_ngram_size)
    min_hashes = _densified_bin_minima(
        hashes,
        _assign_bins(
            hashes,
            lengths,
            anchor_ngram_size,
            _BINS,
            int(_SECTION_COUNTS[length_class]),
        ),
        len(lines),
        _BINS,
    )
    bits = (
        min_hashes
        * (_HASH_MULTIPLIERS[1] * np.arange(1, 2 * _BINS, 2, dtype=np.uint64))
        >> 56
    ).astype(np.uint8)
    bit_planes = [
        np.packbits(bits & (128 >> plane), axis=1).view("<u8") for plane in range(_BITS)
    ]

    hashes = _hash_ngrams(words, anchor_ngram_size)
    hashes_with_offsets = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    bins = _assign_bins(hashes, lengths, anchor_ngram_size, N_ANCHORS, 1)
    anchor_offsets = _densified_bin_minima(
        hashes_with_offsets, bins, len(lines), N_ANCHORS
    ).astype(np.uint32)
    anchors = mix64(
        hashes[anchor_offsets]
        + np.arange(
            length_class * N_ANCHORS, (length_class + 1) * N_ANCHORS, dtype=np.uint64
        )
    )
    # Skip densified bins: lines that fill an empty bin with the same n-gram already collide in its source bin.
    is_own_bin = bins[anchor_offsets] == np.arange(anchor_offsets.size).reshape(
        anchor_offsets.shape
    )
    anchors = np.where(
        is_own_bin, np.maximum(anchors.astype(np.uint32), NO_ANCHOR + 1), NO_ANCHOR
    )
    return (
        np.stack(bit_planes, axis=1),
        anchors,
        (anchor_offsets - line_offsets[:-1, None])
        * N_PLACES
        // lengths[:, None]
        * is_own_bin,
    )


def _hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each n-gram of up to 16 bytes. ``words`` holds the 64-bit word starting at each byte offset."""
    hashes = (
        words[:-8] & np.uint64(256 ** min(ngram_size, 8) - 1)
    ) * _HASH_MULTIPLIERS[0]
    if ngram_size > 8:
        hashes += (
            words[8:] & np.uint64(256 ** (ngram_size - 8) - 1)
        ) * _HASH_MULTIPLIERS[1]
    hashes ^= hashes >> 32
    hashes *= _HASH_MULTIPLIERS[1]
    return hashes


def _assign_bins(
    hashes: np.ndarray, lengths: np.ndarray, padding: int, n_bins: int, n_sections: int
) -> np.ndarray:
    """Assign each n-gram to a bin within its section of its line. Padding goes to the bins of an extra dummy line."""
    bins_per_section = n_bins // n_sections
    sections = np.arange(n_sections + 1)
    bin_offsets = (
        np.arange(len(lengths))[:, None] * n_bins + sections * bins_per_section
    )
    bin_offsets[:, -1] = len(lengths) * n_bins
    section_sizes = np.diff(
        lengths[:, None] * sections // n_sections, append=lengths[:, None] + padding
    )
    bins = (hashes >> 32).view(np.int64)
    bins *= bins_per_section
    bins >>= 32
    bins += np.repeat(bin_offsets.ravel(), section_sizes.ravel())
    return bins


def _densified_bin_minima(
    values: np.ndarray, bins: np.ndarray, n_lines: int, n_bins: int
) -> np.ndarray:
    """Return the minimum value per line and bin. Each empty bin is filled from the others in its own probe order."""
    sentinel = np.uint64(2**64 - 1)
    minima = np.full((n_lines + 1) * n_bins, sentinel)
    np.minimum.at(minima, bins, values)
    densified = minima[:-n_bins].copy()
    empty_bins = np.flatnonzero(densified == sentinel)
    for source_bins in _DENSIFICATION_ORDER:
        if not len(empty_bins):
            break
        local_bins = empty_bins & n_bins - 1
        densified[empty_bins] = fill_values = minima[
            empty_bins - local_bins + (source_bins[local_bins] & n_bins - 1)
        ]
        empty_bins = empty_bins[fill_values == sentinel]
    return densified.reshape(-1, n_bins)


def min_matching_bins(similarity_pct: int) -> np.ndarray:
    """Return, per length class, the matching bin count that similar lines with scattered edits almost always reach."""
    intact_fraction = (similarity_pct / 100) ** _SIGNATURE_NGRAM_SIZES
    jaccard = intact_fraction / (2 - intact_fraction)
    match_prob = jaccard + (1 - jaccard) / 2**_BITS
    return np.ceil(
        _BINS * match_prob
        - _TOLERANCE_STDDEVS * np.sqrt(_BINS * match_prob * (1 - match_prob))
    )


def count_matching_bins(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching bins for each pair of signatures."""
    diff_bits = left ^ right
    mismatch_counts = np.bitwise_count(
        diff_bits[:, 0] | diff_bits[:, 1] | diff_bits[:, 2]
    )
    return _BINS - mismatch_counts[:, 0] - mismatch_counts[:, 1]
