"""A Bloom filter of word n-grams that rules out, in one pass, texts that cannot contain any of them."""

import numpy as np

from stackwatch.llm.batches import Words, hash_ranges, mix64

_NUM_PROBES = 8


class WindowFilter:
    """A Bloom filter with a fixed size of ``n_bytes``. False positives rise as it fills, but it has no false negatives."""

    def __init__(self, n_bytes: int):
        self._bits = np.zeros(n_bytes, np.uint8)
        self._sizes: set[int] = set()

    def add(self, words: Words, ngram_sizes: np.ndarray) -> None:
        """Add all n-grams of each text, using the per-text n in ``ngram_sizes``."""
        self._sizes.update(ngram_sizes[ngram_sizes > 0].tolist())
        hashes, _ = _hash_ngrams(words, words.hashes(), ngram_sizes)
        for _ in range(_NUM_PROBES):
            hashes = mix64(hashes)
            np.bitwise_or.at(self._bits, *self._places(hashes))

    def merge(self, other: "WindowFilter") -> "WindowFilter":
        """Merge another filter of the same size into this one and return ``self``."""
        self._bits = self._bits | other._bits
        self._sizes |= other._sizes
        return self

    def suspects(self, words: Words) -> np.ndarray:
        """Return a boolean mask of the texts that might contain an n-gram in the filter."""
        might_contain = np.zeros(len(words.counts), bool)
        word_hashes = words.hashes()
        for ngram_size in self._sizes:
            hashes, text_indices = _hash_ngrams(
                words, word_hashes, np.full(len(might_contain), ngram_size)
            )
            for _ in range(_NUM_PROBES):
                hashes = mix64(hashes)
                byte_indices, bit_masks = self._places(hashes)
                is_set = self._bits[byte_indices] & bit_masks > 0
                hashes = hashes[is_set]
                text_indices = text_indices[is_set]
            might_contain[text_indices] = True
        return might_contain

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 3) % len(self._bits), 1 << (hashes & 7).astype(np.uint8)


def _hash_ngrams(
    words: Words, word_hashes: np.ndarray, ngram_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every n-gram, using the per-text n in ``ngram_sizes``."""
    text_indices = words.text_numbers()
    starts = np.arange(len(word_hashes))
    ends = starts + ngram_sizes[text_indices]
    in_bounds = ends <= words.bounds[text_indices + 1]
    return (
        hash_ranges(word_hashes, starts[in_bounds], ends[in_bounds]),
        text_indices[in_bounds],
    )
