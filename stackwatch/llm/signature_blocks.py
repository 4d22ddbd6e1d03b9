"""Lexical index blocks: bit-sliced Bloom signatures and exact term frequencies for a few hundred documents each.

A document's signature contains one key per term and frequency *level* that the term reaches in that document. Slice
``r`` is a bitmap of the documents whose signature has bit ``r`` set. ANDing a few slices therefore matches every
document in which a term reaches a level, plus some false positives. Summing the weights of the matched levels gives
an upper bound on each document's score, and only documents whose bound can still reach the top k are scored exactly.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stackwatch.llm.batches import (
    ALPHANUMERIC_TABLE,
    Words,
    join_texts,
    counts_to_offsets,
    positions_in_runs,
    concat_ranges,
    mix64,
)
from stackwatch.llm.buckets import make_structured_array

BLOCK_SCHEMA = """doc_ids array<long>, lengths array<long>, slices binary,
    vocabulary binary, document_counts binary, postings binary, frequencies binary"""
HIT_DTYPE = np.dtype(
    [("query", "i8"), ("score", "i8"), ("is_unnamed", "?"), ("doc_id", "i8")]
)

# Minimum term frequency of each level. The last level has no upper limit.
_FREQUENCY_LEVELS = np.array([1, 2, 3, 4, 6, 10, 18])
_BITS_PER_KEY, _PROBES = 12, 4
# A document much longer than the rest of its block saturates its signature, which only loosens its upper bounds.
_MAX_RATIO_TO_MEAN = 4
_CELLS_AT_ONCE, _ROUNDING = 2**20, 1e-9


@dataclass(frozen=True)
class BM25Ranking:
    """BM25 parameters for integer arithmetic, with k1 in tenths and b in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def dampings(
        self, lengths: list[int], n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return the BM25 length normalization, ``k1 * (1 - b + b * length / avgdl)``, in thousandths per document."""
        norms = (
            100 - self.b_percent + self.b_percent * length * n_documents // n_terms
            for length in lengths
        )
        return self.k1_tenths * np.fromiter(norms, np.int64, len(lengths))


def saturate_term_frequencies(
    frequencies: np.ndarray, length_norms: np.ndarray
) -> np.ndarray:
    """Return the score contribution of a term with weight 1, scaled to at most one million."""
    return 10**9 * frequencies // np.maximum(1000 * frequencies + length_norms, 1)


@dataclass(frozen=True)
class Queries:
    """A batch of non-empty queries. ``members[bounds[i]:bounds[i + 1]]`` are the indices in ``terms`` for query ``i``."""

    terms: pa.Array
    hashes: np.ndarray
    members: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, term_lists: pa.Array) -> "Queries":
        encoded = term_lists.flatten().cast(pa.large_binary()).dictionary_encode()
        bounds = counts_to_offsets(pc.list_value_length(term_lists).to_numpy())
        return cls(
            encoded.dictionary,
            _hash_terms(encoded.dictionary),
            encoded.indices.to_numpy(),
            bounds,
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1


def build_block(doc_ids: pa.Array, texts: pa.Array) -> dict | None:
    """Build one ``BLOCK_SCHEMA`` row from the documents that contain terms, or return None if none do.

    A term's id is its index in ``vocabulary``. ``postings`` concatenates the posting lists in term id order.
    """
    words = Words.of(join_texts(texts), ALPHANUMERIC_TABLE)
    lengths = words.counts[words.counts > 0]
    if not len(lengths):
        return None
    occurrences = words.codes.astype(np.int64) << 16 | np.repeat(
        np.arange(len(lengths)), lengths
    )
    pairs, frequencies = np.unique(occurrences, return_counts=True)
    term_ids = pairs >> 16
    doc_indices = pairs & 0xFFFF
    n_levels = np.searchsorted(_FREQUENCY_LEVELS, frequencies, "right")
    keys = np.repeat(
        _hash_terms(words.vocabulary)[term_ids], n_levels
    ) + positions_in_runs(n_levels).astype(np.uint64)
    key_docs = np.repeat(doc_indices, n_levels)
    n_keys = np.bincount(key_docs)
    n_slices = int(
        _BITS_PER_KEY * min(n_keys.max(), _MAX_RATIO_TO_MEAN * n_keys.mean())
    )
    n_docs = len(lengths)
    bits = np.zeros(n_slices * n_docs, bool)
    for slices in _probe_slices(keys, n_slices):
        bits[slices * n_docs + key_docs] = True
    vocabulary_list = pa.LargeListArray.from_arrays(
        [0, len(words.vocabulary)], words.vocabulary
    )
    return {
        "doc_ids": doc_ids.filter(words.counts > 0).to_pylist(),
        "lengths": lengths,
        "slices": np.packbits(bits.reshape(n_slices, n_docs), axis=1).tobytes(),
        "vocabulary": pc.binary_join(
            vocabulary_list, pa.scalar(b" ", pa.large_binary())
        )[0].as_py(),
        "document_counts": np.bincount(term_ids).astype("<u2").tobytes(),
        "postings": doc_indices.astype("<u2").tobytes(),
        "frequencies": frequencies.astype("<u4").tobytes(),
    }


def lookup_term_ids(terms: pa.Array, vocabulary: bytes) -> np.ndarray:
    """Return each term's index in a block's vocabulary, or -1 if it is absent. ``terms`` must be distinct."""
    block_terms = pc.split_pattern(
        pa.array([vocabulary], pa.large_binary()), b" "
    ).flatten()
    matches = pc.index_in(block_terms, terms).fill_null(-1).to_numpy()
    term_ids = np.full(len(terms), -1)
    term_ids[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return term_ids


def top_k_hits(hits: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` hits per query, sorted by query, descending score and ``doc_id`` (nulls last)."""
    hits = hits.take(
        np.lexsort((hits["doc_id"], hits["is_unnamed"], -hits["score"], hits["query"]))
    )
    return hits[
        np.arange(len(hits)) - np.searchsorted(hits["query"], hits["query"]) < k
    ]


class BlockSearch:
    """Scores a batch of queries against one block, given per-term ``weights`` and per-document ``length_norms``."""

    def __init__(
        self,
        block: dict,
        length_norms: np.ndarray,
        queries: Queries,
        weights: np.ndarray,
    ):
        self._queries = queries
        self._dampings = length_norms
        self._is_unnamed = np.array([doc_id is None for doc_id in block["doc_ids"]])
        self._doc_ids = np.array([doc_id or 0 for doc_id in block["doc_ids"]])
        self._slices = np.frombuffer(block["slices"], np.uint8).reshape(
            -1, (len(length_norms) + 7) // 8
        )
        self._frequencies = np.frombuffer(block["frequencies"], "<u4")
        self._postings = np.frombuffer(block["postings"], "<u2")
        self._starts = counts_to_offsets(np.frombuffer(block["document_counts"], "<u2"))
        self._numbers = lookup_term_ids(queries.terms, block["vocabulary"])
        self._weights = weights

    def upper_bounds(self) -> np.ndarray:
        """Return a score upper bound for each query and document, using the slices instead of the postings."""
        queries = self._queries
        n_docs = len(self._dampings)
        max_frequencies = np.r_[
            0,
            _FREQUENCY_LEVELS[1:] - 1,
            max(_FREQUENCY_LEVELS[-1], self._frequencies.max()),
        ]
        level_scores = (
            saturate_term_frequencies(max_frequencies[:, None], self._dampings)
            .astype(np.float64)
            .ravel()
        )
        bounds = np.zeros((len(queries), n_docs))
        query_ids = np.repeat(np.arange(len(queries)), np.diff(queries.bounds))
        for start in range(0, len(query_ids), step := max(1, _CELLS_AT_ONCE // n_docs)):
            terms = queries.members[start : start + step]
            chunk_query_ids = query_ids[start : start + step]
            term_scores = level_scores.take(
                self._levels_marked(terms) * n_docs + np.arange(n_docs, dtype=np.int32)
            )
            first_query = chunk_query_ids[0]
            n_queries = chunk_query_ids[-1] - chunk_query_ids[0] + 1
            offsets = np.searchsorted(
                chunk_query_ids, first_query + np.arange(n_queries + 1)
            )
            for query, low, high in zip(
                range(first_query, first_query + n_queries), offsets, offsets[1:]
            ):
                bounds[query] += self._weights[terms[low:high]] @ term_scores[low:high]
        return bounds * (1 + _ROUNDING)

    def _levels_marked(self, terms: np.ndarray) -> np.ndarray:
        """Count the consecutive frequency levels that each term matches in each document's signature."""
        levels = np.zeros((len(terms), len(self._dampings)), np.int8)
        active = np.arange(len(terms))
        matches = np.full((len(terms), self._slices.shape[1]), 0xFF, np.uint8)
        for level in range(len(_FREQUENCY_LEVELS)):
            for slices in _probe_slices(
                self._queries.hashes[terms[active]] + np.uint64(level),
                len(self._slices),
            ):
                matches &= self._slices[slices]
            has_match = matches.any(axis=1)
            active = active[has_match]
            matches = matches[has_match]
            levels[active] += np.unpackbits(
                matches, axis=1, count=levels.shape[1]
            ).view(np.int8)
        return levels.astype(np.int32)

    def exact_hits(self, query_ids: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        """Return a hit with the exact score for each (query, document) pair."""
        queries = self._queries
        matched_terms = np.flatnonzero(self._numbers >= 0)
        starts = self._starts[self._numbers[matched_terms]]
        counts = np.diff(self._starts)[self._numbers[matched_terms]]
        posting_indices = concat_ranges(starts, counts)
        # Append a sentinel greater than every key so that searchsorted always returns a valid index.
        keys = np.r_[
            np.repeat(matched_terms, counts) << 16 | self._postings[posting_indices],
            len(self._numbers) << 16,
        ]
        frequencies = np.r_[self._frequencies[posting_indices].astype(np.int64), 0]
        scores = np.zeros(len(query_ids), np.int64)
        n_terms = np.diff(queries.bounds)[query_ids]
        for chunk in np.split(
            np.arange(len(query_ids)),
            np.flatnonzero(np.diff(n_terms.cumsum() // _CELLS_AT_ONCE)) + 1,
        ):
            terms = queries.members[
                concat_ranges(queries.bounds[query_ids[chunk]], n_terms[chunk])
            ].astype(np.int64)
            term_docs = np.repeat(doc_indices[chunk], n_terms[chunk])
            positions = np.searchsorted(keys, lookup_keys := terms << 16 | term_docs)
            term_frequencies = frequencies[positions] * (keys[positions] == lookup_keys)
            term_scores = self._weights[terms] * saturate_term_frequencies(
                term_frequencies, self._dampings[term_docs]
            )
            scores[chunk] = np.diff(
                counts_to_offsets(term_scores)[counts_to_offsets(n_terms[chunk])]
            )
        id_fields = {
            "is_unnamed": self._is_unnamed[doc_indices],
            "doc_id": self._doc_ids[doc_indices],
        }
        return make_structured_array(
            HIT_DTYPE, query=query_ids, score=scores, **id_fields
        )

    def improve(
        self, top_hits: np.ndarray, thresholds: np.ndarray, k: int
    ) -> np.ndarray:
        """Merge this block's hits into ``top_hits`` and return the top ``k`` per query.

        ``thresholds`` holds the hit a candidate must outrank for each query, and is updated in place. The ``k``
        documents with the highest upper bounds are scored first, which raises the threshold for pruning the rest.
        """
        bounds = self.upper_bounds()
        is_top_k = (
            bounds > np.partition(bounds, -k - 1, axis=1)[:, -k - 1, None]
            if k < bounds.shape[1]
            else bounds > 0
        )
        for candidates in (is_top_k, ~is_top_k):
            loses_tie = (
                self._is_unnamed | (self._doc_ids > thresholds["doc_id"][:, None])
            ) & ~thresholds["is_unnamed"][:, None]
            min_scores = np.maximum(thresholds["score"][:, None] + loses_tie, 1)
            query_ids, doc_indices = np.nonzero(candidates & (bounds >= min_scores))
            hits = self.exact_hits(query_ids, doc_indices)
            top_hits = top_k_hits(
                np.concatenate(
                    [
                        top_hits,
                        hits[hits["score"] >= min_scores[query_ids, doc_indices]],
                    ]
                ),
                k,
            )
            kth_hits = top_hits[k - 1 :][
                top_hits["query"][k - 1 :]
                == top_hits["query"][: len(top_hits[k - 1 :])]
            ]
            thresholds[kth_hits["query"]] = kth_hits
        return top_hits


def _hash_terms(terms: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, terms.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(terms),
    )


def _probe_slices(keys: np.ndarray, n_slices: int) -> list[np.ndarray]:
    """Return the keys' slice indices, one array per probe, using double hashing."""
    base, stride = mix64(keys).view(np.uint32).reshape(-1, 2).T
    return [
        (base + np.uint32(probe) * stride).astype(np.int64) * n_slices >> 32
        for probe in range(_PROBES)
    ]
