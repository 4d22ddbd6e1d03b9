"""Score texts for toxicity with a weighted lexicon, and learn that lexicon from labelled documents.

Scoring is a map-only pass over the corpus. The lexicon is a noisy-OR model, so its weights are interpretable and editable.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwatch.llm.batches import apply_text_udf
from stackwatch.llm.lexicon import Lexicon, fold, length_norm
from stackwatch.llm.plumbing import evaluate_once, unique_column_name, workspace
from stackwatch.sources.scratch import materialize

THRESHOLD = 0.7

_STEM_LENGTHS = range(4, 9)
_MIN_LIFT = 3
_MIN_EXCEPTION_DOCUMENTS = 3
# Terms are selected at weights far below their final values, so that one term does not mask its synonyms.
_TRIAL_WEIGHTS = np.array([0.125, 0.25, 0.5])
_FULL_WEIGHTS = np.array([0.5, 1.0, 2.0, 3.0])
_MIN_GAIN = 2.0
_PRIOR_WEIGHT = 2.5
_EM_ITERATIONS = 100

# Inverted index: term -> (indices of the documents that contain it, length-normalized term frequency in each).
_Postings = dict[str, tuple[np.ndarray, np.ndarray]]


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` (1 if ``score >= threshold``) and matched ``terms`` for each row.

    The score is computed from the full text and depends on nothing else. A null or empty text gets the background score.
    """
    scored_df = documents.select(
        "doc_id", F.inline(F.array(_verdict(documents, lexicon)))
    )
    return scored_df.select(
        "doc_id",
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "terms",
    )


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    result_col = unique_column_name(documents, "verdict")
    scored_df = documents.withColumn(
        result_col, evaluate_once(_verdict(documents, lexicon))
    )
    return scored_df.filter(F.col(result_col)["score"] < threshold).drop(result_col)


def _verdict(documents: DataFrame, lexicon: Lexicon) -> Column:
    def score_text(text: str) -> tuple[float, list[str]]:
        normalized = fold(text)
        terms = [term for _, _, term in lexicon.matches(normalized)]
        return lexicon.score(normalized, terms), sorted(set(terms))

    return _map_texts(
        documents, score_text, "struct<score: double, terms: array<string>>"
    )


def _map_texts(
    documents: DataFrame, func: Callable[[str], object], return_type: str
) -> Column:
    def map_batch(texts: pa.Array) -> list:
        return [func(text) for text in texts.to_pylist()]

    return apply_text_udf(documents.sparkSession, map_batch, F.col("text"), return_type)


def learn_lexicon(
    documents: DataFrame, labels: DataFrame, max_per_class: int = 5_000
) -> Lexicon:
    """Learn words, stems, weights and exception phrases from ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Fits on at most ``max_per_class`` documents per class, sampled by a hash of their ids. Only their counts of
    terms associated with the toxic class are collected to the driver. Null ids and labels are ignored, texts are
    deduplicated, and conflicting labels resolve to toxic. Nothing is learned unless both classes are present.
    """
    with workspace(documents.sparkSession):
        sample_df = materialize(
            _sample_labelled_documents(documents, labels, max_per_class)
        )
        candidates = Lexicon(dict.fromkeys(_find_candidate_terms(sample_df), 1.0))
        exception_phrases = _find_exception_phrases(sample_df, candidates)
        candidates = Lexicon(
            candidates.weights, sorted({phrase for _, phrase in exception_phrases})
        )
        weights, background = _fit_lexicon(
            _collect_term_counts(sample_df, candidates, 2 * max_per_class)
        )
    return Lexicon(
        weights,
        sorted({phrase for term, phrase in exception_phrases if term in weights}),
        background,
    )


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    labels_df = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    )
    clean_df, toxic_df = (
        labels_df.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    sample_df = documents.select("doc_id", "text").join(
        F.broadcast(clean_df.union(toxic_df)), "doc_id"
    )
    deduplicated_df = sample_df.groupBy("text").agg(
        F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    return deduplicated_df.select(
        _map_texts(documents, fold, "string").alias("text"), "toxic"
    )


def _find_candidate_terms(sample_df: DataFrame) -> list[str]:
    """Return the words and stems that are much more frequent in toxic documents than in clean ones."""
    class_counts = [
        F.count_if("toxic").alias("in_toxic"),
        F.count_if(~F.col("toxic")).alias("in_clean"),
    ]
    n_toxic, n_clean = sample_df.agg(*class_counts).first()
    if not (n_toxic and n_clean):
        return []

    def extract_terms(text: str) -> list[str]:
        words = set(text.split())
        return [
            *words,
            *{
                f"{word[:length]}*"
                for length in _STEM_LENGTHS
                for word in words
                if len(word) >= length
            },
        ]

    terms_df = sample_df.select(
        "toxic",
        F.explode(_map_texts(sample_df, extract_terms, "array<string>")).alias("term"),
    )
    lift = (F.col("in_toxic") / n_toxic) / ((F.col("in_clean") + 1) / (n_clean + 1))
    candidates_df = (
        terms_df.groupBy("term")
        .agg(*class_counts)
        .filter((F.col("in_toxic") > 1) & (lift >= _MIN_LIFT))
    )
    return sorted(candidates_df.select("term").toArrow()["term"].to_pylist())


def _find_exception_phrases(
    sample_df: DataFrame, candidates: Lexicon
) -> list[tuple[str, str]]:
    """Return (term, enclosing word or bigram) pairs that occur in several clean documents and no toxic ones."""

    def extract_contexts(text: str) -> list[tuple[str, str]]:
        phrases, padded = set(), f"{text}  "
        for start, end, term in candidates.matches(text):
            word_end = padded.index(" ", end)
            prev_start = text.rfind(" ", 0, max(0, start - 1)) + 1
            next_end = padded.index(" ", word_end + 1)
            phrases |= {
                (term, text[start:word_end]),
                (term, text[prev_start:word_end]),
                (term, text[start:next_end]),
            }
        return list(phrases)

    contexts = _map_texts(
        sample_df, extract_contexts, "array<struct<term: string, phrase: string>>"
    )
    phrase_counts = sample_df.select("toxic", F.inline(contexts)).groupBy(
        "term", "phrase"
    )
    phrase_counts = phrase_counts.agg(
        F.count("*").alias("documents"), F.bool_or("toxic").alias("toxic")
    )
    exceptions_df = phrase_counts.filter(
        (F.col("documents") >= _MIN_EXCEPTION_DOCUMENTS) & ~F.col("toxic")
    )
    return [(row.term, row.phrase) for row in exceptions_df.collect()]


def _collect_term_counts(
    sample_df: DataFrame, candidates: Lexicon, max_rows: int
) -> list[dict]:
    def count_terms(text: str) -> list[tuple[str, int]]:
        return list(Counter(term for _, _, term in candidates.matches(text)).items())

    counts_df = sample_df.select(
        F.xxhash64("text").alias("order"),
        "toxic",
        (F.regexp_count("text", F.lit(" ")) + 1).alias("n_words"),
        _map_texts(
            sample_df, count_terms, "array<struct<term: string, times: int>>"
        ).alias("terms"),
    )
    return materialize(counts_df).orderBy("order").limit(max_rows).toArrow().to_pylist()


def _fit_lexicon(rows: list[dict]) -> tuple[dict[str, float], float]:
    """Select terms greedily, then jointly fit and return their weights and the background weight.

    A stem that is also a prefix of benign words ends up with a low weight. A second selection pass therefore
    considers the terms subsumed by the selected stems, to explain what the first fit does not.
    """
    is_toxic = np.array([row["toxic"] for row in rows], bool)
    entries = defaultdict(list)
    for doc_index, row in enumerate(rows):
        for term_count in row["terms"]:
            entries[term_count["term"]].append(
                (doc_index, term_count["times"] / length_norm(row["n_words"]))
            )
    postings = {
        term: tuple(map(np.array, zip(*pairs))) for term, pairs in entries.items()
    }
    gains = _select_terms(
        postings, is_toxic, np.full(len(rows), 2 * Lexicon.background), _TRIAL_WEIGHTS
    )
    evidence = _compute_evidence(
        *_fit_weights(gains, postings, is_toxic), postings, len(rows)
    )
    subsumed_terms = [
        term
        for term in postings
        if term not in gains and any(_subsumes(stem, term) for stem in gains)
    ]
    gains |= _select_terms(
        {term: postings[term] for term in subsumed_terms},
        is_toxic,
        evidence,
        _FULL_WEIGHTS,
    )
    return _fit_weights(gains, postings, is_toxic)


def _compute_evidence(
    weights: dict[str, float], background: float, postings: _Postings, n_documents: int
) -> np.ndarray:
    evidence = np.full(n_documents, background)
    for term, weight in weights.items():
        evidence[postings[term][0]] += weight * postings[term][1]
    return evidence


def _fit_weights(
    gains: dict[str, float], postings: _Postings, is_toxic: np.ndarray
) -> tuple[dict[str, float], float]:
    """Fit the weights of the selected terms and the background weight by expectation-maximization."""
    weights = dict.fromkeys(gains, 1.0)
    background = Lexicon.background
    for _ in range(_EM_ITERATIONS if gains else 0):
        posterior_scale = is_toxic / -np.expm1(
            -_compute_evidence(weights, background, postings, len(is_toxic))
        )
        background = float(
            (background * posterior_scale.sum() + Lexicon.background)
            / (len(is_toxic) + 1)
        )
        for term, gain in gains.items():
            doc_indices, term_freqs = postings[term]
            prior = _PRIOR_WEIGHT * gain / (gain + _MIN_GAIN)
            weights[term] = float(
                (weights[term] * term_freqs @ posterior_scale[doc_indices] + prior)
                / (term_freqs.sum() + 1)
            )
    return weights, background


def _select_terms(
    postings: _Postings,
    is_toxic: np.ndarray,
    evidence: np.ndarray,
    weight_grid: np.ndarray,
) -> dict[str, float]:
    """Select terms and return each one's log-likelihood gain over ``evidence`` at its best weight in ``weight_grid``.

    Uses lazy greedy selection: gains only decrease, so only the top candidate needs to be recomputed.
    """
    evidence = evidence.copy()

    def evaluate_term(term: str) -> tuple[float, np.ndarray]:
        doc_indices, term_freqs = postings[term]
        trial_evidence = evidence[doc_indices] + np.outer([0, *weight_grid], term_freqs)
        log_likelihoods = np.where(
            is_toxic[doc_indices], np.log(-np.expm1(-trial_evidence)), -trial_evidence
        ).sum(axis=1)
        return (
            log_likelihoods.max() - log_likelihoods[0],
            trial_evidence[log_likelihoods.argmax()],
        )

    # Break ties in favour of the longest term, which is the most specific.
    heap = sorted(
        (-evaluate_term(term)[0], -len(term.rstrip("*")), term) for term in postings
    )
    selected = {}
    while heap and -heap[0][0] > _MIN_GAIN:
        _, neg_length, term = heapq.heappop(heap)
        gain, updated_evidence = evaluate_term(term)
        if heap and (-gain, neg_length, term) > heap[0]:
            heapq.heappush(heap, (-gain, neg_length, term))
        elif gain > _MIN_GAIN and not any(
            _subsumes(term, other) or _subsumes(other, term) for other in selected
        ):
            selected[term], evidence[postings[term][0]] = gain, updated_evidence
    return selected


def _subsumes(stem: str, term: str) -> bool:
    """Return whether every match of ``term`` also matches ``stem`` and would therefore be double-counted."""
    return stem.endswith("*") and term.startswith(stem[:-1])
