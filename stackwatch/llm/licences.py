"""Detect licences by the digest of their canonical text, using only Spark built-in functions.

Each full text, paragraph and line is looked up in the catalog, because prose states its licence in a short notice.
Source code uses multi-paragraph headers instead, so in texts that mention licences or warranties, every word span
with the same leading words and length as a known text is also looked up. Other texts are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwatch.llm.licence_catalog import (
    CATEGORIES,
    build_digest_catalog,
    build_licence_catalog,
)
from stackwatch.llm.lookups import with_join_hint
from stackwatch.llm.plumbing import document_key, evaluate_once
from stackwatch.sources.scratch import materialize

# Normalizes equivalent spellings and drops articles, which notices use inconsistently.
_SPELLING_VARIANTS = {
    "licenc": "licens",
    " sub licens": " sublicens",
    " copyright owner": " copyright holder",
    " non commercial": " noncommercial",
    " non infringement": " noninfringement",
    " share alike": " sharealike",
    " no derivatives": " noderivatives",
    " noderivs": " noderivatives",
    " merchantibility": " merchantability",
    " acknowledgement": " acknowledgment",
    " authoris": " authoriz",
    " organis": " organiz",
    " programme ": " program ",
    " whilst ": " while ",
    " https ": " http ",
    " the ": " ",
    " a ": " ",
}
_RIGHTS_RESERVED_TEXT = "all rights reserved"
_RIGHTS_RESERVED_LICENCE = "LicenseRef-All-Rights-Reserved"
# Texts with at least _MIN_TERMS_WORDS words are treated as licence terms or headers rather than short notices.
_HEAD_WORDS, _MIN_TERMS_WORDS = 4, 25
_LINE_PREFIX_PATTERN = r"(?m)^[^\p{L}\p{N}©(\n]*+"
# Require a symbol, colon or year, so that wrapped licence lines starting with "copyright" do not match.
_COPYRIGHT_PATTERN = r"(?:copyright\h*(?:\(c\)|©|:|\d{4})|©|\(c\)\h*\d{4})"
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-z])[.)]\h"


def canonicalize_text(text: Column) -> Column:
    """Normalize text to lowercase, single-spaced words without copyright lines, list markers or spelling variants.

    "All rights reserved" is treated as part of the copyright line and is kept only if no other text remains.
    """
    strip_pattern = rf"{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}.*?(?={_RIGHTS_RESERVED_TEXT}|$)|{_LIST_MARKER_PATTERN})"
    stripped = F.replace(
        F.regexp_replace(F.lower(text), strip_pattern, " "), F.lit("&"), F.lit(" and ")
    )
    normalized = F.regexp_replace(
        F.concat(F.lit(" "), stripped, F.lit(" ")),
        r"[^\p{L}\p{N}]{2,}|[^\p{L}\p{N} ]",
        " ",
    )
    for variant, replacement in _SPELLING_VARIANTS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(replacement))
    return F.trim(
        F.regexp_replace(
            normalized,
            rf" {_RIGHTS_RESERVED_TEXT}(?:(?<!^ {_RIGHTS_RESERVED_TEXT})(?= )|(?= .))",
            "",
        )
    )


def scan_licences(documents: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, sorted ``licences``, their strictest ``category`` and ``whole_text`` for each input row.

    ``whole_text`` is true if the entire document is a licence, in which case partial matches are ignored.
    ``catalog`` has ``licence``, ``category`` and ``text`` columns and defaults to the built-in catalog. Categories
    not in ``CATEGORIES`` rank as the strictest. Unmatched texts, including null and empty ones, get no licences
    and a null category. Texts are never truncated. A licence that is only mentioned within a sentence does not
    match. "All rights reserved" is ignored when the document also contains licence terms or a licence header.
    """
    spark = documents.sparkSession
    catalog_df = _prepare_catalog(
        build_licence_catalog(spark) if catalog is None else catalog
    )
    catalog_df = materialize(
        catalog_df.unionByName(build_digest_catalog(spark), allowMissingColumns=True)
        if catalog is None
        else catalog_df
    )
    keyed_df = documents.select(document_key().alias("key"), "text")
    segments = F.concat(
        F.array("text"), F.split("text", r"\n[^\p{L}\p{N}\n]*\n"), F.split("text", "\n")
    )
    segments_df = keyed_df.select(
        "key", F.posexplode(F.array_distinct(segments)).alias("position", "unit")
    )
    segments_df = segments_df.join(
        with_join_hint(_candidate_prefixes(catalog_df)),
        _text_prefix(F.col("unit")) == F.col("opening"),
        "left_semi",
    )
    digest = evaluate_once(F.md5(canonicalize_text(F.col("unit")))).alias("digest")
    digests_df = segments_df.select(
        "key", (F.col("position") == 0).alias("is_whole"), digest
    ).union(_find_candidate_spans(keyed_df, catalog_df))
    is_whole = F.col("is_whole")
    category_rank = F.array_position(F.lit(list(CATEGORIES)), F.col("category"))
    strictness = F.coalesce(F.nullifzero(category_rank), F.lit(len(CATEGORIES) + 1))

    def aggregate_matches(condition: Column) -> Column:
        licences = F.sort_array(
            F.collect_set(F.when(condition, F.col("licence")))
        ).alias("licences")
        strictest = F.max_by(
            "category", F.when(condition, F.struct(strictness, "category"))
        ).alias("category")
        return F.struct(licences, strictest, F.bool_or(is_whole).alias("whole_text"))

    match_summary = (
        F.when(F.bool_or(is_whole), aggregate_matches(is_whole))
        .when(
            F.max("n_words") >= _MIN_TERMS_WORDS,
            aggregate_matches(F.col("licence") != _RIGHTS_RESERVED_LICENCE),
        )
        .otherwise(aggregate_matches(F.lit(True)))
    )
    matches_df = (
        digests_df.join(with_join_hint(catalog_df), "digest")
        .groupBy("key")
        .agg(match_summary.alias("verdict"))
    )
    return keyed_df.join(matches_df, "key", "left").select(
        "key.doc_id",
        F.coalesce("verdict.licences", F.array()).alias("licences"),
        "verdict.category",
        F.coalesce("verdict.whole_text", F.lit(False)).alias("whole_text"),
    )


def _prepare_catalog(catalog: DataFrame) -> DataFrame:
    canonical_df = catalog.select(
        "licence",
        "category",
        evaluate_once(canonicalize_text(F.col("text"))).alias("text"),
    )
    valid_df = canonical_df.filter("licence IS NOT NULL AND text != ''")
    digest = F.md5("text").alias("digest")
    prefix = _text_prefix(F.col("text")).alias("opening")
    span_columns = F.substring_index("text", " ", _HEAD_WORDS).alias("head"), F.size(
        F.split("text", " ")
    ).alias("n_words")
    return valid_df.select(
        "licence", "category", digest, prefix, *span_columns
    ).distinct()


def _find_candidate_spans(keyed_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return ``key``, ``is_whole`` and ``digest`` for each span of canonical words that could be licence terms."""
    candidates_df = keyed_df.filter(F.col("text").rlike("(?i)licen[cs]|warrant"))
    tokenized_df = candidates_df.select(
        "key",
        evaluate_once(F.split(canonicalize_text(F.col("text")), " ")).alias("words"),
    )
    tokenized_df = materialize(
        tokenized_df.filter(F.size("words") >= _MIN_TERMS_WORDS).dropDuplicates(["key"])
    )
    ngrams = F.transform(
        "words", lambda _, i: F.array_join(F.slice("words", i + 1, _HEAD_WORDS), " ")
    )
    span_lookup_df = materialize(
        catalog_df.filter(F.col("n_words") >= _MIN_TERMS_WORDS)
        .select("head", "n_words")
        .distinct()
    )
    starts_df = tokenized_df.select(
        "key", F.posexplode(ngrams).alias("start", "head")
    ).join(with_join_hint(span_lookup_df), "head")
    spans_df = tokenized_df.join(
        starts_df.groupBy("key").agg(
            F.collect_list(F.struct("start", "n_words")).alias("runs")
        ),
        "key",
    )

    def hash_span(span: Column) -> Column:
        is_whole = (span["start"] == 0) & (span["n_words"] == F.size("words"))
        digest = F.md5(
            F.array_join(F.slice("words", span["start"] + 1, span["n_words"]), " ")
        )
        return F.struct(is_whole.alias("is_whole"), digest.alias("digest"))

    return spans_df.select("key", F.inline(F.transform("runs", hash_span)))


def _text_prefix(text: Column) -> Column:
    """Extract the first four consecutive alphanumeric characters or a copyright symbol, whichever comes first."""
    return F.lower(F.regexp_extract(text, r"[\p{L}\p{N}]{4}|©|\([cC]\)", 0))


def _candidate_prefixes(catalog_df: DataFrame) -> DataFrame:
    """Return the prefixes a match can start with, so that all other texts can skip canonicalization.

    These are the prefixes of catalog texts and of the words that canonicalization rewrites.
    """
    rewritten_prefixes = [
        word[:4]
        for phrase in (*_SPELLING_VARIANTS, _RIGHTS_RESERVED_TEXT, "copyright © (c)")
        for word in phrase.split()
    ]
    prefixes_df = catalog_df.select(
        F.explode(F.array_append(F.lit(rewritten_prefixes), F.col("opening"))).alias(
            "opening"
        )
    )
    return materialize(prefixes_df.distinct())
