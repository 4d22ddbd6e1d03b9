"""Predefined queries that run each corpus operator on the standard tables of a data directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``source``, ...), ``labels`` (``doc_id``, ``toxic``),
``benchmark`` (``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``) as ``<name>.parquet``.
"""

import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwatch.llm.decontamination import find_contamination
from stackwatch.llm.jaccard_join import JaccardSettings, find_near_duplicate_groups
from stackwatch.llm.lexical_search import SignatureIndex
from stackwatch.llm.lexicon import Lexicon
from stackwatch.llm.licences import scan_licences
from stackwatch.llm.lines import find_repeated_lines
from stackwatch.llm.mixing import Mixture
from stackwatch.llm.neighbours import find_nearest_neighbours
from stackwatch.llm.passages import find_repeated_passages
from stackwatch.llm.repeated_bytes import find_repeated_bytes
from stackwatch.llm.secret_scan import BASE_RULES, scan_secrets
from stackwatch.llm.token_alignment import AlignmentStatistics
from stackwatch.llm.token_files import write_token_files
from stackwatch.llm.toxicity import learn_lexicon, score_toxicity
from stackwatch.sources.files import Location
from stackwatch.sources.scratch import scratch_folder
from stackwatch.sources.tables import table_path

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

_MAX_SOURCES = 1_000_000
# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if its files are too small for Spark to split across all cores."""
    documents = read_corpus_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        Location(spark, table_path(data_dir, "documents")).size()
        < n_cores * _MIN_SPLIT_BYTES
    )
    return documents.repartition(n_cores, "doc_id") if needs_repartition else documents


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match counts and digest for the base rules, and its spans for all rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def cyclic_source_weights(documents: DataFrame) -> dict[str | None, int]:
    """Assign the weights 1, 2, 3, 1, ... to the sources, sorted by code point with null last."""
    sources = [
        row.source
        for row in documents.select("source").distinct().take(_MAX_SOURCES + 1)
    ]
    if len(sources) > _MAX_SOURCES:
        raise ValueError(
            f"a mix can weigh at most {_MAX_SOURCES} sources; group them first"
        )
    return dict(
        zip(sorted(sources, key=lambda name: (name is None, name)), cycle((1, 2, 3)))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and target shards for a mixture the size of the corpus."""
    documents = read_documents(spark, data_dir)
    return Mixture.plan(documents, cyclic_source_weights(documents)).report()


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive category."""
    return scan_licences(read_documents(spark, data_dir))


def round_trip_token_files(
    documents: DataFrame, output_dir: str, sort: bool, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, token count and token id checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    stored_df = write_token_files(
        documents, output_dir, tokenizer_file, END_ID, sort=sort
    ).documents(documents.sparkSession)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files in id order and return checksums of the data read back."""
    return round_trip_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        scratch_folder(spark),
        sort=True,
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_lexicon(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> Lexicon:
    """Train a toxicity lexicon on the labels, holding out a third of them for evaluation."""
    return learn_lexicon(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    documents = read_documents(spark, data_dir)
    scored_df = score_toxicity(documents, toxicity_lexicon(spark, documents, data_dir))
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "terms"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th id, excluding the query vector itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter("vec_id % 20 = 0"), embeddings, k=20
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and hash the ids of those items."""
    contamination_df = find_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are exact or near duplicates of text in earlier documents."""
    return find_repeated_passages(read_documents(spark, data_dir))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard similarity threshold of 0.85 on 4-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), JaccardSettings(shingle_words=4, percent=85)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are exact or near duplicates of an earlier line in the corpus."""
    return find_repeated_lines(read_documents(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte substrings shared with earlier documents, and hash the remainder."""
    zero = F.lit(0).cast("long")
    return find_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        F.aggregate(
            "spans", zero, lambda total, span: total + span["end"] - span["start"]
        ).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align byte-level and SentencePiece tokens in each document and report how common the alignment links are."""
    base_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]).absolute()
    tokenizer_uris = [f"file://{base_dir / name}" for name in ALIGNED_TOKENIZER_FILES]
    return AlignmentStatistics.of(
        read_documents(spark, data_dir), *tokenizer_uris
    ).documents


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item using lexical search."""
    index = SignatureIndex.build(read_documents(spark, data_dir))
    return index.search(read_corpus_table(spark, data_dir, "benchmark"), k=50)
