"""Corpus pipeline from raw documents to training token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the ``labels`` and
``benchmark`` tables. All stages except the last return the columns of ``docs``. Nulls, duplicate rows and extra
columns are handled by each stage's underlying operator, and all stages accept an empty table. Every stage processes
the full text; long documents are never truncated or dropped because of their length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwatch.llm.decontamination import decontaminate
from stackwatch.llm.jaccard_join import drop_near_duplicates
from stackwatch.llm.mixing import Mixture
from stackwatch.llm.plumbing import unique_column_name
from stackwatch.llm.queries import (
    round_trip_token_files,
    cyclic_source_weights,
    read_corpus_table,
    read_documents,
    toxicity_lexicon,
)
from stackwatch.llm.toxicity import drop_toxic
from stackwatch.sources.scratch import materialize, releasing_scratch, scratch_folder


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon learned from the labels. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_lexicon(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Documents with no words are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark text and drop documents that consist mostly of it. Update ``n_chars`` for modified texts."""
    length_col = unique_column_name(docs, "length")
    cleaned = decontaminate(
        docs.withColumn(length_col, F.length("text")),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )
    if "n_chars" in docs.columns:
        new_length = F.when(
            F.length("text") < F.col(length_col),
            F.length("text").cast(docs.schema["n_chars"].dataType),
        )
        cleaned = cleaned.withColumn("n_chars", new_length.otherwise(F.col("n_chars")))
    return cleaned.drop(length_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources with cyclic weights 1, 2, 3, 1, ... Each document appears zero to three times."""
    return Mixture.plan(docs, cyclic_source_weights(docs)).shards()


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token files in mixture order, then read them back and return each row's position and checksum.

    If ``output`` is not set, the files are written to a scratch directory.
    """
    return round_trip_token_files(docs, output or scratch_folder(spark), sort=False)


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", remove_benchmark_text),
    ("source_mix", mix_sources),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet.

    Token files are written to ``output`` if set, otherwise to a scratch directory kept until the application exits.
    """
    *preprocessing_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    output = output or scratch_folder(spark)
    with releasing_scratch():
        for _, stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir, output)
