"""Tests for the corpus pipeline. The toxic term and the benchmark item are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np

import corpus_pipeline
from stackwatch.llm.token_files import TokenFiles
from stackwatch.sources.scratch import materialize
from tests.building import to_records, write_parquet
from tests.llm.corpora import (
    assert_same_columns,
    make_documents_df,
    random_words,
    mutate_words,
)
from tests.llm.test_token_files import reference_token_ids


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(15)
    benchmark_item = " ".join(random_words(rng, 15))
    words_by_doc = [random_words(rng, 120) for _ in range(120)]
    texts = {
        doc_id: " ".join(words + ["grumwit"] * 3 * (doc_id < 30))
        for doc_id, words in enumerate(words_by_doc)
    }
    texts |= {
        200: texts[50],
        201: " ".join(mutate_words(rng, words_by_doc[51], 1)),
        202: benchmark_item,
        203: None,
        204: "",
    }
    texts |= {
        52: f"{texts[52]} {benchmark_item}",
        205: " ".join(random_words(rng, 20_000)),
        None: "without an id",
    }
    rows = [
        (doc_id, text, [None, "a", "b"][(doc_id or 0) % 3])
        for doc_id, text in texts.items()
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id < 30)} for doc_id in range(0, 120, 2)
    ]
    write_parquet(tmp_path / "labels.parquet", labels, "doc_id long, toxic int")
    write_parquet(
        tmp_path / "benchmark.parquet",
        [{"item_id": 1, "text": benchmark_item}],
        "item_id long, text string",
    )
    documents_df = make_documents_df(spark, [*rows, rows[60]]).selectExpr(
        "*", "length(text) AS n_chars"
    )

    stage_df, stage_outputs = documents_df, []
    for _, stage in corpus_pipeline.STAGES:
        stage_df = materialize(stage(spark, stage_df, str(tmp_path)))
        stage_outputs.append(to_records(stage_df))
        if stage is not corpus_pipeline.encode:
            assert_same_columns(stage_df, documents_df, stage_outputs[-1])
    non_toxic_ids, deduplicated_ids, decontaminated_ids, mixed_ids, encoded_ids = (
        [row["doc_id"] for row in output] for output in stage_outputs
    )
    assert Counter(non_toxic_ids) == Counter(
        [*range(30, 120), *range(200, 206), None, 60]
    )
    assert Counter(deduplicated_ids) == Counter(
        [*range(30, 120), *range(202, 206), None]
    )
    assert set(deduplicated_ids) - set(decontaminated_ids) == {202}
    cleaned_texts = {row["doc_id"]: row["text"] for row in stage_outputs[2]}
    assert {
        doc_id for doc_id, text in cleaned_texts.items() if text != texts[doc_id]
    } == {52} and benchmark_item not in cleaned_texts[52]
    assert all(
        row["n_chars"] == len(row["text"]) for row in stage_outputs[2] if row["text"]
    )
    assert (
        set(mixed_ids) < set(decontaminated_ids)
        and 1 < max(Counter(mixed_ids).values()) <= 3
    )
    assert Counter(encoded_ids) == Counter(mixed_ids)
    assert all(
        row["ids_crc32"]
        == zlib.crc32(
            np.array([*reference_token_ids(cleaned_texts[row["doc_id"]]), 2], "<u4")
        )
        for row in stage_outputs[4]
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_parquet(
        tmp_path / "documents.parquet",
        [],
        "doc_id long, text string, source string, n_chars long",
    )
    write_parquet(tmp_path / "labels.parquet", [], "doc_id long, toxic int")
    write_parquet(tmp_path / "benchmark.parquet", [], "item_id long, text string")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_written_token_files_match_reported_token_count(spark, small_data, tmp_path):
    report_rows = to_records(corpus_pipeline.run(spark, small_data, str(tmp_path)))
    token_files = TokenFiles.open(str(tmp_path))
    assert (
        sum(row["n_tokens"] for row in report_rows)
        == sum(mask.true_count for _, mask in token_files)
        > 0
    )
