import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stackwatch.llm.batches import (
    WHITESPACE_SPLIT_TABLE,
    Words,
    to_code_point_offsets,
    join_texts,
    hash_ranges,
    mix64,
)
from stackwatch.llm.components import connected_components
from stackwatch.llm.edit_distance import edit_distance, is_within_distance
from stackwatch.llm.lookups import join_skewed
from stackwatch.llm.plumbing import workspace
from stackwatch.sources.files import Location
from stackwatch.sources.scratch import materialize
from tests.building import setting
from tests.llm.corpora import smallest_reachable, without_broadcasts, split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB é\n\x00𝄞 "), min_size=1))
def test_words_and_offsets_match_regex_tokenizer(texts):
    text_buffer = join_texts(pa.array(texts))
    words = Words.of(text_buffer, WHITESPACE_SPLIT_TABLE)
    spans = zip(
        words.text_numbers(),
        to_code_point_offsets(text_buffer, words.starts),
        to_code_point_offsets(text_buffer, words.ends),
    )
    expected = [word for text in texts for word in split_words(text)]
    assert [
        word.decode() for word in words.vocabulary.take(words.codes).to_pylist()
    ] == expected
    assert [
        texts[text_index][start:end].lower() for text_index, start, end in spans
    ] == expected


def test_range_hashes_are_equal_iff_word_sequences_are_equal():
    words = np.random.default_rng(1).integers(1, 3, 200)
    starts, ends = np.triu_indices(len(words) + 1, 1)
    hashes = hash_ranges(mix64(words), starts, ends).tolist()
    sequences = [words[start:end].tobytes() for start, end in zip(starts, ends)]
    assert len(set(hashes)) == len(set(sequences)) == len(set(zip(hashes, sequences)))


@settings(deadline=None, database=None)
@given(
    st.text("abc", max_size=90),
    st.text("abc", max_size=90),
    st.text("abcdefgh", max_size=60),
)
def test_edit_distance_matches_full_dynamic_programming(first, second, shared):
    first, second = (
        f"{text[:9]}{shared}{text[9:]}".encode() for text in (first, second)
    )
    row = list(range(len(second) + 1))
    for i, first_byte in enumerate(first, 1):
        previous_row, row = row, [i]
        for j, second_byte in enumerate(second):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (first_byte != second_byte),
                )
            )
    assert edit_distance(first, second) == row[-1]
    assert is_within_distance(first, second, row[-1]) and not is_within_distance(
        first, second, row[-1] - 1
    )


def test_connected_components_of_long_path_and_large_star_across_partitions(spark):
    path = random.Random(1).sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((499, leaf) for leaf in range(200, 499)),
        (170, 170),
        (181, 180),
        (180, 181),
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        roots = connected_components(
            spark.createDataFrame(edges, "a long, b long").repartition(7)
        ).collect()
    expected = smallest_reachable(500, edges)
    assert sorted(map(tuple, roots)) == [
        (node, expected[node]) for node in (*range(150), 180, 181, *range(200, 500))
    ]


def test_skewed_join_spreads_hot_key_across_tasks(spark):
    skewed_df = spark.range(6000).select(
        "id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    lookup_df = materialize(
        skewed_df.groupBy("key").agg(F.count("*").alias("uses")).where("key != 1")
    )
    with without_broadcasts(spark), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        joined_df = join_skewed(
            skewed_df, lookup_df, ["key"], ["id"], "left"
        ).withColumn("task", F.spark_partition_id())
        result_pdf = joined_df.toPandas()
    assert sorted(result_pdf["id"]) == list(range(6000))
    assert result_pdf["uses"].fillna(0).value_counts().to_dict() == {
        3000: 3000,
        1: 2999,
        0: 1,
    }
    assert result_pdf["task"].value_counts().max() < 2000


def test_workspace_deletes_intermediate_files_and_keeps_result(spark):
    with workspace(spark) as output_dir:
        intermediate_df = materialize(spark.range(3))
        result_df = materialize(intermediate_df, folder=output_dir)
    assert result_df.count() == 3
    assert not any(
        Location(spark, file).exists() for file in intermediate_df.inputFiles()
    )
