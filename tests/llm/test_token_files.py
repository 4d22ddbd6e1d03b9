import os
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stackwatch.llm.queries import read_documents, token_checksums
from stackwatch.llm.token_files import TokenFiles, write_token_files
from stackwatch.llm.tokenizing import Encoder
from tests.building import to_records
from tests.llm.corpora import make_documents_df
from tests.test_retries import with_task_failures

WORD_BPE, BYTE_BPE = (
    Path(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
TOKENIZERS = {
    path: (Tokenizer.from_file(str(path)), Encoder(path.read_text("utf-8")))
    for path in (WORD_BPE, BYTE_BPE)
}
EDGE_CASE_FRAGMENTS = [
    *"aZé'.,s1 \n\t ́̌\x1c\x00JİΣßǅª中😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'re",
    "word",
]


def reference_token_ids(text: str | None, tokenizer_path: Path = WORD_BPE) -> list[int]:
    return (
        TOKENIZERS[tokenizer_path][0].encode(text or "", add_special_tokens=False).ids
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
        ).map("".join),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(texts):
    for path, (_, encoder) in TOKENIZERS.items():
        ids, offsets = encoder.encode(pa.array(texts))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            reference_token_ids(text, path) for text in texts
        ]


def test_word_cache_is_enabled_only_for_context_independent_tokenizers():
    assert [encoder.word_by_word for _, encoder in TOKENIZERS.values()] == [True, False]


def test_edge_case_rows_round_trip(spark, tmp_path):
    rows = [
        (-5, "Hello, # world."),
        (0, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (7, "a long text. " * 200_000),
    ]
    rows += [
        *(
            (doc_id, f"text number {doc_id} " * (doc_id % 9))
            for doc_id in range(10, 90)
        ),
        (None, "no id"),
    ]
    output_dir = str(tmp_path / "with space")
    write_token_files(
        make_documents_df(spark, rows[::-1]),
        output_dir,
        str(WORD_BPE),
        end_id=2,
        sequence_length=16,
    )
    token_files = TokenFiles.open(output_dir)
    expected = [[*reference_token_ids(text), 2] for _, text in rows]
    actual = to_records(token_files.documents(spark), "start")
    assert [row["doc_id"] for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in actual] == expected
    assert [row["start"] for row in actual] == list(
        accumulate(map(len, expected[:-1]), initial=0)
    )

    allocated_before = pa.total_allocated_bytes()
    sequences = list(token_files)
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(ids), len(mask), ids.type) for ids, mask in sequences} == {
        (16, 16, pa.uint16())
    }
    ids, masks = map(pa.concat_arrays, zip(*sequences))
    assert ids.filter(masks).to_pylist() == [
        token for document in expected for token in document
    ]
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, rows[:1]), output_dir, str(WORD_BPE), end_id=2
        )


def test_ignores_failed_task_output_and_preserves_input_order(spark, tmp_path):
    documents_df = spark.range(50, 0, -1, 2).selectExpr(
        "id AS doc_id", "repeat('some words ', 500) AS text"
    )
    token_files = write_token_files(
        with_task_failures(documents_df),
        str(tmp_path),
        str(BYTE_BPE),
        end_id=50256,
        sort=False,
    )
    # Each of the two partitions emits its rows in reverse order when its task is retried.
    assert [
        row["doc_id"] for row in to_records(token_files.documents(spark), "start")
    ] == [*range(26, 51), *range(1, 26)]


def test_empty_table_writes_manifest_with_no_files(spark, tmp_path):
    token_files = write_token_files(
        make_documents_df(spark, []), str(tmp_path), str(WORD_BPE), end_id=2
    )
    assert (
        len(TokenFiles.open(str(tmp_path))) == token_files.documents(spark).count() == 0
    )


def test_token_checksums_query_matches_reference(spark, small_data):
    start = 0
    documents = to_records(read_documents(spark, small_data), "doc_id")
    for row, document in zip(
        to_records(token_checksums(spark, small_data), "doc_id"), documents, strict=True
    ):
        ids = np.array([*reference_token_ids(document["text"]), 2], "<u4")
        assert row == {
            "doc_id": document["doc_id"],
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(ids),
        }
        start += len(ids)
