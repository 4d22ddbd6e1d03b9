import os
import random
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stackwatch.llm.byte_tokens import tokenizer_pair
from stackwatch.llm.queries import (
    ALIGNED_TOKENIZER_FILES,
    read_documents,
    tokenizer_alignment,
)
from stackwatch.llm.sparse import Csr
from stackwatch.llm.token_alignment import AlignmentStatistics, align_tokens
from tests.building import to_records
from tests.llm.corpora import make_documents_df, random_words, without_broadcasts

TOKENIZER_PATHS = [
    os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZER_FILES
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "it's 12345\n\n ok",
    "<|endoftext|> <s> <0x41>",
    "𝄞 圧力 é",
    "a ▁ b",
    "\0",
]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    hf_tokenizer = Tokenizer.from_file(TOKENIZER_PATHS[0])
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer, SentencePieceProcessor(model_file=TOKENIZER_PATHS[1])


def reference_tokens(text: str | None) -> tuple[list[tuple], list[tuple]]:
    """Encode the full text with each tokenizer library and return (id, start, end) for every token."""
    if not text or "▁" in text:
        return [], []
    hf_tokenizer, sp_tokenizer = libraries()
    a_encoding = hf_tokenizer.encode(" " + text, add_special_tokens=False)
    b_ids = sp_tokenizer.encode(text)
    b_sizes = [
        (
            1
            if sp_tokenizer.is_byte(token_id)
            else len(sp_tokenizer.id_to_piece(token_id).replace("▁", " ").encode())
        )
        for token_id in b_ids
    ]
    return tuple(
        [
            (token_id, *span)
            for token_id, span in zip(ids, pairwise(accumulate(sizes, initial=0)))
        ]
        for ids, sizes in (
            (a_encoding.ids, map(len, a_encoding.tokens)),
            (b_ids, b_sizes),
        )
    )


def reference_alignment(
    text: str | None,
) -> tuple[list[int], list[int], list[tuple], Counter]:
    """Return both token ID lists, the token positions in each group, and the byte overlap per position pair."""
    a_tokens, b_tokens = reference_tokens(text)
    byte_to_token = [
        [
            position
            for position, (_, start, end) in enumerate(side)
            for _ in range(start, end)
        ]
        for side in (a_tokens, b_tokens)
    ]
    shared_boundaries = sorted(
        {0} | {end for *_, end in a_tokens} & {end for *_, end in b_tokens}
    )
    groups = [
        tuple(sorted(set(side[start:end])) for side in byte_to_token)
        for start, end in pairwise(shared_boundaries)
    ]
    return (
        [token[0] for token in a_tokens],
        [token[0] for token in b_tokens],
        groups,
        Counter(zip(*byte_to_token, strict=True)),
    )


def brute_force_alignments(rows: list[tuple]) -> tuple[list[tuple], dict]:
    alignments = [reference_alignment(text) for _, text in rows]
    pairs_per_doc = [
        [(a_ids[a_pos], b_ids[b_pos]) for a_pos, b_pos in links]
        for a_ids, b_ids, _, links in alignments
    ]
    counts = Counter(pair for pairs in pairs_per_doc for pair in set(pairs))
    max_counts = defaultdict(int)
    results = []
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), (a_ids, b_ids, groups, _), pairs in zip(
        rows, alignments, pairs_per_doc
    ):
        serialized_groups = [
            [
                ",".join(str(ids[pos]) for pos in positions)
                for ids, positions in zip((a_ids, b_ids), group)
            ]
            for group in groups
        ]
        digest = (
            sha256(";".join(map("|".join, serialized_groups)).encode()).hexdigest()
            if groups
            else ""
        )
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in pairs)
        count_sum = sum(map(counts.get, pairs))
        results.append(
            (
                doc_id,
                len(a_ids),
                len(b_ids),
                len(groups),
                len(pairs),
                n_best,
                count_sum,
                digest,
            )
        )
    return sorted(results, key=repr), {
        pair: (count, count == max_counts[pair[0]]) for pair, count in counts.items()
    }


def outcomes(df) -> list[tuple]:
    return sorted((tuple(row.values()) for row in to_records(df)), key=repr)


def test_sparse_matmul_matches_dense():
    def to_csr(dense: np.ndarray) -> Csr:
        return Csr(
            np.r_[0, (dense > 0).sum(axis=1).cumsum()],
            np.nonzero(dense)[1],
            dense[dense > 0],
            dense.shape[1],
        )

    rng = np.random.default_rng(5)
    for n_rows, inner_dim, n_columns in rng.integers(0, 9, (200, 3)):
        left, right = (
            rng.integers(1, 5, (n, inner_dim)) * (rng.random((n, inner_dim)) < 0.3)
            for n in (n_rows, n_columns)
        )
        actual = to_csr(left) @ to_csr(right).transposed()
        expected = to_csr(left @ right.T)
        for attr in ("offsets", "columns", "values"):
            assert getattr(actual, attr).tolist() == getattr(expected, attr).tolist()


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(6)
    fragments = [
        *" " * 8,
        *"\n\t\r\x0b\x1c\x85\xa0   　﻿'.,1é語я",
        "'s",
        "ll",
        "the",
        "<s>",
        "—",
        "«",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS[1:]
    tokenizers = tokenizer_pair(*[Path(path).read_bytes() for path in TOKENIZER_PATHS])
    assert tokenizers.word_by_word
    for side, tokens in enumerate(tokenizers.encode(pa.array(texts))):
        actual = [
            tokens.ids[start:end].tolist() for start, end in pairwise(tokens.bounds)
        ]
        assert actual == [
            [token[0] for token in reference_tokens(text)[side]] for text in texts
        ]


@pytest.mark.parametrize("whole_groups", [False, True])
def test_links_and_groups_match_byte_level_reference(spark, whole_groups):
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(random.Random(7), 200))]
    rows = to_records(
        align_tokens(
            make_documents_df(spark, enumerate(texts)), *TOKENIZER_PATHS, whole_groups
        ),
        "doc_id",
    )
    for row, text in zip(rows, texts, strict=True):
        a_ids, b_ids, groups, overlaps = reference_alignment(text)
        links = (
            Counter(pair for group in groups for pair in product(*group))
            if whole_groups
            else overlaps
        )
        assert (row["a_ids"], row["b_ids"]) == (a_ids, b_ids)
        assert [tuple(group.values()) for group in row["groups"]] == [
            tuple(map(len, group)) for group in groups
        ]
        assert [tuple(link.values()) for link in row["links"]] == [
            (*pair, weight) for pair, weight in links.items()
        ]


def test_statistics_match_brute_force_with_and_without_broadcast(spark):
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, length)) for length in (5, 50, 50, 30_000)),
        *["a copy"] * 300,
    ]
    rows = [*enumerate(texts), (None, texts[10]), (10, texts[10]), (10, "another text")]
    expected_documents, expected_pairs = brute_force_alignments(rows)
    stats = AlignmentStatistics.of(make_documents_df(spark, rows), *TOKENIZER_PATHS)
    assert outcomes(stats.documents) == expected_documents
    assert {
        (a_id, b_id): (count, is_best)
        for a_id, b_id, count, is_best in outcomes(stats.pairs)
    } == expected_pairs
    with without_broadcasts(spark):
        assert (
            outcomes(
                AlignmentStatistics.of(
                    make_documents_df(spark, rows), *TOKENIZER_PATHS
                ).documents
            )
            == expected_documents
        )


def test_statistics_handle_empty_table_and_null_text(spark):
    assert (
        AlignmentStatistics.of(
            make_documents_df(spark, []), *TOKENIZER_PATHS
        ).documents.count()
        == 0
    )
    assert outcomes(
        AlignmentStatistics.of(
            make_documents_df(spark, [(1, None)]), *TOKENIZER_PATHS
        ).documents
    ) == [(1, *[0] * 6, "")]


def test_tokenizer_alignment_query_matches_brute_force(spark, small_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in to_records(read_documents(spark, small_data))
    ]
    assert (
        outcomes(tokenizer_alignment(spark, small_data))
        == brute_force_alignments(rows)[0]
    )
