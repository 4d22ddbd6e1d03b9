"""The insults and their obfuscated spellings here are made up for the tests."""

import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from stackwatch.llm.lexicon import Lexicon, fold
from stackwatch.llm.queries import (
    read_corpus_table,
    read_documents,
    toxicity_lexicon,
    toxicity_scores,
)
from stackwatch.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from tests.building import to_records
from tests.llm.corpora import assert_same_columns, make_documents_df, random_words

LEXICON = Lexicon(
    {"idiot*": 2.0, "trash": 2.0, "clown": 2.0, "shut up": 0.5},
    ["trash can", "idiotype*"],
)


@pytest.mark.parametrize(
    "disguised",
    ["IDIOT!", "1d10t", "іdіоt", "ＩＤＩＯＴ", "id​iot", "id!ot", "𝐢𝐝𝐢𝐨𝐭", "@idiot"],
)
def test_fold_normalizes_obfuscated_spellings(disguised):
    assert fold(f"You,  {disguised}") == "you idiot"


def test_fold_preserves_numbers_and_accents():
    assert fold("Café 455, 7.") == "café 455 7"


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("trash trash", ["trash", "trash"]),
        ("the trash can is no trash", ["trash"]),
        ("trashy clowns", []),
        ("idiotic idiotypes", ["idiot*"]),
        ("Shut   up, c1own", ["shut up", "clown"]),
    ],
)
def test_terms_match_whole_words_or_stems_outside_exceptions(text, terms):
    assert [term for _, _, term in LEXICON.matches(fold(text))] == terms


def test_matches_agree_with_regex_reference_across_spelling_variants():
    lexicon = Lexicon(
        dict.fromkeys(["silly little fool", "ill*", "lil", "i"], 1.0),
        ["ill will", "lil illi*"],
    )

    def find_spans(phrase: str, text: str) -> list[tuple[int, int]]:
        pattern = phrase.rstrip("*").replace("l", "[li]") + (
            "" if phrase.endswith("*") else r"\b"
        )
        return [match.span(1) for match in re.finditer(rf"\b(?=({pattern}))", text)]

    rng = random.Random(5)
    phrases = ["silly little fool", "ill", "will", "illicit", "lil", "lll", "i", "l"]
    for _ in range(500):
        raw_text = " ".join(rng.choices(phrases, k=6))
        text = fold(
            "".join(
                rng.choice([letter] * 3 + ["1"]) if letter in "li" else letter
                for letter in raw_text
            )
        )
        exception_spans = [
            span for phrase in lexicon.exceptions for span in find_spans(phrase, text)
        ]
        candidates = [
            (*span, term) for term in lexicon.weights for span in find_spans(term, text)
        ]
        expected = [
            match
            for match in candidates
            if not any(
                start <= match[0] and match[1] <= end for start, end in exception_spans
            )
        ]
        assert sorted(lexicon.matches(text)) == sorted(expected)


def test_scores_reflect_match_density_over_full_text(spark):
    filler = "word " * 200_000
    texts = [
        "you idiot",
        filler + "idiot",
        filler + "idiot " * 3000,
        "trash can",
        "",
        None,
    ]
    documents_df = make_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, "fine")]
    )
    scored = to_records(score_toxicity(documents_df, LEXICON), "doc_id")
    assert [row["predicted"] for row in scored] == [1, 1, 0, 1, 0, 0, 0, 0]
    assert (
        len({row["score"] for row in scored[4:]}) == 1
        and 0 < scored[4]["score"] < scored[2]["score"]
    )
    filtered_df = drop_toxic(documents_df, LEXICON)
    rows = to_records(filtered_df, "doc_id")
    assert [row["doc_id"] for row in rows] == [1, 3, 4, 5, None]
    assert_same_columns(filtered_df, documents_df, rows)


def test_learns_words_stems_and_exceptions(spark):
    rng = random.Random(4)
    rows = [(900, None), (None, "grum")]
    labels = [(900, 0), (None, 1), (1, None), (2, 0)]
    for doc_id in range(400):
        words = random_words(rng, 60)
        is_toxic = doc_id % 4 == 0
        insults = (
            ["grum"] * 2
            if doc_id % 8
            else [f"zorbl{suffix}" for suffix in random_words(rng, 2)]
        )
        for phrase in insults if is_toxic else ["grum tree"] * (doc_id % 31 == 1):
            words.insert(rng.randrange(60), phrase)
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(is_toxic)))
    lexicon = learn_lexicon(
        make_documents_df(spark, rows),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    assert {term.rstrip("*") for term in lexicon.weights} == {"grum", "zorbl"}
    assert "grum tree" in lexicon.exceptions
    unseen_df = make_documents_df(
        spark, enumerate(["what a z0rblish thing", "a grum tree grows", "you grum"])
    )
    assert [
        row["predicted"]
        for row in to_records(score_toxicity(unseen_df, lexicon), "doc_id")
    ] == [1, 0, 1]


def test_learns_insults_that_share_a_stem_with_benign_words(spark):
    rng, rows, labels = random.Random(8), [], []
    for doc_id in range(900):
        is_toxic = doc_id % 10 == 0
        benign_words = [
            f"grum{suffix}" for suffix in random_words(rng, doc_id % 18 == 1)
        ]
        extra_words = (
            [["grumwit", "grumox", "grumling"][doc_id % 3]]
            if is_toxic
            else benign_words
        )
        rows.append((doc_id, " ".join([*random_words(rng, 60), *extra_words])))
        labels.append((doc_id, int(is_toxic)))
    lexicon = learn_lexicon(
        make_documents_df(spark, rows),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    unseen_df = make_documents_df(
        spark,
        enumerate(
            f"{'word ' * 60}{last_word}"
            for last_word in ("grumwit", "grumox", "grumble")
        ),
    )
    assert [
        row["predicted"]
        for row in to_records(score_toxicity(unseen_df, lexicon), "doc_id")
    ] == [1, 1, 0]


def test_empty_table_produces_empty_lexicon(spark):
    lexicon = learn_lexicon(
        make_documents_df(spark, []),
        spark.createDataFrame([], "doc_id long, toxic int"),
    )
    assert not lexicon.weights
    assert drop_toxic(make_documents_df(spark, [(1, "anything")]), lexicon).count() == 1


def test_held_out_precision_and_recall_meet_threshold(spark, data):
    large_data_dir = data.replace("sf0.01", "sf0.1")
    scores_pdf = (
        toxicity_scores(spark, large_data_dir)
        .join(read_corpus_table(spark, large_data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert scores_pdf["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores_pdf["doc_id"]
    ]
    held_out_pdf = scores_pdf[scores_pdf["held_out"]]
    true_positives = (held_out_pdf["predicted"] & held_out_pdf["toxic"]).sum()
    assert (
        true_positives >= 0.9 * held_out_pdf["toxic"].sum()
        and true_positives >= 0.9 * held_out_pdf["predicted"].sum()
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    flipped_label = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    labels_df = read_corpus_table(spark, small_data, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    documents_df = read_documents(spark, small_data)
    assert toxicity_lexicon(spark, documents_df, str(tmp_path)) == toxicity_lexicon(
        spark, documents_df, small_data
    )
