"""Find and remove passages that are exact or near duplicates of text in an earlier document.

Every short word n-gram is a seed, and is joined to its first occurrence in the corpus. The matches between a text
and each of its sources are chained, and the chains are aligned word by word.

The first document to contain a seed may lack the rest of the passage, masking the true source. Texts where this is
possible go through a second seeding round among themselves. N-grams of ``min_words`` words are used as seeds wherever
nearly all short seeds occurred earlier, so every word of an exact duplicate of that length is found. Regions made up
of short quotations are matched without the texts that only quote, so an edited copy is matched to the first text that
contains the whole passage.
"""

from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import islice
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwatch.llm.batches import (
    WHITESPACE_SPLIT_TABLE,
    Words,
    to_code_point_offsets,
    flat_map_rows,
    join_texts,
    map_batches,
    apply_text_udf,
    to_struct_array,
)
from stackwatch.llm.chaining import (
    Anchor,
    align_chain,
    can_extend_anchor,
    has_enough_word_overlap,
    longest_through,
)
from stackwatch.llm.lookups import (
    join_to_documents,
    with_join_hint,
    join_salted,
    join_skewed,
)
from stackwatch.llm.plumbing import (
    document_key,
    numbered,
    sanitize_text,
    get_shuffle_partitions,
    unique_column_name,
    remove_spans,
    workspace,
)
from stackwatch.llm.seeds import SEARCH_REGION_TYPE, PassageRules, leads
from stackwatch.operators.joins import prefilter
from stackwatch.operators.relational import union_all
from stackwatch.sources.scratch import materialize, releasing_scratch, scratch_folder

_PACKED_WORDS_SCHEMA = "struct<n_words: int, start: int, end: int, words: binary>"
_WORD_PASSAGE_SCHEMA = "first_word int, end_word int, source_doc_id long, source_first_word int, source_end_word int, edits int"
# An alignment may extend beyond its chain by this multiple of the minimum passage length.
_MARGINS = 2
_SEED_PASSES, _ALIGNMENT_PASSES = 3, 2


def find_repeated_passages(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return one row per passage that a document repeats from an earlier one. Documents without any are omitted.

    The columns are ``doc_id``, ``start`` and ``end`` in code points, ``first_word`` and ``end_word``, the matching
    word range in ``source_doc_id``, and the ``edits`` between the two. Passages from different sources may overlap.
    Words are split on ASCII whitespace, with A to Z lower-cased. Texts are not truncated, and null, empty and short
    ones have no passages. Rows with the same id and text count as one document, which cannot match itself.
    """
    with workspace(documents.sparkSession) as output_dir:
        passages = _find_passages(documents, rules)
        return materialize(
            passages.select("key.doc_id", *passages.drop("key").columns),
            folder=output_dir,
        )


def remove_repeated_passages(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return all input rows with the passages from ``find_repeated_passages`` removed, keeping first occurrences."""
    with workspace(documents.sparkSession) as output_dir:
        spans = F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")
        spans_by_doc = materialize(
            _find_passages(documents, rules).groupBy("key").agg(spans),
            folder=output_dir,
        )
    temp_col = unique_column_name(documents, "cuts")
    joined = join_to_documents(
        documents, spans_by_doc, temp_col, "left", 32 * F.size("spans")
    )
    return joined.withColumn(
        "text", remove_spans(F.col("text"), F.col(temp_col)["spans"])
    ).drop(temp_col)


def _find_passages(documents: DataFrame, rules: PassageRules) -> DataFrame:
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text").filter(
        F.octet_length("text") >= 2 * rules.min_words - 1
    )
    digests = materialize(
        documents.select(
            document_key().alias("key"), F.unhex(F.md5("text")).alias("digest")
        ).distinct()
    )
    texts = digests.groupBy("digest").agg(
        F.min("key").alias("key"), F.count("*").alias("uses")
    )
    texts = materialize(
        numbered(materialize(texts).repartitionByRange("key"), "node", "key")
    )

    originals = join_to_documents(
        documents, texts.select("key", "node"), "original", "inner"
    )
    packed = apply_text_udf(spark, _pack_words, F.col("text"), _PACKED_WORDS_SCHEMA)
    tokenized = originals.select("original.node", "doc_id", F.inline(F.array(packed)))
    passages_dir = scratch_folder(spark)
    duplicates_dir = scratch_folder(spark)
    with releasing_scratch():
        tokenized = materialize(tokenized.filter(F.col("n_words") >= rules.min_words))
        passages = materialize(
            _align_chains(_build_seed_chains(tokenized, rules), tokenized, rules),
            folder=passages_dir,
        )
        extents = tokenized.drop("words", "doc_id").distinct()
        duplicates = materialize(
            _exact_duplicate_passages(digests, texts, extents), folder=duplicates_dir
        )
    return _locate_passages(passages, texts, documents).unionByName(duplicates)


def _pack_words(texts: pa.Array) -> pa.Array:
    """Return each text's word count, extent and 32-bit word hashes, which is all that seeding and alignment need."""
    data = join_texts(texts)
    words = Words.of(data, WHITESPACE_SPLIT_TABLE)
    extent = np.stack(
        [
            np.r_[words.starts, 1][words.bounds[:-1]],
            np.r_[1, words.ends][words.bounds[1:]],
        ]
    )
    start, end = to_code_point_offsets(data, extent)
    packed = [
        hashes.tobytes()
        for hashes in np.split(words.hashes().astype("<u4"), words.bounds[1:-1])
    ]
    return to_struct_array(n_words=words.counts, start=start, end=end, words=packed)


def _build_seed_chains(tokenized: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the distinct ``node``, ``source`` and ``anchors`` chains from both seeding rounds."""
    output_dir = scratch_folder(tokenized.sparkSession)
    with releasing_scratch():
        whole_text = F.struct(
            F.lit(0), F.col("n_words") - rules.seed_words, F.lit(rules.seed_words)
        ).cast(SEARCH_REGION_TYPE)
        candidates = leads(
            tokenized.select("node", "words", F.array(whole_text).alias("fields")),
            rules,
            _SEED_PASSES,
        )
        search_regions = (
            candidates.filter("field IS NOT NULL")
            .groupBy("node")
            .agg(F.collect_list("field").alias("fields"))
        )
        to_reseed = tokenized.select("node", "words").join(
            with_join_hint(materialize(search_regions), 32 * F.size("fields")), "node"
        )
        candidates = candidates.union(leads(to_reseed, rules))
        return materialize(
            candidates.filter("anchors IS NOT NULL").drop("field").distinct(),
            folder=output_dir,
        )


def _align_chains(
    all_chains: DataFrame, tokenized: DataFrame, rules: PassageRules
) -> DataFrame:
    """Join each chain to the surrounding excerpt of its source, and align the chains of each text.

    The excerpts together are larger than the corpus, so they are never materialized and are shuffled only once,
    for a subset of the texts per pass.
    """
    source_counts = materialize(
        all_chains.groupBy("source").agg(F.count("*").alias("uses"))
    )
    sources = tokenized.select(F.col("node").alias("source"), "doc_id", "words").join(
        with_join_hint(source_counts), "source"
    )
    sources = materialize(sources.dropDuplicates(["source"]))
    margin = _MARGINS * rules.min_words
    first = F.col("anchors")[0]
    last = F.element_at("anchors", -1)
    offset = F.greatest(first["source_at"] - margin, F.lit(0))
    excerpt = F.substring(
        "words",
        4 * offset + 1,
        4 * (last["source_at"] + last["length"] + margin - offset),
    )
    longest_first = (first["at"] - last["at"] - last["length"]).alias("order")
    chain = F.struct(
        longest_first,
        "source",
        "anchors",
        "doc_id",
        offset.alias("offset"),
        excerpt.alias("words"),
    )

    def align_shard(shard: int) -> DataFrame:
        chains = all_chains.filter(
            F.pmod(F.xxhash64("node"), F.lit(_ALIGNMENT_PASSES)) == shard
        )
        chains_with_sources = join_salted(chains, sources, ["source"], ["node"])
        target_texts = prefilter(
            tokenized.select("node", "words"), ["node"], chains.select("node")
        )
        combined = chains_with_sources.select("node", chain.alias("chain")).unionByName(
            target_texts, allowMissingColumns=True
        )
        per_text = combined.repartition(
            get_shuffle_partitions(tokenized.sparkSession), "node"
        ).groupBy("node")
        per_text = per_text.agg(
            F.sort_array(F.collect_list("chain")).alias("chains"),
            F.max("words").alias("words"),
        )
        return materialize(
            map_batches(
                per_text,
                partial(_align_texts, rules=rules),
                f"node long, {_WORD_PASSAGE_SCHEMA}",
            )
        )

    return union_all(map(align_shard, range(_ALIGNMENT_PASSES)))


def _locate_passages(
    found: DataFrame, texts: DataFrame, documents: DataFrame
) -> DataFrame:
    """Add each passage's document ``key`` and code point offsets. Only the offsets require the original text."""
    per_text = found.groupBy("node").agg(
        F.collect_list(F.struct(*found.drop("node").columns)).alias("passages")
    )
    passages_by_key = materialize(
        per_text.join(texts, "node").select("key", "passages")
    )
    candidate_docs = prefilter(
        documents, [F.col("doc_id").cast("long")], passages_by_key.select("key.doc_id")
    )
    joined = join_to_documents(
        candidate_docs, passages_by_key, "wanted", "inner", 64 * F.size("passages")
    )
    joined = joined.select("wanted.*", sanitize_text(F.col("text")).alias("text"))
    key_type = passages_by_key.schema["key"].dataType.simpleString()
    return flat_map_rows(
        joined,
        _add_code_point_offsets,
        f"key {key_type}, start int, end int, {_WORD_PASSAGE_SCHEMA}",
    ).distinct()


def _add_code_point_offsets(row: dict) -> dict:
    data = join_texts(pa.array([row["text"]]))
    words = Words.of(data, WHITESPACE_SPLIT_TABLE)
    columns = {
        name: [passage[name] for passage in row["passages"]]
        for name in row["passages"][0]
    }
    extents = (
        words.starts[columns["first_word"]],
        words.ends[np.array(columns["end_word"]) - 1],
    )
    start, end = to_code_point_offsets(data, np.stack(extents))
    return {"key": [row["key"]] * len(start), "start": start, "end": end, **columns}


def _align_texts(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[dict]:
    column_names = (
        "node",
        "first_word",
        "end_word",
        "source_doc_id",
        "source_first_word",
        "source_end_word",
        "edits",
    )
    for batch in batches:
        chains, passages = _iter_chains(batch["chains"].flatten()), []
        counts = batch["chains"].value_lengths().to_pylist()
        for node, words, count in zip(
            batch["node"].to_pylist(), batch["words"], counts, strict=True
        ):
            passages += [
                (node, *passage)
                for passage in _align_text(words.as_py(), islice(chains, count), rules)
            ]
        if passages:
            yield dict(zip(column_names, map(list, zip(*passages))))


def _iter_chains(chains: pa.StructArray) -> Iterator[tuple]:
    """Yield each chain's anchors, ``doc_id``, offset and words. Columns convert much faster than nested rows."""
    anchors = map(
        Anchor,
        *(
            map(int, field.to_numpy())
            for field in chains.field("anchors").flatten().flatten()
        ),
    )
    anchors_per_chain = (
        list(islice(anchors, count))
        for count in chains.field("anchors").value_lengths().to_numpy()
    )
    words = (excerpt.as_py() for excerpt in chains.field("words"))
    return zip(
        anchors_per_chain,
        chains.field("doc_id").to_pylist(),
        chains.field("offset").to_numpy().tolist(),
        words,
    )


def _align_text(
    words: bytes, chains: Iterable[tuple], rules: PassageRules
) -> Iterator[tuple]:
    covered = bytearray(len(words) // 4)
    passages = []
    margin = _MARGINS * rules.min_words
    # Cache alignments, because many chains in a repetitive text have identical inputs.
    align_cached = cache(partial(_align_with_fallback, rules=rules))
    for anchors, doc_id, offset, source_words in chains:
        chain_start = anchors[0].at
        chain_end = anchors[-1].at + anchors[-1].length
        slack = max(0, rules.min_words - min(anchor.length for anchor in anchors))
        if covered.find(0, max(0, chain_start - slack), chain_end + slack) < 0:
            continue
        base = max(0, chain_start - margin)
        excerpt = words[4 * base : 4 * (chain_end + margin)]
        anchors = tuple(
            Anchor(at - base, source_at - offset, length)
            for at, source_at, length in anchors
        )
        for first, end, source_first, source_end, edits in align_cached(
            excerpt, source_words, anchors
        ):
            if end - first >= rules.min_words:
                covered[first + base : end + base] = b"\1" * (end - first)
                passages.append(
                    (
                        first + base,
                        end + base,
                        doc_id,
                        source_first + offset,
                        source_end + offset,
                        edits,
                    )
                )
    return _drop_covered_passages(passages, len(covered))


def _align_with_fallback(
    words: bytes, source_words: bytes, anchors: tuple[Anchor, ...], rules: PassageRules
) -> list[tuple]:
    """Return a chain's passages, falling back to exhaustive alignment for anchors the fast one leaves uncovered."""
    text = np.frombuffer(words, "<u4")
    source = np.frombuffer(source_words, "<u4")
    thresholds = rules.min_words, rules.min_identity
    if not has_enough_word_overlap(text, source, *thresholds):
        return []
    passages = align_chain(text.tolist(), source.tolist(), anchors, rules.min_identity)
    margin = _MARGINS * rules.min_words
    for at, source_at, length in anchors:
        if not any(
            first <= at < end and end - first >= rules.min_words
            for first, end, *_ in passages
        ):
            base = max(0, at - margin)
            offset = max(0, source_at - margin)
            excerpts = (
                text[base : at + length + margin],
                source[offset : source_at + length + margin],
            )
            anchor = Anchor(at - base, source_at - offset, length)
            if can_extend_anchor(
                *excerpts, anchor, *thresholds
            ) and has_enough_word_overlap(*excerpts, *thresholds):
                passage = longest_through(
                    excerpts[0].tolist(),
                    excerpts[1].tolist(),
                    anchor,
                    rules.min_identity,
                )
                passages.append(
                    tuple(map(add, passage, (base, base, offset, offset, 0)))
                )
    return passages


def _drop_covered_passages(passages: Iterable[tuple], n_words: int) -> Iterator[tuple]:
    """Yield passages longest first, skipping any that are fully covered by those already yielded."""
    covered = np.zeros(n_words, bool)
    for passage in sorted(passages, key=lambda passage: passage[0] - passage[1]):
        if not covered[passage[0] : passage[1]].all():
            covered[passage[0] : passage[1]] = True
            yield passage


def _exact_duplicate_passages(
    rows: DataFrame, texts: DataFrame, extents: DataFrame
) -> DataFrame:
    """Return one passage spanning the whole text for each exact duplicate of an earlier document."""
    duplicated_texts = (
        texts.filter("uses > 1").join(extents, "node").withColumnRenamed("key", "first")
    )
    duplicates = join_skewed(
        rows, materialize(duplicated_texts), ["digest"], ["key"]
    ).filter("key != first")

    def full_word_range(prefix: str) -> list[Column]:
        return [
            F.lit(0).alias(f"{prefix}first_word"),
            F.col("n_words").alias(f"{prefix}end_word"),
        ]

    source = F.col("first.doc_id").alias("source_doc_id")
    return duplicates.select(
        "key",
        "start",
        "end",
        *full_word_range(""),
        source,
        *full_word_range("source_"),
        F.lit(0).alias("edits"),
    )
