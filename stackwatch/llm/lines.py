"""Exact and near-duplicate line removal across a corpus.

Lines are normalised to their lower-cased words and deduplicated. Each distinct normalised line (a *form*) gets a
64-bit SimHash. Two fingerprints that differ in at most r bits agree in m of any r + m blocks of those bits, so they
share a bucket for some combination of blocks. The number of blocks scales with the number of forms and does not
affect the result.

Many similar lines differ in more than r bits, so forms are also matched on the anchors of their ``line_signatures``.
Neither search shuffles any text. Together they cluster the forms into *candidate groups*. Text is fetched only for
members of a group, once each, and edit similarity is verified with only as many comparisons as it takes to connect them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwatch.llm.batches import (
    ALPHANUMERIC_TABLE,
    Words,
    group_into_lists,
    join_texts,
    map_batches,
    counts_to_offsets,
    apply_text_udf,
    hash_ranges,
    to_struct_array,
    run_starts,
    slice_texts_by_bytes,
)
from stackwatch.llm.buckets import (
    PACKET_SCHEMA,
    Packing,
    make_structured_array,
    coalesce_arrays,
)
from stackwatch.llm.components import connected_components, merge_groups
from stackwatch.llm.edit_distance import is_within_distance_batch
from stackwatch.llm.line_anchors import (
    SERIALIZED_SKETCH_SCHEMA,
    find_similar_line_edges,
    serialize_sketches,
)
from stackwatch.llm.line_signatures import (
    count_matching_bins,
    min_matching_bins,
    get_length_classes,
    sketches,
)
from stackwatch.llm.lookups import join_to_documents, with_join_hint, join_skewed
from stackwatch.llm.plumbing import (
    document_key,
    numbered,
    sanitize_text,
    get_shuffle_partitions,
    unique_column_name,
    workspace,
)
from stackwatch.sources.scratch import materialize, releasing_scratch, scratch_folder

BUCKET_CAPACITY_CONF_KEY = "spark.stackwatch.corpus.bucketForms"

# Maximum number of forms compared in one task. A long line counts once per _BYTES_PER_FORM bytes.
_DEFAULT_BUCKET_FORMS = 50_000
_BYTES_PER_FORM = 1024
_MAX_KEY_BLOCKS = 4
_MASKS_PER_SHUFFLE, _LOT_PRINTS = 7, 500_000
_FINGERPRINT_DTYPE = np.dtype(
    [("cell", "u2"), ("digest", "i8"), ("fingerprint", "i8"), ("length", "i4")]
)
_CHUNK_FORMS, _FORMS_PER_CALL = 128, 1000
_LANE_LIMIT = 255
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_LINES_SCHEMA = "array<struct<line: int, digest: long, fingerprint: long, length: int>>"
_SKETCHED_LINES_SCHEMA = (
    f"struct<lines: {_LINES_SCHEMA}, sketches: {SERIALIZED_SKETCH_SCHEMA}>"
)
_EDGE_SCHEMA = "node long, other long"


@dataclass(frozen=True)
class LineDedupRules:
    """Thresholds for near-duplicate line detection.

    Two lines match if their edit similarity is at least ``percent``. Similarity is one minus the edit distance
    divided by the byte length of the longer normalised line.

    Pairs whose fingerprints differ in at most ``max_bits`` bits are always candidates. Other pairs are found by their
    anchors: at the default ``percent``, recall is at least 90% even for randomly scattered single-byte edits.
    """

    max_bits: int = 6
    percent: int = 85


def find_repeated_lines(
    documents: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed``, zero-based ``removed_lines`` and deduplicated ``text`` per input row.

    In each connected component of matching lines, the first line of the first document is kept. Lines are split on
    line feeds and never truncated. Lines without letters or digits are always kept. A null text has no lines and stays
    null. Rows with the same id and text are treated as one document and get the same result.
    """
    annotated_df = _with_repeated_lines(
        documents.select("doc_id", "text"), "repeats", rules
    )
    removed_lines = F.coalesce("repeats.lines", F.array())
    n_lines = F.coalesce(F.array_size(F.split("text", "\n")), F.lit(0))
    return annotated_df.select(
        "doc_id",
        n_lines.alias("n_lines"),
        F.size(removed_lines).alias("n_removed"),
        removed_lines.alias("removed_lines"),
        _drop_lines(removed_lines).alias("text"),
    )


def remove_repeated_lines(
    documents: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """Return all input rows, with ``text`` deduplicated as in ``find_repeated_lines``."""
    repeats_col = unique_column_name(documents, "repeats")
    return (
        _with_repeated_lines(documents, repeats_col, rules)
        .withColumn("text", _drop_lines(F.col(repeats_col)["lines"]))
        .drop(repeats_col)
    )


def _drop_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(
        F.size(line_numbers) > 0, _apply_to_lines(F.col("text"), join_remaining_lines)
    ).otherwise(F.col("text"))


def _apply_to_lines(text: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the array of lines in ``text``, splitting only once however often the array is referenced."""
    return F.transform(F.array(F.split(text, "\n")), func)[0]


def _with_repeated_lines(
    documents: DataFrame, name: str, rules: LineDedupRules
) -> DataFrame:
    spark = documents.sparkSession
    form_keys = ["digest", "fingerprint"]
    with workspace(spark) as folder:
        lines, anchor_edges = _scan_lines(documents, rules)
        forms = materialize(numbered(_get_distinct_lines(lines), "node", *form_keys))
        candidate_groups = _find_candidate_groups(forms, anchor_edges, rules)
        verified_edges = materialize(
            _find_verified_edges(
                documents.select("doc_id", "text"), candidate_groups, rules
            )
        )
        components = materialize(connected_components(verified_edges))
        duplicate_forms = forms.join(with_join_hint(components), "node", "left").filter(
            "root IS NOT NULL OR uses > 1"
        )
        duplicate_forms = materialize(
            duplicate_forms.select(
                *form_keys, "uses", F.coalesce("root", "node").alias("root")
            )
        )
        occurrences = join_skewed(
            lines, duplicate_forms, form_keys, ["key", "line"]
        ).select("root", "key", "line")
        first_occurrences = occurrences.groupBy("root").agg(
            F.min(F.struct("key", "line")).alias("first")
        )
        combined_df = occurrences.unionByName(
            first_occurrences.select("first.key", F.col("first.line").alias("kept")),
            True,
        )
        lines_to_remove = F.sort_array(
            F.array_except(F.collect_set("line"), F.collect_set("kept"))
        ).alias("lines")
        removals_df = materialize(
            combined_df.groupBy("key").agg(lines_to_remove), folder=folder
        )
    return join_to_documents(documents, removals_df, name, "left", 4 * F.size("lines"))


def _get_bucket_capacity(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(BUCKET_CAPACITY_CONF_KEY, str(_DEFAULT_BUCKET_FORMS))
    )


def _scan_lines(
    documents: DataFrame, rules: LineDedupRules
) -> tuple[DataFrame, DataFrame]:
    """Return all lines and their edges from ``find_similar_line_edges``. The much larger sketches are released."""
    spark = documents.sparkSession
    lines_folder = scratch_folder(spark)
    edges_folder = scratch_folder(spark)
    with releasing_scratch():
        sketched = apply_text_udf(
            spark,
            lambda texts: _sketch_lines(texts, rules),
            F.col("text"),
            _SKETCHED_LINES_SCHEMA,
        )
        scanned_df = documents.select(
            document_key().alias("key"), sketched.alias("sketched")
        )
        scanned_df = materialize(
            scanned_df.select("key", "sketched.lines", "sketched.sketches.*")
        )
        anchor_edges = find_similar_line_edges(
            scanned_df, rules.percent, _get_bucket_capacity(documents)
        )
        return (
            materialize(
                scanned_df.select("key", F.inline("lines")), folder=lines_folder
            ),
            materialize(anchor_edges.distinct(), folder=edges_folder),
        )


def _get_distinct_lines(lines: DataFrame) -> DataFrame:
    """Return each distinct line with its count (``uses``) and the ``key`` and ``line`` of an arbitrary occurrence."""
    key_fields = lines.select("key.*").columns
    occurrence_aggs = [
        F.first(field).alias(field) for field in (*key_fields, "line", "length")
    ]
    forms = (
        lines.select("*", "key.*")
        .groupBy("digest", "fingerprint")
        .agg(*occurrence_aggs, F.count("*").alias("uses"))
    )
    return forms.withColumn("key", F.struct(*key_fields)).drop(*key_fields)


def _tokenize_lines(lines: pa.Array) -> Words:
    return Words.of(join_texts(pc.utf8_lower(lines)), ALPHANUMERIC_TABLE)


def _join_words(words: Words) -> pa.Array:
    word_lists = pa.LargeListArray.from_arrays(
        words.bounds, words.vocabulary.take(words.codes)
    )
    return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))


def _sketch_lines(texts: pa.Array, rules: LineDedupRules) -> pa.Array:
    lines_by_text = pc.split_pattern(texts, "\n")
    words = _tokenize_lines(lines_by_text.flatten())
    non_empty = np.flatnonzero(words.counts)
    hashes = words.hashes()
    text_indices = lines_by_text.value_parent_indices().to_numpy()[non_empty]
    starts = words.bounds[non_empty]
    ends = words.bounds[non_empty + 1]
    byte_offsets = counts_to_offsets(words.ends - words.starts + 1)
    digests = hash_ranges(hashes, starts, ends)
    lengths = byte_offsets[ends] - byte_offsets[starts] - 1
    line_numbers = non_empty - lines_by_text.offsets.to_numpy()[text_indices]
    fingerprints = compute_simhashes(words, hashes)[non_empty]
    lines = to_struct_array(
        line=line_numbers, digest=digests, fingerprint=fingerprints, length=lengths
    )
    distinct_indices = np.sort(np.unique(digests, return_index=True)[1])
    line_sketches = sketches(
        _join_words(words).take(non_empty[distinct_indices]), rules.percent
    )
    line_indices = distinct_indices[line_sketches["line"]]
    return to_struct_array(
        lines=group_into_lists(lines, text_indices, len(texts)),
        sketches=serialize_sketches(
            line_sketches,
            digests[line_indices],
            lengths[line_indices],
            text_indices[line_indices],
            len(texts),
        ),
    )


def compute_simhashes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Compute each line's SimHash: the bitwise majority of the hashes of its distinct words."""
    n_lines = len(words.counts)
    vocab_hashes = np.empty(len(words.vocabulary), np.uint64)
    vocab_hashes[words.codes] = hashes
    pairs = np.sort(words.text_numbers() << 32 | words.codes)
    pairs = pairs[run_starts(pairs)]
    line_indices = pairs >> 32
    features = vocab_hashes[pairs & 0xFFFFFFFF]
    bit_counts = np.zeros((n_lines, 64), np.int32)
    if len(pairs):
        # Count eight bit positions at once, one per byte of an integer, in runs too short to overflow a byte.
        runs = run_starts(line_indices + np.arange(len(line_indices)) // _LANE_LIMIT)
        lanes = [
            np.add.reduceat(features >> np.uint64(bit) & _LOW_BIT_OF_EACH_BYTE, runs)
            for bit in range(8)
        ]
        run_counts = np.column_stack(lanes).view(np.uint8)
        first_runs = run_starts(line_indices[runs])
        bit_counts[line_indices[runs[first_runs]]] = np.add.reduceat(
            run_counts, first_runs, dtype=np.int32
        )
    majority = 2 * bit_counts > np.bincount(line_indices, minlength=n_lines)[:, None]
    return np.packbits(majority, axis=1).view("<i8").ravel()


def build_block_masks(max_bits: int, key_blocks: int) -> list[int]:
    """Build signed bit masks such that any two fingerprints within ``max_bits`` are equal under at least one."""
    blocks = [
        sum(1 << int(bit) for bit in bits)
        for bits in np.array_split(np.arange(64), max_bits + key_blocks)
    ]
    return (
        np.array(
            [sum(selected) for selected in combinations(blocks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _find_candidate_groups(
    forms: DataFrame, anchor_edges: DataFrame, rules: LineDedupRules
) -> DataFrame:
    """Return the forms connected to others by close fingerprints or ``anchor_edges``, with their group id as ``bucket``.

    More forms need more masks, so masks are shuffled in small batches to keep disk usage proportional to the input.
    """
    capacity = _get_bucket_capacity(forms)
    folder = scratch_folder(forms.sparkSession)
    n_forms = forms.count()
    key_bits = math.log2(max(1, 2 * n_forms / capacity))
    valid_block_counts = (
        n_blocks
        for n_blocks in range(1, _MAX_KEY_BLOCKS)
        if 64 * n_blocks / (rules.max_bits + n_blocks) >= key_bits
    )
    masks = build_block_masks(rules.max_bits, next(valid_block_counts, _MAX_KEY_BLOCKS))
    mask_batches = [
        masks[start : start + _MASKS_PER_SHUFFLE]
        for start in range(0, len(masks), _MASKS_PER_SHUFFLE)
    ]
    with releasing_scratch():
        edge_dfs = [
            materialize(
                _find_candidate_edges(
                    _cells(forms, batch, capacity), len(batch) * n_forms, rules
                )
            )
            for batch in mask_batches
        ]
        groups = materialize(
            connected_components(reduce(DataFrame.union, edge_dfs, anchor_edges)).toDF(
                "digest", "bucket"
            )
        )
        return materialize(forms.join(with_join_hint(groups), "digest"), folder=folder)


def _find_candidate_edges(
    cells: DataFrame, n_entries: int, rules: LineDedupRules
) -> DataFrame:
    """Find candidate edges within each cell.

    Cells with the same bucket and truncated id are compared together, which does not lose any edges.
    """
    packing = Packing.sized(
        cells.sparkSession, _FINGERPRINT_DTYPE, n_entries, compressed=True
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in coalesce_arrays(
            (np.column_stack(batch.columns) for batch in batches), _LOT_PRINTS
        ):
            yield packing.pack(
                make_structured_array(
                    _FINGERPRINT_DTYPE, **dict(zip(_FINGERPRINT_DTYPE.names, chunk.T))
                ),
                chunk[:, 0],
            )

    def find_bucket_edges(entries: np.ndarray) -> Iterator[dict]:
        entries = entries.take(
            np.argsort(entries["cell"].astype(np.int64) << 32 | entries["length"])
        )
        fingerprints = entries["fingerprint"].astype(np.uint64)
        lengths = entries["length"].astype(np.int64)
        bounds = pairwise([*run_starts(entries["cell"]), len(entries)])
        roots = [
            start
            + _cluster_by_fingerprint(
                fingerprints[start:end], lengths[start:end], rules
            )
            for start, end in bounds
        ]
        digests = entries["digest"]
        root_digests = entries["digest"][np.concatenate(roots)]
        yield {
            "digest": digests[digests != root_digests],
            "other": root_digests[digests != root_digests],
        }

    packets = map_batches(
        cells.select(*_FINGERPRINT_DTYPE.names), pack_batches, PACKET_SCHEMA
    )
    return packing.each_bucket(packets, find_bucket_edges, "digest long, other long")


def _find_verified_edges(
    documents: DataFrame, candidates: DataFrame, rules: LineDedupRules
) -> DataFrame:
    forms_agg = F.collect_list(F.struct("line", "node", "fingerprint", "bucket")).alias(
        "forms"
    )
    forms_by_document = materialize(candidates.groupBy("key").agg(forms_agg))
    joined_df = join_to_documents(
        documents, forms_by_document, "wanted", "inner", 48 * F.size("forms")
    )

    def attach_line_text(lines: Column) -> Column:
        return F.transform(
            "wanted.forms", lambda form: form.withField("text", lines[form["line"]])
        )

    candidate_lines = joined_df.select(
        F.inline(_apply_to_lines(sanitize_text(F.col("text")), attach_line_text))
    )
    members = _split_skewed_buckets(
        candidate_lines,
        _find_skewed_buckets(candidates, _get_bucket_capacity(candidates)),
    ).select("cell", "node", "fingerprint", "text")
    # Most candidate groups have only two forms, so batch many groups into each UDF call.
    n_partitions = get_shuffle_partitions(candidates.sparkSession)
    n_calls = max(8 * n_partitions, candidates.count() // _FORMS_PER_CALL)
    grouped = (
        members.withColumn("call", F.pmod("cell", F.lit(n_calls)))
        .repartition(n_partitions, "call")
        .groupBy("call")
    )
    return grouped.applyInArrow(
        lambda cells: _verify_candidates(cells, rules), _EDGE_SCHEMA
    )


def _cells(forms: DataFrame, masks: list[int], capacity: int) -> DataFrame:
    exploded_masks = F.posexplode(
        F.array(*[F.lit(mask).cast("long") for mask in masks])
    ).alias("table", "mask")
    entries = forms.select("node", "digest", "fingerprint", "length", exploded_masks)
    entries = entries.withColumn(
        "bucket", F.xxhash64("table", F.col("fingerprint").bitwiseAND(F.col("mask")))
    )
    return _split_skewed_buckets(
        entries, _find_skewed_buckets(entries, capacity)
    ).select("cell", "digest", "fingerprint", "length")


def _find_skewed_buckets(entries: DataFrame, capacity: int) -> DataFrame:
    weighted_size = F.sum(F.ceil(F.col("length") / _BYTES_PER_FORM))
    skewed_buckets = (
        entries.groupBy("bucket")
        .agg(F.ceil(2 * weighted_size / capacity).alias("slices"))
        .filter("slices > 2")
    )
    return with_join_hint(materialize(skewed_buckets))


def _split_skewed_buckets(entries: DataFrame, crowded: DataFrame) -> DataFrame:
    """Assign entries to cells, the groups within which forms are compared.

    A bucket is normally one cell. A skewed bucket is hash-partitioned into slices, and each pair of slices is a cell.
    """
    entries = entries.join(crowded, "bucket", "left").fillna({"slices": 1})
    own_slice = F.pmod(F.xxhash64("node"), F.col("slices"))
    other_slice = F.col("other")
    entries = entries.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    cell = F.xxhash64(
        "bucket", F.least(own_slice, other_slice), F.greatest(own_slice, other_slice)
    )
    filtered_df = entries.filter((own_slice != other_slice) | (F.col("slices") == 1))
    return filtered_df.withColumn("cell", cell)


def _cluster_by_fingerprint(
    fingerprints: np.ndarray, lengths: np.ndarray, rules: LineDedupRules
) -> np.ndarray:
    """Cluster forms by close fingerprints and lengths, returning the index of the first form in each one's cluster.

    The input must be sorted by length.
    """
    window_ends = np.searchsorted(rules.percent * lengths, 100 * lengths, "right")
    roots = np.arange(len(fingerprints))
    for start in range(0, len(fingerprints), _CHUNK_FORMS):
        end = min(start + _CHUNK_FORMS, len(fingerprints))
        is_close = (
            np.bitwise_count(
                fingerprints[start:end, None]
                ^ fingerprints[start : window_ends[end - 1]]
            )
            <= rules.max_bits
        )
        if np.count_nonzero(is_close) > end - start:
            is_close &= roots[start:end, None] != roots[start : window_ends[end - 1]]
            roots = merge_groups(
                roots,
                *(
                    start
                    + np.array(np.divmod(np.flatnonzero(is_close), is_close.shape[1]))
                ),
            )
    return roots


def _verify_candidates(cells: pa.Table, rules: LineDedupRules) -> pa.Table:
    """Verify candidates by edit distance and return a spanning forest of the matches within each cell."""
    cells = cells.sort_by("cell")
    nodes = cells["node"].to_numpy()
    fingerprints = cells["fingerprint"].to_numpy().view(np.uint64)
    normalised = pa.concat_arrays(
        [
            _join_words(_tokenize_lines(chunk))
            for chunk in slice_texts_by_bytes(cells["text"].combine_chunks())
        ]
    )
    lines = normalised.to_pylist()
    filter_candidates = _build_candidate_filter(normalised, fingerprints, rules)
    edges = []
    for start, end in pairwise([*run_starts(cells["cell"].to_numpy()), len(cells)]):
        unvisited, frontier = np.arange(start, end), []
        while len(unvisited):
            if not frontier:
                frontier, unvisited = [unvisited[0]], unvisited[1:]
            current = frontier.pop()
            candidates = (
                np.arange(len(unvisited))
                if end - start == 2
                else filter_candidates(current, unvisited)
            )
            candidate_lines = [lines[other] for other in unvisited[candidates]]
            max_distances = [
                max(len(lines[current]), len(other)) * (100 - rules.percent) // 100
                for other in candidate_lines
            ]
            if len(
                matches := candidates[
                    is_within_distance_batch(
                        lines[current], candidate_lines, max_distances
                    )
                ]
            ):
                frontier += unvisited[matches].tolist()
                edges += [(current, other) for other in unvisited[matches]]
                unvisited = np.delete(unvisited, matches)
    return pa.table(
        list(nodes[np.array(edges, np.int64).reshape(-1, 2).T]), ["node", "other"]
    )


def _build_candidate_filter(
    lines: pa.Array, fingerprints: np.ndarray, rules: LineDedupRules
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a filter that selects the candidates close to a given line in length and in fingerprint or signature."""
    line_sketches = sketches(lines, rules.percent)
    lengths = pc.binary_length(lines).to_numpy().astype(np.int64)
    signatures = line_sketches["signature"].copy()
    length_classes = get_length_classes(lengths)
    min_matches = min_matching_bins(rules.percent)
    offsets = run_starts(line_sketches["line"]) - length_classes

    def filter_candidates(line: int, candidates: np.ndarray) -> np.ndarray:
        shorter = np.minimum(lengths[candidates], lengths[line])
        longer = np.maximum(lengths[candidates], lengths[line])
        length_matches = np.flatnonzero(rules.percent * longer <= 100 * shorter)
        candidates = candidates[length_matches]
        pair_class = np.maximum(length_classes[candidates], length_classes[line])
        signatures_match = (
            count_matching_bins(
                signatures[offsets[candidates] + pair_class],
                signatures[offsets[line] + pair_class],
            )
            >= min_matches[pair_class]
        )
        return length_matches[
            signatures_match
            | (
                np.bitwise_count(fingerprints[candidates] ^ fingerprints[line])
                <= rules.max_bits
            )
        ]

    return filter_candidates
