"""Write token ids as Arrow stream files of fixed-length sequences, ready for a training loop.

Each task packs its documents into one file, appending ``end_id`` to each document. A row is one sequence:

* ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids for a larger vocabulary;
* ``attention_mask``: a fixed-size list of booleans, false only for the padding at the end of a file;
* ``doc_ids`` and ``doc_lengths``: the documents that start in this sequence.

``manifest.json`` is written last and lists the files in order, so output from failed or duplicate task attempts
is never read. Files are uncompressed, so memory-mapping them gives zero-copy access to any sequence.
"""

import json
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, chain
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwatch.llm.batches import group_into_lists, slice_texts_by_bytes
from stackwatch.llm.plumbing import (
    sanitize_text,
    prepare_workers,
    get_shuffle_partitions,
)
from stackwatch.llm.tokenizing import encoder_for
from stackwatch.sources.arrow_files import resolve_arrow_location
from stackwatch.sources.files import Location
from stackwatch.sources.tables import create_small_dataframe

_MANIFEST_FILE = "manifest.json"
_FILES_SCHEMA = (
    "number int, name string, n_sequences long, n_tokens long, n_documents long"
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    sort: bool = True,
) -> "TokenFiles":
    """Tokenize each document in full and write the ids to ``folder``, which must not already contain a manifest.

    ``tokenizer_file`` is read on the driver. With ``sort``, documents are ordered by ascending id (nulls last,
    ties broken by a hash of the text) and written to one file per shuffle partition. Otherwise each partition
    is written as is, which preserves the order of a data mix and avoids a shuffle. Rows are not deduplicated.
    A null or empty text produces only ``end_id``, and a long text spans multiple sequences.
    """
    spark = documents.sparkSession
    output_uri = Location(spark, folder).uri.rstrip("/")
    manifest = Location(spark, f"{folder}/{_MANIFEST_FILE}")
    if manifest.exists():
        raise FileExistsError(f"{folder} already holds token files")
    # Fail fast, before tokenizing anything, if tasks would be unable to open the output folder.
    resolve_arrow_location(output_uri)
    prepare_workers(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_broadcast = spark.sparkContext.broadcast(file.read())
    texts_df = documents.select(
        F.col("doc_id").cast("long"), sanitize_text(F.col("text")).alias("text")
    )
    if sort:
        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
        texts_df = texts_df.repartitionByRange(
            get_shuffle_partitions(spark), *sort_keys
        ).sortWithinPartitions(*sort_keys)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _pack_sequences(
            _encode_batches(batches, tokenizer_broadcast.value, end_id), sequence_length
        )
        if (first_batch := next(sequences, None)) is not None:
            yield _write_file(
                output_uri,
                TaskContext.get().partitionId(),
                first_batch.schema,
                chain([first_batch], sequences),
            )

    files = (
        texts_df.mapInArrow(write_partition, _FILES_SCHEMA)
        .toArrow()
        .sort_by("number")
        .to_pylist()
    )
    manifest.create_text(
        json.dumps(
            {"sequence_length": sequence_length, "end_id": end_id, "files": files},
            indent=1,
        )
    )
    return TokenFiles(output_uri, sequence_length, end_id, files)


def _encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Yield chunks of token ids, each with a table of its documents' ids, start offsets and lengths."""
    encoder = encoder_for(tokenizer_json)
    token_offset = 0
    for batch in batches:
        row_offset = 0
        for texts in slice_texts_by_bytes(batch["text"]):
            ids, offsets = encoder.encode(texts)
            starts = token_offset + offsets + np.arange(len(offsets))
            doc_ids = batch["doc_id"].slice(row_offset, len(texts))
            doc_index = pa.table(
                {"doc_id": doc_ids, "start": starts[:-1], "length": np.diff(starts)}
            )
            yield np.insert(ids, offsets[1:], end_id), doc_index
            row_offset = row_offset + len(texts)
            token_offset = starts[-1]


def _pack_sequences(
    chunks: Iterable[tuple[np.ndarray, pa.Table]], sequence_length: int
) -> Iterator[pa.RecordBatch]:
    """Pack chunks into batches of sequences. Leftover tokens carry over, so only the final sequence is padded."""
    ids, doc_index, token_offset = None, None, 0
    for chunk_ids, chunk_doc_index in chunks:
        ids = chunk_ids if ids is None else np.concatenate([ids, chunk_ids])
        doc_index = (
            chunk_doc_index
            if doc_index is None
            else pa.concat_tables([doc_index, chunk_doc_index])
        )
        if n_packed := len(ids) // sequence_length * sequence_length:
            n_docs_started = int(
                np.searchsorted(doc_index["start"], token_offset + n_packed)
            )
            yield _build_sequence_batch(
                ids[:n_packed],
                doc_index[:n_docs_started],
                token_offset,
                sequence_length,
            )
            ids = ids[n_packed:]
            doc_index = doc_index[n_docs_started:]
            token_offset = token_offset + n_packed
    if ids is not None and len(ids):
        yield _build_sequence_batch(ids, doc_index, token_offset, sequence_length)


def _build_sequence_batch(
    ids: np.ndarray, doc_index: pa.Table, token_offset: int, sequence_length: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % sequence_length))
    row_indices = (doc_index["start"].to_numpy() - token_offset) // sequence_length
    n_rows = len(padded) // sequence_length
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(padded, sequence_length),
        "attention_mask": pa.FixedSizeListArray.from_arrays(
            np.arange(len(padded)) < len(ids), sequence_length
        ),
        "doc_ids": group_into_lists(
            doc_index["doc_id"].combine_chunks(), row_indices, n_rows
        ),
        "doc_lengths": group_into_lists(
            doc_index["length"].combine_chunks(), row_indices, n_rows
        ),
    }
    return pa.record_batch(columns)


def _write_file(
    folder: str, partition_id: int, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> pa.RecordBatch:
    name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex[:12]}.arrows"
    filesystem, path = resolve_arrow_location(folder)
    filesystem.create_dir(path)
    counts = {"n_sequences": 0, "n_tokens": 0, "n_documents": 0}
    with filesystem.open_output_stream(f"{path}/{name}") as stream, pa.ipc.new_stream(
        stream, schema
    ) as writer:
        for batch in batches:
            writer.write_batch(batch)
            counts["n_sequences"] += len(batch)
            counts["n_tokens"] += batch["attention_mask"].values.true_count
            counts["n_documents"] += len(batch["doc_ids"].values)
    return pa.RecordBatch.from_pylist(
        [{"number": pa.scalar(partition_id, pa.int32()), "name": name, **counts}]
    )


def _read_file(uri: str) -> pa.RecordBatchReader:
    """Open a record batch reader, memory-mapping local files and streaming remote ones."""
    if (parsed_uri := urlsplit(uri)).scheme in ("", "file"):
        return pa.ipc.open_stream(pa.memory_map(unquote(parsed_uri.path)))
    filesystem, path = resolve_arrow_location(uri)
    return pa.ipc.open_stream(filesystem.open_input_stream(path))


@dataclass(frozen=True)
class TokenFiles:
    """A complete set of token files. Indexing returns a sequence's ids and attention mask without using Spark."""

    folder: str
    sequence_length: int
    end_id: int
    files: list[dict]

    @classmethod
    def open(cls, folder: str) -> "TokenFiles":
        filesystem, path = resolve_arrow_location(folder)
        with filesystem.open_input_stream(f"{path}/{_MANIFEST_FILE}") as stream:
            return cls(folder, **json.loads(stream.read()))

    def __len__(self) -> int:
        return self._first_sequences[-1]

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        if not 0 <= index < len(self):
            raise IndexError(index)
        file_index = bisect_right(self._first_sequences, index) - 1
        if file_index not in self._mapped:
            self._mapped[file_index] = _read_file(
                f"{self.folder}/{self.files[file_index]['name']}"
            ).read_all()
        table = self._mapped[file_index]
        row_index = index - self._first_sequences[file_index]
        return (
            table["input_ids"][row_index].values,
            table["attention_mask"][row_index].values,
        )

    @cached_property
    def _first_sequences(self) -> list[int]:
        return [0, *accumulate(file["n_sequences"] for file in self.files)]

    @cached_property
    def _mapped(self) -> dict[int, pa.Table]:
        return {}

    def documents(self, spark: SparkSession) -> DataFrame:
        """Read back one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

        ``ids`` holds little-endian unsigned 32-bit integers and includes the trailing ``end_id``.
        """
        prepare_workers(spark)
        starts = accumulate((file["n_tokens"] for file in self.files), initial=0)
        file_entries = [
            {
                "number": file_index,
                "uri": f"{self.folder}/{file['name']}",
                "start": start,
            }
            for file_index, (file, start) in enumerate(zip(self.files, starts))
        ]
        files_df = create_small_dataframe(
            spark, file_entries, "number int, uri string, start long"
        )
        partitioned_df = files_df.repartitionById(max(1, len(file_entries)), "number")
        return partitioned_df.mapInArrow(
            _read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )


def _read_documents(listings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in chain.from_iterable(listing.to_pylist() for listing in listings):
        ids = np.empty(0, "<u4")
        pending_docs = []
        start = file["start"]
        for batch in _read_file(file["uri"]):
            ids = np.concatenate(
                [ids, batch["input_ids"].values.filter(batch["attention_mask"].values)],
                dtype="<u4",
            )
            pending_docs += zip(
                batch["doc_ids"].values.to_pylist(),
                batch["doc_lengths"].values.to_pylist(),
            )
            complete_docs = []
            for doc_id, length in pending_docs:
                if length > len(ids):
                    break
                complete_docs.append(
                    {
                        "doc_id": doc_id,
                        "start": start,
                        "n_tokens": length,
                        "ids": ids[:length].tobytes(),
                    }
                )
                ids, start = ids[length:], start + length
            del pending_docs[: len(complete_docs)]
            yield pa.RecordBatch.from_pylist(complete_docs, _DOCUMENTS_SCHEMA)
