"""Vectorized helpers for Arrow batches of text: word tokenization, range hashing and ragged arrays."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from stackwatch.llm.plumbing import sanitize_text, prepare_workers

# Sentinels for the end of a text and for word delimiters. Neither byte occurs in valid UTF-8.
TEXT_END, _GAP = 0xFF, 0xFE
_SLICE_BYTES, _SLICE_ROWS = 2 * 2**20, 64
# Per-text processing gains nothing from larger slices, and needs about 30 times the slice size in memory.
_TEXT_SLICE_BYTES = 2**19
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array | list],
    text_col: Column,
    ddl: str,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, returning one value of type ``ddl`` per text.

    ``func`` receives about 512 KiB of whole texts per call, with nulls replaced by empty strings.
    """
    prepare_workers(spark)
    result_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(result_type)

    def to_arrow(values: pa.Array | list) -> pa.Array:
        return (
            pa.array(values, arrow_type)
            if isinstance(values, list)
            else values.cast(arrow_type)
        )

    def process_batch(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [
                to_arrow([]),
                *(
                    to_arrow(func(chunk))
                    for chunk in slice_texts_by_bytes(texts, _TEXT_SLICE_BYTES)
                ),
            ]
        )
        _release_freed_memory()
        return values

    return F.arrow_udf(process_batch, result_type)(sanitize_text(text_col))


def _release_freed_memory() -> None:
    """Return freed memory to the OS.

    Spark keeps idle workers alive, so each would otherwise stay at its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], dict | None], ddl: str
) -> DataFrame:
    """Flat-map each row with ``func``, which returns its output rows as a dict of columns, or None for no rows."""
    prepare_workers(df.sparkSession)
    schema = to_arrow_schema(DataType.fromDDL(ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SLICE_ROWS):
                results = filter(
                    None, map(func, batch.slice(start, _SLICE_ROWS).to_pylist())
                )
                output_batches = [
                    pa.RecordBatch.from_pydict(columns, schema) for columns in results
                ]
                yield from pa.Table.from_batches(
                    output_batches, schema
                ).combine_chunks().to_batches()

    return df.mapInArrow(process_partition, ddl)


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]], ddl: str
) -> DataFrame:
    """Map each partition's record batches with ``func``, which yields its output rows as dicts of columns."""
    prepare_workers(df.sparkSession)
    schema = to_arrow_schema(DataType.fromDDL(ddl))

    def to_arrow(
        values: pa.Array | np.ndarray | list, arrow_type: pa.DataType
    ) -> pa.Array:
        return (
            values.cast(arrow_type)
            if isinstance(values, pa.Array)
            else pa.array(values, arrow_type)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [to_arrow(columns[field.name], field.type) for field in schema],
                schema=schema,
            )

    return df.mapInArrow(process_partition, ddl)


def slice_batch_by_bytes(
    batch: pa.RecordBatch, column: str, target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of ``batch``, each with about ``target_bytes`` of data in ``column``."""
    slice_ids = np.cumsum(pc.binary_length(batch[column]).to_numpy()) // target_bytes
    for start, end in pairwise([*run_starts(slice_ids), len(batch)]):
        yield batch[start:end]


def slice_texts_by_bytes(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts``, sized to limit the memory used by per-byte arrays."""
    return (
        batch["text"]
        for batch in slice_batch_by_bytes(
            pa.record_batch({"text": texts}), "text", target_bytes
        )
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def join_texts(texts: pa.Array) -> bytes:
    """Concatenate the texts as UTF-8, with ``TEXT_END`` before, between and after them."""
    return bytes([TEXT_END]).join(
        [b"", *texts.cast(pa.large_binary()).to_pylist(), b""]
    )


def text_start_offsets(data: bytes) -> np.ndarray:
    """Return the start offset of each text in a ``join_texts`` buffer, followed by the buffer's end offset."""
    return np.flatnonzero(np.frombuffer(data, np.uint8) == TEXT_END) + 1


def to_code_point_offsets(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in a ``join_texts`` buffer to code point offsets within the containing text."""
    starts = text_start_offsets(data)
    text_starts = starts[np.searchsorted(starts, offsets, "right") - 1]
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    return (
        offsets
        - text_starts
        - (
            np.searchsorted(continuation_offsets, offsets)
            - np.searchsorted(continuation_offsets, text_starts)
        )
    )


def build_translation_table(delimiters: bytes, lower_case: bool = True) -> bytes:
    """Build a translation table for ``Words`` that splits on ``delimiters`` and optionally lowercases ASCII letters."""
    identity = bytes(range(256))
    return (identity.lower() if lower_case else identity).translate(
        bytes.maketrans(delimiters, bytes([_GAP]) * len(delimiters))
    )


WHITESPACE_BYTES = b" \t\n\v\f\r"
WHITESPACE_SPLIT_TABLE = build_translation_table(WHITESPACE_BYTES)
ALPHANUMERIC_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a ``join_texts`` buffer. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, data: bytes, translation_table: bytes) -> "Words":
        translated = data.translate(translation_table)
        is_word_byte = np.frombuffer(translated, np.uint8) < _GAP
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        buffers = [
            counts_to_offsets(ends - starts),
            translated.translate(None, bytes([_GAP, TEXT_END])),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
        )
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts,
            ends,
            np.searchsorted(starts, text_start_offsets(data)),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        vocabulary_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary))[
            self.codes
        ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def hash_ranges(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return an order-sensitive polynomial hash of each ``hashes[start:end]``, in constant time per range."""
    powers = np.cumprod(np.full(len(hashes), _HASH_MULTIPLIER, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes) + 1, pow(_HASH_MULTIPLIER, -1, 2**64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    ).view(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, for consecutive runs of the given lengths."""
    return concat_ranges(np.zeros(len(lengths), np.int64), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def group_into_lists(
    values: np.ndarray | pa.Array, group_ids: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Collect ``values`` into one list per group. ``group_ids`` must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32),
        pa.array(values),
    )
