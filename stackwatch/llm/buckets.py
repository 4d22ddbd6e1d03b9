"""Shuffle data into numbered buckets of bounded size and process each bucket as a whole.

With a record for every word or every few bytes of a corpus, one Spark row per record would cost several times the
record itself. Such records are shuffled as NumPy structured arrays, packed into one binary value per bucket.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwatch.llm.batches import map_batches, run_starts, mix64
from stackwatch.llm.plumbing import get_shuffle_partitions

BUCKET_BYTES_CONF_KEY = "spark.stackwatch.corpus.bucketBytes"
PACKET_SCHEMA = "bucket long, packet binary"

_DEFAULT_BUCKET_BYTES = 24 * 2**20
_SIZE_BYTES = 4


def compute_bucket_count(spark: SparkSession, n_bytes: float) -> int:
    """Return the number of buckets needed for ``n_bytes``, rounded up to a multiple of the shuffle partition count."""
    n_partitions = get_shuffle_partitions(spark)
    bucket_bytes = int(
        spark.conf.get(BUCKET_BYTES_CONF_KEY, str(_DEFAULT_BUCKET_BYTES))
    )
    return n_partitions * max(1, math.ceil(n_bytes / bucket_bytes / n_partitions))


def each_bucket(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], ddl: str
) -> DataFrame:
    """Group rows by ``bucket`` and apply ``func`` to each group. It yields its output rows as dicts of columns."""

    def split_by_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            bucket_ids = batch["bucket"].to_numpy()
            for start, end in pairwise([*run_starts(bucket_ids), len(batch)]):
                yield bucket_ids[start], batch[start:end]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, group in groupby(split_by_bucket(batches), itemgetter(0)):
            yield from func(pa.concat_batches([batch for _, batch in group]))

    n_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = df.repartitionById(
        n_partitions, F.pmod("bucket", F.lit(n_partitions)).cast("int")
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("bucket"), process_partition, ddl
    )


@dataclass(frozen=True)
class Packing:
    """Hash-partitions and serializes records of one ``dtype``. Set ``compressed`` for records of small numbers."""

    dtype: np.dtype
    n_buckets: int
    compressed: bool = False

    @classmethod
    def sized(
        cls,
        spark: SparkSession,
        dtype: np.dtype,
        n_records: float,
        compressed: bool = False,
    ) -> "Packing":
        return cls(
            dtype, compute_bucket_count(spark, n_records * dtype.itemsize), compressed
        )

    def pack(self, records: np.ndarray, keys: np.ndarray) -> dict:
        """Serialize records into ``PACKET_SCHEMA`` columns, assigning records with equal keys to the same bucket."""
        bucket_ids = (mix64(keys) % np.uint64(self.n_buckets)).astype(
            np.min_scalar_type(self.n_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        bucket_starts = run_starts(bucket_ids[order])
        offsets = np.r_[bucket_starts, len(order)] * self.dtype.itemsize
        payload = records.take(order).view(np.uint8)
        if self.compressed:
            packets = [
                _compress_records(payload[start:end], self.dtype.itemsize)
                for start, end in pairwise(offsets)
            ]
        else:
            buffers = [None, *map(pa.py_buffer, (offsets, payload))]
            packets = pa.Array.from_buffers(
                pa.large_binary(), len(bucket_starts), buffers
            )
        return {"bucket": bucket_ids[order[bucket_starts]], "packet": packets}

    def each_bucket(
        self,
        packets_df: DataFrame,
        func: Callable[[np.ndarray], Iterable[dict]],
        ddl: str = PACKET_SCHEMA,
    ) -> DataFrame:
        """Deserialize each bucket and apply ``func`` to its records. Record order is not guaranteed."""

        def process_bucket(batch: pa.RecordBatch) -> Iterable[dict]:
            packets = batch["packet"].to_pylist()
            payload = b"".join(
                (
                    _decompress_records(packet, self.dtype.itemsize)
                    if self.compressed
                    else packet
                )
                for packet in packets
            )
            return func(np.frombuffer(payload, self.dtype))

        return each_bucket(packets_df, process_bucket, ddl)


def _compress_records(payload: np.ndarray, record_size: int) -> bytes:
    """Transpose records into byte planes and compress them with zstd.

    Grouping bytes by their position in the record turns rarely changing bytes into long runs.
    """
    byte_planes = payload.reshape(-1, record_size).T.tobytes()
    return len(byte_planes).to_bytes(_SIZE_BYTES) + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _decompress_records(packet: bytes, record_size: int) -> bytes:
    byte_planes = pa.decompress(
        packet[_SIZE_BYTES:], int.from_bytes(packet[:_SIZE_BYTES]), "zstd"
    )
    return np.frombuffer(byte_planes, np.uint8).reshape(record_size, -1).T.tobytes()


def make_structured_array(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields. Omitted fields are zero-filled."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def coalesce_arrays(
    arrays: Iterable[np.ndarray], min_size: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into chunks of at least ``min_size`` elements. The last chunk may be smaller."""
    buffer, n_buffered = [], 0
    for array in arrays:
        buffer = [*buffer, array]
        n_buffered = n_buffered + len(array)
        if n_buffered >= min_size:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)
