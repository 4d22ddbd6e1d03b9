"""File and directory operations on any Hadoop-compatible file system: HDFS, an object store or a local disk."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SPLIT_BYTES = 128 * 2**20
_DICTIONARY_BYTES_PER_COLUMN = 2**20
_DICTIONARY_BYTES_PER_FILE = 8 * 2**20


def bytes_per_wave(spark: SparkSession) -> int:
    """Return the number of bytes read by one wave of tasks, at one file split per core."""
    return _SPLIT_BYTES * spark.sparkContext.defaultParallelism


def file_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer whose combined Parquet dictionaries fit in the CPU cache, regardless of column count."""
    page_size = min(
        _DICTIONARY_BYTES_PER_COLUMN, _DICTIONARY_BYTES_PER_FILE // len(df.columns)
    )
    return df.write.option("parquet.dictionary.page.size", page_size)


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in any process."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None for remote storage such as HDFS or S3."""
        uri = self._files.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def subfolders(self, pattern: str) -> list[str]:
        """List the names of the immediate subdirectories that match a glob pattern."""
        return self._names(pattern, of_folders=True)

    def files(self, pattern: str) -> list[str]:
        """List the names of the files directly inside this directory that match a glob pattern."""
        return self._names(pattern, of_folders=False)

    def _names(self, pattern: str, of_folders: bool) -> list[str]:
        if not self._files.isDirectory(self._path):
            return []
        glob_filter = self._spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        entries = self._files.listStatus(self._path, glob_filter)
        return [
            entry.getPath().getName()
            for entry in entries
            if entry.isDirectory() == of_folders
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, path: str) -> None:
        """Move the file or directory within the same file system. The target must not exist."""
        target = Location(self._spark, path)
        if target.exists():
            raise FileExistsError(path)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self._path.toString()} to {path}")

    def set_modified(self, unix_seconds: int) -> None:
        self._files.setTimes(self._path, 1000 * unix_seconds, -1)
        if (
            self._files.getFileStatus(self._path).getModificationTime()
            != 1000 * unix_seconds
        ):
            raise OSError(
                f"the file system of {self._path.toString()} cannot set modification times"
            )

    def read_text(self) -> str:
        return self.read().decode()

    def read(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create a new file atomically by writing to a temporary file and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"could not create {self._path.toString()}")


class ManagedFolder(Location):
    """A directory created and owned by this process, which never deletes any other kind."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)


@contextmanager
def appearing_whole(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``folder`` if the block succeeds. ``folder`` must not exist.

    Output is staged in a sibling directory with an underscore prefix, so file readers ignore it.
    """
    parent, separator, name = folder.rstrip("/").rpartition("/")
    staging_dir = ManagedFolder(
        spark, staging_path := f"{parent}{separator}_draft-{uuid.uuid4().hex}"
    )
    try:
        yield f"{staging_path}/{name}"
        Location(spark, f"{staging_path}/{name}").move_to(folder)
    finally:
        staging_dir.remove()
