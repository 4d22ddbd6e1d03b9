"""Resolve Hadoop URIs to PyArrow file systems, which tasks need to open files on executors."""

import sys
from urllib.parse import urlsplit

from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# URI schemes that differ between Hadoop and PyArrow.
_HADOOP_TO_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to its PyArrow equivalent."""
    parts = urlsplit(uri)
    if parts.scheme not in _HADOOP_TO_ARROW_SCHEMES:
        return uri
    host = (
        parts.netloc.replace(".blob.core.", ".dfs.core.")
        if parts.scheme.startswith("wasb")
        else parts.netloc
    )
    return parts._replace(
        scheme=_HADOOP_TO_ARROW_SCHEMES[parts.scheme], netloc=host
    ).geturl()


def resolve_arrow_location(uri: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a URI. Credentials come from the environment, not the Hadoop config."""
    try:
        return FileSystem.from_uri(to_arrow_uri(uri))
    except (OSError, ValueError) as error:
        raise OSError(f"PyArrow cannot open {uri}: {error}") from error


def arrow_finds(uri: str) -> bool:
    """Return whether the file or directory exists and is accessible to PyArrow."""
    try:
        fs, path = resolve_arrow_location(uri)
        return fs.get_file_info(path).type != FileType.NotFound
    except OSError:
        return False
