"""Atomic outputs: each write goes to a new versioned subdirectory and becomes visible once committed.

An interrupted job leaves an uncommitted subdirectory that readers ignore. A rerun supersedes the
previous output without modifying its files.
"""

import json
import time
import uuid
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from stackwatch.sources.files import Location, ManagedFolder

RETENTION_SETTING = "spark.stackwatch.store.retentionSeconds"

_DEFAULT_RETENTION_SECONDS = 3600
_COMMIT_MARKER = "_sealed.json"


class Version(NamedTuple):
    """A subdirectory that covers the writes numbered ``first`` through ``last``."""

    first: int
    last: int
    path: str


class VersionedFolder:
    """A versioned output directory that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._written: dict[Version, ManagedFolder] = {}
        self._superseded_at: dict[Version, float] = {}

    def current(self) -> list[Version]:
        """Return the committed versions that have not been superseded, oldest first."""
        all_versions = []
        for name in Location(self.spark, self.folder).subfolders("v[0-9]*_[0-9]*_*"):
            first, last, _ = name[1:].split("_", 2)
            all_versions.append(Version(int(first), int(last), f"{self.folder}/{name}"))
        active_versions: list[Version] = []
        for version in sorted(
            all_versions, key=lambda version: (-version.last, version.first)
        ):
            is_superseded = active_versions and version.last >= active_versions[0].first
            if not is_superseded and self._seal(version).exists():
                active_versions.insert(0, version)
        return active_versions

    def require(self, output_name: str) -> list[Version]:
        """Return the current versions, or raise ``FileNotFoundError`` naming ``output_name`` if there are none."""
        versions = self.current()
        if not versions:
            raise FileNotFoundError(f"no saved {output_name} in {self.folder}")
        return versions

    def description(self, version: Version) -> dict[str, Any]:
        return json.loads(self._seal(version).read_text())

    def add(self, metadata: dict[str, Any], write_fn: Callable[[str], None]) -> Version:
        """Append a version without superseding the current ones."""
        version_number = self.next_number()
        return self.commit(version_number, version_number, metadata, write_fn)

    def replace(
        self, metadata: dict[str, Any], write_fn: Callable[[str], None] | None = None
    ) -> Version:
        """Write a version that supersedes all others."""
        return self.commit(0, self.next_number(), metadata, write_fn)

    def commit(
        self,
        first: int,
        last: int,
        metadata: dict[str, Any],
        write_fn: Callable[[str], None] | None,
    ) -> Version:
        """Call ``write_fn`` on a new subdirectory, then write a commit marker containing ``metadata``."""
        version = Version(
            first, last, f"{self.folder}/v{first:06d}_{last:06d}_{uuid.uuid4().hex[:8]}"
        )
        self._written[version] = ManagedFolder(self.spark, version.path)
        if write_fn:
            write_fn(version.path)
        self._seal(version).create_text(json.dumps(metadata, indent=1))
        return version

    def _seal(self, version: Version) -> Location:
        return Location(self.spark, f"{version.path}/{_COMMIT_MARKER}")

    def next_number(self) -> int:
        """Return the next version number.

        Also deletes superseded versions written by this instance, after a retention period that lets readers finish.
        """
        active_versions = self.current()
        now = time.monotonic()
        retention_seconds = float(
            self.spark.conf.get(RETENTION_SETTING, str(_DEFAULT_RETENTION_SECONDS))
        )
        for version in set(self._written) - set(active_versions):
            if now - self._superseded_at.setdefault(version, now) >= retention_seconds:
                self._written.pop(version).remove()
                del self._superseded_at[version]
        return active_versions[-1].last + 1 if active_versions else 0
