"""Versioned output tables that stay readable during rewrites and after interrupted writes.

Each write goes to a new version directory and is committed by creating a marker file next to it::

    plays/v00000001/   plays/_v00000001.full
    plays/v00000002/   plays/_v00000002.load-monday
    plays/v00000003/   plays/_v00000003.load-tuesday
    plays/v00000004/   plays/_v00000004.tier-1-from-v00000002   (compaction of both loads)
    plays/v00000005/   (no marker: an uncommitted write, ignored by readers)

A table consists of its latest full version plus subsequent writes. Incremental loads use tiered compaction, so both
the number of live directories and the write amplification grow logarithmically with the number of loads. A writer
deletes only the paths it created, and only on request. Concurrent writers are not supported.
"""

import re
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playcast.sources.folders import OwnedPaths, create_marker, list_directory

_FULL_WRITE_KIND = "full"
_VERSION_PATTERN = re.compile(r"_?v(\d{8})(?:\..*)?")
_MARKER_PATTERN = re.compile(r"_(v\d{8})\.(full|load-[\w-]+|tier-(\d+)-from-(v\d{8}))")

# Number of recent commit markers retained during cleanup so that replayed loads can be detected.
REMEMBERED_WRITES = 64


class Version(NamedTuple):
    """A committed write that covers all versions from ``first`` through ``name``."""

    name: str
    label: str
    tier: int
    first: str


class VersionLog:
    """Tracks the version directories and commit markers under a table path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._own = OwnedPaths(spark)
        self._idle_since: dict[str, float] = {}

    def committed(self) -> list[Version]:
        """Return all versions that still have a commit marker, oldest first."""
        markers = (
            marker.groups()
            for marker in map(
                _MARKER_PATTERN.fullmatch, list_directory(self.spark, self.path)
            )
            if marker
        )
        return [
            Version(
                name,
                label,
                int(tier or 0),
                "" if label == _FULL_WRITE_KIND else first or name,
            )
            for name, label, tier, first in markers
        ]

    def live(self) -> list[Version]:
        """Return the committed versions that have not been superseded."""
        live_versions: list[Version] = []
        for version in self.committed():
            live_versions = [
                *(earlier for earlier in live_versions if earlier.name < version.first),
                version,
            ]
        return live_versions

    def current(self) -> list[str]:
        """Return the directories that make up the current table snapshot."""
        if not (live_versions := self.live()):
            raise FileNotFoundError(f"Nothing has been published under {self.path}")
        return [f"{self.path}/{version.name}" for version in live_versions]

    def newest(self) -> str:
        """Return the directory of the latest committed version."""
        return self.current()[-1]

    def superseded(self) -> list[str]:
        """Return older directories outside the current snapshot, from any writer, for the owner to clean up."""
        current_folders = self.current()
        names = (
            name
            for name in list_directory(self.spark, self.path)
            if re.fullmatch(r"v\d{8}", name)
        )
        folders = (f"{self.path}/{name}" for name in names)
        return [
            folder
            for folder in folders
            if folder < current_folders[-1] and folder not in current_folders
        ]

    @contextmanager
    def publish(self, label: str = _FULL_WRITE_KIND) -> Iterator[str]:
        """Yield the next version directory and commit it if the block exits without an error."""
        version_matches = filter(
            None, map(_VERSION_PATTERN.fullmatch, list_directory(self.spark, self.path))
        )
        name = (
            f"v{max((int(match[1]) for match in version_matches), default=0) + 1:08d}"
        )
        marker = f"_{name}.{label}"
        if not _MARKER_PATTERN.fullmatch(marker):
            raise ValueError(
                f"A load id may hold only letters, digits, '_' and '-': {label!r}"
            )
        yield self._own.claim(f"{self.path}/{name}")
        create_marker(self.spark, self._own.claim(f"{self.path}/{marker}"))

    def clean_up(self, grace_seconds: float = 0) -> None:
        """Delete directories written by this instance once it has seen them superseded for ``grace_seconds``."""
        now = time.monotonic()
        self._idle_since = {
            folder: self._idle_since.get(folder, now) for folder in self.superseded()
        }
        for folder, idle_since in self._idle_since.items():
            if now - idle_since >= grace_seconds:
                self._own.remove(folder)
        for version in set(self.committed()[:-REMEMBERED_WRITES]) - set(self.live()):
            self._own.remove(f"{self.path}/_{version.name}.{version.label}")


class StoredTable:
    """A Parquet table that supports full overwrites and incremental appends.

    Whenever a tier accumulates ``fan_in`` directories, they are compacted into one directory in the next tier.
    """

    def __init__(self, spark: SparkSession, path: str, fan_in: int = 8):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark = spark
        self.versions = VersionLog(spark, path)
        self.fan_in = fan_in
        self._schema: StructType | None = None

    def exists(self) -> bool:
        return bool(self.versions.committed())

    def read(self) -> DataFrame:
        """Read the committed rows."""
        return self._rows_of(self.versions.current())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored data."""
        self._write(rows, _FULL_WRITE_KIND)
        return self.read()

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Append ``rows`` unless ``load_id`` is already committed, then compact any full tiers."""
        label = f"load-{load_id or uuid.uuid4().hex}"
        if all(label != version.label for version in self.versions.committed()):
            self._write(rows, label)
        while len(tier_versions := self._newest_tier()) >= self.fan_in:
            compacted_df = self._rows_of(
                [f"{self.versions.path}/{version.name}" for version in tier_versions]
            )
            self._write(
                compacted_df,
                f"tier-{tier_versions[0].tier + 1}-from-{tier_versions[0].first}",
            )

    def _newest_tier(self) -> list[Version]:
        """Return the trailing live loads, back to the last full write or version in a higher tier than the latest."""
        tier_versions: list[Version] = []
        for version in reversed(self.versions.live()):
            if version.label == _FULL_WRITE_KIND or (
                tier_versions and version.tier > tier_versions[0].tier
            ):
                break
            tier_versions.append(version)
        return tier_versions[::-1]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*folders)

    def _rows_of(self, folders: Sequence[str]) -> DataFrame:
        return self._scan(folders)

    def _write(self, rows: DataFrame, label: str) -> None:
        with self.versions.publish(label) as folder:
            rows.write.parquet(folder)
        self._schema = rows.schema


class MergedTable(StoredTable):
    """A merge-on-read table with one row per key, whose upsert cost scales with the load rather than the table.

    ``combine`` reduces its input to one row per key and must give the same result when applied in
    stages. It runs on each load, on each compaction, and across all live versions at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
    ):
        super().__init__(spark, path, fan_in)
        self.combine = combine

    def merge(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Upsert ``rows`` unless ``load_id`` is already committed."""
        self.append(self.combine(rows), load_id)

    def _rows_of(self, folders: Sequence[str]) -> DataFrame:
        return self.combine(self._scan(folders))


class PartitionedTable(MergedTable):
    """A merge-on-read table partitioned by the last column of ``schema``, which must be determined by the key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        schema: str,
    ):
        super().__init__(spark, path, combine)
        self._schema = StructType.fromDDL(schema)
        self._column = self._schema.names[-1]
        self._scans: dict[str, DataFrame] = {}

    def read_partitions(self, values: Sequence[int]) -> DataFrame:
        """Read the given partitions without applying ``combine``, so callers can filter by key first."""
        df = self._scan(self.versions.current())
        return df.filter(df[self._column].isin(list(values)))

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        """Union the given directories. Committed directories are immutable, so partition discovery runs once each."""
        reader = self.spark.read.schema(self._schema)
        self._scans |= {
            folder: reader.parquet(folder)
            for folder in folders
            if folder not in self._scans
        }
        self._scans = {
            folder: self._scans[folder]
            for folder in self.versions.current()
            if folder in self._scans
        }
        return reduce(
            DataFrame.unionByName, (self._scans[folder] for folder in folders)
        )

    def _write(self, rows: DataFrame, label: str) -> None:
        with self.versions.publish(label) as folder:
            rows.hint("rebalance", self._column).write.partitionBy(
                self._column
            ).parquet(folder)


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the versioned table at ``path`` with ``rows`` and return the stored data."""
    return StoredTable(rows.sparkSession, path).replace(rows)
