"""Versioned Parquet tables with atomic writes.

Plain Parquet has no transactions, so every write goes to its own directory and is committed only
once Spark has written the ``_SUCCESS`` marker there::

    lookup/version=000001-base/          full snapshot
    lookup/version=000002-delta/         appended rows
    lookup/version=000003-delta-batch7/  appended rows, with a tag later writes inherit or override
    lookup/version=000004-from2-batch7/  compaction of versions 2 and 3
    lookup/version=000005-redo2-batch7/  rewrite of the same range without the deleted rows

Readers walk back from the latest committed version and skip superseded ones. Existing directories
are immutable, so a failed write leaves the table intact and a job can overwrite the table it is
reading. Concurrent writers are not supported.
"""

import math
import re
from collections.abc import Callable, Sequence
from string import ascii_lowercase
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, substring_index
from pyspark.sql.types import StructType

from portcullis import schemas
from portcullis.sources import files

_VERSION_DIR_PATTERN = re.compile(
    r"version=(\d+)-(base|delta|from\d+|redo\d+)(?:-(\w+))?"
)

# A filter pushed down to the scan, so unneeded rows are dropped before versions are combined.
RowFilter = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class Version(NamedTuple):
    """The directory of a single write, covering versions ``first`` through ``number``."""

    number: int
    first: int
    is_merge: bool
    tag: str | None
    path: str


class VersionedTable:
    """A table that supports append and overwrite. It reads as empty until the first write."""

    MAX_DELTAS = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)

    def read(self, row_filter: RowFilter = _identity) -> DataFrame:
        """Return the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._combine(self._live(), row_filter).select(*self.schema.names)

    def append(
        self, rows: DataFrame, tag: str | None = None, arranged: bool = False
    ) -> None:
        """Append ``rows``, conformed to the table schema. Compact first if there are many deltas.

        Set ``arranged`` to skip the rebalance if the rows are already distributed by partition.
        """
        live_versions = self._live()
        if len(live_versions) > self.MAX_DELTAS:
            # Size-tiered compaction: rewrite a version only once later ones add up to its size.
            sizes = [files.size(self.spark, version.path) for version in live_versions]
            merge_starts = (
                i
                for i in range(len(live_versions) - 1)
                if sizes[i] <= sum(sizes[i + 1 :])
            )
            self._merge(live_versions[next(merge_starts, -2) :])
        self._write(rows, "delta", tag, arranged)

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, "base", tag)

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition columns: one task per small partition, many per skewed one."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows matching ``keys``, rewriting only from the first affected version on."""
        live_versions = self._live()
        matched_df = self._scan(live_versions).join(keys, keys.columns, "left_semi")
        if first_affected := matched_df.agg(F.min("version")).first()[0]:
            to_rewrite = [
                version for version in live_versions if version.number >= first_affected
            ]
            remaining_df = self._combine(to_rewrite).join(
                keys, keys.columns, "left_anti"
            )
            self._write(remaining_df, f"redo{to_rewrite[0].first}", None)

    def compact(self) -> None:
        """Compact all live versions into one without changing the table's contents."""
        if len(live_versions := self._live()) > 1:
            self._merge(live_versions)

    def last_write(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max((version.number for version in self._live()), default=0)

    def last_tag(self) -> str | None:
        """Return the latest committed tag, which jobs use to track their progress."""
        return next((version.tag for version in reversed(self._live())), None)

    def changes_since(self, since_version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the versions added and those superseded since ``since_version``."""
        # Compaction changes no data, so one that directly follows can be left out of the diff.
        for version in self._versions():
            if (
                version.is_merge
                and version.number == since_version + 1
                and self._is_finished(version)
            ):
                since_version = version.number
        previous = set(self._live(up_to=since_version))
        current = set(self._live())
        if since_version and since_version not in {
            version.number for version in previous
        }:
            raise FileNotFoundError(
                f"version {since_version} of {self.path} was removed too early"
            )
        return self._scan(sorted(current - previous)), self._scan(
            sorted(previous - current)
        )

    def superseded_folders(self) -> list[str]:
        """Return the directories that new readers no longer need, for storage cleanup."""
        live_versions = self._live()
        latest_number = self.last_write()
        return [
            v.path
            for v in self._versions()
            if v.number < latest_number and v not in live_versions
        ]

    def _versions(self) -> list[Version]:
        versions = []
        for dir_name in files.list_names(self.spark, self.path):
            if match := _VERSION_DIR_PATTERN.fullmatch(dir_name):
                number, kind, tag = match.groups()
                first = {"base": 0, "delta": number}.get(
                    kind, kind.lstrip(ascii_lowercase)
                )
                is_merge = kind.startswith("from")
                path = f"{self.path}/{dir_name}"
                versions.append(Version(int(number), int(first), is_merge, tag, path))
        return sorted(versions)

    def _is_finished(self, version: Version) -> bool:
        return files.exists(self.spark, f"{version.path}/_SUCCESS")

    def _live(self, up_to: float = math.inf) -> list[Version]:
        live_versions = []
        for version in reversed(self._versions()):
            if version.number <= up_to and self._is_finished(version):
                live_versions.append(version)
                up_to = version.first - 1
        return live_versions[::-1]

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        """Read the raw rows of ``versions``, adding a numeric ``version`` column."""
        schema = schemas.columns(self.schema, version=schemas.STRING)
        if versions:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            rows = reader.parquet(*(version.path for version in versions))
        else:
            rows = self.spark.range(0).limit(0).select().to(schema)
        version_number = substring_index("version", "-", 1).cast("long")
        return rows.select(*self.schema.names, version_number.alias("version"))

    def _combine(
        self, versions: Sequence[Version], row_filter: RowFilter = _identity
    ) -> DataFrame:
        return row_filter(self._scan(versions))

    def _merge(self, versions: Sequence[Version]) -> None:
        self._write(self._combine(versions), f"from{versions[0].first}", None)

    def _next_number(self) -> int:
        return max((version.number for version in self._versions()), default=0) + 1

    def _write(
        self, rows: DataFrame, kind: str, tag: str | None, arranged: bool = False
    ) -> None:
        version_number = self._next_number()
        tag = tag or self.last_tag()
        dir_name = f"version={version_number:06d}-{kind}" + (f"-{tag}" if tag else "")
        if not _VERSION_DIR_PATTERN.fullmatch(dir_name):
            raise ValueError(
                f"a tag may hold only letters, digits and underscores: {tag!r}"
            )
        rows = rows.to(self.schema)
        writer = (rows if arranged else self.arrange(rows)).write.partitionBy(
            *self.partition_by
        )
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{self.path}/{dir_name}", compression="zstd")


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads return the latest row for each key. Key comparison is null-safe.
    """

    # Keys are many times larger in memory than on disk, which Spark's broadcast threshold ignores.
    MAX_BROADCAST_BYTES = 128 * 1024

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by)
        self.key = list(key)

    def read_marking_last_write(self, flag_col: str) -> DataFrame:
        """Like :meth:`read`, with a boolean column that flags rows from the latest write."""
        is_latest = col("version") == self.last_write()
        return (
            self._combine(self._live()).withColumn(flag_col, is_latest).drop("version")
        )

    def upsert(self, rows: DataFrame, tag: str | None = None) -> None:
        """Insert or update ``rows``, which must be unique per key."""
        self.append(rows, tag)

    def _combine(
        self, versions: Sequence[Version], row_filter: RowFilter = _identity
    ) -> DataFrame:
        base_df = row_filter(self._scan(versions[:1])).alias("base")
        if len(versions) <= 1:
            return base_df
        changes_df = row_filter(self._scan(versions[1:])).alias("changes")
        join_condition = [
            col(f"base.{k}").eqNullSafe(col(f"changes.{k}")) for k in self.key
        ]
        changed_bytes = sum(
            files.size(self.spark, version.path) for version in versions[1:]
        )
        can_broadcast = changed_bytes <= self.MAX_BROADCAST_BYTES
        unchanged_df = base_df.join(
            changes_df if can_broadcast else changes_df.hint("merge"),
            join_condition,
            "left_anti",
        )
        if len(versions) > 2:
            latest_row = max_by(struct(*changes_df.columns), "version").alias("newest")
            changes_df = (
                changes_df.groupBy(*self.key).agg(latest_row).select("newest.*")
            )
        return unchanged_df.unionByName(changes_df)


class CountTable(VersionedTable):
    """A table that sums ``hits`` grouped by all other columns, dropping groups that sum to zero."""

    def add(self, rows: DataFrame, tag: str | None = None) -> None:
        """Apply the ``hits`` of ``rows`` as signed increments."""
        self.append(self._summed(rows), tag)

    def _summed(self, rows: DataFrame) -> DataFrame:
        key = [name for name in self.schema.names if name != "hits"]
        return (
            rows.groupBy(key).agg(F.sum("hits").alias("hits")).filter(col("hits") != 0)
        )

    def _combine(
        self, versions: Sequence[Version], row_filter: RowFilter = _identity
    ) -> DataFrame:
        return self._summed(row_filter(self._scan(versions)))
