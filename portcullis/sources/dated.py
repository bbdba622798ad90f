"""A date-partitioned table whose old partitions can be dropped without rewriting the rest."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from portcullis.functions.clock import date_literal
from portcullis.sources import files
from portcullis.sources.versioned import Version, VersionedTable

# Approximate number of rows that a task can sort by date without spilling to disk.
ROWS_PER_SORT = 1_500_000
MIN_MEAN_FILE_ROWS = 5_000
_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


@contextmanager
def _with_min_scan_partitions(spark: SparkSession, splits: int) -> Iterator[None]:
    """Temporarily raise the minimum number of file scan partitions to ``splits``."""
    previous_value = spark.conf.get(_SPLITS_SETTING, None)
    if splits <= int(previous_value or spark.sparkContext.defaultParallelism):
        yield
        return
    spark.conf.set(_SPLITS_SETTING, splits)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SPLITS_SETTING)
        else:
            spark.conf.set(_SPLITS_SETTING, previous_value)


class RetentionCutoff(NamedTuple):
    """The ``count``-th cutoff, hiding dates before ``first_kept`` in versions below ``version``."""

    count: int
    version: int
    first_kept: date


class DatePartitionedTable(VersionedTable):
    """A table tagged with its latest retention cutoff, so reads prune expired partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema, ["event_date"])

    def copy_from(self, df: DataFrame) -> None:
        """Overwrite the table like :meth:`replace`, from a source table that is cheap to rescan.

        Logs tend to be stored roughly in time order, so the rows are shuffled only if writing
        them with their existing partitioning would produce many small files.
        """
        row_count = df.count()
        with _with_min_scan_partitions(self.spark, row_count // ROWS_PER_SORT + 1):
            file_count = (
                df.select(spark_partition_id(), "event_date").distinct().count()
            )
            self._write(
                df, "base", None, arranged=row_count >= file_count * MIN_MEAN_FILE_ROWS
            )

    def retirement(self) -> RetentionCutoff:
        """Return the latest retention cutoff; its ``count`` is 0 if none has been applied."""
        count, version, date_ordinal = map(int, (self.last_tag() or "0_0_1").split("_"))
        return RetentionCutoff(count, version, date.fromordinal(date_ordinal))

    def retire_before(self, cutoff_date: date) -> None:
        """Expire stored rows dated before ``cutoff_date``. Rows backfilled later are kept."""
        cutoff = self.retirement()
        if cutoff_date < cutoff.first_kept:
            raise ValueError(f"the days before {cutoff.first_kept} are already retired")
        tag = f"{cutoff.count + 1}_{self._next_number()}_{cutoff_date.toordinal()}"
        self._write(self._scan([]), "delta", tag)

    def superseded_folders(self) -> list[str]:
        """Return the directories of superseded versions and of expired partitions in live ones."""
        cutoff = self.retirement()
        expired_partitions = [
            f"{version.path}/{name}"
            for version in self._live()
            if version.number < cutoff.version
            for name in files.list_names(self.spark, version.path)
            if "event_date=0" < name < f"event_date={cutoff.first_kept}"
        ]
        return super().superseded_folders() + expired_partitions

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        df = super()._scan(versions)
        cutoff = self.retirement()
        is_retained = col("event_date") >= date_literal(cutoff.first_kept)
        return (
            df.filter(is_retained | (col("version") > cutoff.version))
            if cutoff.count
            else df
        )
