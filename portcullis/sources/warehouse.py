"""Warehouse tables for a single site: packet history, country lookup and auxiliary tables."""

from pyspark.sql import SparkSession

from portcullis import schemas
from portcullis.sources.dated import DatePartitionedTable
from portcullis.sources.versioned import CountTable, KeyedTable, VersionedTable


class Warehouse:
    """The tables stored under ``root``. Each table is created on its first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.history = DatePartitionedTable(spark, f"{root}/history", schemas.HISTORY)
        self.former_rows = DatePartitionedTable(
            spark, f"{root}/former_rows", schemas.TOMBSTONES
        )
        self.tallies = CountTable(
            spark, f"{root}/tallies", schemas.RUNNING_COUNTS, ["scope", "period"]
        )
        self.lookup = KeyedTable(
            spark, f"{root}/lookup", schemas.LOOKUP, key=["source"]
        )
        self.lookup_log = VersionedTable(
            spark, f"{root}/lookup_log", schemas.LOOKUP_LOG, ["run_no"]
        )
        self.lookup_runs = VersionedTable(
            spark, f"{root}/lookup_runs", schemas.LOOKUP_RUNS
        )
        self.quarantine = VersionedTable(
            spark, f"{root}/quarantine", schemas.QUARANTINE
        )
        self.runs = VersionedTable(spark, f"{root}/runs", schemas.RUNS)
        self.daily_summary = VersionedTable(
            spark, f"{root}/daily_summary", schemas.DAILY_SUMMARY
        )
        self.item_counts = KeyedTable(
            spark, f"{root}/item_counts", schemas.ITEM_COUNTS, key=["dimension", "item"]
        )
        self.source_sketches = KeyedTable(
            spark,
            f"{root}/source_sketches",
            schemas.SOURCE_SKETCHES,
            key=["event_date"],
        )

    def tables(self) -> list[VersionedTable]:
        """Return all tables in the warehouse."""
        return [
            table for table in vars(self).values() if isinstance(table, VersionedTable)
        ]


def get_report_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of published reports at ``path``, partitioned by scope and report name."""
    return VersionedTable(spark, path, schemas.REPORTS, ["scope", "report"])
