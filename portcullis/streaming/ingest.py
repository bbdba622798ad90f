"""Streaming ingestion jobs for the packet history and the country lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from portcullis import schemas
from portcullis.functions import countries
from portcullis.operators.history import filter_to_matching_minutes
from portcullis.operators.lookup import get_latest_labels
from portcullis.operators.parsing import parse_packets
from portcullis.plans import load
from portcullis.plans.lookup_upkeep import Resolver
from portcullis.schemas import DATE, LONG, STRING, TIMESTAMP_NTZ
from portcullis.sources.scratch import temporary
from portcullis.sources.versioned import KeyedTable, VersionedTable
from portcullis.sources.warehouse import Warehouse
from portcullis.streaming.job import StreamJob


class ExportIngestJob(StreamJob):
    """Ingests each export file once on arrival, using the same logic as the batch load."""

    def __init__(self, warehouse: Warehouse, resolver: Resolver):
        super().__init__(f"{warehouse.root}/ingest")
        self.warehouse = warehouse
        self.resolve = resolver

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        load.load_lines(self.warehouse, batch_df, self.resolve)


class LookupUpsertJob(StreamJob):
    """Upserts the latest registry response for each address into the lookup table.

    Addresses resolved outside this stream are never updated. For the others, the lookup records
    which response was applied, so an older response that arrives out of order is ignored.
    """

    def __init__(
        self, job_dir: str, lookup_table: KeyedTable, country_codes: DataFrame
    ):
        super().__init__(job_dir)
        self.lookup = lookup_table
        self.country_codes = country_codes

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = get_latest_labels(batch_df, self.country_codes).alias("new")
        is_newer = struct("new.answered_at", "new.response_id") > struct(
            "stored.answered_at", "stored.response_id"
        )
        needs_lookup = countries.needs_lookup(col("stored.country"))
        should_upsert = when(
            col("stored.response_id").isNull(), needs_lookup
        ).otherwise(is_newer)
        joined_df = updates_df.join(
            self.lookup.read().alias("stored"), "source", "left"
        )
        self.lookup.upsert(joined_df.filter(should_upsert).select("new.*"))

    def read(self) -> DataFrame:
        """Return the lookup table with the ``response_id`` that each country came from."""
        return self.lookup.read().select("source", "country", "response_id")


class LookupRequestJob(StreamJob):
    """Requests a country lookup exactly once for each source missing from ``lookup_df``.

    The request table doubles as the deduplication state. A streaming ``dropDuplicates`` would
    shuffle every packet from a high-volume source to a single task.
    """

    SCHEMA = schemas.columns(source=STRING, file_name=STRING, line_no=LONG)

    def __init__(self, spark: SparkSession, job_dir: str, lookup_df: DataFrame):
        super().__init__(job_dir)
        self.requests = VersionedTable(spark, f"{job_dir}/requests", self.SCHEMA)
        self.lookup = lookup_df

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_packets(stream_df).to(self.SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        sources_df = (
            batch_df.groupBy("source", "file_name")
            .agg(F.min("line_no").alias("line_no"))
            .groupBy("source")
            .agg(F.min(struct("file_name", "line_no")).alias("first"))
        )
        known_df = self.lookup.select("source").unionByName(
            self.read().select("source")
        )
        self.requests.append(
            sources_df.join(known_df, "source", "left_anti").select("source", "first.*")
        )

    def read(self) -> DataFrame:
        """Return one row per requested source, with the file and line number of one of its packets.

        ``line_no`` is null if the stream has no line numbers, as with a plain text file source.
        """
        return self.requests.read()


class LineDeduplicationJob(StreamJob):
    """Deduplicates packet lines, no matter how often or how late they are redelivered.

    Duplicates share a timestamp, so a batch is compared only with stored rows in the same minutes.
    """

    SCHEMA = schemas.columns(
        line=STRING, event_ts=TIMESTAMP_NTZ, source=STRING, event_date=DATE
    )

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(job_dir)
        self.lines = VersionedTable(
            spark, f"{job_dir}/lines", self.SCHEMA, ["event_date"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_packets(stream_df).select(*self.SCHEMA.names)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary(batch_df.distinct(), "lines") as incoming_df:
            stored_df = filter_to_matching_minutes(self.lines.read(), incoming_df)
            self.lines.append(
                incoming_df.join(stored_df, self.SCHEMA.names, "left_anti")
            )

    def read(self) -> DataFrame:
        """Return all distinct packet lines with their timestamp and source."""
        return self.lines.read().drop("event_date")
