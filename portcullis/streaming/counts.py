"""Streaming traffic aggregations. Each micro-batch upserts only the counts that changed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from portcullis import schemas
from portcullis.functions import clock
from portcullis.functions.policies import is_blocked
from portcullis.operators import ranking
from portcullis.operators.detection import filter_packets_with_port
from portcullis.operators.lookup import with_country
from portcullis.operators.parsing import parse_packets
from portcullis.operators.reports import TOP_ITEMS
from portcullis.schemas import DATE, INT, LONG, STRING, TIMESTAMP_NTZ
from portcullis.sources.versioned import KeyedTable
from portcullis.streaming.job import StreamJob


def _count_per_slot(
    packets_df: DataFrame, slot_duration: timedelta, key_col: str
) -> DataFrame:
    grouped = packets_df.groupBy(
        clock.slot(col("event_ts"), slot_duration).alias("slot"), key_col
    )
    counts_df = grouped.agg(count("*").alias("hits"))
    return counts_df.withColumn(
        "window_start", clock.slot_start(col("slot"), slot_duration)
    )


class HourlyPolicyCounts(StreamJob):
    """Counts packets per policy in hourly tumbling windows, reading raw log lines."""

    SCHEMA = schemas.columns(
        window_start=TIMESTAMP_NTZ, window_end=TIMESTAMP_NTZ, policy=STRING, hits=LONG
    )
    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(job_dir)
        self.counts = KeyedTable(
            spark, f"{job_dir}/counts", self.SCHEMA, ["window_start", "policy"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        counts_df = _count_per_slot(parse_packets(stream_df), clock.HOUR, "policy")
        return counts_df.withColumn("window_end", col("window_start") + lit(clock.HOUR))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_df)

    def read(self) -> DataFrame:
        """Return the packet count per hour and policy, including the current partial hour."""
        return self.counts.read()


class SlidingTopPorts(StreamJob):
    """Ranks ports in 24-hour sliding windows that start at 00:00, 06:00, 12:00 and 18:00.

    Each packet is counted once, in a six-hour pane. A window's four panes are summed on read.
    """

    SCHEMA = schemas.columns(window_start=TIMESTAMP_NTZ, dpt=INT, hits=LONG)
    PANE = 6 * clock.HOUR
    PANES_PER_WINDOW = 4
    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(job_dir)
        self.panes = KeyedTable(
            spark, f"{job_dir}/panes", self.SCHEMA, ["window_start", "dpt"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _count_per_slot(filter_packets_with_port(stream_df), self.PANE, "dpt")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.panes.upsert(batch_df)

    def read(self, k: int = TOP_ITEMS) -> DataFrame:
        """Return the top ``k`` ports by hits for each non-empty window."""
        window_start = col("window_start") - lit(self.PANE) * col("panes_back")
        window_counts_df = (
            self.panes.read()
            .withColumn("panes_back", explode(lit(list(range(self.PANES_PER_WINDOW)))))
            .groupBy(window_start.alias("window_start"), "dpt")
            .agg(F.sum("hits").alias("hits"))
        )
        return ranking.get_top_k(window_counts_df, "dpt", k, ["window_start"])


class DailyCountryCounts(StreamJob):
    """Counts packets per day and country.

    Each micro-batch is pre-aggregated by source before the lookup join to avoid skew. A
    stream-static join would shuffle every packet from a high-volume source to a single task.
    """

    SCHEMA = schemas.columns(event_date=DATE, country=STRING, hits=LONG, blocked=LONG)

    def __init__(self, spark: SparkSession, job_dir: str, lookup_df: DataFrame):
        super().__init__(job_dir)
        self.counts = KeyedTable(
            spark, f"{job_dir}/counts", self.SCHEMA, ["event_date", "country"]
        )
        self.lookup = lookup_df

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("event_date", "source", is_blocked().alias("blocked"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch{batch_id}"
        if self.counts.last_tag() == tag:
            return
        source_counts_df = batch_df.groupBy("event_date", "source").agg(
            count("*").alias("hits"), count_if("blocked").alias("blocked")
        )
        enriched_df = with_country(source_counts_df, self.lookup)
        totals_df = (
            enriched_df.unionByName(self.read(), allowMissingColumns=True)
            .groupBy(*self.counts.key)
            .agg(
                F.sum("hits").alias("hits"),
                F.sum("blocked").alias("blocked"),
                count("source").alias("new_rows"),
            )
        )
        self.counts.upsert(totals_df.filter(col("new_rows") > 0), tag)

    def read(self) -> DataFrame:
        """Return the total and blocked packet counts per day and country."""
        return self.counts.read()
