"""Streaming jobs that track per-source state across micro-batches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from portcullis import schemas
from portcullis.functions import clock
from portcullis.functions.policies import is_blocked
from portcullis.operators import timeline
from portcullis.operators.detection import MIN_SCAN_PORTS, filter_packets_with_port
from portcullis.operators.history import filter_to_matching_days
from portcullis.schemas import DATE, INT, LONG, STRING, TIMESTAMP_NTZ
from portcullis.sources.scratch import Steps, temporary
from portcullis.sources.versioned import KeyedTable, VersionedTable
from portcullis.streaming.job import StreamJob

SOURCE_DATE_KEY = ["source", "event_date"]


class SessionizationJob(StreamJob):
    """Groups each source's packets into sessions with no inactivity gap longer than ``max_gap``.

    Spark's ``session_window`` would have to drop late rows or rewrite all sessions with each batch.
    Instead, sessions are stored split at midnight, so a batch reads only the affected dates. Each
    batch is aggregated into time spans, which are merged with nearby stored spans. A stored span
    that is merged into an earlier one is tombstoned by setting its packet count to zero.
    """

    SCHEMA = schemas.columns(
        source=STRING,
        event_date=DATE,
        start_ts=TIMESTAMP_NTZ,
        end_ts=TIMESTAMP_NTZ,
        packets=LONG,
        blocked=LONG,
    )

    def __init__(
        self, spark: SparkSession, job_dir: str, max_gap: timedelta = 30 * clock.MINUTE
    ):
        super().__init__(job_dir)
        key_cols = [*SOURCE_DATE_KEY, "start_ts"]
        self.sessions = KeyedTable(
            spark, f"{job_dir}/sessions", self.SCHEMA, key_cols, ["event_date"]
        )
        self.max_gap = max_gap

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        event_date = col("event_ts").cast("date").alias("event_date")
        return stream_df.select(
            "source", event_date, "event_ts", is_blocked().alias("blocked")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch{batch_id}"
        if self.sessions.last_tag() == tag:
            return
        blocked_count = count_if("blocked").alias("blocked")
        spans_df = timeline.aggregate_slot_spans(
            batch_df, SOURCE_DATE_KEY, self.max_gap, blocked_count
        )
        with temporary(spans_df, "spans") as incoming_df, temporary(
            self._runs(incoming_df), "runs"
        ) as sessionized_df:
            merged_df = timeline.merge_sessions(
                sessionized_df, SOURCE_DATE_KEY, "packets", "blocked"
            )
            superseded_df = sessionized_df.filter(
                col("stored") & (col("start_ts") > col("run_start"))
            )
            tombstones_df = superseded_df.withColumn("packets", lit(0)).select(
                *merged_df.columns
            )
            self.sessions.upsert(merged_df.unionByName(tombstones_df), tag)

    def _runs(self, incoming_df: DataFrame) -> DataFrame:
        stored_df = self._stored_near(incoming_df).withColumn("stored", lit(True))
        spans_df = incoming_df.unionByName(stored_df, allowMissingColumns=True)
        return timeline.with_session_start(spans_df, SOURCE_DATE_KEY, self.max_gap)

    def _stored_near(self, incoming_df: DataFrame) -> DataFrame:
        gap = lit(self.max_gap)
        bounds_df = incoming_df.groupBy(SOURCE_DATE_KEY).agg(
            (F.min("start_ts") - gap).alias("earliest"),
            (F.max("end_ts") + gap).alias("latest"),
        )
        overlaps_bounds = (col("end_ts") >= col("earliest")) & (
            col("start_ts") <= col("latest")
        )
        stored_df = self.sessions.read(
            lambda df: filter_to_matching_days(df, incoming_df)
        ).filter("packets > 0")
        return (
            stored_df.join(bounds_df, SOURCE_DATE_KEY)
            .filter(overlaps_bounds)
            .drop("earliest", "latest")
        )

    def read(self) -> DataFrame:
        """Return all sessions, including those that are still open."""
        spans_df = self.sessions.read().filter("packets > 0")
        sessionized_df = timeline.with_session_start(spans_df, ["source"], self.max_gap)
        return timeline.merge_sessions(sessionized_df, ["source"], "packets", "blocked")


class ScanAlertJob(StreamJob):
    """Emits a single alert as soon as a source has probed ``min_ports`` distinct ports in a day.

    Probed ports are recorded only until the alert fires, so state stays below ``min_ports`` rows
    per source and day. Both writes skip existing rows, which makes replays idempotent.
    """

    ALERT = schemas.columns(source=STRING, event_date=DATE, ports_at_alert=LONG)
    PROBE = schemas.columns(source=STRING, event_date=DATE, dpt=INT)

    def __init__(
        self, spark: SparkSession, job_dir: str, min_ports: int = MIN_SCAN_PORTS
    ):
        super().__init__(job_dir)
        self.alerts = VersionedTable(
            spark, f"{job_dir}/alerts", self.ALERT, ["event_date"]
        )
        self.probes = VersionedTable(
            spark, f"{job_dir}/probes", self.PROBE, ["event_date"]
        )
        self.min_ports = min_ports

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_packets_with_port(stream_df).select(*self.PROBE.names)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with Steps("probes") as steps:
            probes_df = steps.next(batch_df.distinct())
            incoming_df = steps.next(self._unalerted(probes_df, probes_df))
            same_day_probes_df = filter_to_matching_days(
                self.probes.read(), incoming_df
            )
            stored_df = same_day_probes_df.join(
                incoming_df, SOURCE_DATE_KEY, "left_semi"
            )
            grouped = incoming_df.unionByName(stored_df).groupBy(SOURCE_DATE_KEY)
            port_counts_df = grouped.agg(count_distinct("dpt").alias("ports_at_alert"))
            self.alerts.append(
                port_counts_df.filter(col("ports_at_alert") >= self.min_ports)
            )
            new_probes_df = incoming_df.join(stored_df, self.PROBE.names, "left_anti")
            self.probes.append(self._unalerted(new_probes_df, incoming_df))

    def _unalerted(self, probes_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return probes_df.join(
            filter_to_matching_days(self.read(), incoming_df),
            SOURCE_DATE_KEY,
            "left_anti",
        )

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self.alerts.read()
