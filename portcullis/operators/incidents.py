"""Correlation of detector findings into incidents, so that each attack is reviewed once."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence, xxhash64

from portcullis.functions import clock
from portcullis.operators import detection, sieve, timeline
from portcullis.operators.skew import salted_join
from portcullis.sources.scratch import materialize

FINDING_KINDS = ("scans", "bursts", "breaches")


def findings(packets: DataFrame) -> DataFrame:
    """Union the port scan, login burst and accepted-after-blocked detections.

    Returns one ``(source, start_ts, end_ts, kind)`` row per finding.
    """
    scans = detection.detect_port_scans(packets).select(
        "source", "start_ts", "end_ts", lit("scans")
    )
    bursts = detection.detect_login_bursts(packets).select(
        "source",
        "peak_start",
        col("peak_start") + lit(detection.BURST_WINDOW),
        lit("bursts"),
    )
    breaches = detection.detect_accepted_after_blocked(packets).select(
        "source", "last_blocked_ts", "event_ts", lit("breaches")
    )
    return (
        scans.union(bursts).union(breaches).toDF("source", "start_ts", "end_ts", "kind")
    )


def merge_findings(
    findings_df: DataFrame, max_gap: timedelta = clock.HOUR
) -> DataFrame:
    """Merge each source's findings at most ``max_gap`` apart into sessions, with counts by kind.

    Findings that start in the same slot of width ``max_gap`` always share a session. They are
    pre-aggregated, so the rows sorted per source are bounded by the number of slots rather than
    the number of findings.
    """
    slots = findings_df.groupBy("source", clock.slot(col("start_ts"), max_gap)).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        *(count_if(col("kind") == kind).alias(kind) for kind in FINDING_KINDS),
    )
    sessionized = timeline.with_session_start(slots, ["source"], max_gap)
    return timeline.merge_sessions(sessionized, ["source"], *FINDING_KINDS)


def incidents(packets: DataFrame, max_gap: timedelta = clock.HOUR) -> DataFrame:
    """Merge :func:`findings` into incidents and count all of the source's packets during each.

    No slot overlaps two incidents of the same source, so packets are matched to incidents with a
    salted equi-join on source and slot.
    """
    merged = materialize(merge_findings(findings(packets), max_gap), "incidents")
    start_slot, end_slot, event_slot = (
        clock.slot(col(ts), max_gap) for ts in ("start_ts", "end_ts", "event_ts")
    )
    incident_slots = merged.withColumn("slot", explode(sequence(start_slot, end_slot)))
    packet_slots = packets.select("source", "event_ts", event_slot.alias("slot"), "id")
    bitmap_key = xxhash64("source", "slot")
    candidates = sieve.filter_bitmap_matches(
        packet_slots, bitmap_key, sieve.build_bitmap(incident_slots, bitmap_key)
    )
    return (
        salted_join(candidates, incident_slots, ["source", "slot"], "inner")
        .filter(col("event_ts").between(col("start_ts"), col("end_ts")))
        .groupBy(merged.columns)
        .agg(count("*").alias("packets"))
    )
