"""Rule-based detection of scans, brute-force logins, port surges and beaconing."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lag,
    lit,
    min_by,
    row_number,
    struct,
    trim,
    unix_date,
    when,
    xxhash64,
)

from portcullis.functions import addresses, clock
from portcullis.functions.policies import is_accepted, is_blocked
from portcullis.operators import sieve, timeline
from portcullis.operators.skew import salted_join

# FTP, SSH, Telnet, Remote Desktop and VNC.
LOGIN_PORTS = (21, 22, 23, 3389, 5900)
MIN_SCAN_PORTS = 20
BURST_WINDOW = 5 * clock.MINUTE


def filter_packets_with_port(packets: DataFrame) -> DataFrame:
    """Return the packets that have a destination port."""
    return packets.filter(col("dpt").isNotNull())


def detect_port_scans(
    packets: DataFrame,
    min_ports: int = MIN_SCAN_PORTS,
    max_gap: timedelta = 10 * clock.MINUTE,
) -> DataFrame:
    """Find sessions in which one source probes at least ``min_ports`` distinct ports.

    A gap longer than ``max_gap`` starts a new session.
    """
    probes = filter_packets_with_port(packets)
    spans = timeline.aggregate_slot_spans(probes, ["source"], max_gap)
    session_window = Window.partitionBy("source", "run_start")
    slots = (
        timeline.with_session_start(spans, ["source"], max_gap)
        .select(
            "source",
            "slot",
            col("run_start").alias("start_ts"),
            F.max("end_ts").over(session_window).alias("end_ts"),
            F.sum("packets").over(session_window).alias("packets"),
        )
        .filter(col("packets") >= min_ports)
    )
    ports_per_slot = probes.groupBy(
        "source", clock.slot(col("event_ts"), max_gap).alias("slot"), "dpt"
    ).agg(bool_or(is_accepted()).alias("accepted"))
    session_cols = ("source", "start_ts", "end_ts", "packets")
    return (
        ports_per_slot.join(slots, ["source", "slot"])
        .groupBy(*session_cols, "dpt")
        .agg(bool_or("accepted").alias("accepted"))
        .groupBy(*session_cols)
        .agg(count("*").alias("ports"), count_if("accepted").alias("accepted_ports"))
        .filter(col("ports") >= min_ports)
        .select("source", "start_ts", "end_ts", "ports", "packets", "accepted_ports")
    )


def detect_login_bursts(
    packets: DataFrame,
    min_packets: int = 20,
    window: timedelta = BURST_WINDOW,
    ports: Sequence[int] = LOGIN_PORTS,
) -> DataFrame:
    """Find sources that send at least ``min_packets`` to a login port within ``window``.

    Returns the peak window for each source and port.
    """
    attempts = packets.filter(col("dpt").isin(*ports) & (trim("protocol") == "TCP"))
    counts_per_ts = attempts.groupBy("source", "dpt", "event_ts").agg(
        count("*").alias("packets")
    )
    return (
        timeline.with_lookahead_count(counts_per_ts, ["source", "dpt"], window)
        .groupBy("source", "dpt")
        .agg(
            min_by("event_ts", struct(-col("packets_ahead"), "event_ts")).alias(
                "peak_start"
            ),
            F.max("packets_ahead").alias("peak_packets"),
            F.sum("packets").alias("packets"),
        )
        .filter(col("peak_packets") >= min_packets)
    )


def detect_accepted_after_blocked(
    packets: DataFrame, window: timedelta = clock.HOUR
) -> DataFrame:
    """Find accepted packets whose source was blocked within the preceding ``window``."""
    # Pre-filter: a blocked packet is only relevant if it falls in the same slot as an accepted
    # packet from its source, or in the previous slot.
    slot = clock.slot(col("event_ts"), window)
    slot_key = xxhash64("source", slot)
    previous_slot_key = xxhash64("source", slot - 1)
    bitmap = sieve.build_bitmap(
        packets.filter(is_accepted()), explode(array(slot_key, previous_slot_key))
    )
    counts_per_ts = (
        sieve.filter_bitmap_matches(
            packets.filter(is_accepted() | is_blocked()), slot_key, bitmap
        )
        .groupBy("source", "event_ts")
        .agg(
            count_if(is_blocked()).alias("packets"),
            F.max(when(is_blocked(), col("id"))).alias("blocked_id"),
            bool_or(is_accepted()).alias("any_accepted"),
        )
    )
    with_lookback = timeline.look_back(
        counts_per_ts, ["source"], window, last=["event_ts", "blocked_id"]
    )
    suspicious = with_lookback.filter(col("any_accepted") & (col("packets_before") > 0))
    accepted = packets.filter(is_accepted()).select("id", "source", "event_ts", "dpt")
    return salted_join(accepted, suspicious, ["source", "event_ts"], "inner").select(
        *accepted.columns,
        col("packets_before").alias("blocked_packets"),
        "last_blocked_id",
        col("last_event_ts").alias("last_blocked_ts"),
    )


def detect_subnet_sweeps(
    packets: DataFrame, min_sources: int = 5, prefix_length: int = 24
) -> DataFrame:
    """Find ports probed by at least ``min_sources`` addresses of one subnet on the same day."""
    per_source = (
        filter_packets_with_port(packets)
        .groupBy("source", "event_date", "dpt")
        .agg(
            count("*").alias("packets"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    network = addresses.network(addresses.ip_to_long(col("source")), prefix_length)
    return (
        per_source.withColumn("subnet", network)
        .groupBy("subnet", "event_date", "dpt")
        .agg(
            count("subnet").alias("sources"),
            F.sum("packets").alias("packets"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        .filter(col("sources") >= min_sources)
        .withColumn("subnet", addresses.to_cidr(col("subnet"), prefix_length))
    )


def detect_port_surges(
    packets: DataFrame,
    min_sources: int = 3,
    factor: int = 10,
    baseline_hours: int = clock.HOURS_PER_WEEK,
) -> DataFrame:
    """Find hours in which a port's source count is at least ``factor`` times its trailing average.

    Hours without a full baseline window are excluded.
    """
    hourly = (
        filter_packets_with_port(packets)
        .groupBy("dpt", clock.slot(col("event_ts"), clock.HOUR).alias("hour"))
        .agg(count_distinct("source").alias("sources"))
    )
    baseline_window = (
        Window.partitionBy("dpt").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    first_hour = packets.agg(clock.slot(F.min("event_ts"), clock.HOUR)).scalar()
    return (
        hourly.withColumn(
            "before", coalesce(F.sum("sources").over(baseline_window), lit(0))
        )
        .filter(col("hour") >= first_hour + baseline_hours)
        .filter(col("sources") >= min_sources)
        .filter(col("sources") * baseline_hours >= col("before") * factor)
        .select(
            "dpt",
            clock.slot_start(col("hour"), clock.HOUR).alias("hour_start"),
            "sources",
            (col("before") / baseline_hours).alias("baseline"),
        )
    )


def periodic_sources(
    packets: DataFrame,
    min_gaps: int = 10,
    min_interval: timedelta = timedelta(seconds=30),
    tolerance_percent: int = 10,
    steady_percent: int = 80,
) -> DataFrame:
    """Find beaconing sources, whose gaps between distinct timestamps are mostly near the median.

    Timestamps are bucketed into slots so short that a gap within one can be neither a qualifying
    median nor within tolerance of it. Such gaps are only counted, which with the defaults leaves
    at most 3,200 rows per source and day to sort.
    """
    min_steady_gap = min_interval * (100 - tolerance_percent) / 100
    slots = packets.groupBy("source", clock.slot(col("event_ts"), min_steady_gap)).agg(
        F.min("event_ts").alias("start_ts"),
        F.max("event_ts").alias("end_ts"),
        count_distinct("event_ts").alias("calls"),
    )
    source_window = Window.partitionBy("source")
    gap = col("gap")
    gap_count = col("gaps")
    median = col("median_gap_micros")
    previous_end = lag("end_ts").over(source_window.orderBy("start_ts"))
    # Rank in descending order so that the omitted short gaps do not affect the median's rank.
    is_median = col("from_longest") == floor(gap_count / 2) + 1
    is_steady = (
        F.abs(gap - median) <= median.cast("decimal(20)") * tolerance_percent / 100
    )
    return (
        slots.withColumn("gaps", F.sum("calls").over(source_window) - 1)
        .filter(gap_count >= min_gaps)
        .withColumn("gap", clock.micros_between(previous_end, col("start_ts")))
        .withColumn(
            "from_longest",
            row_number().over(source_window.orderBy(gap.desc_nulls_last())),
        )
        .withColumn(
            "median_gap_micros", F.max(when(is_median, gap)).over(source_window)
        )
        .filter(median >= min_interval // clock.MICROSECOND)
        .groupBy("source", "gaps", "median_gap_micros")
        .agg(count_if(is_steady).alias("steady_gaps"))
        .filter(col("steady_gaps") * 100 >= gap_count * steady_percent)
    )


def detect_persistent_sources(packets: DataFrame, min_days: int = 3) -> DataFrame:
    """Find sources blocked on at least ``min_days`` consecutive days, with their longest streak."""
    day_rank = row_number().over(Window.partitionBy("source").orderBy("event_date"))
    streaks = (
        packets.filter(is_blocked())
        .groupBy("source", "event_date")
        .agg(count("*").alias("packets"))
        .withColumn("streak", unix_date("event_date") - day_rank)
        .groupBy("source", "streak")
        .agg(
            F.min("event_date").alias("start_date"),
            F.max("event_date").alias("end_date"),
            count("*").cast("int").alias("streak_days"),
            F.sum("packets").alias("packets"),
        )
    )
    longest_streak = min_by(
        struct("start_date", "end_date", "streak_days", "packets"),
        struct(-col("streak_days"), "start_date"),
    )
    return (
        streaks.groupBy("source")
        .agg(
            longest_streak.alias("longest"), F.sum("streak_days").alias("blocked_days")
        )
        .select("source", "longest.*", "blocked_days")
        .filter(col("streak_days") >= min_days)
    )
