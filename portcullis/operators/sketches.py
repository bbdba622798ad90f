"""Approximate aggregates using Spark's mergeable sketches. Tasks shuffle bounded-size state, not rows."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from portcullis.functions import clock
from portcullis.operators.detection import filter_packets_with_port
from portcullis.operators.reports import get_date_range, named_hosts

# Log2 of the sketch sizes. Both give a standard error of about 1%.
THETA_LG_ENTRIES = 13
HLL_LG_REGISTERS = 14
RATE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_sources_per_port(packets: DataFrame) -> DataFrame:
    """Return the exact packet count and approximate distinct source count per port.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect the estimate.
    """
    approx_sources = theta_sketch_estimate(
        theta_sketch_agg(xxhash64("source"), THETA_LG_ENTRIES)
    )
    per_port = filter_packets_with_port(packets).groupBy("dpt")
    return per_port.agg(
        count("*").alias("packets"), approx_sources.alias("approx_sources")
    )


def build_daily_source_sketches(packets: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of the sources per day, at most 16 KB each."""
    sketch = hll_sketch_agg(xxhash64("source"), HLL_LG_REGISTERS)
    return packets.groupBy("event_date").agg(sketch.alias("sketch"))


def merge_daily_sketches(
    new_sketches: DataFrame, stored_sketches: DataFrame
) -> DataFrame:
    """Merge each daily sketch in ``new_sketches`` with the stored sketch for that day, if any."""
    joined = new_sketches.join(
        stored_sketches.withColumnRenamed("sketch", "stored"), "event_date", "left"
    )
    merged_sketch = coalesce(hll_union("sketch", "stored"), "sketch")
    return joined.select("event_date", merged_sketch.alias("sketch"))


def estimate_rolling_sources(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct sources from daily sketches."""
    calendar = get_date_range(sketches).select(
        clock.explode_date_range(col("start_date"), col("end_date"))
    )
    frame_starts = {
        "day_sources": 0,
        "week_sources": 1 - clock.DAYS_PER_WEEK,
        "total_sources": Window.unboundedPreceding,
    }
    merged_sketch = hll_union_agg("sketch")
    date_window = Window.orderBy("event_date")
    estimates = (
        hll_sketch_estimate(
            merged_sketch.over(date_window.rowsBetween(start, 0))
        ).alias(name)
        for name, start in frame_starts.items()
    )
    return calendar.join(sketches, "event_date", "left").select(
        "event_date", *estimates
    )


def estimate_frequent_hostnames(
    packets: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find the hostnames that account for at least ``min_share`` of the packets with a hostname.

    The result may include false positives, but none below half of ``min_share``. The sketch tracks
    enough items to keep each count's error below a quarter of ``min_share``.
    """
    share_threshold = 0.75 * min_share
    most_frequent = call_function(
        "approx_top_k",
        col("hostname"),
        lit(math.ceil(1 / share_threshold)),
        lit(math.ceil(20 / min_share)),
    )
    return (
        named_hosts(packets)
        .agg(most_frequent.alias("names"), count("*").alias("named_packets"))
        .select(inline("names").alias("hostname", "approx_hits"), "named_packets")
        .filter(col("approx_hits") >= col("named_packets") * share_threshold)
    )


def estimate_source_rate_quantiles(
    packets: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate quantiles of packets per source per minute by policy, with rank error 1/``accuracy``."""
    quantiles = percentile_approx("rate", list(RATE_QUANTILES.values()), accuracy)
    return (
        packets.groupBy("policy", "source", clock.slot(col("event_ts"), clock.MINUTE))
        .agg(count("*").alias("rate"))
        .groupBy("policy")
        .agg(
            count("*").alias("source_minutes"),
            F.max("rate").alias("max_rate"),
            *(quantiles[i].alias(name) for i, name in enumerate(RATE_QUANTILES)),
        )
    )


def estimate_period_overlap(packets: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of sources for every pair of periods.

    The self-join runs on per-period sketches only, pairing each period with those that sort after it.
    """
    source_sketch = theta_sketch_agg(xxhash64("source"), THETA_LG_ENTRIES)
    periods = packets.groupBy("period").agg(source_sketch.alias("sketch"))
    periods = periods.withColumn(
        "period_no", row_number().over(Window.orderBy("period"))
    )
    earlier_period_nos = explode(sequence(lit(0), col("period_no") - 1))
    later_periods = periods.withColumn("period_no", earlier_period_nos)
    pairs = periods.alias("a").join(later_periods.alias("b"), "period_no")
    union_size = theta_sketch_estimate(
        theta_union("a.sketch", "b.sketch", THETA_LG_ENTRIES)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.sketch", "b.sketch")
    )
    return pairs.select(
        col("a.period").alias("period_a"),
        col("b.period").alias("period_b"),
        union_size.alias("approx_either"),
        least(intersection_size, union_size).alias("approx_both"),
    )
