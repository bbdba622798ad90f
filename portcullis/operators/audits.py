"""Data quality metrics for the export files, packet history and lookup table."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    length,
    lit,
    when,
    zeroifnull,
)

from portcullis.functions import addresses, clock, countries
from portcullis.operators import lookup as lookups
from portcullis.operators import parsing, skew, timeline
from portcullis.operators.allocations import with_allocation
from portcullis.sources.scratch import materialize

# Maximum length, in characters, of the text columns in a relational copy of the history.
COLUMN_WIDTHS = {"dow": 9, "policy": 100, "protocol": 20, "hostname": 120}


def _count_packets_per_source(packets: DataFrame) -> DataFrame:
    return packets.groupBy("source").agg(count("*").alias("packets"))


def count_lines_per_source(parsed: DataFrame) -> DataFrame:
    """Count parsed lines per period and source. Rejected lines count under a null source."""
    source = when(parsing.is_packet(), col("source")).alias("source")
    return parsed.groupBy("period", source).agg(count("*").alias("lines"))


def summarize_run(line_counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute per-period run metrics from the output of :func:`count_lines_per_source`.

    ``lookup`` is the lookup table as of before the run. ``pending`` is the registry backlog: the
    lookup's null rows plus the new sources across all periods.
    """
    sources = line_counts.join(
        lookup.select("source", lit(1).alias("listed")), "source", "left"
    )
    has_source = col("source").isNotNull()
    is_unseen = has_source & col("listed").isNull()
    total_unseen = sources.agg(count_distinct(when(is_unseen, col("source"))))
    metrics = sources.groupBy("period").agg(
        F.sum("lines").alias("line_count"),
        F.sum(when(has_source, col("lines")).otherwise(0)).alias("packets"),
        count("source").alias("unique_sources"),
        count_if(is_unseen).alias("unseen_sources"),
    )
    pending = lookups.count_pending(lookup).scalar() + total_unseen.scalar()
    return metrics.withColumn("pending", pending)


def audit_export_quality(
    lines: DataFrame, lines_per_chunk: int = skew.ROWS_PER_SHARD
) -> DataFrame:
    """Count rejects by reason and duplicate, out-of-order and oversized lines per export file."""
    is_packet = parsing.is_packet()
    is_oversized = reduce(
        or_, (length(name) > width for name, width in COLUMN_WIDTHS.items())
    )
    line_checks = parsing.parse_lines(lines).select(
        "file_name",
        "line_no",
        "reason",
        when(is_packet, col("event_ts")).alias("event_ts"),
        (is_packet & is_oversized).alias("oversized"),
    )
    line_checks = materialize(line_checks, "findings")
    totals = line_checks.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(is_packet).alias("packets"),
        *(
            count_if(col("reason") == reason).alias(reason)
            for reason in parsing.REJECT_REASONS
        ),
        count_if("oversized").alias("oversized"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    distinct_counts = lines.groupBy("file_name").agg(
        count_distinct("line").alias("texts")
    )
    chunk_id = call_function("div", col("line_no"), lit(lines_per_chunk))
    with_running_max = skew.with_previous_max(
        line_checks.filter(is_packet),
        "reached",
        col("event_ts"),
        ["file_name"],
        "line_no",
        chunk_id,
    )
    late_counts = with_running_max.groupBy("file_name").agg(
        count_if(col("event_ts") < col("reached")).alias("late")
    )
    report = totals.join(distinct_counts, "file_name").join(
        late_counts, "file_name", "left"
    )
    return report.select(
        "file_name",
        "line_count",
        "packets",
        *parsing.REJECT_REASONS,
        (col("line_count") - col("texts")).alias("repeated"),
        zeroifnull("late").alias("late"),
        "oversized",
        "first_ts",
        "last_ts",
    )


def compute_time_coverage(
    packets: DataFrame, max_gap: timedelta = clock.HOUR
) -> DataFrame:
    """Return the time intervals covered by the history and the gap after each.

    Packets are pre-aggregated into slots of width ``max_gap``, so only one row per slot goes
    through the global sort.
    """
    slots = timeline.with_session_start(
        timeline.aggregate_slot_spans(packets, [], max_gap), [], max_gap
    )
    next_start = lead("start_ts").over(Window.orderBy("start_ts"))
    intervals = timeline.merge_sessions(slots, [], "packets")
    return intervals.withColumn(
        "silent_micros", clock.micros_between(col("end_ts"), next_start)
    )


def check_lookup_integrity(packets: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return one row per source and problem: invalid address, missing lookup row or no packets."""
    lookup_sources = lookup.select("source", lit(1).alias("listed"))
    problems = array(
        when(~addresses.is_address(col("source")), "invalid_address"),
        when(col("listed").isNull(), "not_registered"),
        when(col("packets").isNull(), "no_packets"),
    )
    sources = _count_packets_per_source(packets).join(lookup_sources, "source", "full")
    return sources.select(
        "source",
        explode(problems).alias("problem"),
        zeroifnull("packets").alias("packets"),
    ).filter(col("problem").isNotNull())


def summarize_lookup_progress(
    lookup: DataFrame, country_codes: DataFrame, packets: DataFrame
) -> DataFrame:
    """Count sources, sources that still need a lookup, and packets per lookup status."""
    return (
        lookups.with_status(lookup, country_codes)
        .join(_count_packets_per_source(packets), "source", "left")
        .groupBy("status")
        .agg(
            count("*").alias("sources"),
            count_if(countries.needs_lookup(col("country"))).alias("due"),
            F.sum(zeroifnull("packets")).alias("packets"),
        )
    )


def find_stale_countries(
    lookup: DataFrame,
    allocations: DataFrame,
    country_codes: DataFrame,
    packets: DataFrame,
) -> DataFrame:
    """Count sources and packets per mismatched pair of stored and currently allocated country."""
    resolved = lookups.with_status(lookup, country_codes).filter(
        col("status") == "resolved"
    )
    resolved = resolved.select("source", "country")
    current = lookups.with_country_name(
        with_allocation(resolved, allocations), country_codes
    )
    return (
        current.filter(col("name") != col("country"))
        .join(_count_packets_per_source(packets), "source", "left")
        .groupBy(
            col("country").alias("stored_country"), col("name").alias("current_country")
        )
        .agg(count("*").alias("sources"), F.sum(zeroifnull("packets")).alias("packets"))
    )


def summarize_resolution_outcomes(
    responses: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """Count distinct registry responses, their sources and lowercase country codes per status."""
    code = col("asn_country_code")
    is_lowercase = (code.rlike(r"\p{Ll}") & ~code.rlike(r"\p{Lu}")).alias("lower_case")
    return (
        lookups.classify_responses(responses, country_codes)
        .select("response_id", "source", "status", is_lowercase)
        .distinct()
        .groupBy("status")
        .agg(
            count("*").alias("responses"),
            count_distinct("source").alias("sources"),
            count_if("lower_case").alias("lowercase_codes"),
        )
    )
