"""Traffic aggregations by day, hour, source, country, network and domain.

Packets are always pre-aggregated per source before joining to the lookup or the allocations, so a
high-volume source contributes only a few rows and does not skew the join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    floor,
    grouping_id,
    hour,
    lit,
    lower,
    min_by,
    pmod,
    regexp_replace,
    struct,
    substring_index,
    try_divide,
    when,
)

from portcullis.functions import clock
from portcullis.functions.policies import (
    is_accepted,
    is_blocked,
    is_dropped,
    is_rejected,
)
from portcullis.functions.text import trim_to_null
from portcullis.operators import ranking
from portcullis.operators.allocations import with_allocation
from portcullis.operators.lookup import with_country
from portcullis.operators.reports import TOP_ITEMS, get_date_range, named_hosts

# Grains of the daily rollup, indexed by how many of its three grouping columns are rolled up.
GRAINS = ("protocol", "policy", "day", "all")


def build_daily_rollup(packets: DataFrame) -> DataFrame:
    """Count packets and exact distinct sources per day, policy and protocol, with subtotals."""
    keys = ("event_date", "policy", "protocol")
    per_source = (
        packets.withColumn("protocol", trim_to_null("protocol"))
        .groupBy(*keys, "source")
        .agg(
            count("*").alias("packets"), count_if("do_not_fragment").alias("df_packets")
        )
    )
    totals = per_source.rollup(*keys).agg(
        lit(list(GRAINS))[bit_count(grouping_id())].alias("grain"),
        F.sum("packets").alias("packets"),
        count_distinct("source").alias("sources"),
        F.sum("df_packets").alias("df_packets"),
    )
    return totals.select("grain", *keys, "packets", "sources", "df_packets")


def build_weekday_hour_profile(packets: DataFrame) -> DataFrame:
    """Aggregate traffic for each of the 168 hours of the week, with the mean over the weeks covered."""
    hour_of_week = F.weekday("event_ts") * clock.HOURS_PER_DAY + hour("event_ts")
    counts = packets.groupBy(hour_of_week.alias("cell")).agg(
        count("*").alias("packets"),
        count_if(is_blocked()).alias("blocked"),
        count_distinct("source").alias("sources"),
    )
    date_range = (
        get_date_range(packets).select(struct("start_date", "end_date")).scalar()
    )
    hour_spine = packets.sparkSession.range(clock.HOURS_PER_WEEK).select(
        col("id").cast("int").alias("cell"), date_range.alias("span")
    )
    weekday = floor(col("cell") / clock.HOURS_PER_DAY).cast("int")
    days_to_first = pmod(weekday - F.weekday("span.start_date"), clock.DAYS_PER_WEEK)
    days_after_first = datediff("span.end_date", "span.start_date") - days_to_first
    occurrences = floor(days_after_first / clock.DAYS_PER_WEEK) + 1
    zero_filled = hour_spine.join(counts, "cell", "left").fillna(
        0, ["packets", "blocked", "sources"]
    )
    return zero_filled.select(
        (weekday + 1).alias("weekday_no"),
        (col("cell") % clock.HOURS_PER_DAY).alias("hour_no"),
        "packets",
        "blocked",
        "sources",
        try_divide("packets", occurrences).alias("mean_packets"),
    )


def build_source_profiles(packets: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build one row per source with its activity dates, packet counts, ports, hostname and country."""
    activity_stats = packets.groupBy("source").agg(
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        count("*").alias("packets"),
        count_if(is_blocked()).alias("blocked"),
        count_distinct("event_date").alias("active_days"),
    )
    port_stats = (
        packets.filter(col("dpt").isNotNull())
        .groupBy("source", "dpt")
        .agg(count("*").alias("hits"))
        .groupBy("source")
        .agg(
            count("*").alias("ports"),
            min_by("dpt", struct(-col("hits"), "dpt")).alias("top_port"),
        )
    )
    latest_hostname = F.max(struct("event_ts", "id", "hostname"))["hostname"].alias(
        "last_hostname"
    )
    hostnames = named_hosts(packets).groupBy("source").agg(latest_hostname)
    profiles = activity_stats.join(port_stats, "source", "left").join(
        hostnames, "source", "left"
    )
    return with_country(profiles.fillna({"ports": 0}), lookup)


def rank_ports_by_country(
    packets: DataFrame, lookup: DataFrame, k: int = TOP_ITEMS
) -> DataFrame:
    """Return each country's top ``k`` ports by hits, with their share of its packets that have a port."""
    packets_with_port = packets.filter(col("dpt").isNotNull())
    per_source = packets_with_port.groupBy("source", "dpt").agg(
        count("*").alias("hits")
    )
    per_port = (
        with_country(per_source, lookup)
        .groupBy("country", "dpt")
        .agg(F.sum("hits").alias("hits"), count("*").alias("sources"))
    )
    # Each window partition has at most one row per port, regardless of the country's packet volume.
    hit_share = col("hits") / F.sum("hits").over(Window.partitionBy("country"))
    port_shares = per_port.withColumn("hit_share", hit_share)
    return ranking.get_top_k(port_shares, "dpt", k, ["country"])


def country_action_mix(packets: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count each country's packets by firewall action, along with its total and accepted sources."""
    action_conditions = {
        "accepted": is_accepted(),
        "dropped": is_dropped(),
        "rejected": is_rejected(),
        "unclassified": ~(is_accepted() | is_blocked()),
    }
    per_source = packets.groupBy("source").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in action_conditions.items()
        )
    )
    return (
        with_country(per_source, lookup)
        .groupBy("country")
        .agg(
            *(F.sum(name).alias(name) for name in action_conditions),
            count("*").alias("sources"),
            count_if(col("accepted") > 0).alias("accepted_sources"),
        )
    )


def compute_weekly_port_trend(packets: DataFrame) -> DataFrame:
    """Compare each port's hits and distinct sources week over week."""
    weekly = (
        packets.filter(col("dpt").isNotNull())
        .groupBy(clock.week_start(col("event_date")).alias("week_start"), "dpt")
        .agg(count("*").alias("hits"), count_distinct("source").alias("sources"))
    )
    previous_week = weekly.select(
        date_add("week_start", clock.DAYS_PER_WEEK).alias("week_start"),
        "dpt",
        col("hits").alias("previous_hits"),
        col("sources").alias("previous_sources"),
    )
    return (
        weekly.join(previous_week, ["week_start", "dpt"], "full")
        .filter(col("week_start") <= packets.agg(F.max("event_date")).scalar())
        .fillna(0)
        .withColumn("growth", try_divide("hits", "previous_hits"))
    )


def count_new_and_returning_sources(packets: DataFrame) -> DataFrame:
    """Count new, returning and cumulative distinct sources per day."""
    # Both windows have at most one row per day in each partition.
    first_seen_date = F.min("event_date").over(Window.partitionBy("source"))
    known_sources = (
        F.sum("new_sources").over(Window.orderBy("event_date")).alias("known_sources")
    )
    is_new = col("is_new")
    return (
        packets.groupBy("source", "event_date")
        .agg(count("*").alias("packets"))
        .withColumn("is_new", col("event_date") == first_seen_date)
        .groupBy("event_date")
        .agg(
            count_if(is_new).alias("new_sources"),
            count_if(~is_new).alias("returning_sources"),
            F.sum(when(is_new, col("packets")).otherwise(0)).alias(
                "new_source_packets"
            ),
        )
        .select(
            "event_date",
            "new_sources",
            "returning_sources",
            known_sources,
            "new_source_packets",
        )
    )


def aggregate_traffic_by_asn(packets: DataFrame, allocations: DataFrame) -> DataFrame:
    """Aggregate traffic per ASN, with its top source. Unmatched sources are grouped under a null ASN."""
    per_source = packets.groupBy("source").agg(
        count("*").alias("packets"), count_if(is_blocked()).alias("blocked")
    )
    return (
        with_allocation(per_source, allocations)
        .groupBy("asn")
        .agg(
            F.sum("packets").alias("packets"),
            F.sum("blocked").alias("blocked"),
            count("*").alias("sources"),
            min_by("source", struct(-col("packets"), "source")).alias("top_source"),
            F.max("packets").alias("top_source_packets"),
        )
    )


def aggregate_traffic_by_domain(packets: DataFrame) -> DataFrame:
    """Aggregate traffic by the hostname's last two labels, ignoring case and any trailing dot."""
    normalized_hostname = regexp_replace(lower("hostname"), r"\.\z", "")
    return (
        named_hosts(packets)
        .filter(col("hostname") != ".")
        .groupBy("hostname", "source")
        .agg(count("*").alias("packets"))
        .withColumn("hostname", normalized_hostname)
        .groupBy(substring_index("hostname", ".", -2).alias("domain_name"))
        .agg(
            F.sum("packets").alias("packets"),
            count_distinct("hostname").alias("hostnames"),
            count_distinct("source").alias("sources"),
        )
    )
