"""Audit the firewall rule set for exposed services, inactive rules and candidate new rules."""

from datetime import date
from ipaddress import IPv4Network

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lag,
    lit,
    when,
    zeroifnull,
)

from portcullis.functions import addresses, clock
from portcullis.functions.policies import is_accepted, is_blocked
from portcullis.operators.parsing import with_header_fields
from portcullis.operators.prefixes import build_blocklist
from portcullis.sources.scratch import materialize

# Special-purpose address blocks (RFC 6890) that are not valid sources on the public Internet.
UNROUTABLE_BLOCKS = (
    "0.0.0.0/8",
    "10.0.0.0/8",
    "100.64.0.0/10",
    "127.0.0.0/8",
    "169.254.0.0/16",
    "172.16.0.0/12",
    "192.168.0.0/16",
    "224.0.0.0/4",
)


def _traffic_aggregates() -> list[Column]:
    return [
        count("*").alias("packets"),
        count_distinct("source").alias("sources"),
        F.max("event_ts").alias("last_seen"),
    ]


def find_exposed_services(packets: DataFrame) -> DataFrame:
    """Aggregate parsed packets that were accepted, by destination, protocol, port and rule."""
    accepted = with_header_fields(packets).filter(is_accepted())
    return accepted.groupBy("destination", "protocol", "dpt", "policy").agg(
        *_traffic_aggregates()
    )


def find_unroutable_sources(packets: DataFrame) -> DataFrame:
    """Aggregate parsed packets with unroutable sources by inbound interface and address block.

    On an external interface, these source addresses are spoofed.
    """
    address = col("address")
    block_matches = (
        when(
            address.between(int(net.network_address), int(net.broadcast_address)),
            str(net),
        )
        for net in map(IPv4Network, UNROUTABLE_BLOCKS)
    )
    with_address = packets.withColumn("address", addresses.ip_to_long(col("source")))
    with_block = with_address.withColumn(
        "address_block", explode(array(*block_matches))
    )
    return (
        with_header_fields(with_block.filter(col("address_block").isNotNull()))
        .groupBy("in_interface", "address_block")
        .agg(*_traffic_aggregates(), count_if(is_accepted()).alias("accepted"))
    )


def _infer_as_of_date(daily_counts: DataFrame, max_gap_days: int) -> Column:
    """Return the latest date within ``max_gap_days`` of the previous one, else the latest date."""
    event_date = col("event_date")
    gap = datediff(event_date, lag(event_date).over(Window.orderBy(event_date)))
    dates = daily_counts.select(event_date).distinct().withColumn("gap", gap)
    non_outlier_date = when(col("gap") <= max_gap_days, event_date)
    return dates.agg(coalesce(F.max(non_outlier_date), F.max(event_date))).scalar()


def classify_policy_lifecycle(
    packets: DataFrame, recent_days: int = 14, as_of: date | None = None
) -> DataFrame:
    """Classify each rule as new, active or silent from its first and last hit up to ``as_of``.

    ``as_of`` defaults to the latest logged date within ``recent_days`` of the previous one, so a
    packet from a gateway with clock skew does not make all other rules look silent.
    """
    daily_counts = materialize(packets.groupBy("policy", "event_date").count(), "rules")
    as_of_date = (
        clock.date_literal(as_of)
        if as_of
        else _infer_as_of_date(daily_counts, recent_days)
    )
    counts_to_date = daily_counts.withColumn("today", as_of_date).filter(
        col("event_date") <= col("today")
    )
    policy_stats = counts_to_date.groupBy("policy", "today").agg(
        F.sum("count").alias("packets"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    recency_cutoff = col("today") - recent_days
    state = (
        when(col("last_date") <= recency_cutoff, "silent")
        .when(col("first_date") > recency_cutoff, "new")
        .otherwise("active")
    )
    return (
        policy_stats.filter(col("policy").isNotNull())
        .withColumn("state", state)
        .drop("today")
    )


def backtest_blocklist(history: DataFrame, new_packets: DataFrame) -> DataFrame:
    """Backtest a blocklist built from ``history`` against later packets, per period.

    ``caught`` counts matching packets that were already blocked; ``collateral`` counts those that
    were accepted and would now be dropped. Packets at or before the latest ``history`` timestamp
    may have contributed to the blocklist, so they only count as ``unscored``.
    """
    cutoff_ts = history.agg(F.max("event_ts")).scalar()
    is_after_cutoff = col("later")
    flagged = new_packets.withColumn(
        "later", coalesce(col("event_ts") > cutoff_ts, lit(True))
    )
    source_counts = flagged.groupBy("period", "source").agg(
        count_if(is_after_cutoff & is_blocked()).alias("blocked"),
        count_if(is_after_cutoff & is_accepted()).alias("accepted"),
        count_if(~is_after_cutoff).alias("unscored"),
        bool_or(is_after_cutoff).alias("later"),
    )
    blocklist = build_blocklist(history).select("address", lit(1).alias("listed"))
    return (
        source_counts.withColumn("address", addresses.ip_to_long(col("source")))
        .join(blocklist, "address", "left")
        .groupBy("period")
        .agg(
            F.sum("blocked").alias("blocked"),
            F.sum(col("blocked") * zeroifnull("listed")).alias("caught"),
            F.sum("accepted").alias("accepted"),
            F.sum(col("accepted") * zeroifnull("listed")).alias("collateral"),
            count(when(is_after_cutoff, col("listed"))).alias("listed_sources"),
            F.sum("unscored").alias("unscored"),
        )
    )
