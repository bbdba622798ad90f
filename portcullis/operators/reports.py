"""Build the five standard reports, per export period and for the full history.

The two scopes differ intentionally. Per-period country reports count packets, while history
country reports count known addresses. Only the history scope excludes the default drop rule, which
would otherwise dominate its counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    desc,
    explode,
    lit,
    nullif,
    row_number,
    trim,
    when,
)

from portcullis.functions import countries
from portcullis.functions.policies import DEFAULT_DROP_POLICY
from portcullis.functions.text import trim_to_null
from portcullis.operators import ranking
from portcullis.operators.lookup import with_country

TOP_ITEMS = 15
TOP_HISTORY_COUNTRIES = 30
PERIOD_KEYS = ("period",)
# Packet columns whose values are counted for each report scope.
BATCH_DIMENSIONS = ("dpt", "hostname", "policy", "source")
HISTORY_DIMENSIONS = ("dpt", "hostname", "policy", "event_date")
DIMENSIONS = (*BATCH_DIMENSIONS, "event_date")
_REPORT_NAMES = {
    "dpt": "top_ports",
    "hostname": "top_hostnames",
    "policy": "fw_policy_usage",
}


def _count_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("hits"))


def _count_non_null_values(
    df: DataFrame, item_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Count non-null values. Filtering first would parse a derived column twice per row."""
    return (
        df.groupBy(*group_cols, item_col)
        .agg(count(item_col).alias("hits"))
        .filter(col("hits") > 0)
    )


def named_hosts(packets: DataFrame) -> DataFrame:
    """Trim ``hostname`` and keep the packets where it is non-empty."""
    return packets.withColumn("hostname", trim("hostname")).filter(
        col("hostname") != ""
    )


def exclude_default_policy(
    packets: DataFrame, default_policy: str = DEFAULT_DROP_POLICY
) -> DataFrame:
    """Return the packets logged by a rule other than the default drop rule."""
    return packets.filter(col("policy") != default_policy)


def filter_unresolved_addresses(lookup: DataFrame) -> DataFrame:
    """Return the addresses that were looked up but did not resolve to a country name."""
    return lookup.filter(countries.is_unresolved(col("country")))


def get_date_range(packets: DataFrame) -> DataFrame:
    """Return one row with ``start_date`` and ``end_date``, both null for empty input."""
    return packets.agg(
        F.min("event_date").alias("start_date"), F.max("event_date").alias("end_date")
    )


def top_ports(
    packets: DataFrame, group_cols: Sequence[str] = (), k: int = TOP_ITEMS
) -> DataFrame:
    """Return the top ``k`` destination ports by packet count."""
    return ranking.get_top_k(
        _count_non_null_values(packets, "dpt", group_cols), "dpt", k, group_cols
    )


def top_hostnames(
    packets: DataFrame, group_cols: Sequence[str] = (), k: int = TOP_ITEMS
) -> DataFrame:
    """Return the top ``k`` source hostnames by packet count."""
    normalized = packets.withColumn("hostname", nullif(trim("hostname"), lit("")))
    return ranking.get_top_k(
        _count_non_null_values(normalized, "hostname", group_cols),
        "hostname",
        k,
        group_cols,
    )


def count_packets_by_policy(
    packets: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count packets per firewall rule."""
    return _count_non_null_values(packets, "policy", group_cols)


def _sum_hits_by_country(
    source_counts: DataFrame, lookup: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return (
        with_country(source_counts, lookup)
        .groupBy(*group_cols, "country")
        .agg(F.sum("hits").alias("hits"))
    )


def count_packets_by_country(
    packets: DataFrame, lookup: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count packets per country label, pre-aggregating by source to avoid a skewed join."""
    return _sum_hits_by_country(
        _count_by(packets, *group_cols, "source"), lookup, group_cols
    )


def rank_countries_by_packets(
    packets: DataFrame,
    lookup: DataFrame,
    group_cols: Sequence[str] = (),
    k: int = TOP_ITEMS,
) -> DataFrame:
    """Return the top ``k`` country labels by packet count. Unlabeled sources form a null group."""
    counts = count_packets_by_country(packets, lookup, group_cols)
    return ranking.get_top_k(counts, "country", k, group_cols)


def count_unresolved_packets(
    packets: DataFrame, lookup: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count packets per unresolved country label."""
    is_unresolved = countries.is_unresolved_in_batch(col("country"))
    return count_packets_by_country(packets, lookup, group_cols).filter(is_unresolved)


def rank_countries_by_addresses(
    lookup: DataFrame, k: int = TOP_HISTORY_COUNTRIES
) -> DataFrame:
    """Return the top ``k`` country labels by number of known addresses, including null."""
    return ranking.get_top_k(_count_by(lookup, "country"), "country", k)


def count_unresolved_addresses(lookup: DataFrame) -> DataFrame:
    """Count known addresses per unresolved country label."""
    return _count_by(filter_unresolved_addresses(lookup), "country")


def tally(
    packets: DataFrame, group_cols: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Count all report dimensions in one pass, as ``(*group_cols, dimension, item, hits)``."""
    normalized = packets.withColumn("hostname", trim_to_null("hostname"))
    as_strings = normalized.select(
        *group_cols, *(col(name).cast("string") for name in dimensions)
    )
    unpivoted = as_strings.unpivot(
        list(group_cols), list(dimensions), "dimension", "item"
    )
    return _count_non_null_values(unpivoted, "item", [*group_cols, "dimension"])


def _select_dimension(counts: DataFrame, dimension: str) -> DataFrame:
    return counts.filter(col("dimension") == dimension).withColumnRenamed(
        "item", dimension
    )


def _build_report_entries(
    counts: DataFrame, country_counts: DataFrame, is_unresolved: Column
) -> DataFrame:
    """Build ``(report, item, hits)`` for all five reports from dimension and country counts."""
    report_names = create_map(
        *(lit(name) for pair in _REPORT_NAMES.items() for name in pair)
    )
    dimension_entries = counts.withColumn(
        "report", report_names[col("dimension")]
    ).drop("dimension")
    country_reports = array(lit("top_countries"), when(is_unresolved, "no_countries"))
    country_entries = country_counts.withColumn("report", explode(country_reports))
    entries = dimension_entries.unionByName(
        country_entries.withColumnRenamed("country", "item")
    )
    return entries.filter(col("report").isNotNull())


def build_batch_entries(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build unranked entries for the five reports on each period in the :func:`tally` output."""
    country_counts = _sum_hits_by_country(
        _select_dimension(counts, "source"), lookup, PERIOD_KEYS
    )
    entries = _build_report_entries(
        counts, country_counts, countries.is_unresolved_in_batch(col("country"))
    )
    return entries.withColumn("scope", lit("batch")).withColumnRenamed(
        "period", "label"
    )


def build_history_entries(
    counts: DataFrame, lookup: DataFrame, default_policy: str = DEFAULT_DROP_POLICY
) -> DataFrame:
    """Build unranked entries for the five history reports, labeled with the date range covered."""
    is_default = (col("dimension") == "policy") & (col("item") == default_policy)
    is_unresolved = countries.is_unresolved(col("country"))
    entries = _build_report_entries(
        counts.filter(~is_default), _count_by(lookup, "country"), is_unresolved
    )
    dates = _select_dimension(counts, "event_date").select(
        col("event_date").try_cast("date")
    )
    label = get_date_range(dates).select(concat("start_date", lit(" - "), "end_date"))
    return entries.withColumns({"scope": lit("history"), "label": label.scalar()})


def rank_report_entries(entries: DataFrame) -> DataFrame:
    """Rank the stored entries within each scope, report and label, adding the rank as ``place``.

    Policies are ordered by name and all other reports by hits. Ties are broken by item, with ports
    compared numerically and nulls last. Top-k reports are truncated before the shuffle; the others
    are numbered using range partitioning.
    """
    report, item = col("report"), col("item")
    keyed = entries.withColumn("list", concat_ws("/", "scope", report, "label"))
    port = when(report == "top_ports", item.try_cast("int"))
    rank_window = Window.partitionBy("list").orderBy(
        desc("hits"), port, item.asc_nulls_last()
    )
    is_history_countries = (col("scope") == "history") & (report == "top_countries")
    top_k_reports = (
        keyed.filter(report.startswith("top_"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= TOP_HISTORY_COUNTRIES)
        .filter(is_history_countries | (col("place") <= TOP_ITEMS))
    )
    order_by = [when(report == "no_countries", col("hits")).desc(), item.asc()]
    full_reports = ranking.add_row_numbers(
        keyed.filter(~report.startswith("top_")), order_by, ["list"]
    )
    return top_k_reports.unionByName(full_reports).drop("list")
