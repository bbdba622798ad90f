"""Standard reports for each export period and for the full history."""

from pyspark.sql import DataFrame, SparkSession

from portcullis.operators import parsing, reports
from portcullis.operators.reports import PERIOD_KEYS
from portcullis.plans import publish
from portcullis.queries.parsing import PACKETS_SQL
from portcullis.sources.scratch import create_scratch_dir, temporary
from portcullis.sources.tables import Tables
from portcullis.sources.versioned import VersionedTable
from portcullis.sources.warehouse import get_report_table


def _read_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_packets(Tables(spark, data_dir).export_lines)


def batch_top_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 destination ports by packet count for each period."""
    return reports.top_ports(_read_packets(spark, data_dir), PERIOD_KEYS)


BATCH_TOP_PORTS_SQL = f"""
SELECT period, (row_number() OVER (PARTITION BY period ORDER BY count(*) DESC, dpt))::INT AS place,
       dpt, count(*) AS hits
FROM ({PACKETS_SQL}) WHERE dpt IS NOT NULL GROUP BY period, dpt QUALIFY place <= 15
"""


def batch_top_hostnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 source hostnames by packet count for each period."""
    return reports.top_hostnames(_read_packets(spark, data_dir), PERIOD_KEYS)


BATCH_TOP_HOSTNAMES_SQL = f"""
SELECT period,
       (row_number() OVER (PARTITION BY period ORDER BY count(*) DESC, hostname))::INT AS place,
       hostname, count(*) AS hits
FROM ({PACKETS_SQL}) WHERE hostname IS NOT NULL GROUP BY period, hostname QUALIFY place <= 15
"""


def batch_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 source countries by packet count for each period."""
    lookup_df = Tables(spark, data_dir).source_lookup
    return reports.rank_countries_by_packets(
        _read_packets(spark, data_dir), lookup_df, PERIOD_KEYS
    )


BATCH_TOP_COUNTRIES_SQL = f"""
SELECT period,
       (row_number() OVER (PARTITION BY period ORDER BY count(*) DESC, country))::INT AS place,
       country, count(*) AS hits
FROM ({PACKETS_SQL}) LEFT JOIN source_lookup USING (source)
GROUP BY period, country QUALIFY place <= 15
"""


def batch_unresolved_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count packets with an unresolved source country, by period and stored label."""
    lookup_df = Tables(spark, data_dir).source_lookup
    return reports.count_unresolved_packets(
        _read_packets(spark, data_dir), lookup_df, PERIOD_KEYS
    )


BATCH_UNRESOLVED_COUNTRIES_SQL = f"""
SELECT period, country, count(*) AS hits FROM ({PACKETS_SQL}) JOIN source_lookup USING (source)
WHERE country IN ('', 'unknown') OR length(country) = 2 OR country LIKE 'HTTP%' GROUP BY ALL
"""


def batch_policy_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count packets by period and firewall rule, including the default rule."""
    return reports.count_packets_by_policy(_read_packets(spark, data_dir), PERIOD_KEYS)


BATCH_POLICY_USAGE_SQL = f"""
SELECT period, policy, count(*) AS hits FROM ({PACKETS_SQL}) WHERE policy IS NOT NULL GROUP BY ALL
"""


def history_top_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 destination ports by all-time packet count."""
    return reports.top_ports(Tables(spark, data_dir).activity)


HISTORY_TOP_PORTS_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, dpt))::INT AS place, dpt, count(*) AS hits
FROM activity WHERE dpt IS NOT NULL GROUP BY dpt QUALIFY place <= 15
"""


def history_top_hostnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 source hostnames by all-time packet count."""
    return reports.top_hostnames(Tables(spark, data_dir).activity)


HISTORY_TOP_HOSTNAMES_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, hostname))::INT AS place, hostname,
       count(*) AS hits
FROM (SELECT trim(hostname, ' ') AS hostname FROM activity) WHERE hostname <> ''
GROUP BY hostname QUALIFY place <= 15
"""


def history_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 countries by number of addresses in the lookup table."""
    return reports.rank_countries_by_addresses(Tables(spark, data_dir).source_lookup)


HISTORY_TOP_COUNTRIES_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, country))::INT AS place, country,
       count(*) AS hits
FROM source_lookup GROUP BY country QUALIFY place <= 30
"""


def filter_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lookup addresses whose country is unresolved."""
    return reports.filter_unresolved_addresses(Tables(spark, data_dir).source_lookup)


FILTER_UNRESOLVED_SQL = """
SELECT source, country FROM source_lookup
WHERE country IN ('', 'unknown') OR length(country) = 2 OR country ILIKE '%http%'
"""


def history_unresolved_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lookup addresses with an unresolved country, by stored label."""
    return reports.count_unresolved_addresses(Tables(spark, data_dir).source_lookup)


HISTORY_UNRESOLVED_COUNTRIES_SQL = f"""
SELECT country, count(*) AS hits FROM ({FILTER_UNRESOLVED_SQL}) GROUP BY country
"""


def history_policy_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time packets by firewall rule, excluding the default drop rule."""
    return reports.count_packets_by_policy(
        reports.exclude_default_policy(Tables(spark, data_dir).activity)
    )


HISTORY_POLICY_USAGE_SQL = """
SELECT policy, count(*) AS hits FROM activity WHERE policy <> 'WAN_LOCAL-default-D' GROUP BY policy
"""


def history_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest event dates in the history."""
    return reports.get_date_range(Tables(spark, data_dir).activity)


HISTORY_DATE_RANGE_SQL = """
SELECT min(event_date) AS start_date, max(event_date) AS end_date FROM activity
"""


def filter_named_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored packets that have a source hostname."""
    named_hosts_df = reports.named_hosts(Tables(spark, data_dir).activity)
    return named_hosts_df.select("id", "event_ts", "source", "hostname")


FILTER_NAMED_HOSTS_SQL = """
FROM (SELECT id, event_ts, source, trim(hostname, ' ') AS hostname FROM activity)
WHERE hostname <> ''
"""


def filter_non_default_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored packets logged by a rule other than the default drop rule."""
    non_default_df = reports.exclude_default_policy(Tables(spark, data_dir).activity)
    return non_default_df.select("id", "event_ts", "source", "policy")


FILTER_NON_DEFAULT_POLICY_SQL = """
SELECT id, event_ts, source, policy FROM activity WHERE policy <> 'WAN_LOCAL-default-D'
"""


def _publish_batch(report_table: VersionedTable, tables: Tables) -> None:
    projected_df = parsing.parse_lines(tables.export_lines).select(
        *publish.BATCH_REPORT_COLUMNS
    )
    with temporary(projected_df, "parsed") as parsed_df:
        publish.publish_batch(report_table, parsed_df, tables.source_lookup)


def publish_batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five batch reports for each period."""
    report_table = get_report_table(spark, create_scratch_dir(spark, "reports"))
    _publish_batch(report_table, Tables(spark, data_dir))
    return report_table.read().drop("scope").withColumnRenamed("label", "period")


PUBLISH_BATCH_REPORTS_SQL = f"""
SELECT period, 'top_ports' AS report, place, dpt::VARCHAR AS item, hits FROM ({BATCH_TOP_PORTS_SQL})
UNION ALL
SELECT period, 'top_hostnames', place, hostname, hits FROM ({BATCH_TOP_HOSTNAMES_SQL})
UNION ALL
SELECT period, 'top_countries', place, country, hits FROM ({BATCH_TOP_COUNTRIES_SQL})
UNION ALL
SELECT period, 'no_countries',
       (row_number() OVER (PARTITION BY period ORDER BY hits DESC, country))::INT, country, hits
FROM ({BATCH_UNRESOLVED_COUNTRIES_SQL})
UNION ALL
SELECT period, 'fw_policy_usage', (row_number() OVER (PARTITION BY period ORDER BY policy))::INT,
       policy, hits
FROM ({BATCH_POLICY_USAGE_SQL})
"""


def publish_history_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five all-time reports, labelled with the date range they cover."""
    tables = Tables(spark, data_dir)
    report_table = get_report_table(spark, create_scratch_dir(spark, "reports"))
    publish.publish_history(report_table, tables.activity, tables.source_lookup)
    return report_table.read().select("report", "place", "label", "item", "hits")


PUBLISH_HISTORY_REPORTS_SQL = f"""
SELECT report, place,
       (SELECT start_date || ' - ' || end_date FROM ({HISTORY_DATE_RANGE_SQL})) AS label, item, hits
FROM (
    SELECT 'top_ports' AS report, place, dpt::VARCHAR AS item, hits FROM ({HISTORY_TOP_PORTS_SQL})
    UNION ALL
    SELECT 'top_hostnames', * FROM ({HISTORY_TOP_HOSTNAMES_SQL})
    UNION ALL
    SELECT 'top_countries', * FROM ({HISTORY_TOP_COUNTRIES_SQL})
    UNION ALL
    SELECT 'no_countries', (row_number() OVER (ORDER BY hits DESC, country))::INT, *
    FROM ({HISTORY_UNRESOLVED_COUNTRIES_SQL})
    UNION ALL
    SELECT 'fw_policy_usage', (row_number() OVER (ORDER BY policy))::INT, *
    FROM ({HISTORY_POLICY_USAGE_SQL})
)
"""


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all ten reports to one table, without loading the exports first."""
    tables = Tables(spark, data_dir)
    report_table = get_report_table(spark, create_scratch_dir(spark, "reports"))
    _publish_batch(report_table, tables)
    publish.publish_history(report_table, tables.activity, tables.source_lookup)
    return report_table.read()


PUBLISH_REPORTS_SQL = f"""
SELECT 'batch' AS scope, period AS label, report, place, item, hits
FROM ({PUBLISH_BATCH_REPORTS_SQL})
UNION ALL
SELECT 'history', label, report, place, item, hits FROM ({PUBLISH_HISTORY_REPORTS_SQL})
"""
