"""Queries that summarize the stored traffic."""

from pyspark.sql import DataFrame, SparkSession

from portcullis.operators import traffic
from portcullis.queries.history import TRIMMED_ACTIVITY_SQL
from portcullis.queries.lookup import SOURCE_ALLOCATIONS_SQL
from portcullis.sources.tables import Tables

IS_ACCEPTED_SQL = "(policy LIKE '%-A')"
IS_BLOCKED_SQL = "(policy LIKE '%-D' OR policy LIKE '%-R')"


def daily_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily packets and distinct sources by policy and protocol, with subtotals."""
    return traffic.build_daily_rollup(Tables(spark, data_dir).activity)


DAILY_TRAFFIC_ROLLUP_SQL = f"""
SELECT CASE WHEN grouping(event_date) = 1 THEN 'all' WHEN grouping(policy) = 1 THEN 'day'
            WHEN grouping(protocol) = 1 THEN 'policy' ELSE 'protocol' END AS grain,
       event_date, policy, protocol, count(*) AS packets, count(DISTINCT source) AS sources,
       count(*) FILTER (do_not_fragment) AS df_packets
FROM ({TRIMMED_ACTIVITY_SQL}) GROUP BY ROLLUP (event_date, policy, protocol) HAVING count(*) > 0
"""


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by day of week and hour to show peak times."""
    return traffic.build_weekday_hour_profile(Tables(spark, data_dir).activity)


WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS day
    FROM activity
), cells AS (
    SELECT (n // 24 + 1)::INT AS weekday_no, (n % 24)::INT AS hour_no,
           (SELECT count(*) FROM calendar WHERE isodow(day) = n // 24 + 1) AS days
    FROM range(168) t(n)
)
SELECT weekday_no, hour_no, count(id) AS packets, count(*) FILTER {IS_BLOCKED_SQL} AS blocked,
       count(DISTINCT source) AS sources, count(id) / nullif(days, 0) AS mean_packets
FROM cells LEFT JOIN activity ON isodow(event_ts) = weekday_no AND hour(event_ts) = hour_no
GROUP BY weekday_no, hour_no, days
"""


def source_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source: first and last seen, volume, ports, latest hostname and country."""
    tables = Tables(spark, data_dir)
    return traffic.build_source_profiles(tables.activity, tables.source_lookup)


SOURCE_PROFILES_SQL = f"""
SELECT source, min(event_ts) AS first_seen, max(event_ts) AS last_seen, count(*) AS packets,
       count(*) FILTER {IS_BLOCKED_SQL} AS blocked, count(DISTINCT event_date) AS active_days,
       count(DISTINCT dpt) AS ports, first(dpt ORDER BY port_hits DESC, dpt) AS top_port,
       first(hostname ORDER BY hostname IS NULL, event_ts DESC, id DESC) AS last_hostname, country
FROM (SELECT *, count(dpt) OVER (PARTITION BY source, dpt) AS port_hits
      FROM ({TRIMMED_ACTIVITY_SQL}))
LEFT JOIN source_lookup USING (source)
GROUP BY source, country
"""


def top_ports_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source country's top 15 destination ports, with their share of its traffic."""
    tables = Tables(spark, data_dir)
    return traffic.rank_ports_by_country(tables.activity, tables.source_lookup)


TOP_PORTS_BY_COUNTRY_SQL = """
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, dpt))::INT AS place,
       dpt, count(*) AS hits, count(DISTINCT source) AS sources,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS hit_share
FROM activity LEFT JOIN source_lookup USING (source) WHERE dpt IS NOT NULL
GROUP BY country, dpt QUALIFY place <= 15
"""


def country_action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, dropped and rejected packets per country to assess geo-blocking impact."""
    tables = Tables(spark, data_dir)
    return traffic.country_action_mix(tables.activity, tables.source_lookup)


COUNTRY_ACTION_MIX_SQL = f"""
SELECT country, count(*) FILTER {IS_ACCEPTED_SQL} AS accepted,
       count(*) FILTER (policy LIKE '%-D') AS dropped,
       count(*) FILTER (policy LIKE '%-R') AS rejected,
       count(*) - accepted - dropped - rejected AS unclassified,
       count(DISTINCT source) AS sources,
       count(DISTINCT source) FILTER {IS_ACCEPTED_SQL} AS accepted_sources
FROM activity LEFT JOIN source_lookup USING (source) GROUP BY country
"""


def weekly_port_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each port's traffic week over week to find growing, new and inactive ports."""
    return traffic.compute_weekly_port_trend(Tables(spark, data_dir).activity)


WEEKLY_PORT_TREND_SQL = """
WITH placed AS (
    SELECT *, date_trunc('week', event_date + shift)::DATE AS week_start
    FROM (SELECT event_date, dpt, source, unnest([0, 7]) AS shift FROM activity)
)
SELECT week_start, dpt,
       count(*) FILTER (shift = 0) AS hits, count(DISTINCT source) FILTER (shift = 0) AS sources,
       count(*) FILTER (shift = 7) AS previous_hits,
       count(DISTINCT source) FILTER (shift = 7) AS previous_sources,
       hits / nullif(previous_hits, 0) AS growth
FROM placed WHERE dpt IS NOT NULL AND week_start <= (SELECT max(event_date) FROM activity)
GROUP BY week_start, dpt
"""


def new_and_returning_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning sources per day to track lookup table growth and workload."""
    return traffic.count_new_and_returning_sources(Tables(spark, data_dir).activity)


NEW_AND_RETURNING_SOURCES_SQL = """
WITH firsts AS (SELECT source, min(event_date) AS first_date FROM activity GROUP BY source)
SELECT event_date, count(DISTINCT source) FILTER (event_date = first_date) AS new_sources,
       count(DISTINCT source) FILTER (event_date > first_date) AS returning_sources,
       (SELECT count(*) FROM firsts f WHERE f.first_date <= event_date) AS known_sources,
       count(*) FILTER (event_date = first_date) AS new_source_packets
FROM activity JOIN firsts USING (source) GROUP BY event_date
"""


def network_owner_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by source ASN for abuse reporting."""
    tables = Tables(spark, data_dir)
    return traffic.aggregate_traffic_by_asn(tables.activity, tables.allocations)


NETWORK_OWNER_TRAFFIC_SQL = f"""
SELECT asn, count(*) AS packets, count(*) FILTER {IS_BLOCKED_SQL} AS blocked,
       count(DISTINCT source) AS sources, first(source ORDER BY sent DESC, source) AS top_source,
       max(sent) AS top_source_packets
FROM (SELECT *, count(*) OVER (PARTITION BY source) AS sent FROM activity)
JOIN ({SOURCE_ALLOCATIONS_SQL}) USING (source)
GROUP BY asn
"""


def hostname_domain_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by domain, so providers with per-IP hostnames are not underrepresented."""
    return traffic.aggregate_traffic_by_domain(Tables(spark, data_dir).activity)


HOSTNAME_DOMAIN_TRAFFIC_SQL = r"""
SELECT regexp_extract(name, '([^.]*\.)?[^.]*$') AS domain_name, count(*) AS packets,
       count(DISTINCT name) AS hostnames, count(DISTINCT source) AS sources
FROM (SELECT source, regexp_replace(lower(trim(hostname, ' ')), '\.$', '') AS name FROM activity)
WHERE name <> '' GROUP BY domain_name
"""
