"""Queries for auditing the firewall rule set."""

from pyspark.sql import DataFrame, SparkSession

from portcullis.operators import rules
from portcullis.operators.parsing import parse_packets
from portcullis.queries.detection import BLOCKLIST_SQL
from portcullis.queries.lookup import ADDRESS_NUMBER_SQL
from portcullis.queries.parsing import PACKET_HEADERS_SQL, PACKETS_SQL
from portcullis.queries.traffic import IS_ACCEPTED_SQL, IS_BLOCKED_SQL
from portcullis.sources.tables import Tables


def exposed_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accepted packets in the exports by destination, protocol, port and rule."""
    return rules.find_exposed_services(
        parse_packets(Tables(spark, data_dir).export_lines)
    )


EXPOSED_SERVICES_SQL = f"""
SELECT destination, protocol, dpt, policy, count(*) AS packets, count(DISTINCT source) AS sources,
       max(event_ts) AS last_seen
FROM ({PACKET_HEADERS_SQL}) WHERE {IS_ACCEPTED_SQL} GROUP BY ALL
"""


def unroutable_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count packets from private and other unroutable sources per interface to detect spoofing."""
    return rules.find_unroutable_sources(
        parse_packets(Tables(spark, data_dir).export_lines)
    )


UNROUTABLE_SOURCE_AUDIT_SQL = f"""
WITH placed AS (
    SELECT *, try_cast(string_split(source, '.') AS INT[]) AS n,
           CASE WHEN n[1] IN (0, 10, 127) THEN n[1] || '.0.0.0/8'
                WHEN n[1] = 100 AND n[2] BETWEEN 64 AND 127 THEN '100.64.0.0/10'
                WHEN n[1] = 169 AND n[2] = 254 THEN '169.254.0.0/16'
                WHEN n[1] = 172 AND n[2] BETWEEN 16 AND 31 THEN '172.16.0.0/12'
                WHEN n[1] = 192 AND n[2] = 168 THEN '192.168.0.0/16'
                WHEN n[1] BETWEEN 224 AND 239 THEN '224.0.0.0/4' END AS address_block
    FROM ({PACKET_HEADERS_SQL})
)
SELECT in_interface, address_block, count(*) AS packets, count(DISTINCT source) AS sources,
       max(event_ts) AS last_seen, count(*) FILTER {IS_ACCEPTED_SQL} AS accepted
FROM placed WHERE address_block IS NOT NULL GROUP BY ALL
"""


def policy_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each rule as new, active or silent based on the last two weeks of the history."""
    return rules.classify_policy_lifecycle(Tables(spark, data_dir).activity)


POLICY_LIFECYCLE_SQL = """
WITH today AS (
    SELECT coalesce(max(event_date) FILTER (gap <= 14), max(event_date))
    FROM (SELECT event_date, event_date - lag(event_date) OVER (ORDER BY event_date) AS gap
          FROM activity GROUP BY event_date)
)
SELECT policy, count(*) AS packets, min(event_date) AS first_date, max(event_date) AS last_date,
       CASE WHEN min(age) >= 14 THEN 'silent' WHEN max(age) < 14 THEN 'new' ELSE 'active' END
           AS state
FROM (SELECT *, (FROM today) - event_date AS age FROM activity)
WHERE policy IS NOT NULL AND age >= 0 GROUP BY policy
"""


def blocklist_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blocked and accepted packets that a history-based blocklist matches per period."""
    tables = Tables(spark, data_dir)
    return rules.backtest_blocklist(tables.activity, parse_packets(tables.export_lines))


BLOCKLIST_BACKTEST_SQL = f"""
SELECT period, count(*) FILTER (later AND {IS_BLOCKED_SQL}) AS blocked,
       count(*) FILTER (later AND listed AND {IS_BLOCKED_SQL}) AS caught,
       count(*) FILTER (later AND {IS_ACCEPTED_SQL}) AS accepted,
       count(*) FILTER (later AND listed AND {IS_ACCEPTED_SQL}) AS collateral,
       count(DISTINCT source) FILTER (later AND listed) AS listed_sources,
       count(*) FILTER (NOT later) AS unscored
FROM (SELECT *, {ADDRESS_NUMBER_SQL} IN (SELECT address FROM ({BLOCKLIST_SQL})) AS listed,
             coalesce(event_ts > (SELECT max(event_ts) FROM activity), true) AS later
      FROM ({PACKETS_SQL}))
GROUP BY period
"""
