"""Data quality queries for the exports, history table and lookup table."""

from pyspark.sql import DataFrame, SparkSession

from portcullis.operators import audits, parsing
from portcullis.queries.lookup import (
    ADDRESS_NUMBER_SQL,
    COUNT_PENDING_LOOKUPS_SQL,
    IS_DUE_SQL,
    RESPONSE_LABELS_SQL,
    SOURCE_ALLOCATIONS_SQL,
)
from portcullis.queries.parsing import PARSED_LINES_SQL
from portcullis.sources.scratch import materialize
from portcullis.sources.tables import Tables


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, packets and sources per period, along with the addresses pending lookup."""
    tables = Tables(spark, data_dir)
    source_counts = audits.count_lines_per_source(
        parsing.parse_lines(tables.export_lines)
    )
    return audits.summarize_run(
        materialize(source_counts, "senders"), tables.source_lookup
    )


RUN_SUMMARY_SQL = f"""
SELECT period, count(*) AS line_count, count(sender) AS packets,
       count(DISTINCT sender) AS unique_sources,
       count(DISTINCT sender) FILTER (source IS NULL) AS unseen_sources,
       ({COUNT_PENDING_LOOKUPS_SQL}) AS pending
FROM (SELECT period, if(reason IS NULL, source, NULL) AS sender FROM ({PARSED_LINES_SQL}))
LEFT JOIN source_lookup ON source = sender
GROUP BY period
"""


def export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejects by reason, duplicates, out-of-order lines and oversized values per file."""
    return audits.audit_export_quality(Tables(spark, data_dir).export_lines)


EXPORT_QUALITY_REPORT_SQL = f"""
WITH lines AS (
    SELECT *, max(ts) OVER (PARTITION BY file_name ORDER BY line_no) AS reached
    FROM (SELECT *, if(reason IS NULL, event_ts, NULL) AS ts FROM ({PARSED_LINES_SQL}))
)
SELECT file_name, count(*) AS line_count, count(ts) AS packets,
       count(*) FILTER (reason = 'bad_timestamp') AS bad_timestamp,
       count(*) FILTER (reason = 'no_source') AS no_source,
       count(*) FILTER (reason = 'ipv6') AS ipv6,
       count(*) FILTER (reason = 'invalid_source') AS invalid_source,
       count(*) - count(DISTINCT line) AS repeated,
       count(*) FILTER (ts < reached) AS late,
       count(ts) FILTER (length(dow) > 9 OR length(policy) > 100 OR length(protocol) > 20
                         OR length(hostname) > 120) AS oversized,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM lines GROUP BY file_name
"""


def history_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges covered by the history and the gaps between them."""
    return audits.compute_time_coverage(Tables(spark, data_dir).activity)


HISTORY_COVERAGE_GAPS_SQL = """
WITH steps AS (
    SELECT event_ts, event_ts > lag(event_ts) OVER (ORDER BY event_ts) + INTERVAL 1 HOUR AS silence
    FROM activity
), stretches AS (
    SELECT min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS packets
    FROM (SELECT *, count(if(silence, 1, NULL)) OVER (ORDER BY event_ts) AS stretch FROM steps)
    GROUP BY stretch
)
SELECT *, epoch_us(lead(start_ts) OVER (ORDER BY start_ts)) - epoch_us(end_ts) AS silent_micros
FROM stretches
"""


def lookup_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid addresses, unregistered sources and lookup rows with no packets."""
    tables = Tables(spark, data_dir)
    return audits.check_lookup_integrity(tables.activity, tables.source_lookup)


LOOKUP_INTEGRITY_AUDIT_SQL = f"""
WITH sources AS (
    SELECT source, count(id) AS packets
    FROM activity FULL JOIN source_lookup USING (source) GROUP BY source
)
SELECT source, 'invalid_address' AS problem, packets FROM sources WHERE {ADDRESS_NUMBER_SQL} IS NULL
UNION ALL
SELECT source, 'not_registered', packets FROM sources ANTI JOIN source_lookup USING (source)
UNION ALL
SELECT source, 'no_packets', packets FROM sources WHERE packets = 0
"""


def lookup_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count addresses and packets by status: resolved, pending, unknown, unmapped or error."""
    tables = Tables(spark, data_dir)
    return audits.summarize_lookup_progress(
        tables.source_lookup, tables.country_codes, tables.activity
    )


LOOKUP_STATUS_SUMMARY_SQL = f"""
SELECT CASE WHEN country IS NULL THEN 'pending'
            WHEN country IN (SELECT name FROM country_codes WHERE name <> '') THEN 'resolved'
            WHEN country IN ('', 'unknown') THEN 'unknown'
            WHEN length(country) = 2 THEN 'unmapped' ELSE 'error' END AS status,
       count(DISTINCT source) AS sources, count(DISTINCT source) FILTER {IS_DUE_SQL} AS due,
       count(id) AS packets
FROM source_lookup LEFT JOIN activity USING (source) GROUP BY status
"""


def stale_country_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count addresses and packets whose stored country differs from the current allocations."""
    tables = Tables(spark, data_dir)
    return audits.find_stale_countries(
        tables.source_lookup, tables.allocations, tables.country_codes, tables.activity
    )


STALE_COUNTRY_AUDIT_SQL = f"""
SELECT country AS stored_country, name AS current_country, count(DISTINCT source) AS sources,
       count(id) AS packets
FROM source_lookup JOIN ({SOURCE_ALLOCATIONS_SQL}) USING (source)
JOIN country_codes ON alpha2 = upper(asn_country_code)
LEFT JOIN activity USING (source)
WHERE country IN (SELECT name FROM country_codes WHERE name <> '') AND name NOT IN ('', country)
GROUP BY country, name
"""


def resolution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registry responses that failed or have a missing, unmapped or lowercase code."""
    tables = Tables(spark, data_dir)
    return audits.summarize_resolution_outcomes(
        tables.registry_responses, tables.country_codes
    )


RESOLUTION_AUDIT_SQL = f"""
SELECT status, count(*) AS responses, count(DISTINCT source) AS sources,
       count(*) FILTER (asn_country_code = lower(asn_country_code) AND asn_country_code <> code)
           AS lowercase_codes
FROM ({RESPONSE_LABELS_SQL}) GROUP BY status
"""
