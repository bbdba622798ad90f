"""Queries that register source addresses and resolve their countries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from portcullis.functions import countries
from portcullis.operators import lookup as lookups
from portcullis.operators.allocations import with_allocation
from portcullis.operators.parsing import parse_lines, parse_packets
from portcullis.plans import lookup_runs, lookup_upkeep
from portcullis.queries.parsing import PACKETS_SQL
from portcullis.sources.scratch import create_scratch_dir
from portcullis.sources.tables import Tables
from portcullis.sources.versioned import KeyedTable, VersionedTable
from portcullis.sources.warehouse import Warehouse

IS_DUE_SQL = "(country IS NULL OR country ILIKE '%http%')"

# Converts the IPv4 address in the ``source`` column to an integer, or null if it is invalid.
ADDRESS_NUMBER_SQL = r"""
CASE WHEN regexp_full_match(source, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
      AND list_max(try_cast(string_split(source, '.') AS INT[])) <= 255
     THEN list_reduce(try_cast(string_split(source, '.') AS BIGINT[]), lambda a, b: a * 256 + b) END
"""

RESPONSE_LABELS_SQL = """
SELECT r.*, nullif(upper(asn_country_code), '') AS code,
       CASE WHEN error IS NOT NULL THEN rtrim(split_part(error, 'http:', 1), ' ')
            ELSE coalesce(nullif(name, ''), code, 'unknown') END AS country,
       CASE WHEN error IS NOT NULL THEN 'error' WHEN code IS NULL THEN 'unknown'
            WHEN name <> '' THEN 'resolved' ELSE 'unmapped' END AS status,
       country ILIKE '%http%' AS retry
FROM (SELECT DISTINCT * FROM registry_responses) r
LEFT JOIN country_codes ON alpha2 = upper(asn_country_code)
"""

LATEST_LABELS_SQL = f"""
SELECT source, country AS label, response_id FROM ({RESPONSE_LABELS_SQL})
QUALIFY row_number() OVER (PARTITION BY source ORDER BY answered_at DESC, response_id DESC) = 1
"""

SOURCE_ALLOCATIONS_SQL = f"""
WITH blocks AS (
    SELECT * EXCLUDE (source), 1::BIGINT << (32 - prefix_length) AS size,
           ({ADDRESS_NUMBER_SQL}) // size * size AS first
    FROM (SELECT *, split_part(cidr, '/', 1) AS source,
                 try_cast(regexp_extract(cidr, '^[^/]*/([0-9][0-9]?)$', 1) AS INT) AS prefix_length
          FROM allocations)
    WHERE prefix_length <= 32
), sources AS (
    SELECT source, {ADDRESS_NUMBER_SQL} AS address
    FROM (SELECT source FROM activity UNION SELECT source FROM source_lookup)
)
SELECT source, allocation_id, prefix_length, asn, asn_country_code
FROM sources LEFT JOIN blocks ON address >= first AND address < first + size
QUALIFY row_number() OVER (PARTITION BY source ORDER BY prefix_length DESC, allocation_id DESC) = 1
"""


def _create_lookup_copy(tables: Tables) -> KeyedTable:
    lookup = Warehouse(
        tables.spark, create_scratch_dir(tables.spark, "warehouse")
    ).lookup
    lookup.replace(tables.source_lookup)
    return lookup


def _read_with_change_flag(lookup: KeyedTable, flag_column: str) -> DataFrame:
    return lookup.read_marking_last_write(flag_column).select(
        "source", "country", flag_column
    )


def enrich_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored packet with its source's country."""
    tables = Tables(spark, data_dir)
    packets = tables.activity.select("id", "event_ts", "source", "policy", "dpt")
    enriched = lookups.enrich_packets(packets, tables.source_lookup)
    return enriched.select(*packets.columns, "country", "listed")


ENRICH_WITH_COUNTRY_SQL = """
SELECT id, event_ts, a.source, policy, dpt, country, l.source IS NOT NULL AS listed
FROM activity a LEFT JOIN source_lookup l ON a.source = l.source
"""


def distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct source addresses in the exports."""
    return lookups.get_distinct_sources(
        parse_packets(Tables(spark, data_dir).export_lines)
    )


DISTINCT_SOURCES_SQL = f"SELECT DISTINCT source FROM ({PACKETS_SQL})"


def register_new_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new sources from the exports into the lookup, leaving existing rows unchanged."""
    tables = Tables(spark, data_dir)
    lookup = _create_lookup_copy(tables)
    lookup_upkeep.register_sources(lookup, parse_packets(tables.export_lines))
    return _read_with_change_flag(lookup, "added")


REGISTER_NEW_SOURCES_SQL = f"""
SELECT source, country, false AS added FROM source_lookup
UNION ALL
SELECT source, NULL, true FROM ({DISTINCT_SOURCES_SQL}) ANTI JOIN source_lookup USING (source)
"""


def count_pending_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count addresses pending their first lookup, including new sources from the exports."""
    tables = Tables(spark, data_dir)
    new_sources = lookups.unseen_sources(
        parse_packets(tables.export_lines), tables.source_lookup
    )
    return lookups.count_pending(tables.source_lookup.unionByName(new_sources))


COUNT_PENDING_LOOKUPS_SQL = f"""
SELECT count(*) AS pending FROM ({REGISTER_NEW_SOURCES_SQL}) WHERE country IS NULL
"""


def select_pending_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses due for a registry lookup, with their traffic statistics."""
    tables = Tables(spark, data_dir)
    return lookups.build_lookup_queue(tables.source_lookup, tables.activity)


SELECT_PENDING_LOOKUPS_SQL = f"""
SELECT source, country, if(country IS NULL, 'new', 'retry') AS reason, count(id) AS packets,
       max(event_ts) AS last_seen
FROM source_lookup LEFT JOIN activity USING (source) WHERE {IS_DUE_SQL} GROUP BY source, country
"""


def resolve_ip_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each source's ASN and country code by longest-prefix match on the allocations."""
    tables = Tables(spark, data_dir)
    return with_allocation(
        lookups.get_distinct_sources(tables.activity), tables.allocations
    )


RESOLVE_IP_COUNTRY_SQL = (
    f"FROM ({SOURCE_ALLOCATIONS_SQL}) SEMI JOIN activity USING (source)"
)


def normalize_country_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry response's country code in uppercase, or null if it is missing."""
    code = countries.normalize_code(col("asn_country_code")).alias("code")
    return (
        Tables(spark, data_dir)
        .registry_responses.select("response_id", code)
        .distinct()
    )


NORMALIZE_COUNTRY_CODE_SQL = f"SELECT response_id, code FROM ({RESPONSE_LABELS_SQL})"


def clean_lookup_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry response's error message without its URL, or null on success."""
    label = countries.error_label(col("error")).alias("error_label")
    return (
        Tables(spark, data_dir)
        .registry_responses.select("response_id", label)
        .distinct()
    )


CLEAN_LOOKUP_ERROR_SQL = f"""
SELECT response_id, if(status = 'error', country, NULL) AS error_label FROM ({RESPONSE_LABELS_SQL})
"""


def map_country_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each registry response to a country name, falling back to the code if unmapped."""
    tables = Tables(spark, data_dir)
    enriched = lookups.with_country_name(
        tables.registry_responses, tables.country_codes
    )
    return enriched.select(
        "response_id", "code", coalesce("name", "code").alias("name")
    ).distinct()


MAP_COUNTRY_NAME_SQL = f"""
SELECT response_id, code, coalesce(nullif(name, ''), code) AS name
FROM ({RESPONSE_LABELS_SQL}) LEFT JOIN country_codes ON alpha2 = code
"""


def classify_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label to store and the resolution status for each registry response."""
    tables = Tables(spark, data_dir)
    classified = lookups.classify_responses(
        tables.registry_responses, tables.country_codes
    )
    columns = ("response_id", "source", "code", "country", "status", "retry")
    return classified.select(*columns).distinct()


CLASSIFY_RESOLUTION_SQL = f"""
SELECT response_id, source, code, country, status, retry FROM ({RESPONSE_LABELS_SQL})
"""


def apply_lookup_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup with each address's latest response label applied, even if not due."""
    tables = Tables(spark, data_dir)
    updates = lookups.get_latest_labels(tables.registry_responses, tables.country_codes)
    return lookups.apply_updates(tables.source_lookup, updates)


APPLY_LOOKUP_UPDATES_SQL = f"""
SELECT source, coalesce(label, country) AS country
FROM source_lookup LEFT JOIN ({LATEST_LABELS_SQL}) USING (source)
"""


def refresh_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every due address from the registry's responses and update the lookup."""
    tables = Tables(spark, data_dir)
    lookup = _create_lookup_copy(tables)
    resolver = lookup_upkeep.make_registry_resolver(
        tables.registry_responses, tables.country_codes
    )
    lookup_upkeep.refresh(lookup, resolver)
    return _read_with_change_flag(lookup, "updated")


REFRESH_COUNTRIES_SQL = f"""
SELECT source, if(updated, label, country) AS country, updated
FROM (SELECT *, {IS_DUE_SQL} AND label IS NOT NULL AS updated
      FROM source_lookup LEFT JOIN ({LATEST_LABELS_SQL}) USING (source))
"""


def record_lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the lookup once per export period and return the outcome for each due address."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    warehouse.lookup.replace(tables.source_lookup)
    resolver = lookup_upkeep.make_registry_resolver(
        tables.registry_responses, tables.country_codes
    )
    lookup_runs.refresh_by_period(warehouse, resolver, parse_lines(tables.export_lines))
    log_columns = ("period", "source", "reason", "response_id", "outcome", "country")
    return lookup_runs.read_lookup_log(warehouse).select(
        *log_columns, "run_due", "outcome_addresses"
    )


RECORD_LOOKUP_OUTCOMES_SQL = f"""
WITH runs AS (
    SELECT DISTINCT split_part(file_name, '.', 1) AS period FROM export_lines
), first_due AS (
    SELECT source, (SELECT min(period) FROM runs) AS first_run, country AS stored,
           if(country IS NULL, 'pending', 'retry') AS first_reason
    FROM source_lookup WHERE {IS_DUE_SQL}
    UNION ALL
    SELECT source, min(period), NULL, 'new'
    FROM ({PACKETS_SQL}) ANTI JOIN source_lookup USING (source) GROUP BY source
), answered AS (
    SELECT first_due.*, response_id, coalesce(status, 'unanswered') AS outcome,
           coalesce(label, stored) AS country
    FROM first_due LEFT JOIN ({LATEST_LABELS_SQL}) USING (source)
    LEFT JOIN (SELECT response_id, status FROM ({RESPONSE_LABELS_SQL})) USING (response_id)
)
SELECT period, source,
       if(period = first_run, first_reason, if(country IS NULL, 'pending', 'retry')) AS reason,
       response_id, outcome, country, count(*) OVER (PARTITION BY period) AS run_due,
       count(*) OVER (PARTITION BY period, outcome) AS outcome_addresses
FROM answered JOIN runs ON period = first_run OR (period > first_run AND {IS_DUE_SQL})
"""


def refresh_from_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every due address from the allocation table and update the lookup."""
    tables = Tables(spark, data_dir)
    lookup = _create_lookup_copy(tables)
    resolver = lookup_upkeep.make_allocation_resolver(
        tables.allocations, tables.country_codes
    )
    lookup_upkeep.refresh(lookup, resolver)
    return _read_with_change_flag(lookup, "updated")


REFRESH_FROM_ALLOCATIONS_SQL = f"""
SELECT source,
       if({IS_DUE_SQL}, coalesce(nullif(name, ''), nullif(upper(asn_country_code), ''), 'unknown'),
          country) AS country,
       {IS_DUE_SQL} AS updated
FROM source_lookup JOIN ({SOURCE_ALLOCATIONS_SQL}) USING (source)
LEFT JOIN country_codes ON alpha2 = upper(asn_country_code)
"""


def remap_stored_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace stored two-letter codes with their current names from the country code table."""
    tables = Tables(spark, data_dir)
    lookup = _create_lookup_copy(tables)
    lookup_upkeep.remap_codes(lookup, tables.country_codes)
    return _read_with_change_flag(lookup, "remapped")


REMAP_STORED_CODES_SQL = """
SELECT source, coalesce(name, country) AS country, name IS NOT NULL AS remapped
FROM source_lookup
LEFT JOIN country_codes ON length(country) = 2 AND alpha2 = upper(country) AND name <> ''
"""


def retry_lookups_until_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry until no due address has responses left, and return each address's attempt count."""
    tables = Tables(spark, data_dir)
    lookup = _create_lookup_copy(tables)
    attempts = lookup_upkeep.retry_until_settled(
        lookup, tables.registry_responses, tables.country_codes
    )
    result = lookup.read().select("source", "country").join(attempts, "source", "left")
    return result.fillna({"tries": 0}).withColumn(
        "still_due", countries.needs_lookup(col("country"))
    )


RETRY_LOOKUPS_UNTIL_SETTLED_SQL = f"""
WITH RECURSIVE queue AS (
    SELECT source, country AS label, answered_at,
           row_number() OVER (PARTITION BY source ORDER BY answered_at, response_id) AS try_no
    FROM ({RESPONSE_LABELS_SQL})
), steps AS (
    SELECT source, country, 0 AS tries, NULL::TIMESTAMP AS last_answered_at FROM source_lookup
    UNION ALL
    SELECT source, label, tries + 1, answered_at FROM steps JOIN queue USING (source)
    WHERE try_no = tries + 1 AND {IS_DUE_SQL}
)
SELECT *, {IS_DUE_SQL} AS still_due FROM steps QUALIFY tries = max(tries) OVER (PARTITION BY source)
"""


def country_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each address's country, which the lookup overwrites."""
    tables = Tables(spark, data_dir)
    versions = lookups.country_versions(tables.registry_responses, tables.country_codes)
    table = VersionedTable(
        spark, create_scratch_dir(spark, "country-versions"), versions.schema
    )
    table.replace(versions)
    return table.read()


COUNTRY_CHANGE_HISTORY_SQL = f"""
WITH answers AS (
    FROM ({RESPONSE_LABELS_SQL}) WHERE status IN ('resolved', 'unmapped')
    QUALIFY response_id = max(response_id) OVER (PARTITION BY source, answered_at)
), runs AS (
    SELECT source, country, min(answered_at) AS valid_from, count(*) AS confirmations
    FROM (SELECT *, row_number() OVER (PARTITION BY source ORDER BY answered_at)
                    - row_number() OVER (PARTITION BY source, country ORDER BY answered_at) AS run
          FROM answers)
    GROUP BY source, country, run
)
SELECT source, (row_number() OVER w)::INT AS version_no, country, valid_from,
       lead(valid_from) OVER w AS valid_to, confirmations
FROM runs WINDOW w AS (PARTITION BY source ORDER BY valid_from)
"""
