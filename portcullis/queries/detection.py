"""Queries that detect attacks and attackers in the stored history."""

from pyspark.sql import DataFrame, SparkSession

from portcullis.operators import (
    detection,
    groups,
    incidents,
    port_sets,
    prefixes,
    similarity,
)
from portcullis.operators.lookup import with_country
from portcullis.queries.lookup import ADDRESS_NUMBER_SQL
from portcullis.queries.traffic import IS_ACCEPTED_SQL, IS_BLOCKED_SQL
from portcullis.sources.tables import Tables

# Formats the ``first`` (network address) and ``length`` (prefix length) columns in CIDR notation.
CIDR_TEXT_SQL = """
format('{}.{}.{}.{}/{}', first >> 24, (first >> 16) & 255, (first >> 8) & 255, first & 255, length)
"""

ADDRESSED_ACTIVITY_SQL = f"""
FROM (SELECT *, {ADDRESS_NUMBER_SQL} AS address FROM activity) WHERE address IS NOT NULL
"""


def port_scan_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sessions in which one source probes 20 or more distinct ports."""
    return detection.detect_port_scans(Tables(spark, data_dir).activity)


PORT_SCAN_DETECTION_SQL = f"""
WITH steps AS (
    SELECT *, event_ts > lag(event_ts) OVER w + INTERVAL 10 MINUTE AS pause
    FROM activity WHERE dpt IS NOT NULL WINDOW w AS (PARTITION BY source ORDER BY event_ts)
)
SELECT source, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(DISTINCT dpt) AS ports,
       count(*) AS packets, count(DISTINCT dpt) FILTER {IS_ACCEPTED_SQL} AS accepted_ports
FROM (SELECT *, count(if(pause, 1, NULL)) OVER (PARTITION BY source ORDER BY event_ts) AS episode
      FROM steps)
GROUP BY source, episode HAVING ports >= 20
"""


def login_guessing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources that brute-force a remote-login port, with their peak five-minute window."""
    return detection.detect_login_bursts(Tables(spark, data_dir).activity)


LOGIN_GUESSING_BURSTS_SQL = """
SELECT source, dpt, first(event_ts ORDER BY ahead DESC, event_ts) AS peak_start,
       max(ahead) AS peak_packets, count(*) AS packets
FROM (SELECT *, count(*) OVER (PARTITION BY source, dpt ORDER BY epoch_us(event_ts)
                               RANGE BETWEEN CURRENT ROW AND 299999999 FOLLOWING) AS ahead
      FROM activity WHERE trim(protocol, ' ') = 'TCP' AND dpt IN (21, 22, 23, 3389, 5900))
GROUP BY source, dpt HAVING peak_packets >= 20
"""


def subnet_sweep_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect probes distributed across many sources in one /24, which per-source limits miss."""
    return detection.detect_subnet_sweeps(Tables(spark, data_dir).activity)


SUBNET_SWEEP_DETECTION_SQL = f"""
SELECT {CIDR_TEXT_SQL} AS subnet, event_date, dpt, count(DISTINCT source) AS sources,
       count(*) AS packets, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM (SELECT *, address // 256 * 256 AS first, 24 AS length FROM ({ADDRESSED_ACTIVITY_SQL}))
WHERE dpt IS NOT NULL GROUP BY subnet, event_date, dpt HAVING sources >= 5
"""


def accepted_after_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find packets accepted within an hour after the same source was blocked."""
    return detection.detect_accepted_after_blocked(Tables(spark, data_dir).activity)


ACCEPTED_AFTER_BLOCKED_SQL = f"""
SELECT a.id, a.source, a.event_ts, a.dpt, count(*) AS blocked_packets,
       first(b.id ORDER BY b.event_ts DESC, b.id DESC) AS last_blocked_id,
       max(b.event_ts) AS last_blocked_ts
FROM (FROM activity WHERE {IS_ACCEPTED_SQL}) a JOIN (FROM activity WHERE {IS_BLOCKED_SQL}) b
  ON a.source = b.source AND b.event_ts < a.event_ts AND b.event_ts >= a.event_ts - INTERVAL 1 HOUR
GROUP BY a.id, a.source, a.event_ts, a.dpt
"""


def correlate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each source's port scans, login bursts and accepted-after-blocked events.

    Findings at most one hour apart belong to the same incident.
    """
    tables = Tables(spark, data_dir)
    return with_country(incidents.incidents(tables.activity), tables.source_lookup)


CORRELATE_INCIDENTS_SQL = f"""
WITH findings AS (
    SELECT source, start_ts, end_ts, 'scan' AS kind FROM ({PORT_SCAN_DETECTION_SQL})
    UNION ALL
    SELECT source, peak_start, peak_start + INTERVAL 5 MINUTE, 'burst'
    FROM ({LOGIN_GUESSING_BURSTS_SQL})
    UNION ALL
    SELECT source, last_blocked_ts, event_ts, 'breach' FROM ({ACCEPTED_AFTER_BLOCKED_SQL})
), openings AS (
    SELECT DISTINCT source, start_ts FROM findings f ANTI JOIN findings e
      ON e.source = f.source AND e.start_ts < f.start_ts
     AND f.start_ts <= e.end_ts + INTERVAL 1 HOUR
), merged AS (
    SELECT f.source, o.start_ts, max(end_ts) AS end_ts, count(*) FILTER (kind = 'scan') AS scans,
           count(*) FILTER (kind = 'burst') AS bursts, count(*) FILTER (kind = 'breach') AS breaches
    FROM findings f ASOF JOIN openings o ON f.source = o.source AND f.start_ts >= o.start_ts
    GROUP BY f.source, o.start_ts
)
SELECT m.*, (SELECT count(*) FROM activity a
             WHERE a.source = m.source AND event_ts BETWEEN start_ts AND end_ts) AS packets, country
FROM merged m LEFT JOIN source_lookup l ON l.source = m.source
"""


def port_surge_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a port's distinct source count is at least ten times its baseline."""
    return detection.detect_port_surges(Tables(spark, data_dir).activity)


PORT_SURGE_DETECTION_SQL = """
WITH hourly AS (
    SELECT dpt, date_trunc('hour', event_ts) AS hour_start, count(DISTINCT source) AS sources
    FROM activity GROUP BY ALL
)
SELECT h.dpt, h.hour_start, h.sources, coalesce(sum(b.sources), 0) / 168 AS baseline
FROM hourly h LEFT JOIN hourly b ON b.dpt = h.dpt AND b.hour_start < h.hour_start
                                AND b.hour_start >= h.hour_start - INTERVAL 168 HOUR
WHERE h.dpt IS NOT NULL AND h.sources >= 3
  AND h.hour_start >= (SELECT min(hour_start) FROM hourly) + INTERVAL 168 HOUR
GROUP BY h.dpt, h.hour_start, h.sources HAVING h.sources * 168 >= 10 * coalesce(sum(b.sources), 0)
"""


def periodic_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that send packets at regular intervals, such as monitors and beacons."""
    return detection.periodic_sources(Tables(spark, data_dir).activity)


PERIODIC_SOURCES_SQL = """
WITH steps AS (
    SELECT source, micros - lag(micros) OVER (PARTITION BY source ORDER BY micros) AS gap
    FROM (SELECT DISTINCT source, epoch_us(event_ts) AS micros FROM activity)
    QUALIFY gap IS NOT NULL
), medians AS (
    SELECT source, list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median FROM steps GROUP BY source
)
SELECT source, count(*) AS gaps, median AS median_gap_micros,
       count(*) FILTER (abs(gap - median) * 10 <= median) AS steady_gaps
FROM steps JOIN medians USING (source) WHERE median >= 30000000
GROUP BY source, median HAVING gaps >= 10 AND steady_gaps * 5 >= gaps * 4
"""


def persistent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that are blocked on three or more consecutive days."""
    return detection.detect_persistent_sources(Tables(spark, data_dir).activity)


PERSISTENT_SOURCES_SQL = f"""
WITH days AS (
    SELECT source, event_date, count(*) AS packets,
           event_date - lag(event_date) OVER (PARTITION BY source ORDER BY event_date) > 1 AS broken
    FROM activity WHERE {IS_BLOCKED_SQL} GROUP BY source, event_date
)
SELECT source, min(event_date) AS start_date, max(event_date) AS end_date,
       count(*)::INT AS streak_days, sum(packets)::BIGINT AS packets,
       (sum(count(*)) OVER (PARTITION BY source))::BIGINT AS blocked_days
FROM (SELECT *, count(if(broken, 1, NULL)) OVER (PARTITION BY source ORDER BY event_date) AS streak
      FROM days)
GROUP BY source, streak
QUALIFY row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, streak) = 1 AND count(*) >= 3
"""


def frequent_port_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of ports frequently probed by the same sources, a signature of a bot family."""
    return port_sets.find_frequent_port_sets(Tables(spark, data_dir).activity)


FREQUENT_PORT_SETS_SQL = """
WITH total AS (
    SELECT count(DISTINCT source) FROM activity WHERE dpt IS NOT NULL
), hits AS (
    FROM (SELECT DISTINCT source, dpt FROM activity)
    QUALIFY count(dpt) OVER (PARTITION BY dpt) * 100 >= (FROM total)
), pairs AS (
    SELECT source, [a.dpt, b.dpt] AS ports FROM hits a JOIN hits b USING (source)
    WHERE a.dpt < b.dpt
), triples AS (
    SELECT source, list_append(ports, dpt) FROM pairs JOIN hits USING (source) WHERE ports[2] < dpt
)
SELECT array_to_string(ports, ',') AS port_set, len(ports)::INT AS set_size, count(*) AS sources,
       count(*) / (FROM total) AS support
FROM (FROM pairs UNION ALL FROM triples)
GROUP BY ports HAVING count(*) >= 5 AND count(*) * 100 >= (FROM total)
"""


def similar_scanners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of scanners with nearly identical port sets, which suggests a shared campaign."""
    return similarity.find_similar_scanners(Tables(spark, data_dir).activity)


def source_hostname_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses connected by shared hostnames, to track one operator across addresses."""
    return groups.group_senders_by_hostname(Tables(spark, data_dir).activity)


SOURCE_HOSTNAME_GROUPS_SQL = """
WITH RECURSIVE names AS (
    SELECT DISTINCT source, lower(trim(hostname, ' ')) AS name
    FROM activity WHERE contains(hostname, '.')
), links AS (
    SELECT DISTINCT a.source AS here, b.source AS there FROM names a JOIN names b USING (name)
), reach AS (
    SELECT DISTINCT source, source AS member FROM activity
    UNION
    SELECT source, there FROM reach JOIN links ON here = member
)
SELECT r.source, min(member) AS group_source, count(DISTINCT member) AS group_size,
       count(DISTINCT name) AS group_hostnames
FROM reach r LEFT JOIN names n ON n.source = member GROUP BY r.source
"""


def blocklist_cidr_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal set of CIDR blocks that exactly covers the repeatedly blocked sources."""
    return prefixes.aggregate_blocklist_cidrs(Tables(spark, data_dir).activity)


BLOCKLIST_SQL = f"""
SELECT address, count(*) FILTER {IS_BLOCKED_SQL} AS blocked FROM ({ADDRESSED_ACTIVITY_SQL})
GROUP BY address HAVING blocked >= 5 AND count(*) FILTER {IS_ACCEPTED_SQL} = 0
"""

BLOCKLIST_CIDR_COVER_SQL = f"""
WITH filled AS (
    SELECT length, (address >> (32 - length)) << (32 - length) AS first, count(*) AS addresses,
           sum(blocked)::BIGINT AS blocked
    FROM (SELECT *, unnest(range(33)) AS length FROM ({BLOCKLIST_SQL}))
    GROUP BY length, first HAVING count(*) = 1::BIGINT << (32 - length)
)
SELECT {CIDR_TEXT_SQL} AS cidr, addresses, blocked
FROM filled b ANTI JOIN filled p
  ON p.length = b.length - 1 AND p.first = b.first - b.first % (2 * b.addresses)
"""


def heavy_address_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most specific prefixes, of any length, that each carry at least 1% of traffic."""
    return prefixes.find_heavy_hitter_prefixes(Tables(spark, data_dir).activity)


HEAVY_ADDRESS_PREFIXES_SQL = f"""
WITH RECURSIVE levels AS (
    SELECT 32 AS length, address AS first, count(*) AS own_packets, count(*) AS packets,
           (sum(count(*)) OVER ())::BIGINT AS total
    FROM ({ADDRESSED_ACTIVITY_SQL}) GROUP BY address
    UNION ALL
    SELECT length - 1, (first >> (33 - length)) << (33 - length),
           sum(if(own_packets * 100 >= total, 0, own_packets))::BIGINT, sum(packets)::BIGINT, total
    FROM levels WHERE length > 0 GROUP BY 1, 2, total
)
SELECT {CIDR_TEXT_SQL} AS cidr, own_packets, packets FROM levels WHERE own_packets * 100 >= total
"""
