"""Queries that parse export lines into packets, individual fields and rejected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from portcullis import schemas
from portcullis.functions import clock, syslog
from portcullis.operators import history, parsing
from portcullis.plans import load
from portcullis.sources.scratch import create_scratch_dir, temporary
from portcullis.sources.tables import Tables
from portcullis.sources.warehouse import Warehouse

_LINE_KEY = ("file_name", "line_no")

PARSED_LINES_SQL = r"""
WITH months(number, name) AS (
    SELECT m, unnest([lower(monthname(make_date(2000, m, 1))),
                      lower(strftime(make_date(2000, m, 1), '%b'))])
    FROM range(1, 13) t(m)
), fields AS (
    SELECT *, split_part(file_name, '.', 1) AS period, split_part(line, ',', 1) AS dow,
           string_split(trim(string_split(line, ',')[2], ' '), ' ') AS date_words,
           CASE WHEN len(string_split(line, ',')) > 2
                THEN array_to_string(string_split(line, ',')[3:], ',') END AS message,
           string_split(trim(message, ' '), ' ') AS words
    FROM export_lines
), timed AS (
    SELECT fields.*, try_cast(split_part(words[2], ':', 1) AS INT) AS hour12,
           CASE WHEN len(date_words) = 2 AND regexp_full_match(date_words[2], '[0-9]{1,2}')
                 AND regexp_full_match(words[1], '[0-9]{4}') AND words[1] <> '0000'
                 AND regexp_full_match(words[2], '[0-9]{1,2}(:[0-5][0-9]){2}\.[0-9]{1,6}')
                 AND hour12 BETWEEN 1 AND 12 AND lower(words[3]) IN ('am', 'pm')
                THEN try_cast(words[1] || '-' || number || '-' || date_words[2] || ' '
                              || (hour12 % 12 + if(lower(words[3]) = 'pm', 12, 0))
                              || words[2][strpos(words[2], ':'):] AS TIMESTAMP) END AS event_ts,
           regexp_extract(message, '(?s)SRC=(.*)', 1) AS after_src,
           nullif(regexp_extract(after_src, '^[^\s\v(]*'), '') AS source
    FROM fields LEFT JOIN (SELECT DISTINCT * FROM months) ON name = lower(date_words[1])
)
SELECT file_name, line_no, line, message, period, dow, event_ts::DATE AS event_date, event_ts,
       nullif(regexp_extract(message, '\[([^\]]*)\]', 1), '') AS policy,
       nullif(regexp_extract(message, 'PROTO=([^\s\v]*)', 1), '') AS protocol,
       source,
       try_cast(regexp_extract(message, 'DPT=([0-9]*)', 1) AS INT) AS dpt,
       list_contains(words, 'DF') AS do_not_fragment,
       nullif(trim(regexp_extract(after_src, '^[^\s\v(]* *\(([^)]*)\)', 1), ' '), '') AS hostname,
       CASE WHEN event_ts IS NULL THEN 'bad_timestamp'
            WHEN source IS NULL THEN 'no_source'
            WHEN contains(source, ':') THEN 'ipv6'
            WHEN NOT regexp_full_match(source, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
              OR list_max(try_cast(string_split(source, '.') AS INT[])) > 255
            THEN 'invalid_source' END AS reason
FROM timed
"""

PACKETS_SQL = f"SELECT * FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL"


def _read_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_packets(Tables(spark, data_dir).export_lines)


def _parse_field(spark: SparkSession, data_dir: str, field_name: str) -> DataFrame:
    return parsing.parse_lines(Tables(spark, data_dir).export_lines).select(
        *_LINE_KEY, field_name
    )


def parse_firewall_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw export lines into typed IPv4 packet records."""
    return _read_packets(spark, data_dir).select(*_LINE_KEY, *schemas.PACKET.names)


PARSE_FIREWALL_LOG_SQL = (
    f"SELECT * EXCLUDE (line, message, reason) FROM ({PACKETS_SQL})"
)


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that fail validation and return them with their rejection reasons."""
    quarantine = Warehouse(spark, create_scratch_dir(spark, "warehouse")).quarantine
    with temporary(
        parsing.get_rejected_lines(Tables(spark, data_dir).export_lines), "rejects"
    ) as rejected_df:
        load.append_rejects(quarantine, rejected_df)
    return quarantine.read().select(*_LINE_KEY, "period", "line", "reason")


QUARANTINE_REJECTS_SQL = f"""
SELECT file_name, line_no, period, line, reason FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL
"""


def parse_packet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each packet's interfaces, destination, length, TTL, source port and flags."""
    packets_df = _read_packets(spark, data_dir).select(*_LINE_KEY, "source", "message")
    return parsing.with_header_fields(packets_df)


PACKET_HEADERS_SQL = f"""
WITH cut AS (
    SELECT *, string_split(replace(split_part(message, '[SRC=', 1), ']', ' '), ' ') AS tokens,
           [nullif([t[len(k) + 1:] FOR t IN tokens IF starts_with(t, k)][1], '')
            FOR k IN ['IN=', 'OUT=', 'DST=', 'LEN=', 'TTL=', 'SPT=', 'TYPE=']] AS texts,
           [if(regexp_full_match(t, '[0-9]+'), try_cast(t AS INT), NULL) FOR t IN texts] AS numbers
    FROM ({PACKETS_SQL})
)
SELECT * EXCLUDE (tokens, texts, numbers),
       texts[1] AS in_interface, texts[2] AS out_interface, texts[3] AS destination,
       numbers[4] AS packet_length, numbers[5] AS ttl, numbers[6] AS spt, numbers[7] AS icmp_type,
       nullif(array_to_string([f FOR f IN ['CWR', 'ECE', 'URG', 'ACK', 'PSH', 'RST', 'SYN', 'FIN']
                               IF list_contains(tokens, f)], ' '), '') AS tcp_flags,
       contains(message, '[SRC=') AS quotes_packet
FROM cut
"""

PARSE_PACKET_HEADERS_SQL = f"""
SELECT file_name, line_no, source, in_interface, out_interface, destination, packet_length, ttl,
       spt, icmp_type, tcp_flags, quotes_packet
FROM ({PACKET_HEADERS_SQL})
"""


def filter_ipv4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a non-IPv6 source, even if they fail other validation checks."""
    return _parse_field(spark, data_dir, "source").filter(~col("source").contains(":"))


FILTER_IPV4_SQL = f"""
SELECT file_name, line_no, source FROM ({PARSED_LINES_SQL}) WHERE NOT contains(source, ':')
"""


def conform_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform parsed packets to the packet schema used by the history table."""
    return _read_packets(spark, data_dir).to(schemas.PACKET)


CONFORM_ACTIVITY_SQL = (
    f"SELECT * EXCLUDE (file_name, line_no) FROM ({PARSE_FIREWALL_LOG_SQL})"
)


def assign_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return packets with the unique, deterministic row IDs assigned at load time."""
    packets_df = _read_packets(spark, data_dir).select(
        "file_name", *schemas.PACKET.names
    )
    return history.with_row_ids(packets_df)


def period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each line's period from its file name."""
    lines_df = parsing.split_fields(Tables(spark, data_dir).export_lines)
    return lines_df.select(*_LINE_KEY, "period")


PERIOD_LABEL_SQL = f"SELECT file_name, line_no, period FROM ({PARSED_LINES_SQL})"


def parse_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's date, even if its time is malformed; null if the date is invalid."""
    lines_df = Tables(spark, data_dir).export_lines
    return lines_df.select(
        *_LINE_KEY, syslog.parse_log_date(col("line")).alias("event_date")
    )


PARSE_EVENT_DATE_SQL = """
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(written, '[A-Za-z]+ [0-9]{1,2} [0-9]{4}')
             AND written NOT LIKE '%0000'
            THEN try_strptime(written, ['%B %d %Y', '%b %d %Y'])::DATE END AS event_date
FROM (SELECT *, ltrim(array_to_string(string_split(line, ',')[3:], ','), ' ') AS message,
             trim(split_part(line, ',', 2), ' ') || ' ' || split_part(message, ' ', 1) AS written
      FROM export_lines)
"""


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's local timestamp and 24-hour time; null if the timestamp is invalid."""
    timestamps_df = _parse_field(spark, data_dir, "event_ts")
    return timestamps_df.withColumn("event_time", clock.time_of_day(col("event_ts")))


PARSE_EVENT_TIME_SQL = f"""
SELECT file_name, line_no, event_ts, strftime(event_ts, '%H:%M:%S.%f') AS event_time
FROM ({PARSED_LINES_SQL})
"""


def extract_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's firewall rule, if present."""
    return _parse_field(spark, data_dir, "policy")


EXTRACT_POLICY_SQL = f"SELECT file_name, line_no, policy FROM ({PARSED_LINES_SQL})"


def extract_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's protocol, if present."""
    return _parse_field(spark, data_dir, "protocol")


EXTRACT_PROTOCOL_SQL = f"SELECT file_name, line_no, protocol FROM ({PARSED_LINES_SQL})"


def extract_source_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's source address as logged, without validating it."""
    return _parse_field(spark, data_dir, "source")


EXTRACT_SOURCE_IP_SQL = f"SELECT file_name, line_no, source FROM ({PARSED_LINES_SQL})"


def extract_dest_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's destination port, if present."""
    return _parse_field(spark, data_dir, "dpt")


EXTRACT_DEST_PORT_SQL = f"SELECT file_name, line_no, dpt FROM ({PARSED_LINES_SQL})"


def extract_df_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's do-not-fragment flag; null if the line has no message."""
    return _parse_field(spark, data_dir, "do_not_fragment")


EXTRACT_DF_FLAG_SQL = (
    f"SELECT file_name, line_no, do_not_fragment FROM ({PARSED_LINES_SQL})"
)


def extract_hostname(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's source hostname, if present."""
    return _parse_field(spark, data_dir, "hostname")


EXTRACT_HOSTNAME_SQL = f"SELECT file_name, line_no, hostname FROM ({PARSED_LINES_SQL})"
