"""Parse export lines into packets without a shuffle. All operators also support streaming."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

from portcullis.functions import headers, syslog

REJECT_REASONS = ("bad_timestamp", "no_source", "ipv6", "invalid_source")


@cache
def _get_column_expressions() -> dict[str, Column]:
    """Map each derived column to its expression. Cached because building takes many JVM calls."""
    line, message = col("line"), col("message")
    return {
        "period": syslog.period(col("file_name")),
        "dow": syslog.extract_weekday_field(line),
        "odate": syslog.extract_date_field(line),
        "message": syslog.extract_message_field(line),
        "stamp": syslog.extract_timestamp_text(line),
        "source": syslog.source(message),
        "event_ts": syslog.parse_timestamp(col("stamp")),
        "reason": syslog.reject_reason(col("event_ts"), col("source")),
        "event_date": col("event_ts").cast("date"),
        "policy": syslog.policy(message),
        "protocol": syslog.protocol(message),
        "dpt": syslog.extract_destination_port(message),
        "do_not_fragment": syslog.do_not_fragment(message),
        "hostname": syslog.hostname(message),
    }


def _with_derived_columns(df: DataFrame, *cols: str) -> DataFrame:
    return df.withColumns({name: _get_column_expressions()[name] for name in cols})


def _add_pushdown_barrier(df: DataFrame, *cols: str) -> DataFrame:
    """Block predicate pushdown on ``cols`` by passing them through a single-row generator.

    Otherwise Catalyst would inline their regular expressions at every reference in a filter.
    """
    other_cols = [name for name in df.columns if name not in cols]
    return df.select(*other_cols, inline(array(struct(*cols))))


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``period`` and the three raw fields ``dow``, ``odate`` and ``message``, untrimmed."""
    return _with_derived_columns(lines, "period", "dow", "odate", "message")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the packet columns to every ``(file_name, line)`` row, with a ``reason`` if rejected.

    Catalyst prunes the extraction of any packet column that the caller does not use.
    """
    df = _with_derived_columns(split_fields(lines), "stamp", "source")
    df = _with_derived_columns(_with_derived_columns(df, "event_ts"), "reason").drop(
        "odate", "stamp"
    )
    df = _add_pushdown_barrier(df, "event_ts", "source", "reason")
    return _with_derived_columns(
        df, "event_date", "policy", "protocol", "dpt", "do_not_fragment", "hostname"
    )


def is_packet() -> Column:
    """Return whether a row of :func:`parse_lines` has a valid timestamp and IPv4 source."""
    return col("reason").isNull()


def parse_packets(lines: DataFrame) -> DataFrame:
    """Return the lines that parse as valid IPv4 packets, with their typed columns."""
    return parse_lines(lines).filter(is_packet()).drop("reason")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, each with its ``period`` and ``reason``."""
    return (
        parse_lines(lines)
        .filter(~is_packet())
        .select(*lines.columns, "period", "reason")
    )


def with_header_fields(packets: DataFrame) -> DataFrame:
    """Replace ``message`` with the packet's interfaces, destination and other header fields."""
    message = col("message")
    tokens = col("tokens")
    fields = {
        "in_interface": headers.extract_text_field(tokens, "IN"),
        "out_interface": headers.extract_text_field(tokens, "OUT"),
        "destination": headers.extract_text_field(tokens, "DST"),
        "packet_length": headers.extract_int_field(tokens, "LEN"),
        "ttl": headers.extract_int_field(tokens, "TTL"),
        "spt": headers.extract_int_field(tokens, "SPT"),
        "icmp_type": headers.extract_int_field(tokens, "TYPE"),
        "tcp_flags": headers.tcp_flags(tokens),
        "quotes_packet": message.contains(headers.QUOTE_MARKER),
    }
    tokenized = packets.withColumn("tokens", headers.extract_outer_tokens(message))
    return tokenized.withColumns(fields).drop("message", "tokens")
