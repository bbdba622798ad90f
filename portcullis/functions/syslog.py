"""Column expressions for parsing syslog export lines. None of them raise on malformed input.

Example packet line (wrapped here for readability)::

    Friday, March 1, 2024 1:02:03.456 PM gw3 kernel: [WAN_IN-21-A]IN=eth0 OUT=eth1
    SRC=192.0.2.9 (name.example) DST=198.18.0.25 LEN=40 TTL=51 DF PROTO=TCP SPT=40000 DPT=443 SYN

The first two commas separate the weekday, the date and the message. Within the message, only the
first occurrence of each marker is used.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    concat_ws,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_extract,
    rtrim,
    substr,
    substring_index,
    when,
)

from portcullis.functions import addresses
from portcullis.functions.clock import HOUR
from portcullis.functions.text import regexp_extract_or_null, trim_to_null, upper_case

# English month names. Exports use either the full name or the three-letter abbreviation.
MONTHS = (
    "January February March April May June July August September October November December"
).split()
MONTH_SPELLINGS = (*MONTHS, *(name[:3] for name in MONTHS))

_DATE_PATTERN = "[A-Za-z]+ [0-9]{1,2} *, *(?!0000)[0-9]{4}"
_TIME_PATTERN = r"(?:0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,6}"
_LINE_DATE_PATTERN = rf"^[^,]*, *({_DATE_PATTERN})(?: |\z)"
_LINE_TIMESTAMP_PATTERN = (
    rf"^[^,]*, *({_DATE_PATTERN} {_TIME_PATTERN} [APap])[Mm](?: |\z)"
)


def period(file_name: Column) -> Column:
    """Return an export's period label, which is its file name up to the first dot."""
    return substring_index(file_name, ".", 1)


def _substring_after_comma(line: Column, n: int) -> Column:
    prefix = substring_index(line, ",", n)
    return when(
        octet_length(prefix) < octet_length(line), substr(line, length(prefix) + 2)
    )


def extract_weekday_field(line: Column) -> Column:
    """Extract the text before the first comma, or the whole line if there is no comma."""
    return substring_index(line, ",", 1)


def extract_date_field(line: Column) -> Column:
    """Extract the second comma-separated field, or null if there is no comma."""
    return substring_index(_substring_after_comma(line, 1), ",", 1)


def extract_message_field(line: Column) -> Column:
    """Extract all text after the second comma, including later commas; null with fewer than two."""
    return _substring_after_comma(line, 2)


def extract_timestamp_text(line: Column) -> Column:
    """Extract the timestamp text, such as ``March 1, 2024 1:02:03.456 P``; empty if malformed."""
    return regexp_extract(line, _LINE_TIMESTAMP_PATTERN, 1)


def _parse_month(month_name: Column) -> Column:
    """Map a month name to 1-12, or 0 if unknown. Case conversion only runs without an exact match."""
    exact_position = array_position(lit(list(MONTH_SPELLINGS)), month_name)
    upper_position = array_position(
        lit([m.upper() for m in MONTH_SPELLINGS]), upper_case(month_name)
    )
    return (
        when(exact_position > 0, exact_position).otherwise(upper_position) - 1
    ) % len(MONTHS) + 1


def _to_iso_date(ts_text: Column) -> Column:
    """Reformat the date part of a timestamp string as ``year-month-day``."""
    month = _parse_month(substring_index(ts_text, " ", 1))
    day = substring_index(rtrim(substring_index(ts_text, ",", 1)), " ", -1)
    year = ltrim(substring_index(ts_text, ",", -1)).substr(1, 4)
    return concat_ws("-", year, month, day)


def parse_log_date(line: Column) -> Column:
    """Parse the line's date, ignoring its time; null if the date is invalid."""
    return _to_iso_date(regexp_extract(line, _LINE_DATE_PATTERN, 1)).try_cast("date")


def parse_timestamp(ts_text: Column) -> Column:
    """Parse :func:`extract_timestamp_text` output as TIMESTAMP_NTZ; null if empty or invalid."""
    time_text = substring_index(substring_index(ts_text, " ", -2), " ", 1)
    unadjusted_ts = concat(_to_iso_date(ts_text), lit(" "), time_text)
    is_pm = ts_text.endswith("P") | ts_text.endswith("p")
    half_day_offset = is_pm.cast("int") - time_text.startswith("12").cast("int")
    return unadjusted_ts.try_cast("timestamp_ntz") + lit(12 * HOUR) * half_day_offset


def policy(message: Column) -> Column:
    """Extract the name of the rule that logged the packet."""
    return regexp_extract_or_null(message, r"^[^\[]*\[([^\]]*)\]")


def protocol(message: Column) -> Column:
    """Extract the protocol name or number."""
    return regexp_extract_or_null(message, r"PROTO=(\S*)")


def source(message: Column) -> Column:
    """Extract the source address as logged, without validating it."""
    return regexp_extract_or_null(message, r"SRC=([^\s(]*)")


def hostname(message: Column) -> Column:
    """Extract the reverse DNS name that the collector adds in parentheses after the source address."""
    return trim_to_null(regexp_extract(message, r"SRC=[^\s(]*(?: *\(([^)]*)\))?", 1))


def extract_destination_port(message: Column) -> Column:
    """Extract the destination port; null if the packet has none or the value overflows INT."""
    return regexp_extract_or_null(message, "DPT=([0-9]*)").try_cast("int")


def has_token(text: Column, token: str) -> Column:
    """Check whether one of the text's space-delimited tokens equals ``token``."""
    return concat(lit(" "), text, lit(" ")).contains(f" {token} ")


def do_not_fragment(message: Column) -> Column:
    """Check whether the DF flag is set, ignoring ``DF`` inside a word such as a rule name."""
    return has_token(message, "DF")


def reject_reason(event_ts: Column, source_ip: Column) -> Column:
    """Return the line's first validation failure, or null if it is a loadable IPv4 packet."""
    return (
        when(event_ts.isNull(), "bad_timestamp")
        .when(source_ip.isNull(), "no_source")
        .when(source_ip.contains(":"), "ipv6")
        .when(~addresses.is_address(source_ip), "invalid_source")
    )
