"""Extraction of packet header fields that the history table does not store."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, replace, substring_index, when

from portcullis.functions.text import regexp_extract_or_null, empty_to_null

# TCP flags in header bit order.
TCP_FLAGS = ("CWR", "ECE", "URG", "ACK", "PSH", "RST", "SYN", "FIN")

# An ICMP error quotes the packet that caused it, starting with this marker.
QUOTE_MARKER = "[SRC="


def extract_outer_tokens(message: Column) -> Column:
    """Return the message before any quoted packet, with a space on both sides of every token."""
    outer_text = substring_index(message, QUOTE_MARKER, 1)
    return concat(lit(" "), replace(outer_text, lit("]"), lit(" ")), lit(" "))


def extract_text_field(tokens: Column, key: str) -> Column:
    """Extract the first ``KEY=`` value from :func:`extract_outer_tokens`; null if absent or empty."""
    return regexp_extract_or_null(tokens, f" {key}=([^ ]*)")


def extract_int_field(tokens: Column, key: str) -> Column:
    """Like :func:`extract_text_field`, but null unless the value is all digits and fits an INT."""
    return regexp_extract_or_null(tokens, f" {key}=(?:([0-9]+) )?").try_cast("int")


def tcp_flags(tokens: Column) -> Column:
    """Return the TCP flags that are set as a space-separated string, or null if there are none."""
    set_flags = (when(tokens.contains(f" {flag} "), flag) for flag in TCP_FLAGS)
    return empty_to_null(concat_ws(" ", *set_flags))
