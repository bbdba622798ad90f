"""String column helpers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    translate,
    trim,
    upper,
    when,
)


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def trim_to_null(text: Column | str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return empty_to_null(trim(text))


def regexp_extract_or_null(text: Column | str, pattern: str) -> Column:
    """Extract the first capture group of the first match; null if absent or empty."""
    return empty_to_null(regexp_extract(text, pattern, 1))


def upper_case(text: Column | str) -> Column:
    """Like ``upper``, but for ASCII text avoids the seconds a JVM takes to load Unicode case tables."""
    is_ascii = octet_length(text) == length(text)
    ascii_upper = translate(text, ascii_lowercase, ascii_uppercase)
    return when(is_ascii, ascii_upper).otherwise(upper(text))
