"""Helpers for the lookup table's ``country`` label, which is a country name or a lookup status.

====================  ================================================  ============
Label                 Meaning                                           Needs lookup
====================  ================================================  ============
null                  not looked up yet                                 yes
a country name        resolved                                          no
two letters           country code with no matching name                no
``unknown`` or empty  the registry returned no code                     no
text with ``HTTP``    transient failure                                 yes
other text            permanent failure                                 no
====================  ================================================  ============
"""

from pyspark.sql import Column
from pyspark.sql.functions import length, rtrim, substring_index

from portcullis.functions.text import empty_to_null, upper_case

UNKNOWN = "unknown"
CODE_LENGTH = 2


def is_retryable(country: Column) -> Column:
    """Check whether the label records a transient failure."""
    return country.rlike("(?i)http")


def needs_lookup(country: Column) -> Column:
    """Check whether the address needs an initial lookup or a retry. Never null."""
    return country.isNull() | is_retryable(country)


def is_country_code(country: Column) -> Column:
    """Check whether the label is a bare country code."""
    return length(country) == CODE_LENGTH


def _lacks_country_name(country: Column) -> Column:
    return country.isin("", UNKNOWN) | is_country_code(country)


def is_unresolved(country: Column) -> Column:
    """Check whether the history reports treat the label as unresolved."""
    return _lacks_country_name(country) | is_retryable(country)


def is_unresolved_in_batch(country: Column) -> Column:
    """Apply the narrower batch-report check, where failures must start with ``HTTP`` to count."""
    return _lacks_country_name(country) | country.startswith("HTTP")


def normalize_code(code: Column) -> Column:
    """Uppercase a registry country code, returning null if it is missing or empty."""
    return upper_case(empty_to_null(code))


def error_label(error: Column) -> Column:
    """Truncate an error message before its ``http:`` URL so identical failures share a label."""
    return rtrim(substring_index(error, "http:", 1))
