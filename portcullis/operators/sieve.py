"""Pre-filter rows before a shuffle using a Bloom-filter-style bitmap of keys.

The bitmap's size is bounded, so it can be broadcast regardless of key cardinality. Keys can collide
on a bit: there are no false negatives, but an exact check must follow to remove false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, col, lit, pmod

WORDS = 2**20
WORD_BITS = 64


def _word(key: Column) -> Column:
    return pmod(call_function("div", key, lit(WORD_BITS)), lit(WORDS))


def _bit_mask(key: Column) -> Column:
    bit_index = pmod(key, lit(WORD_BITS)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)


def build_bitmap(df: DataFrame, key: Column) -> DataFrame:
    """Build a bitmap of the ``key`` values in at most ``WORDS`` rows. Keys must be non-null longs."""
    keys = df.select(key.alias("key"))
    word_index = _word(col("key"))
    mask = _bit_mask(col("key"))
    return keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))


def _is_bit_set(key: Column) -> Column:
    return (col("_word") == _word(key)) & (col("_bits").bitwiseAND(_bit_mask(key)) != 0)


def filter_bitmap_matches(df: DataFrame, key: Column, bitmap: DataFrame) -> DataFrame:
    """Return rows whose ``key`` is in the :func:`build_bitmap` output, plus any false positives."""
    return df.join(broadcast(bitmap), _is_bit_set(key), "left_semi")


def exclude_bitmap_matches(df: DataFrame, key: Column, bitmap: DataFrame) -> DataFrame:
    """Return exactly the rows that :func:`filter_bitmap_matches` drops."""
    return df.join(broadcast(bitmap), _is_bit_set(key), "left_anti")
