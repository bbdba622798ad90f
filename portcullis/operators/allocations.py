"""Longest-prefix matching of IP addresses against announced CIDR blocks, as an equi-join.

A range join would compare every address with every block. Instead, each address probes one join key
per prefix length from 16 to 32. Blocks with shorter prefixes are first split into /16 subnets, so
no key covers more than 65,536 addresses and the join is not skewed even when it has to shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    struct,
    substring_index,
    when,
)

from portcullis.functions import addresses
from portcullis.operators.skew import MAX_BROADCAST_ROWS, broadcast_if_small

MIN_KEY_PREFIX_LENGTH = 16

_ALLOCATION_COLUMNS = ("allocation_id", "prefix_length", "asn", "asn_country_code")


def _block_join_key(address: Column, length: Column | int) -> Column:
    return addresses.network(address, length) * 64 + length


def _select_allocation_per_key(allocations: DataFrame) -> DataFrame:
    """Return the highest-precedence allocation for each join key.

    The result has at most one row per allocation, plus 65,536.
    """
    cidr = col("cidr")
    length = col("prefix_length")
    block_start = col("first")
    precedence = struct("prefix_length", "allocation_id", "asn", "asn_country_code")
    blocks = (
        allocations.filter(addresses.is_cidr(cidr))
        .withColumn("prefix_length", substring_index(cidr, "/", -1).cast("int"))
        .withColumn("address", addresses.ip_to_long(substring_index(cidr, "/", 1)))
        .groupBy(
            addresses.network(col("address"), length).alias("first"), "prefix_length"
        )
        .agg(F.max(precedence).alias("owner"))
    )
    block_end = block_start + addresses.block_size(length) - 1
    subnets = explode(
        sequence(block_start, block_end, addresses.block_size(MIN_KEY_PREFIX_LENGTH))
    )
    join_key = _block_join_key(
        col("piece"), greatest(length, lit(MIN_KEY_PREFIX_LENGTH))
    ).alias("_key")
    return (
        blocks.withColumn("piece", subnets)
        .groupBy(join_key)
        .agg(F.max("owner").alias("_owner"))
    )


def with_allocation(
    sources: DataFrame,
    allocations: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join each source to its longest-prefix allocation, preferring the newest on ties.

    ``sources`` must be unique per ``source``. Adds ``allocation_id``, ``prefix_length``, ``asn``
    and ``asn_country_code``, all null for an invalid or unmatched address. Malformed and IPv6
    allocations are ignored.
    """
    keyed_allocations = broadcast_if_small(
        _select_allocation_per_key(allocations), allocations, max_broadcast_rows
    )
    address = col("_address")
    join_keys = array(
        *(
            _block_join_key(address, n)
            for n in range(MIN_KEY_PREFIX_LENGTH, addresses.ADDRESS_BITS + 1)
        )
    )
    # Negative keys never match and, unlike null, spread invalid addresses across all partitions.
    sentinel_key = array(-1 - F.abs(F.hash("source").cast("long")))
    probes = posexplode(when(address.isNotNull(), join_keys).otherwise(sentinel_key))
    return (
        sources.withColumn("_address", addresses.ip_to_long(col("source")))
        .select(*sources.columns, probes.alias("_probe", "_key"))
        .join(keyed_allocations, "_key", "left")
        .filter(col("_owner").isNotNull() | (col("_probe") == 0))
        .groupBy(*sources.columns)
        .agg(F.max("_owner").alias("_owner"))
        .select(*sources.columns, *(f"_owner.{name}" for name in _ALLOCATION_COLUMNS))
    )
