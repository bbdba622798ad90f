"""Aggregate source addresses into CIDR blocks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from portcullis.functions import addresses
from portcullis.functions.addresses import ADDRESS_BITS, block_size, network
from portcullis.functions.policies import is_accepted, is_blocked
from portcullis.sources.scratch import materialize

# Both operators process an address one 16-bit half at a time, so each step spans 65,536 values.
HALF_ADDRESS_BITS = ADDRESS_BITS // 2
MIN_BLOCKED_PACKETS = 5


def _count_by_address(packets: DataFrame, /, **count_exprs: Column) -> DataFrame:
    """Count per valid ``address``, parsing each source string once rather than once per packet."""
    return (
        packets.groupBy("source")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .withColumn("address", addresses.ip_to_long(col("source")))
        .groupBy("address")
        .agg(
            count("address").alias("spellings"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
        .filter(col("spellings") > 0)
        .drop("spellings")
    )


def _merge_cidr_blocks(blocks: DataFrame, length: int) -> DataFrame:
    """Merge blocks of prefix ``length`` into the largest aligned blocks, up to 16 bits shorter."""
    address = col("address")
    size = block_size(length)
    min_length = length - HALF_ADDRESS_BITS
    row_number = F.row_number().over(Window.partitionBy("region").orderBy("address"))
    run_window = Window.partitionBy("region", "run")
    candidate_lengths = (
        when(network(address, n).between(col("first"), col("end") - block_size(n)), n)
        for n in range(min_length, length + 1)
    )
    return (
        blocks.withColumn("region", network(address, min_length))
        .withColumn("run", address - row_number * size)
        .withColumns(
            {
                "first": F.min(address).over(run_window),
                "end": F.max(address).over(run_window) + size,
            }
        )
        .withColumn("length", coalesce(*candidate_lengths))
        .groupBy(network(address, col("length")).alias("address"), "length")
        .agg(F.sum("blocked").alias("blocked"))
    )


def build_blocklist(
    packets: DataFrame, min_blocked: int = MIN_BLOCKED_PACKETS
) -> DataFrame:
    """Return ``(address, blocked)`` for sources that were frequently blocked and never accepted."""
    counts = _count_by_address(
        packets, blocked=count_if(is_blocked()), accepted=count_if(is_accepted())
    )
    is_blocklisted = (col("blocked") >= min_blocked) & (col("accepted") == 0)
    return counts.filter(is_blocklisted).drop("accepted")


def aggregate_blocklist_cidrs(
    packets: DataFrame, min_blocked: int = MIN_BLOCKED_PACKETS
) -> DataFrame:
    """Return the fewest CIDR blocks that exactly cover the :func:`build_blocklist` addresses."""
    small_blocks = materialize(
        _merge_cidr_blocks(build_blocklist(packets, min_blocked), ADDRESS_BITS),
        "blocks",
    )
    length = col("length")
    large_blocks = _merge_cidr_blocks(
        small_blocks.filter(length == HALF_ADDRESS_BITS), HALF_ADDRESS_BITS
    )
    return large_blocks.unionByName(
        small_blocks.filter(length > HALF_ADDRESS_BITS)
    ).select(
        addresses.to_cidr(col("address"), length).alias("cidr"),
        block_size(length).alias("addresses"),
        "blocked",
    )


def _sum_packets_by_prefix(counts: DataFrame, prefix_lengths: range) -> DataFrame:
    return (
        counts.withColumn("length", explode(lit(list(prefix_lengths))))
        .groupBy("length", network(col("address"), col("length")).alias("address"))
        .agg(F.sum("packets").alias("packets"))
    )


def find_heavy_hitter_prefixes(packets: DataFrame, percent: int = 1) -> DataFrame:
    """Find the hierarchical heavy hitters among source prefixes.

    A prefix qualifies if it has at least ``percent`` of all packets after excluding those of heavy
    hitters nested within it. Only prefixes whose total reaches that share are candidates, so each
    of the 33 prefix lengths has at most ``100 / percent``. This small set is evaluated in a single
    fold, longest prefix first.
    """
    address_counts = materialize(
        _count_by_address(packets, packets=count("*")), "addresses"
    )
    total = address_counts.agg(F.sum("packets")).first()[0] or 0
    threshold = max(1, -(-total * percent // 100))
    is_candidate = col("packets") >= threshold

    regions = _sum_packets_by_prefix(
        address_counts, range(HALF_ADDRESS_BITS, HALF_ADDRESS_BITS + 1)
    )
    candidate_regions = regions.filter(is_candidate).select(
        col("address").alias("region")
    )
    candidate_addresses = address_counts.withColumn(
        "region", network(col("address"), HALF_ADDRESS_BITS)
    ).join(broadcast(candidate_regions), "region", "left_semi")
    candidates = (
        _sum_packets_by_prefix(regions, range(HALF_ADDRESS_BITS + 1))
        .unionByName(
            _sum_packets_by_prefix(
                candidate_addresses, range(HALF_ADDRESS_BITS + 1, ADDRESS_BITS + 1)
            )
        )
        .filter(is_candidate)
        .select(
            struct("length", "address", "packets", col("packets").alias("own")).alias(
                "p"
            )
        )
        .agg(sort_array(collect_list("p"), asc=False).alias("longest_first"))
    )

    def append_if_heavy_hitter(heavy_hitters: Column, prefix: Column) -> Column:
        descendants = F.filter(
            heavy_hitters, lambda x: network(x.address, prefix.length) == prefix.address
        )
        residual = aggregate(descendants, prefix.packets, lambda acc, x: acc - x.own)
        appended = array_append(heavy_hitters, prefix.withField("own", residual))
        return when(residual >= threshold, appended).otherwise(heavy_hitters)

    empty_array = F.slice("longest_first", 1, 0)
    heavy_hitters = candidates.select(
        inline(aggregate("longest_first", empty_array, append_if_heavy_hitter))
    )
    return heavy_hitters.select(
        addresses.to_cidr(col("address"), col("length")).alias("cidr"),
        col("own").alias("own_packets"),
        "packets",
    )
