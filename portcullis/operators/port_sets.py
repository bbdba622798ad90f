"""Collect the ports that each source probes and mine them for frequent itemsets.

Each port set is stored as one array, whose size depends on distinct ports rather than packet count.
There are 65,536 valid ports, but malformed lines can add other values, which are kept. Sources with
identical sets are collapsed into one row before any combinations are generated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
)

from portcullis.operators.detection import filter_packets_with_port
from portcullis.operators.skew import (
    broadcast_if_small,
    repartition_for_explode,
    salted_join,
)
from portcullis.sources.scratch import materialize

PORTS_PER_CHUNK = 16


def get_distinct_source_ports(packets: DataFrame) -> DataFrame:
    """Return the distinct ``(source, dpt)`` pairs."""
    return filter_packets_with_port(packets).select("source", "dpt").distinct()


def collect_port_sets(source_ports: DataFrame) -> DataFrame:
    """Group :func:`get_distinct_source_ports` rows into an ascending ``ports`` array per source."""
    return source_ports.groupBy("source").agg(
        sort_array(collect_list("dpt")).alias("ports")
    )


def _extend_patterns(
    patterns: DataFrame, port_col: str, limit: int | None = None
) -> DataFrame:
    """Explode up to ``limit`` ports into ``port_col``, leaving the ports after each in ``ports``."""
    candidate_ports = F.slice("ports", 1, limit) if limit else col("ports")
    exploded = patterns.select(
        "*", posexplode(candidate_ports).alias("position", port_col)
    )
    remaining_ports = F.slice("ports", col("position") + 2, size("ports"))
    return exploded.withColumn("ports", remaining_ports).drop("position")


def _build_single_port_patterns(port_sets: DataFrame) -> DataFrame:
    """Explode each set into column ``a``, after chunking it to spread the work across tasks."""
    chunk_starts = explode(sequence(lit(1), size("ports"), lit(PORTS_PER_CHUNK)))
    remaining_ports = F.slice("ports", col("start"), size("ports"))
    chunks = (
        port_sets.withColumn("start", chunk_starts)
        .withColumn("ports", remaining_ports)
        .drop("start")
    )
    return _extend_patterns(repartition_for_explode(chunks), "a", PORTS_PER_CHUNK)


def _prune_infrequent_pairs(
    patterns: DataFrame, port_col: str, pair_lookup: DataFrame
) -> DataFrame:
    """Keep only the ``ports`` that form a frequent pair with the port in ``port_col``."""
    joined = patterns.join(pair_lookup.toDF(port_col, "partners"), port_col)
    return joined.withColumn("ports", array_intersect("ports", "partners")).drop(
        "partners"
    )


def _count_support(patterns: DataFrame, *keys: str) -> DataFrame:
    return patterns.groupBy(*keys).agg(F.sum("sources").alias("sources"))


def find_frequent_port_sets(
    packets: DataFrame, percent: int = 1, min_sources: int = 5
) -> DataFrame:
    """Find combinations of two or three ports probed by at least ``percent`` of all sources.

    Patterns grow one port at a time with Apriori pruning: infrequent ports are dropped first, and
    a triple is counted only if all three of its pairs are frequent.
    """
    source_ports = materialize(get_distinct_source_ports(packets), "ports")
    source_count = source_ports.select("source").distinct().count()
    is_frequent = (col("sources") >= min_sources) & (
        col("sources") * 100 >= source_count * percent
    )
    frequent_ports = (
        source_ports.groupBy("dpt").agg(count("*").alias("sources")).filter(is_frequent)
    )
    port_sets = collect_port_sets(
        salted_join(source_ports, frequent_ports.select("dpt"), ["dpt"], "inner")
    )
    port_sets = (
        port_sets.filter(size("ports") > 1)
        .groupBy("ports")
        .agg(count("*").alias("sources"))
    )

    singles = _build_single_port_patterns(materialize(port_sets, "sets"))
    pairs = materialize(
        _count_support(_extend_patterns(singles, "b"), "a", "b").filter(is_frequent),
        "pairs",
    )
    pair_lookup = broadcast_if_small(pairs.groupBy("a").agg(collect_list("b")), pairs)
    singles = repartition_for_explode(
        _count_support(_prune_infrequent_pairs(singles, "a", pair_lookup), "a", "ports")
    )
    candidates = _extend_patterns(
        _prune_infrequent_pairs(_extend_patterns(singles, "b"), "b", pair_lookup), "c"
    )
    triples = _count_support(candidates, "a", "b", "c").filter(is_frequent)

    return pairs.unionByName(triples, allowMissingColumns=True).select(
        concat_ws(",", "a", "b", "c").alias("port_set"),
        when(col("c").isNull(), 2).otherwise(3).alias("set_size"),
        "sources",
        try_divide("sources", lit(source_count)).alias("support"),
    )
