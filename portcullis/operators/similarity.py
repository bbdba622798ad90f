"""Find pairs of scanners with similar port sets using MinHash locality-sensitive hashing (LSH).

Identical port sets are deduplicated first. LSH banding then generates candidate pairs of sets, each
candidate is verified exactly, and only matching sets are expanded back to their scanners. Skewed
buckets and sets with many scanners are split into tiles to distribute the pairing across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    unhex,
    xxhash64,
)

from portcullis.operators.detection import MIN_SCAN_PORTS
from portcullis.operators.port_sets import collect_port_sets, get_distinct_source_ports
from portcullis.operators.skew import repartition_for_explode, salted_join
from portcullis.sources.scratch import materialize

# Two sets with similarity 0.7 share a band with probability 1 - (1 - 0.7 ** 10) ** 245 > 99.9%.
# At similarity 0.4, the probability is under 3%.
MIN_SIMILARITY_PERCENT = 70
MINHASH_BANDS = 245
HASHES_PER_BAND = 10
ROWS_PER_TILE = 500


def _tile_count(tile_rows: int) -> Column:
    return ceil(count("*") / tile_rows).cast("int").alias("tiles")


def _assign_tile(key_col: str) -> Column:
    return pmod(F.hash(key_col), "tiles").alias("tile")


def _explode_tiles(tile_count_col: str) -> Column:
    return explode(sequence(lit(0), col(tile_count_col) - 1))


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def _compute_lsh_buckets(port_sets: DataFrame) -> DataFrame:
    """Compute one LSH ``bucket`` per set and band of its MinHash signature."""
    min_hashes = [
        F.min(xxhash64(lit(seed), "band", "dpt")) for seed in range(HASHES_PER_BAND)
    ]
    return (
        repartition_for_explode(port_sets)
        .withColumn("band", explode(sequence(lit(1), lit(MINHASH_BANDS))))
        .withColumn("dpt", explode("ports"))
        .groupBy("set_id", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"), count("*").alias("size"))
        .drop("band")
    )


def _find_candidate_pairs(port_sets: DataFrame, tile_rows: int) -> DataFrame:
    """Return ``(set_id_a, set_id_b)`` for distinct sets of similar size that share a bucket."""
    buckets = materialize(_compute_lsh_buckets(port_sets), "buckets")
    bucket_sizes = buckets.groupBy("bucket").agg(
        count("*").alias("sets"), _tile_count(tile_rows)
    )
    members = salted_join(
        buckets, bucket_sizes.filter(col("sets") > 1), ["bucket"], "inner"
    )
    left = members.withColumn("tile", _assign_tile("set_id"))
    left = left.selectExpr("bucket", "tile", "set_id set_id_a", "size size_a")
    right = members.withColumn("tile", _explode_tiles("tiles"))
    right = right.selectExpr("bucket", "tile", "set_id set_id_b", "size size_b")
    # Force a sort-merge join: a broadcast join would generate all of a bucket's pairs in one task.
    pairs = (
        left.hint("merge").join(right, ["bucket", "tile"]).filter("set_id_a < set_id_b")
    )
    min_size = least("size_a", "size_b")
    max_size = greatest("size_a", "size_b")
    candidates = pairs.filter(min_size * 100 >= max_size * MIN_SIMILARITY_PERCENT)
    return candidates.select("set_id_a", "set_id_b").distinct()


def _find_similar_sets(port_sets: DataFrame, tile_rows: int) -> DataFrame:
    """Verify candidates by exact Jaccard similarity. Sets with multiple scanners also self-pair."""
    self_pairs = port_sets.filter(col("scanners") > 1).select("set_id", "set_id")
    intersection_size = col("shared_ports")
    union_size = size("ports_a") + size("ports_b") - intersection_size
    return (
        _find_candidate_pairs(port_sets, tile_rows)
        .union(self_pairs)
        .join(_add_column_suffix(port_sets, "a"), "set_id_a")
        .join(_add_column_suffix(port_sets, "b"), "set_id_b")
        .withColumn(
            "shared_ports", size(array_intersect("ports_a", "ports_b")).cast("long")
        )
        .filter(intersection_size * 100 >= union_size * MIN_SIMILARITY_PERCENT)
        .withColumn("similarity", intersection_size / union_size)
        .drop("ports_a", "ports_b")
    )


def _expand_to_scanner_pairs(similar_sets: DataFrame, members: DataFrame) -> DataFrame:
    """Expand pairs of sets to the pairs of their ``(set_id, tile, source)`` members."""
    tile_pairs = similar_sets.withColumn("tile_a", _explode_tiles("tiles_a"))
    tile_pairs = tile_pairs.withColumn("tile_b", _explode_tiles("tiles_b"))
    return (
        repartition_for_explode(tile_pairs)
        .join(_add_column_suffix(members, "a"), ["set_id_a", "tile_a"])
        .join(_add_column_suffix(members, "b"), ["set_id_b", "tile_b"])
        .filter("set_id_a <> set_id_b OR source_a < source_b")
        .select(
            least("source_a", "source_b").alias("source_a"),
            greatest("source_a", "source_b").alias("source_b"),
            "shared_ports",
            "similarity",
        )
    )


def find_similar_scanners(
    packets: DataFrame, min_ports: int = MIN_SCAN_PORTS, tile_rows: int = ROWS_PER_TILE
) -> DataFrame:
    """Find pairs of scanners whose port sets have a Jaccard similarity of at least 70%.

    Reported values are exact and identical sets are always found. The false negative rate for
    pairs right at the threshold is about 0.1%.
    """
    scanners = collect_port_sets(get_distinct_source_ports(packets)).filter(
        size("ports") >= min_ports
    )
    set_id = unhex(sha2(concat_ws(",", "ports"), 256).substr(1, 32))
    scanners = materialize(scanners.withColumn("set_id", set_id), "scanners")
    port_sets = scanners.groupBy("set_id").agg(
        first("ports").alias("ports"),
        count("*").alias("scanners"),
        _tile_count(tile_rows),
    )
    port_sets = materialize(port_sets, "sets")
    members = salted_join(
        scanners.drop("ports"), port_sets.drop("ports"), ["set_id"], "inner"
    )
    members = members.select("set_id", _assign_tile("source"), "source")
    return _expand_to_scanner_pairs(_find_similar_sets(port_sets, tile_rows), members)
