"""Rank rows without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from portcullis.sources.scratch import materialize


def get_top_k(
    counts: DataFrame, item_col: str, k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` items by ``hits`` in each group, with a 1-based rank in ``place``.

    Ties are broken by item, nulls last. Each task keeps ``k`` rows per group before the shuffle.
    """
    other_cols = [name for name in counts.columns if name not in group_cols]
    order_by = (-col("hits"), col(item_col).isNull(), col(item_col))
    if group_cols:
        rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
        return counts.select(*group_cols, rank.alias("place"), *other_cols).filter(
            col("place") <= k
        )
    sorted_rows = sort_array(
        collect_list(struct(*order_by, struct(*other_cols).alias("row")))
    )
    top_k = (
        counts.orderBy(*order_by)
        .limit(k)
        .select(posexplode(sorted_rows).alias("index", "entry"))
    )
    return top_k.select((col("index") + 1).alias("place"), "entry.row.*")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per group as ``place``. The ``group_cols`` must not contain nulls.

    Rows are range-partitioned, then materialized because the partition bounds come from sampling.
    A row's ``place`` is its number within its partition plus the group's rows in earlier ones.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    cumulative_window = Window.partitionBy(*group_cols).orderBy("_range")
    sizes = partitioned.groupBy(*group_cols, "_range").agg(count("*").alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_size").over(cumulative_window) - col("_size")
    )
    local_row_number = row_number().over(
        Window.partitionBy(*group_cols, "_range").orderBy(*order_by)
    )
    numbered = partitioned.withColumn("place", local_row_number).join(
        offsets, [*group_cols, "_range"]
    )
    return numbered.select((col("_offset") + col("place")).alias("place"), *df.columns)
