"""Fast approximate queries over the stored history that run in bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from portcullis.operators import sketches
from portcullis.plans.history_upkeep import merge_source_sketches
from portcullis.sources.scratch import create_scratch_dir
from portcullis.sources.tables import Tables
from portcullis.sources.warehouse import Warehouse


def approx_sources_per_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sources per port, to distinguish broad activity from one noisy source."""
    return sketches.estimate_sources_per_port(Tables(spark, data_dir).activity)


def approx_rolling_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and all-time distinct sources from stored daily sketches."""
    sketch_table = Warehouse(
        spark, create_scratch_dir(spark, "warehouse")
    ).source_sketches
    merge_source_sketches(sketch_table, Tables(spark, data_dir).activity)
    return sketches.estimate_rolling_sources(sketch_table.read())


def approx_frequent_hostnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent hostnames in the history without counting every hostname."""
    return sketches.estimate_frequent_hostnames(Tables(spark, data_dir).activity)


def approx_source_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of packets per source per minute by policy, for setting rate limits."""
    return sketches.estimate_source_rate_quantiles(Tables(spark, data_dir).activity)


def approx_period_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of sources shared by each pair of export periods."""
    return sketches.estimate_period_overlap(Tables(spark, data_dir).activity)
