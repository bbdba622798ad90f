"""End-to-end pipeline from export files to published reports."""

from pyspark.sql import DataFrame, SparkSession

from portcullis.plans import load, publish
from portcullis.plans.lookup_upkeep import Resolver
from portcullis.sources.exports import read_exports
from portcullis.sources.warehouse import Warehouse, get_report_table


def analyze_exports(
    spark: SparkSession,
    export_path: str,
    warehouse_path: str,
    report_path: str,
    resolver: Resolver,
) -> DataFrame:
    """Load the exports, refresh the lookup table, then publish and return the ten reports.

    The exports are parsed once and reused by all steps. Raises on a missing export path or failed write.
    """
    warehouse = Warehouse(spark, warehouse_path)
    report_table = get_report_table(spark, report_path)
    with load.materialize_parsed_lines(
        read_exports(spark, export_path)
    ) as parsed_lines:
        load.store(warehouse, parsed_lines, resolver)
        publish.publish_from_warehouse(report_table, warehouse, parsed_lines)
    return report_table.read()
