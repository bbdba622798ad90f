"""Spark session setup for the CLI."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    "spark.app.name": "portcullis",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Log files compress well and are costly to parse, so even a few megabytes are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Recording a Python call site for every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming runs the same plans for every micro-batch, so cache all of their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Late packets are always accepted, so streaming state is never evicted and belongs on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def get_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the default config and any ``overrides`` applied.

    The library produces the same results in any other session, regardless of its time zone.
    """
    conf = SparkConf().setAll(
        list({**DEFAULT_SPARK_CONFIG, **(overrides or {})}.items())
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()
