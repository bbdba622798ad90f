"""Readers for headerless syslog export files.

Exports have a ``.csv`` extension but are read as text: their messages contain unquoted commas
and unbalanced quotes, so a CSV reader would silently truncate them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode

_LINE_SCHEMA = "line STRING"


def _with_file_name(lines_df: DataFrame) -> DataFrame:
    # Spark reports a URI-encoded name. Escape plus signs so they are not decoded as spaces.
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return lines_df.select(url_decode(encoded_name).alias("file_name"), "line")


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as ``(file_name, line)``. A missing path raises an error."""
    return _with_file_name(spark.read.schema(_LINE_SCHEMA).text(path))


def stream_exports(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a directory as a stream of ``(file_name, line)``. Files must be complete on arrival."""
    reader = spark.readStream.schema(_LINE_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark skips files more than a week older than the newest file seen.
    return _with_file_name(reader.option("maxFileAge", "36500d").text(path))
