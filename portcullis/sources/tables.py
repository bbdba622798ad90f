"""Readers for a directory of input tables, each stored as ``NAME.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from portcullis import schemas


@dataclass(frozen=True)
class Tables:
    """Reads each table with its declared schema. Only the tables a job uses need to exist."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @property
    def activity(self) -> DataFrame:
        """The packet history: one row per stored packet, with a unique ``id``."""
        return self._read("activity", schemas.ACTIVITY)

    @property
    def export_lines(self) -> DataFrame:
        """Raw exports pending load: one row per line of text."""
        return self._read("export_lines", schemas.EXPORT_LINES)

    @property
    def source_lookup(self) -> DataFrame:
        """One row per known source address, with its country label."""
        return self._read("source_lookup", schemas.SOURCE_LOOKUP)

    @property
    def registry_responses(self) -> DataFrame:
        """IP registry lookup responses. May contain duplicate deliveries."""
        return self._read("registry_responses", schemas.REGISTRY_RESPONSES)

    @property
    def allocations(self) -> DataFrame:
        """Announced CIDR blocks with their ASNs. Blocks may be nested or duplicated."""
        return self._read("allocations", schemas.ALLOCATIONS)

    @property
    def country_codes(self) -> DataFrame:
        """One row per two-letter country code, with its name."""
        return self._read("country_codes", schemas.COUNTRY_CODES)

    @property
    def source_verdicts(self) -> DataFrame:
        """Analyst-assigned labels for sources, with a holdout set for model evaluation."""
        return self._read("source_verdicts", schemas.SOURCE_VERDICTS)
