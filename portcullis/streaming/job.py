"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job that updates tables incrementally and checkpoints under ``job_dir``."""

    output_mode = "append"

    def __init__(self, job_dir: str):
        self.folder = job_dir

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows. The same batch is replayed after a failure."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at interval ``every`` (e.g. "1 minute")."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process the data that has arrived since the last run and block until it is written."""
        self.start(stream_df).awaitTermination()
