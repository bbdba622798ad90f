"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from portcullis.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="portcullis-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a unique subdirectory of the checkpoint directory, deleted on JVM exit."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/portcullis-{purpose}-{uuid.uuid4().hex}"
    file_system, path = files.resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def _write_and_read_back(rows: DataFrame, directory: str) -> DataFrame:
    rows.write.parquet(f"{directory}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{directory}/rows")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch directory and read them back to truncate their lineage."""
    return _write_and_read_back(rows, create_scratch_dir(rows.sparkSession, purpose))


@contextmanager
def temporary(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch directory when the context exits."""
    scratch_dir = create_scratch_dir(rows.sparkSession, purpose)
    try:
        yield _write_and_read_back(rows, scratch_dir)
    finally:
        file_system, path = files.resolve_hadoop_path(rows.sparkSession, scratch_dir)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


@contextmanager
def _with_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends, not at a later garbage collection."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true"
    if not was_enabled:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, False)


class Steps:
    """Context manager for a multi-step job's :func:`temporary` tables, all deleted on exit."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._all = ExitStack()
        self._latest = self._all.enter_context(ExitStack())

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *_) -> None:
        self._all.close()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and retain them until the context exits."""
        with _with_shuffle_cleanup(rows.sparkSession):
            return self._all.enter_context(temporary(rows, self._purpose))

    def next(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the table written by the previous call."""
        with self._latest.pop_all(), _with_shuffle_cleanup(rows.sparkSession):
            return self._latest.enter_context(temporary(rows, self._purpose))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for an iterative algorithm. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
