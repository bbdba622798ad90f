from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, sha1

from portcullis import schemas
from portcullis.operators.history import with_row_ids
from portcullis.sources import files, scratch
from portcullis.sources.versioned import KeyedTable, VersionedTable
from tests.support import activity, assert_rows_equal, at, create_df


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "source_lookup", values)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), schemas.SOURCE_LOOKUP)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "keyed"), schemas.SOURCE_LOOKUP, ["source"])


def test_table_is_empty_before_first_write(table):
    assert table.read().collect() == []
    assert table.read().schema == schemas.SOURCE_LOOKUP


def test_overwriting_table_from_itself_preserves_earlier_snapshot(table, rows):
    table.append(rows(("a", "1")))
    table.append(rows(("b", "2")))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("source = 'b'"))
    assert_rows_equal(snapshot_df, [("a", "1"), ("b", "2")])
    assert_rows_equal(table.read(), [("b", "2")])
    superseded = [Path(folder).name for folder in table.superseded_folders()]
    assert superseded == ["version=000001-delta", "version=000002-delta"]


def test_failed_write_raises_and_leaves_table_unchanged(table, rows):
    table.append(rows(("a", "1")), tag="first")
    failing_df = rows(("b", "2")).withColumn(
        "country", raise_error("source").cast("string")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, tag="second")
    assert table.last_tag() == "first"
    assert_rows_equal(table.read(), [("a", "1")])


def test_files_without_success_marker_are_ignored(table, rows):
    writer = rows(("lost", "0")).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(f"{table.path}/version=000001-base")
    table.append(rows(("a", "1")))
    assert_rows_equal(table.read(), [("a", "1")])


def test_tag_must_be_valid_in_directory_name(table, rows):
    with pytest.raises(ValueError, match="tag"):
        table.append(rows(), tag="../elsewhere")


@pytest.mark.parametrize("max_deltas", [1, 16])
def test_upsert_keeps_latest_record_per_key(keyed, rows, max_deltas):
    keyed.MAX_DELTAS = max_deltas
    keyed.upsert(rows(("a", "1"), ("b", "1"), (None, "1")))
    keyed.upsert(rows(("b", "2"), ("c", "2"), (None, "2")))
    keyed.upsert(rows(("b", None)))
    assert_rows_equal(
        keyed.read_marking_last_write("last"),
        [("a", "1", False), ("b", None, True), ("c", "2", False), (None, "2", False)],
    )
    assert bool(keyed.superseded_folders()) == (max_deltas == 1)


def test_untagged_writes_and_compaction_preserve_last_tag(keyed, rows):
    keyed.upsert(rows(("a", "1")), tag="batch7")
    keyed.upsert(rows(("a", "2")))
    keyed.compact()
    assert keyed.last_tag() == "batch7"
    assert len(keyed.superseded_folders()) == 2


def test_small_appends_are_compacted_without_rewriting_large_base(spark, table, rows):
    table.MAX_DELTAS = 3
    table.replace(
        spark.range(20_000).select(sha1(col("id").cast("string")).alias("source"))
    )
    for i in range(9):
        table.append(rows((str(i), "small")))
    folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(folders) <= 4 and "version=000001-base" in folders
    assert_rows_equal(
        table.read().groupBy("country").count(), [(None, 20_000), ("small", 9)]
    )


def test_each_step_deletes_previous_checkpoint(spark, rows):
    def checkpoint_exists(df):
        return any(files.exists(spark, path) for path in df.inputFiles())

    with scratch.Steps("test") as steps:
        retained_df = steps.keep(rows(("a", "1")))
        first_df = steps.next(retained_df)
        second_df = steps.next(first_df)
        assert [checkpoint_exists(df) for df in (retained_df, first_df, second_df)] == [
            True,
            False,
            True,
        ]
    assert not checkpoint_exists(retained_df) and not checkpoint_exists(second_df)


def test_temporary_table_is_deleted_on_context_exit(spark, rows):
    with scratch.temporary(rows(("a", "1")), "test") as temp_df:
        assert_rows_equal(temp_df, [("a", "1")])
        part_files = temp_df.inputFiles()
    assert part_files and not any(files.exists(spark, path) for path in part_files)
    assert files.exists(spark, scratch.get_checkpoint_dir(spark))


def test_checkpoint_dir_uses_configured_path():
    session = Mock(**{"conf.get.return_value": "hdfs://shared/checkpoints/"})
    assert scratch.get_checkpoint_dir(session) == "hdfs://shared/checkpoints"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    session = Mock(sparkContext=context, **{"conf.get.return_value": None})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session)
