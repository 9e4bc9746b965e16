"""Test table publishing, partition merges and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from joblake.operators.dedup import last_by_key
from joblake.operators.frames import row_counts, create_local_df
from joblake.storage.files import HadoopFileSystem
from joblake.storage.layer import Layer
from joblake.storage.partitioned import PartitionedTable
from joblake.storage.scratch import materialize, shared_folder
from tests.support import assert_same_rows


def test_staged_tables_are_invisible_until_published(spark, tmp_path):
    writer = Layer(spark, str(tmp_path))
    reader = Layer(spark, str(tmp_path))
    writer.replace_all(writer.stage({"a": spark.range(1), "b": spark.range(2)}), step=1)
    initial_snapshot = reader.tables()
    staged = writer.stage({"a": spark.range(5)})
    assert row_counts(reader.tables()) == {"a": 1, "b": 2}

    writer.append(staged)
    assert (row_counts(reader.tables()), reader.progress) == (
        {"a": 6, "b": 2},
        {"step": 1},
    )
    writer.replace(staged)
    assert row_counts(reader.tables()) == {"a": 5, "b": 2}
    writer.replace_all(staged)
    assert (row_counts(reader.tables()), reader.progress) == ({"a": 5}, {})
    assert row_counts(initial_snapshot) == {"a": 1, "b": 2}
    assert [folder[-2:] for folder in reader.unused_folders()] == ["/a", "/b"]


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = f"{tmp_path}/note"
    fs.create_text(path, "đầu")
    with pytest.raises(FileExistsError):
        fs.create_text(path, "second")
    assert fs.read_text(path) == "đầu"


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    schema = "key int, version int, month int"
    table = PartitionedTable(spark, str(tmp_path), schema, col("month"), "key")

    def upsert(*rows):
        updates_df = create_local_df(spark, rows, schema)
        table.merge(
            updates_df, lambda merged_df: last_by_key(merged_df, ["key"], ["version"])
        )
        return table.manifest.folders

    before = upsert((1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 1, None))
    after = upsert((1, 2, 2), (4, 0, 9))

    assert_same_rows(table.read(), [(1, 2, 2), (2, 1, 2), (3, 1, 3), (4, 1, None)])
    assert set(after) == {"2", "3", table.NO_PERIOD}
    assert after["3"] == before["3"] and after["2"] != before["2"]


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def create_mock_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(create_mock_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(create_mock_session({}))
