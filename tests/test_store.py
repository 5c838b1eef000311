"""Tests for stored tables and materialized intermediate results."""

import os
from dataclasses import replace
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from reelfit.operators.upserts import UpsertTable
from reelfit.sources import files
from reelfit.sources.scratch import materialize, get_scratch_root, temporary_folders
from reelfit.sources.store import StoredTable
from reelfit.sources.tables import create_local_df


def ids(df):
    return sorted(row.id for row in df.collect())


def test_write_is_visible_only_after_commit(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.draft(spark.range(9))
    with pytest.raises(FileNotFoundError):
        table.read()
    first_version = table.draft(spark.range(2)).commit(label="first")
    table.draft(spark.range(7), on_top_of=first_version)
    assert (ids(table.read()), table.require().notes) == ([0, 1], {"label": "first"})
    table.draft(spark.range(5, 6), on_top_of=first_version).commit()
    assert ids(table.read()) == [0, 1, 5]
    assert ids(first_version.read()) == [0, 1]


def test_failed_write_preserves_table_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    table = StoredTable(spark, str(tmp_path))
    table.publish(spark.range(3))
    with pytest.raises(PySparkException):
        table.publish(spark.range(100).filter(assert_true(col("id") < 99).isNull()))
    assert ids(table.read()) == [0, 1, 2]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_upserts_return_latest_rows_before_and_after_compaction(spark, tmp_path):
    table = UpsertTable(StoredTable(spark, str(tmp_path)), ["key"], ["ts"], max_parts=2)
    batches = [
        [(1, 5, "a"), (2, 5, "b"), (2, 4, "old")],
        [(1, 6, "c"), (2, 1, "late")],
        [(3, 1, "d"), (1, 6, "c")],
    ]
    states = []
    for batch in batches:
        table.merge(create_local_df(spark, batch, "key int, ts int, value string"))
        states.append(
            (
                len(table.table.require().parts),
                [row.value for row in sorted(table.read().collect())],
            )
        )
    assert states == [(1, ["a", "b"]), (2, ["c", "b"]), (1, ["c", "b", "d"])]


@pytest.mark.concurrent
def test_upsert_write_volume_scales_with_batch_size_not_table_size(spark, tmp_path):
    table = UpsertTable(StoredTable(spark, str(tmp_path)), ["id"], ["ts"], max_parts=4)
    table.merge(spark.range(10_000).withColumn("ts", lit(0)))
    for batch_id in range(1, 41):
        table.merge(
            spark.range(10 * batch_id, 10 * batch_id + 10, numPartitions=1).withColumn(
                "ts", lit(batch_id)
            )
        )
        assert (
            table.table.require().parts[0] == 1
            and len(table.table.require().parts) <= 10
        )
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert rows_written - 10_000 <= 3 * 400
    assert dict(table.read().collect()) == {
        key: key // 10 if key < 410 else 0 for key in range(10_000)
    }


def test_manifest_size_does_not_grow_with_appends(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    committed_version = replace(
        table.draft(spark.range(1)), parts=(*range(2, 5000), 5002, 1)
    ).commit()
    assert table.require() == committed_version
    assert (tmp_path / "version=1/_manifest.json").stat().st_size < 500


def test_intermediate_tables_use_scratch_root_and_cleanup_is_scoped(spark):
    retained_df = materialize(spark.range(3), "kept")
    with temporary_folders(spark):
        temp_file, *_ = materialize(spark.range(3), "removed").inputFiles()
        assert (
            os.path.realpath(get_scratch_root(spark).removeprefix("file:")) in temp_file
        )
    assert not files.exists(spark, temp_file)
    assert ids(retained_df) == [0, 1, 2]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
