"""Test snapshots, upserts and scratch storage."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from reelshelf.sources import scratch
from reelshelf.sources.snapshots import Snapshot, publish_table
from reelshelf.sources.upserts import UpsertTable
from tests.support.comparison import collect_sorted_tuples, values


def test_snapshot_publish_is_atomic(spark, target):
    publish_table(spark.range(1), target, "first")
    writer = Snapshot(spark, target)
    writer.write_all(
        {
            "first": writer.read("first").selectExpr("id + 5 AS id"),
            "second": spark.range(2),
        }
    )
    early_reader = Snapshot(spark, target)
    writer.publish()

    assert early_reader.tables() == ["first"]
    assert values(early_reader.read("first"), "id") == [0]
    late_reader = Snapshot(spark, target)
    assert late_reader.tables() == ["first", "second"]
    assert values(late_reader.read("first"), "id") == [5]
    assert late_reader.unused_folders() == [
        early_reader.path("first", *early_reader.parts("first"))
    ]


def test_second_concurrent_writer_fails(spark, target):
    first_writer = Snapshot(spark, target)
    second_writer = Snapshot(spark, target)
    first_writer.publish(writer="one")
    with pytest.raises(FileExistsError):
        second_writer.publish(writer="other")
    assert Snapshot(spark, target).notes == {"writer": "one"}


def test_reader_loads_latest_version(spark, target):
    for version in range(1, 10):
        Snapshot(spark, target).publish(number=version)
        assert Snapshot(spark, target).notes == {"number": version}


def test_partition_keys_round_trip(spark, target):
    rows = sorted(
        (key, 1)
        for key in ["", " ", "007", "1e3", "a/b=c%20", "A", "a", "_x", "*", "日本"]
    )
    df = spark.createDataFrame(rows, "key string, value int")
    assert (
        collect_sorted_tuples(publish_table(df, target, "rows", partition_by=["key"]))
        == rows
    )


def test_upserts_compact_small_parts_without_rewriting_base_part(spark, target):
    def sum_amounts(df):
        return df.groupBy("id").agg(F.sum("amount").alias("amount"))

    table = UpsertTable(Snapshot(spark, target), "totals", sum_amounts, max_parts=3)
    table.upsert(spark.range(50_000).selectExpr("id", "1L AS amount"))
    (base_part,) = table.snapshot.parts("totals")
    for _ in range(7):
        table.upsert(spark.range(2, numPartitions=1).selectExpr("id", "10L AS amount"))

    assert table.snapshot.parts("totals")[0] == base_part
    assert len(table.snapshot.parts("totals")) <= 3
    assert collect_sorted_tuples(table.read(spark.range(1, 3))) == [(1, 71), (2, 1)]
    assert table.read().count() == 50_000


def fake_session(master: str, checkpoint_dir: str | None):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_configured_shared_folder():
    assert (
        scratch.get_shared_folder(fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(fake_session("yarn", None))


def test_intermediate_tables_are_written_to_shared_folder(spark):
    scratch_df, total = scratch.materialize_and_measure(
        spark.range(4), "numbers", F.sum("id")
    )
    shared_folder = Path(scratch.get_shared_folder(spark).removeprefix("file:"))
    assert total == 6
    assert all(
        shared_folder in Path(file.removeprefix("file:")).parents
        for file in scratch_df.inputFiles()
    )


def test_only_scratch_tables_are_released(spark, target):
    spark.range(3).write.parquet(target)
    scratch_df = scratch.materialize(spark.range(3), "numbers")
    external_df = spark.read.parquet(target)
    scratch.release_scratch_tables(scratch_df, external_df)
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in scratch_df.inputFiles()
    )
    assert external_df.count() == 3
