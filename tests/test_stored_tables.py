"""Tests that upserts and compaction minimize rewrites, preserve data and recover from failures."""

import pyarrow.parquet as pq
import pytest

from atalaya.jobs.community_loads import posts_table_compaction
from atalaya.session import create_small_df
from atalaya.sources import stored
from atalaya.sources.compaction import CompactedTable
from atalaya.sources.files import Location
from atalaya.sources.stored import KeyedTable, Partitioning
from atalaya.sources.tables import read_table
from tests.rows import make_question, report, collect_sorted_tuples, write_rows


class SimulatedFailure(Exception):
    pass


def stop(*args, **kwargs):
    raise SimulatedFailure


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), Partitioning("part", "shelf"), ["id"], ["version"]
    )


def load(table, *rows):
    table.upsert(
        create_small_df(table.spark, rows, "id int, version int, shelf string")
    )


def test_upsert_keeps_highest_version_across_partitions(table):
    load(table)
    load(table, (1, 1, "a"), (2, 5, "b"), (2, 4, "c"))
    load(table, (1, 2, "b"), (2, 3, "d"), (3, 1, "c"))
    load(table)
    assert collect_sorted_tuples(table.read()) == [
        (1, 2, "b"),
        (2, 5, "b"),
        (3, 1, "c"),
    ]


def test_partitions_without_newer_rows_are_not_rewritten(table, tmp_path):
    load(table, (1, 1, "a"), (2, 1, "b"))
    files_before = sorted((tmp_path / "part=a").iterdir())
    load(table, (1, 1, "a"), (2, 2, "b"))
    assert sorted((tmp_path / "part=a").iterdir()) == files_before
    assert not list(tmp_path.glob("_staged*"))


def test_interrupted_upsert_is_fully_readable_and_recovered_only_by_next_upsert(
    table, tmp_path, monkeypatch
):
    def truncate_partition_and_fail(df, path, partition, *args, **kwargs):
        df.drop(partition).limit(0).write.parquet(f"{path}/part=a", mode="overwrite")
        raise SimulatedFailure

    load(table, (1, 1, "a"), (2, 1, "a"), (3, 1, "b"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(stored, "write_partitioned", truncate_partition_and_fail)
        load(table, (2, 2, "a"))
    files_before = sorted(tmp_path.rglob("*"))
    assert collect_sorted_tuples(table.read()) == [
        (1, 1, "a"),
        (2, 2, "a"),
        (3, 1, "b"),
    ]
    assert sorted(tmp_path.rglob("*")) == files_before
    load(table, (1, 2, "a"), (3, 2, "b"))
    assert collect_sorted_tuples(table.read()) == [
        (1, 2, "a"),
        (2, 2, "a"),
        (3, 2, "b"),
    ]
    assert pq.read_table(tmp_path / "part=a")["id"].to_pylist() == [1, 2]


def test_compaction_merges_files_and_registers_table(spark, tmp_path):
    for part in range(6):
        write_rows(
            tmp_path / "in" / f"{part}.parquet",
            "qa_posts",
            [make_question(part, owner=-part)],
        )
    posts_table_compaction(
        spark, {"qa_posts": str(tmp_path / "in")}, str(tmp_path), table_name="tidy"
    )
    assert (
        report(tmp_path / "compaction.json")["files_before"]
        > report(tmp_path / "compaction.json")["files_after"]
    )
    [file] = (tmp_path / "tidy").rglob("part-*")
    assert pq.read_table(file)["id"].to_pylist() == [5, 4, 3, 2, 1, 0]
    compacted_df = read_table(spark, {"qa_posts": str(tmp_path / "tidy")}, "qa_posts")
    assert len(compacted_df.columns) == 22 and collect_sorted_tuples(
        compacted_df
    ) == collect_sorted_tuples(spark.sql("SELECT * FROM tidy"))


def test_interrupted_compaction_leaves_table_intact(spark, tmp_path, monkeypatch):
    table = CompactedTable(spark, str(tmp_path))
    table.load(spark.range(0, 100, 1, 5))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Location, "write_json", stop)
        table.compact(["id"], "id")
    reopened = CompactedTable(spark, str(tmp_path))
    assert (reopened.read().count(), reopened.count_files()) == (100, 5)
    reopened.compact(["id"], "id")
    assert (reopened.read().count(), reopened.count_files()) == (100, 1)
    reopened.load(spark.range(0))
    assert reopened.read().count() == 0
    assert len(reopened.superseded()) == len(list(tmp_path.glob("version=*"))) - 1 == 2


def test_failed_reload_leaves_table_intact(spark, tmp_path):
    CompactedTable(spark, str(tmp_path)).load(spark.range(100))
    with pytest.raises(Exception, match="unreadable"):
        CompactedTable(spark, str(tmp_path)).load(
            spark.range(1).selectExpr("bigint(raise_error('unreadable')) AS id")
        )
    assert CompactedTable(spark, str(tmp_path)).read().count() == 100


def test_z_order_enables_file_skipping_on_either_column(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id", "id % 64 AS x", "nullif(pow(id DIV 64, 3), 0) AS y"
    )
    table = CompactedTable(spark, str(tmp_path))
    table.load(grid_df)
    table.compact(
        ["x", "y"],
        "id",
        z_order=True,
        file_bytes=Location(spark, str(tmp_path)).size() // 16,
    )
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(grid_df)
    for condition in ("x = 5", "y = 125"):
        n_files = (
            table.read()
            .where(condition)
            .select("_metadata.file_path")
            .distinct()
            .count()
        )
        assert n_files <= table.count_files() / 2


def test_read_rejects_mismatched_partitioning(spark, table):
    load(table, (1, 1, "a"))
    with pytest.raises(ValueError, match="partitioned by shelf"):
        KeyedTable(
            spark, table.path, Partitioning.by_id_range("id"), ["id"], ["version"]
        ).read()
