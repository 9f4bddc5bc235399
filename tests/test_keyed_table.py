"""Tests for KeyedTable upserts, deletes, compaction and interrupted writes."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.support import (
    make_large_scale_session,
    count_records_shuffled,
    collect_sorted_rows,
    collect_stage_metrics,
)
from tillcast.frames import create_local_df
from tillcast.operators.joins import BROADCAST_LIMIT_KEY
from tillcast.sources.keyed_table import KeyedTable, new_version

ROW_SCHEMA = "id int, name string"


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "my store"), ["id"], StructType.fromDDL(ROW_SCHEMA)
    )
    table.replace(create_local_df(spark, [(1, "a"), (2, "b")], ROW_SCHEMA))
    return table


@pytest.fixture
def ranged(table):
    """Return a table with ids 0 to 399 in four range partitions, with broadcast joins disabled."""
    table = replace(
        table,
        spark=make_large_scale_session(table.spark),
        rows_per_range=100,
        max_pending=2,
    )
    table.replace(table.spark.range(400).selectExpr("id", "'old' AS name"))
    return table


def upsert_changes(table, *changes, version=None):
    table.upsert(
        create_local_df(table.spark, changes, f"{ROW_SCHEMA}, _action string"), version
    )


def get_input_dirs(df):
    return {file.rpartition("/")[0] for file in df.inputFiles()}


def test_new_table_is_empty(table):
    other_table = replace(table, name="other")
    assert table.exists() and not other_table.exists() and other_table.read().isEmpty()


@pytest.mark.parametrize("max_pending, rows_per_range", [(2, None), (16, None), (1, 1)])
def test_last_write_wins_with_or_without_compaction(table, max_pending, rows_per_range):
    table = replace(table, max_pending=max_pending, rows_per_range=rows_per_range)
    upsert_changes(table, (1, None, "updated"), (3, "c", "inserted"))
    upsert_changes(
        table, (2, None, "deleted"), (3, "d", "updated"), (4, "e", "updated")
    )
    assert collect_sorted_rows(table.read()) == [(1, None), (3, "d"), (4, "e")]
    upsert_changes(
        table, (2, "again", "inserted"), (4, None, "deleted"), (9, None, "deleted")
    )
    assert collect_sorted_rows(table.read()) == [(1, None), (2, "again"), (3, "d")]
    assert collect_sorted_rows(table.lookup(table.spark.range(2, 20))) == [
        (2, "again"),
        (3, "d"),
    ]
    assert bool(table.superseded()) == (max_pending < 16)


def test_compaction_rewrites_only_modified_ranges(ranged):
    dirs_before = get_input_dirs(ranged.read())
    upsert_changes(ranged, (150, "x", "updated"))
    upsert_changes(ranged, (151, None, "deleted"))
    dirs_after = get_input_dirs(ranged.read())
    assert (len(dirs_before), len(dirs_after), len(dirs_before & dirs_after)) == (
        4,
        4,
        3,
    )
    assert collect_sorted_rows(ranged.read().filter("id BETWEEN 150 AND 152")) == [
        (150, "x"),
        (152, "old"),
    ]


def test_read_shuffles_only_modified_ranges_and_lookup_prunes_ranges(ranged, capsys):
    upsert_changes(ranged, (150, "x", "updated"))
    ranged.read().explain()
    scan_plan, join_plan = capsys.readouterr().out.split("SortMergeJoin")
    assert "Exchange" not in scan_plan and "(3 paths)" in scan_plan
    assert re.findall(r"\((\d) paths\)", join_plan) == ["2", "1"]
    assert (
        len(
            get_input_dirs(
                ranged.lookup(create_local_df(ranged.spark, [(5,), (395,)], "id int"))
            )
        )
        == 2
    )


def test_writing_multiple_ranges_per_task_avoids_sort(ranged):
    df = ranged.spark.range(400).selectExpr("id * 7 % 400 AS id", "'new' AS name")
    original_conf = ranged.spark.conf.getAll
    stages = collect_stage_metrics(ranged.spark, lambda: ranged.replace(df))
    assert [
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    ] == [0]
    assert collect_sorted_rows(ranged.read()) == [(key, "new") for key in range(400)]
    assert ranged.spark.conf.getAll == original_conf


def test_replace_and_upsert_partition_rows_without_shuffle(ranged):
    df = ranged.spark.range(400).selectExpr("id * 7 % 400 AS id", "'new' AS name")
    assert (
        count_records_shuffled(ranged.spark, lambda: ranged.replace(df.coalesce(2)))
        < 10
    )
    assert count_records_shuffled(ranged.spark, lambda: ranged.upsert(df)) == 0
    assert collect_sorted_rows(ranged.lookup(df.filter("id IN (0, 399)"))) == [
        (0, "new"),
        (399, "new"),
    ]


@pytest.mark.parametrize("step", [1, 41], ids=["in key order", "scattered"])
def test_writing_many_ranges_shuffles_only_to_avoid_small_files(ranged, step):
    ids_df = ranged.spark.range(4_000, numPartitions=4)
    df = ids_df.selectExpr(f"id * {step} % 4000 AS id", "'new' AS name")
    n_shuffled = count_records_shuffled(ranged.spark, lambda: ranged.replace(df))
    assert (n_shuffled >= 4_000) == (step > 1)
    assert 40 <= len(ranged.read().inputFiles()) < 44
    assert collect_sorted_rows(ranged.read(), "id") == [(key,) for key in range(4_000)]


def test_changes_above_broadcast_limit_avoid_full_table_shuffle(table):
    session = make_large_scale_session(table.spark)
    table = replace(table, spark=session, rows_per_range=5_000)
    session.conf.set(BROADCAST_LIMIT_KEY, 2_000)
    table.replace(session.range(20_000).selectExpr("id", "'old' AS name"))
    upsert_changes(table, *((key, "new", "updated") for key in range(0, 20_000, 100)))
    upsert_changes(table, *((key, None, "deleted") for key in range(0, 20_000, 200)))
    rows = []
    assert (
        0
        < count_records_shuffled(
            session, lambda: rows.extend(collect_sorted_rows(table.read()))
        )
        < 20_000 / 5
    )
    assert rows == [
        (key, "old" if key % 100 else "new") for key in range(20_000) if key % 200
    ]


def test_compaction_splits_oversized_ranges_and_keeps_deleted_ranges_empty(ranged):
    ranged = replace(ranged, max_pending=1)
    upsert_changes(ranged, *((key, "new", "inserted") for key in range(400, 700)))
    assert len(get_input_dirs(ranged.read())) >= 7
    upsert_changes(ranged, *((key, None, "deleted") for key in range(250)))
    assert collect_sorted_rows(ranged.read(), "id") == [
        (key,) for key in range(250, 700)
    ]


def test_empty_batches_do_not_trigger_compaction(table):
    for _ in range(2):
        upsert_changes(replace(table, max_pending=1))
    assert table.superseded() == []


def test_reads_are_snapshot_isolated(table):
    upsert_changes(table, (1, "x", "updated"))
    snapshot_df = table.read()
    table.replace(create_local_df(table.spark, [(5, "y")], ROW_SCHEMA))
    assert collect_sorted_rows(snapshot_df) == [(1, "x"), (2, "b")]
    assert collect_sorted_rows(table.read()) == [(5, "y")]


def test_version_commits_multiple_tables_atomically(table):
    other_table = replace(table, name="other")
    with new_version(table.spark, table.path) as version:
        upsert_changes(table, (2, None, "deleted"), version=version)
        upsert_changes(other_table, (2, "b", "inserted"), version=version)
        assert (table.read().count(), other_table.read().count()) == (2, 0)
        assert other_table.read(version).count() == 1
    assert (
        collect_sorted_rows(table.read()),
        collect_sorted_rows(other_table.read()),
    ) == ([(1, "a")], [(2, "b")])


def test_uncommitted_version_is_ignored_and_never_reused(table):
    upsert_changes(table, (1, "lost", "updated"))
    max(Path(table.path).glob("*/_SUCCESS")).unlink()
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    upsert_changes(table, (2, "kept", "updated"))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "kept")]
