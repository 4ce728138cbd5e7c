"""Tests for table storage: atomic writes, idempotent replays, partitioning, watermarks and merges."""

from __future__ import annotations

from pathlib import Path

import pytest

from tapehouse.errors import AmbiguousMerge, InvalidInput
from tapehouse.folders import Folder
from tapehouse.operators.incremental import (
    append_after_key_watermarks,
    append_after_watermark,
    get_high_water_mark,
)
from tapehouse.operators.merge import merge_greatest, replace_window, upsert
from tapehouse.schemas import (
    BY_DAY,
    DATE,
    INTEGER,
    TEXT,
    Partitioning,
    TableSpec,
    columns,
)
from tapehouse.sinks.commits import BatchId, Commit, find_latest_version
from tapehouse.sinks.table import Table
from tests.samples import day
from tests.support import crash_at, create_df_from_tuples, to_sorted_tuples

READINGS_SCHEMA = columns(key=TEXT, date=DATE, value=INTEGER)
DAILY_TABLE = TableSpec("readings", READINGS_SCHEMA, BY_DAY)
PARTITION_SCHEMES = {
    "plain": None,
    "by_day": BY_DAY,
    "by_month": Partitioning("date", "month"),
    "by_key": Partitioning(hashed=["key"], buckets=1),
    "by_day_and_key": Partitioning("date", hashed=["key"], buckets=1),
}


@pytest.fixture(params=PARTITION_SCHEMES)
def table(warehouse, request) -> Table:
    return warehouse.table(
        TableSpec("readings", READINGS_SCHEMA, PARTITION_SCHEMES[request.param])
    )


@pytest.fixture
def rows(spark):
    return lambda *values: create_df_from_tuples(
        spark, "key string, date date, value bigint", values
    )


def test_finds_latest_version_for_any_commit_count(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for version in range(10):
        assert find_latest_version(folder) == version
        Commit(version + 1).save(folder)


def test_batch_replay_is_idempotent(table, rows):
    first_commit = table.append(rows(("a", day(1), 1)), BatchId("job", 0))
    table.append(rows(("b", None, 2)), BatchId("job", 1))
    assert table.append(rows(("a", day(1), 1)), BatchId("job", 0)) == first_commit
    assert to_sorted_tuples(table.read()) == [("a", day(1), 1), ("b", None, 2)]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(warehouse, table, rows, write):
    table.append(rows(("a", day(1), 1)))
    with crash_at("readings"):
        write(table, rows(("b", day(2), 2)))
    reopened_table = warehouse.table(table.spec)
    assert to_sorted_tuples(reopened_table.read()) == [("a", day(1), 1)]
    assert get_high_water_mark(reopened_table, "date") == day(1)
    assert len(reopened_table.unused_folders()) == 1


def test_next_reader_recovers_committed_but_unpublished_append(
    warehouse, rows, monkeypatch
):
    spec = TableSpec(
        "readings", READINGS_SCHEMA, Partitioning("date", "month"), append_only=True
    )
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_reveal", lambda table: None)
        warehouse.table(spec).append(rows(("a", day(1), 1)), BatchId("job"))
    table = warehouse.table(spec)
    table.append(rows(("a", day(1), 1)), BatchId("job"))
    assert (
        table.read().count()
        == warehouse.spark.read.parquet(*table.locations()).count()
        == 1
    )
    with pytest.raises(InvalidInput, match="append-only"):
        table.replace(rows())


def test_bucket_count_override_applies_on_next_rebuild(warehouse, rows, configure):
    spec = TableSpec(
        "readings", READINGS_SCHEMA, Partitioning(hashed=["key"], buckets=2)
    )
    df = rows(*[(str(i), None, i) for i in range(50)])
    warehouse.table(spec).append(df)
    configure({"spark.tapehouse.buckets.readings": 5})
    assert warehouse.table(spec).append(df).added_partitions == {0, 1}
    assert warehouse.table(spec).replace(df).added_partitions == set(range(5))


def test_stale_writer_fails_on_commit_conflict(warehouse, rows):
    first_writer = warehouse.table(DAILY_TABLE)
    stale_writer = warehouse.table(DAILY_TABLE)
    first_writer.append(rows(("a", day(1), 1)))
    with pytest.raises(FileExistsError):
        stale_writer.append(rows(("b", day(1), 2)))
    assert to_sorted_tuples(warehouse.read(DAILY_TABLE), "key") == [("a",)]


def test_reading_one_day_prunes_other_partitions(warehouse, rows):
    table = warehouse.table(DAILY_TABLE)
    table.append(rows(("a", day(1), 1), ("a", day(2), 2), ("a", None, 3)))
    assert table.partitions() == {day(1), day(2), None}
    assert [Path(path).parent.name for path in table.read({day(2)}).inputFiles()] == [
        "date=2025-01-02"
    ]


def test_attach_is_idempotent_and_source_files_are_preserved(warehouse, rows, tmp_path):
    rows(("a", day(1), 1)).write.parquet(str(tmp_path / "source"))
    source_files = sorted((tmp_path / "source").iterdir())
    table = warehouse.table(TableSpec("readings", READINGS_SCHEMA))
    table.attach(str(tmp_path / "source"))
    upsert(table, rows(("a", day(1), 2)), ["key"])
    table.attach(str(tmp_path / "source"))
    assert to_sorted_tuples(table.read()) == [("a", day(1), 2)]
    assert sorted((tmp_path / "source").iterdir()) == source_files
    assert table.unused_folders() == []


def test_appends_only_rows_after_watermark(table, rows):
    append_after_watermark(
        table, lambda _: rows(("a", day(2), 1), ("a", None, 1)), "date"
    )
    batch_df = rows(
        ("late", day(1), 2),
        ("equal", day(2), 2),
        ("undated", None, 2),
        *[("new", day(3), 2)] * 2,
    )
    assert to_sorted_tuples(
        table.read_added(append_after_watermark(table, lambda _: batch_df, "date")),
        "key",
    ) == [("new",), ("new",)]
    assert table.read_added(
        append_after_watermark(table, lambda _: batch_df, "date")
    ).isEmpty()
    assert table.read().count() == 4


@pytest.mark.parametrize("stored", [[], [("a", None, 1)]])
def test_appends_nothing_when_existing_table_has_no_watermark(
    table, rows, stored, caplog
):
    table.append(rows(*stored))
    append_after_watermark(table, lambda _: rows(("b", day(1), 2)), "date")
    assert to_sorted_tuples(table.read()) == stored
    assert "readings holds no date" in caplog.text


def test_watermarks_can_be_tracked_per_key(table, rows):
    table.append(
        rows(
            ("ahead", day(9), 0),
            ("behind", day(1), 0),
            (None, day(5), 0),
            ("undated", None, 0),
        )
    )
    batch_df = rows(
        *[(key, day(5), 1) for key in ("ahead", "behind", None, "undated", "new")],
        ("new", None, 1),
    )
    added_df = table.read_added(
        append_after_key_watermarks(table, batch_df, ["key"], "date")
    )
    assert to_sorted_tuples(added_df, "key") == [("behind",), ("new",), ("undated",)]
    assert table.read_added(
        append_after_key_watermarks(table, batch_df, ["key"], "date")
    ).isEmpty()


def test_upsert_updates_duplicates_moves_rows_across_partitions_and_inserts(
    table, rows
):
    table.append(
        rows(
            ("a", day(1), 1),
            ("a", day(1), 2),
            ("b", day(1), 3),
            ("c", day(2), 4),
            (None, None, 5),
        )
    )
    changes = [
        (None, None, 9),
        ("a", day(1), None),
        ("c", day(40), 7),
        ("d", day(2), 8),
    ]
    for _ in range(2):
        upsert(table, rows(*changes), ["key"])
        assert to_sorted_tuples(table.read()) == [
            *changes[:2],
            ("a", day(1), None),
            ("b", day(1), 3),
            *changes[2:],
        ]


def test_upsert_rejects_multiple_source_rows_matching_one_target_key(warehouse, rows):
    table = warehouse.table(DAILY_TABLE)
    table.append(rows(("a", day(1), 1)))
    with pytest.raises(AmbiguousMerge, match="2 changes match"):
        upsert(table, rows(("a", day(1), 2), ("a", day(1), 3)), ["key", "date"])
    assert to_sorted_tuples(table.read()) == [("a", day(1), 1)]


@pytest.mark.parametrize(
    "change",
    [
        lambda table, changes_df: upsert(table, changes_df, ["key", "date"]),
        lambda table, changes_df: merge_greatest(table, changes_df, ["key"], ["value"]),
        lambda table, changes_df: replace_window(
            table, changes_df, "date", day(2), day(3)
        ),
    ],
    ids=["upsert", "merge_greatest", "replace_window"],
)
def test_unchanged_partitions_are_not_rewritten(warehouse, rows, change):
    table = warehouse.table(DAILY_TABLE)
    table.append(rows(("a", day(1), 1), ("b", day(2), 2), ("c", None, 3)))
    unchanged_files = set(table.read({day(1), None}).inputFiles())
    change(table, rows(("b", day(2), 9)))
    assert unchanged_files < set(table.read().inputFiles())
    assert to_sorted_tuples(table.read(), "value") == [(1,), (3,), (9,)]


def test_upsert_max_by_is_noop_for_stale_rows(table, rows):
    merge_greatest(table, rows(("a", day(1), 1), (None, None, 1)), ["key"], ["value"])
    latest_commit = merge_greatest(
        table, rows(("a", day(40), 3), (None, day(1), 2)), ["key"], ["value"]
    )
    assert (
        merge_greatest(
            table, rows(("a", day(2), 2), ("a", day(40), 3)), ["key"], ["value"]
        )
        == latest_commit
    )
    assert to_sorted_tuples(table.read()) == [(None, day(1), 2), ("a", day(40), 3)]


def test_replace_window_deletes_dates_missing_from_source(table, rows):
    table.append(
        rows(
            *[("old", day(day_number), day_number) for day_number in (1, 2, 3, 4)],
            ("old", None, 0),
        )
    )
    replace_window(
        table,
        rows(("new", day(3), 3), ("new", day(4), 4), ("new", None, 0)),
        "date",
        day(2),
        day(3),
    )
    assert to_sorted_tuples(table.read(), "value", "key") == [
        (0, "old"),
        (1, "old"),
        (3, "new"),
        (4, "old"),
    ]


def test_compaction_merges_files_and_is_ignored_by_incremental_reads(table, rows):
    table.append(rows(("a", day(1), 1)))
    table.append(rows(("b", day(1), 2)))
    compaction_commit = table.compact()
    assert len(compaction_commit.folders) == 1
    assert table.compact() == compaction_commit
    assert to_sorted_tuples(table.read(), "key") == [("a",), ("b",)]
    assert to_sorted_tuples(table.read_since(1), "key") == [("b",)]


def test_compaction_skips_large_folders(warehouse, rows):
    table = warehouse.table(DAILY_TABLE)
    large_commit = table.append(rows(*[("a", day(1), i) for i in range(10_000)]))
    for key in "bc":
        table.append(rows((key, day(1), 0)))
    assert table.compact(target_bytes=10_000).folders[:-1] == large_commit.added
