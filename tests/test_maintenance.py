"""Tests for merging, repair, compaction and user erasure, using synthetic messages and members."""

from collections import defaultdict
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chattally.jobs import directory
from chattally.jobs.archive import Archive
from chattally.jobs.count_tables import CountTables
from chattally.operators.reconcile import repeat_rows
from chattally.operators.records import accepted
from chattally.plans import maintenance
from chattally.schemas import EXPORT_RECORD_SCHEMA, MEMBER_SCHEMA
from chattally.sources.files import Folder
from chattally.sources.tables import Batch
from tests.support import (
    assert_matches_sql,
    at,
    get_executed_plan,
    frame,
    message,
    create_messages_df,
    collect_sorted_rows,
    create_stop_words_df,
)


def get_file_row_counts_by_month(archive):
    """Return the row count of each archive file as {month: {file_path: row_count}}."""
    counts_by_month = defaultdict(dict)
    grouped_by_file = archive.read().groupBy("month", "_metadata.file_path")
    for month, file_path, row_count in grouped_by_file.count().collect():
        counts_by_month[month][file_path] = row_count
    return counts_by_month


def test_merge_exports_adds_only_missing_copies_and_is_idempotent(spark, store):
    def make_record(text):
        return f"2024-01-15T13:00:00+01:00,general,900,Attic,1,{text},"

    files = {1: ["header", "held", "twice", "twice"], 2: ["header", "twice"]}
    export_rows = [
        (f, n, make_record(text))
        for f, texts in files.items()
        for n, text in enumerate(texts)
    ]
    archive = Archive(store)
    existing_rows = [message(message="held")] * 2 + [
        message(message="twice", attachments=None)
    ]
    archive.append(create_messages_df(spark, existing_rows))
    for _attempt in range(2):
        archive.merge_exports(accepted(frame(spark, EXPORT_RECORD_SCHEMA, export_rows)))
    assert collect_sorted_rows(
        archive.read().groupBy("message", "attachments").count()
    ) == [
        ("held", "", 2),
        ("twice", None, 1),
        ("twice", "", 2),
    ]


def test_rows_are_repeated_in_chunks(spark):
    repeat_counts_df = frame(spark, "times bigint", [(-1,), (0,), (1,), (3,), (7,)])
    repeated_df = repeat_rows(repeat_counts_df, F.col("times"), chunk=3)
    assert collect_sorted_rows(repeated_df.groupBy("times").count()) == [
        (1, 1),
        (3, 3),
        (7, 7),
    ]


def test_month_filter_prunes_archive_partitions(spark, store):
    archive = Archive(store)
    archive.append(create_messages_df(spark, [message(), message(sent_at=None)]))
    january_df = archive.read().filter(F.col("month") == "2024-01")
    assert "PartitionFilters: [isnotnull(month" in get_executed_plan(january_df)
    assert collect_sorted_rows(archive.read().select("month")) == [
        (None,),
        ("2024-01",),
    ]


def test_repair_updates_inserts_and_deletes_counts(spark, store):
    stop_words_df = create_stop_words_df(spark)
    counts = CountTables(store, ["word"])
    counts.rebuild(
        create_messages_df(spark, [message(message="right wrong wrong stale")]),
        stop_words_df,
    )
    archived_df = create_messages_df(spark, [message(message="right wrong lost")])
    diff_df = counts.repair(archived_df, stop_words_df)
    assert collect_sorted_rows(diff_df.drop("table_name")) == [
        ("lost", None, 1),
        ("stale", 1, None),
        ("wrong", 2, 1),
    ]
    assert collect_sorted_rows(counts["word"].read()) == [
        ("lost", 1),
        ("right", 1),
        ("wrong", 1),
    ]


def test_stop_list_change_deletes_and_backfills_word_counts(spark, store):
    messages_df = create_messages_df(spark, [message(message="the the cat lol a")])
    old_stop_words_df = create_stop_words_df(spark, "the", "a")
    new_stop_words_df = create_stop_words_df(spark, "a", "lol", "lol")
    counts = CountTables(store, ["word"]).rebuild(messages_df, old_stop_words_df)
    for _attempt in range(2):
        counts.change_stop_list(old_stop_words_df, new_stop_words_df, messages_df)
        assert collect_sorted_rows(counts["word"].read()) == [("cat", 1), ("the", 2)]


def test_compaction_preserves_rows_and_batch_numbers_in_one_file_per_month(
    spark, store
):
    archive = Archive(store)
    for _batch in range(3):
        archive.append(
            create_messages_df(spark, [message(), message(sent_at=None)]).drop(
                "batch_no"
            )
        )
    rows_before = collect_sorted_rows(archive.read())
    assert archive.compact() == []
    assert (
        collect_sorted_rows(archive.read()) == rows_before
        and len(archive.read().inputFiles()) == 2
    )
    assert collect_sorted_rows(archive.read().groupBy("batch_no").count()) == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]


def test_compaction_skips_compact_partitions_and_is_idempotent(spark, store):
    Archive(store).append(
        create_messages_df(spark, [message(sent_at=at("2023-05-01"))] * 45)
    )
    archive = Archive(store, max_file_rows=10)
    archive.append(create_messages_df(spark, [message(), message(sent_at=None)]))
    archive.append(create_messages_df(spark, [message()]))
    rows_before, (null_month_file,) = (
        collect_sorted_rows(archive.read()),
        get_file_row_counts_by_month(archive)[None],
    )

    (superseded_path,) = archive.compact()
    files = get_file_row_counts_by_month(archive)
    assert superseded_path.endswith("month=2023-05") and Path(superseded_path).exists()
    assert list(files[None]) == [null_month_file] and list(
        files["2024-01"].values()
    ) == [2]
    assert (
        max(files["2023-05"].values()) <= 10
        and len(files["2023-05"]) <= 1 + 2 * 45 / 10
    )
    archive.compact()
    assert (
        get_file_row_counts_by_month(archive) == files
        and collect_sorted_rows(archive.read()) == rows_before
    )


def test_compaction_is_atomic_on_crash_or_row_count_mismatch(spark, store, monkeypatch):
    archive = Archive(store)
    for _batch in range(2):
        archive.append(create_messages_df(spark, [message()]))
    with pytest.raises(RuntimeError, match="1 rows were written instead of 2"):
        store.archive().replace(["2024-01"], archive.read().limit(1), size=2)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "move_to", lambda *_: 1 / 0)
        archive.compact()
    assert list(get_file_row_counts_by_month(archive)["2024-01"].values()) == [1, 1]
    Archive(store).compact()
    assert list(get_file_row_counts_by_month(archive)["2024-01"].values()) == [2]


@pytest.mark.parametrize("limit", [7, 500_000])
def test_compacted_sample_archive_is_complete_and_within_file_limits(
    spark, awkward_dir, limit
):
    compacted_df = maintenance.compact_archive(spark, awkward_dir, limit)
    expected_sql = "SELECT *, strftime(sent_at, '%Y-%m') AS month FROM messages"
    assert_matches_sql(compacted_df.drop("file_name"), awkward_dir, expected_sql)
    grouped_by_month = (
        compacted_df.groupBy("month", "file_name").count().groupBy("month")
    )
    for _, row_counts in grouped_by_month.agg(F.collect_list("count")).collect():
        assert (
            max(row_counts) <= limit
            and len(row_counts) <= 1 + 2 * sum(row_counts) / limit
        )


@pytest.mark.parametrize("writes", range(7))
def test_later_erasures_stay_consistent_after_interrupted_erasure(
    spark, store, monkeypatch, writes
):
    def create_user_ids_df(*user_ids):
        return frame(spark, "user_id string", zip(user_ids))

    stop_words_df = create_stop_words_df(spark)
    messages_df = create_messages_df(
        spark,
        [
            message(user_id="1", message="shared", sent_at=at("2023-05-01")),
            message(user_id=None, message="shared"),
            message(user_id="2", message="shared private"),
            message(user_id="2", message="private", sent_at=None),
            message(user_id="3", message="shared"),
        ],
    )
    archive = Archive(store)
    counts = CountTables(store).rebuild(messages_df, stop_words_df)
    archive.append(messages_df)
    unaffected_files = get_file_row_counts_by_month(archive)["2023-05"]
    allowed_commits = iter(range(writes))
    commit = Folder.move_to

    def commit_until_crash(*args):
        if next(allowed_commits, None) is None:
            raise OSError("crashed")
        commit(*args)

    with monkeypatch.context() as patch, suppress(OSError):
        patch.setattr(Folder, "move_to", commit_until_crash)
        archive.erase(create_user_ids_df("2"), counts, stop_words_df)
    new_messages_df = create_messages_df(
        spark, [message(user_id=user, message="shared") for user in "12"]
    )
    archive.append(new_messages_df)
    counts.add(new_messages_df, stop_words_df, Batch("stream", 0))
    archive.erase(create_user_ids_df("3"), counts, stop_words_df)
    assert collect_sorted_rows(counts.read()) == collect_sorted_rows(
        counts.count(archive.read(), stop_words_df)
    )
    archive.erase(create_user_ids_df("2"), counts, stop_words_df)

    assert collect_sorted_rows(counts.read()) == [
        ("month", "2023-05", 1),
        ("month", "2024-01", 2),
        ("user", None, 1),
        ("user", "1", 2),
        ("word", "shared", 3),
    ]
    assert get_file_row_counts_by_month(archive)["2023-05"] == unaffected_files
    tables_on_disk = [
        pq.ParquetFile(file).read()
        for file in Path(store.folder.path).rglob("*.parquet")
    ]
    values = {
        value
        for table in tables_on_disk
        for row in table.to_pylist()
        for value in row.values()
    }
    assert "shared" in values and not values & {"2", "3", "private", "shared private"}


def test_upsert_members_replaces_entire_row_and_is_idempotent(spark, store):
    table = store.members()
    table.overwrite(
        frame(spark, MEMBER_SCHEMA, [("1", "one", "Nick", "2020", "mod"), ("2", "two")])
    )
    updates_df = frame(
        spark,
        MEMBER_SCHEMA,
        [("1", "one", "", "2019", None), ("3", "three"), ("", "no id")],
    )
    assert collect_sorted_rows(directory.upsert_members(table, updates_df)) == [
        ("1", "one", None, "2019", None, "updated"),
        ("2", "two", None, None, None, "kept"),
        ("3", "three", None, None, None, "inserted"),
    ]
    rerun_df = directory.upsert_members(table, updates_df).select(
        "member_id", "outcome"
    )
    assert collect_sorted_rows(rerun_df) == [
        ("1", "unchanged"),
        ("2", "kept"),
        ("3", "unchanged"),
    ]
