"""Tests for restarts, crashes and failures of the count streams, using synthetic log entries."""

from contextlib import suppress
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from chattally.jobs.count_tables import CountTables
from chattally.sources.files import Folder
from chattally.sources.log import FileLog
from chattally.streaming import counts as streams
from chattally.streaming.ingest import DeadLetterRouter
from chattally.streaming.replay import replay
from chattally.streaming.runner import StreamRunner, await_all
from tests.support import (
    at,
    create_payloads_df,
    delete_last_commit,
    message,
    create_messages_df,
    payload,
    collect_sorted_rows,
    create_stop_words_df,
)


def test_counts_resume_after_crash_and_include_late_messages(spark, store, log, runner):
    counts = CountTables(store)
    stop_words_df = create_stop_words_df(spark, "the")
    log.publish(create_payloads_df(spark, [payload(Message="the cat"), b"not json"]))
    await_all(*streams.start_running_counts(log, counts, runner, stop_words_df))
    delete_last_commit(runner, "word_counts")

    log.publish(
        create_payloads_df(spark, [payload(Date="2022-11-01", Message="cat cat"), None])
    )
    queries = streams.start_running_counts(
        log, CountTables(store), runner, stop_words_df
    )
    await_all(*queries)

    assert [sum(p.numInputRows for p in query.recentProgress) for query in queries] == [
        4,
        2,
        2,
    ]
    assert collect_sorted_rows(counts.read()) == [
        ("month", None, 2),
        ("month", "2022-11", 1),
        ("month", "2024-01", 1),
        ("user", None, 2),
        ("user", "1", 2),
        ("word", "cat", 3),
    ]


def test_additive_counts_preserve_repair_between_batches(spark, store, log, runner):
    counts = CountTables(store, ["word"])
    stop_words_df = create_stop_words_df(spark)
    log.publish(create_payloads_df(spark, [payload(Message="cat cat")]))
    await_all(streams.start_additive_counts(log, counts, runner, stop_words_df))
    counts.repair(create_messages_df(spark, [message(message="cat")]), stop_words_df)
    log.publish(create_payloads_df(spark, [payload(Message="cat")]))
    await_all(streams.start_additive_counts(log, counts, runner, stop_words_df))
    assert collect_sorted_rows(counts.read()) == [("word", "cat", 2)]


def test_failed_count_query_stops_other_queries(spark, store, log, runner, monkeypatch):
    def fail_upsert(df, batch):
        raise OSError("the user table is not writable")

    counts = CountTables(store, ["month", "user"])
    monkeypatch.setattr(counts["user"], "upsert", fail_upsert)
    log.publish(create_payloads_df(spark, [payload()]))
    queries = streams.start_running_counts(
        log, counts, replace(runner, interval="1 second")
    )
    with pytest.raises(StreamingQueryException, match="not writable"):
        await_all(*queries)
    assert not any(query.isActive for query in queries)


def test_starting_stream_does_not_modify_session_conf(spark, store, log, runner):
    log.publish(create_payloads_df(spark, [payload()]))
    original_conf = spark.conf.getAll
    await_all(*streams.start_running_counts(log, CountTables(store, ["user"]), runner))
    assert spark.conf.getAll == original_conf


def test_readded_counts_sum_running_totals_across_batches(spark, store):
    table = CountTables(store)["user"]
    messages_df = create_messages_df(
        spark, [message(batch_no=batch_no) for batch_no in (-1, -1, 2, 10)]
    )
    replay(
        messages_df,
        lambda stream_df, runner: streams.start_readded_user_counts(
            stream_df, runner, table
        ),
    )
    assert collect_sorted_rows(table.read()) == [("1", 9)]


def test_deduplicated_counts_ignore_republished_entries(spark, store, log, runner):
    table = CountTables(store)["user"]
    first_batch = [payload(), payload(), b" " + payload(), None, None, b""]
    log.publish(create_payloads_df(spark, first_batch))
    await_all(streams.start_deduplicated_user_counts(log, runner, table))
    delete_last_commit(runner, "deduplicated_user_counts")
    log.publish(create_payloads_df(spark, [*first_batch, payload(UserID="2")]))
    await_all(streams.start_deduplicated_user_counts(log, runner, table))
    assert collect_sorted_rows(table.read()) == [(None, 2), ("1", 2), ("2", 1)]


def test_preload_runs_once_and_messages_at_cutover_come_from_log(
    spark, store, log, runner
):
    cutover = at("2024-01-01")
    table = streams.handover_table(store)
    timestamps = [at("2023-12-31 23:59:59.999999"), cutover, None]
    archive_df = create_messages_df(
        spark, [message(sent_at=sent_at) for sent_at in timestamps]
    )
    for _restart in range(2):
        log.publish(
            create_payloads_df(
                spark, [payload(Date=day) for day in ("2023-12-31", "2024-01-01")]
            )
        )
        await_all(streams.start_from_archive(archive_df, log, cutover, runner, table))
    assert collect_sorted_rows(table.read()) == [("1", 1, 3)]


def test_backfill_respects_max_batch_size(spark, store, log, runner, monkeypatch):
    queries, original_start = [], StreamRunner.start
    monkeypatch.setattr(
        StreamRunner,
        "start",
        lambda *args: queries.append(original_start(*args)) or queries[-1],
    )
    for num_entries in (3, 11, 1):
        log.publish(create_payloads_df(spark, [payload()] * num_entries).coalesce(1))
    counts = CountTables(store, ["user"])
    batch_sizes = streams.batch_size_table(store)
    streams.backfill(log, counts, batch_sizes, runner, max_entries=4)
    input_row_counts = [
        progress.numInputRows for query in queries for progress in query.recentProgress
    ]
    delete_last_commit(runner, "additive_counts")
    streams.backfill(log, counts, batch_sizes, runner, max_entries=4)

    reported_sizes = [size for _, size in collect_sorted_rows(batch_sizes.read())]
    assert (
        reported_sizes == input_row_counts
        and max(reported_sizes) <= 4
        and sum(reported_sizes) == 15
    )
    assert collect_sorted_rows(counts["user"].read()) == [("1", 15)]
    assert runner.progress.names("pieces") == []


@pytest.mark.parametrize("writes", range(9))
def test_stream_after_interrupted_backfill_counts_all_entries_or_raises(
    spark, store, log, runner, monkeypatch, writes
):
    for num_entries in (6, 2):
        log.publish(create_payloads_df(spark, [payload()] * num_entries).coalesce(1))
    counts = CountTables(store, ["user"])
    batch_sizes = streams.batch_size_table(store)
    remaining_writes = iter(range(writes))
    original_move_to = Folder.move_to

    def commit_or_fail(*args):
        if next(remaining_writes, None) is None:
            raise OSError("stopped")
        original_move_to(*args)

    with monkeypatch.context() as patch, suppress(OSError, StreamingQueryException):
        patch.setattr(Folder, "move_to", commit_or_fail)
        streams.backfill(log, counts, batch_sizes, runner, max_entries=4)
    try:
        await_all(
            streams.start_additive_counts(
                log, counts, runner, create_stop_words_df(spark)
            )
        )
    except ValueError as exc:
        assert "backfill" in str(exc)
        streams.backfill(log, counts, batch_sizes, runner, max_entries=4)
    assert collect_sorted_rows(counts["user"].read()) == [("1", 8)]


def test_backfill_does_not_split_already_processed_large_file(
    spark, store, tmp_path, runner
):
    log = FileLog(Folder(spark, str(tmp_path / "the log")))
    counts = CountTables(store, ["user"])
    log.publish(create_payloads_df(spark, [payload()] * 6).coalesce(1))
    await_all(
        streams.start_additive_counts(log, counts, runner, create_stop_words_df(spark))
    )
    log.publish(create_payloads_df(spark, [payload()] * 5).coalesce(1))
    streams.backfill(
        log, counts, streams.batch_size_table(store), runner, max_entries=4
    )
    assert collect_sorted_rows(counts["user"].read()) == [("1", 11)]


def test_small_log_files_are_backfilled_in_place_and_stream_resumes(
    spark, store, log, runner
):
    for num_entries in (2, 2, 1):
        log.publish(create_payloads_df(spark, [payload()] * num_entries).coalesce(1))
    counts = CountTables(store, ["user"])
    batch_sizes = streams.batch_size_table(store)
    streams.backfill(log, counts, batch_sizes, runner, max_entries=4)
    assert collect_sorted_rows(batch_sizes.read()) == [(0, 4), (1, 1)]
    assert runner.progress.names() == ["additive_counts"]

    log.publish(create_payloads_df(spark, [payload()]))
    await_all(
        streams.start_additive_counts(log, counts, runner, create_stop_words_df(spark))
    )
    assert collect_sorted_rows(counts["user"].read()) == [("1", 6)]


def test_additive_counts_reject_log_consumed_by_running_counts(
    spark, store, log, runner
):
    counts = CountTables(store, ["user"])
    log.publish(create_payloads_df(spark, [payload()]))
    await_all(*streams.start_running_counts(log, counts, runner))
    with pytest.raises(ValueError, match="count it twice"):
        streams.start_additive_counts(log, counts, runner, create_stop_words_df(spark))


def test_table_rejects_change_of_counting_strategy(spark, store, log, runner):
    counts = CountTables(store, ["user"])
    log.publish(create_payloads_df(spark, [payload()] * 3))
    await_all(
        streams.start_additive_counts(log, counts, runner, create_stop_words_df(spark))
    )
    for start_conflicting_stream in (
        lambda: streams.start_running_counts(log, counts, runner),
        lambda: streams.start_deduplicated_user_counts(log, runner, counts["user"]),
        lambda: streams.start_readded_user_counts(log.stream(), runner, counts["user"]),
    ):
        with pytest.raises(ValueError, match="count it twice"):
            start_conflicting_stream()
    assert collect_sorted_rows(counts["user"].read()) == [("1", 3)]


def test_each_entry_is_routed_once_to_clean_or_dead_letter_table(
    spark, store, log, runner
):
    expected_reasons = {
        b"\xff": "unreadable",
        payload(Date=None, UserID=None): "no_date",
        payload(UserID=""): "no_user",
        payload(Message=None): "no_message",
    }
    log.publish(create_payloads_df(spark, [payload(Message=""), *expected_reasons]))
    router = DeadLetterRouter(store)
    await_all(router.start(log, runner))
    delete_last_commit(runner, "dead_letters")
    await_all(router.start(log, runner))
    assert collect_sorted_rows(
        router.faulty.read().select("payload", "reason")
    ) == sorted(expected_reasons.items())
    assert collect_sorted_rows(router.clean.read().select("sent_at", "message")) == [
        (at("2024-01-15"), "")
    ]
