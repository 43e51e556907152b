"""Tests for how later batches update the results of earlier ones, using synthetic messages."""

import random
from datetime import timedelta

import pytest

from chattally.schemas import MEMBER_SCHEMA
from chattally.sources.day_folders import DayPartitionedTable
from chattally.sources.tables import Batch, KeyedTable
from chattally.streaming.conversations import Conversations
from chattally.streaming.event_time import LateMessages, WindowedActivity
from chattally.streaming.moderation import FloodAlerts, MentionAnswers
from chattally.streaming.replay import replay
from chattally.streaming.reports import (
    DashboardHistory,
    NewcomerActivity,
    SlidingTopWords,
    YearChoices,
)
from tests.support import (
    at,
    frame,
    message,
    create_messages_df,
    collect_sorted_rows,
    create_stop_words_df,
)

MIDNIGHT = at("2024-02-01")


def timestamp_at_minute(minutes, micros=0):
    return MIDNIGHT + timedelta(minutes=minutes, microseconds=micros)


def process_batches_with_replay(spark, job, *batches):
    """Process each batch, replay the last one to simulate a restart, and return the result."""
    indexed_batches = list(enumerate(batches))
    for batch_id, rows in [*indexed_batches, indexed_batches[-1]]:
        job.add(create_messages_df(spark, rows), Batch("stream", batch_id))
    return job.read()


def test_late_message_merges_two_conversations(spark, store):
    initial_batch = [
        message(sent_at=timestamp_at_minute(-30), user_id="1"),
        message(sent_at=timestamp_at_minute(30), user_id="2"),
        message(sent_at=timestamp_at_minute(60, micros=1), user_id=None),
    ]
    result_df = process_batches_with_replay(
        spark,
        Conversations(store),
        initial_batch,
        [message(sent_at=timestamp_at_minute(0), user_id="2")],
    )
    assert collect_sorted_rows(result_df.drop("server_id", "channel")) == [
        (timestamp_at_minute(-30), timestamp_at_minute(30), 3, 2),
        (timestamp_at_minute(60, micros=1), timestamp_at_minute(60, micros=1), 1, 0),
    ]


def test_conversations_recover_from_crash_between_writes(spark, store, monkeypatch):
    job = Conversations(store)
    job.add(
        create_messages_df(
            spark, [message(sent_at=timestamp_at_minute(10), user_id="1")]
        ),
        Batch("stream", 0),
    )
    late_df = create_messages_df(
        spark, [message(sent_at=timestamp_at_minute(0), user_id="2")]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        job.add(late_df, Batch("stream", 1))
    job.add(late_df, Batch("stream", 1))
    assert collect_sorted_rows(job.read().drop("server_id", "channel")) == [
        (timestamp_at_minute(0), timestamp_at_minute(10), 2, 2)
    ]


@pytest.mark.parametrize("order", [1, -1], ids=["mentions first", "answers first"])
def test_finds_earliest_answer_within_window_across_batches_and_midnight(
    spark, store, order
):
    mentions = [
        message(sent_at=timestamp_at_minute(-5), message="<@2> <@!2> <@3> <@4> <@1>")
    ]
    candidate_answers = [
        message(sent_at=timestamp_at_minute(4), user_id="2"),
        message(sent_at=timestamp_at_minute(5), user_id="3"),
        message(sent_at=timestamp_at_minute(-5), user_id="4"),
        message(sent_at=timestamp_at_minute(5, micros=1), user_id="4"),
        message(sent_at=timestamp_at_minute(0), user_id="4", channel="elsewhere"),
    ]
    earlier_answer = [
        message(sent_at=timestamp_at_minute(1), user_id="2", message=None),
        *mentions,
    ]
    result_df = process_batches_with_replay(
        spark,
        MentionAnswers(store),
        *[mentions, candidate_answers, earlier_answer][::order],
    )
    answers = collect_sorted_rows(result_df.select("mentioned_id", "answered_at"))
    assert answers == [
        ("2", timestamp_at_minute(1)),
        ("3", timestamp_at_minute(5)),
        ("4", None),
    ]


def test_detects_flood_across_batches(spark, store):
    def create_burst(*texts):
        return [
            message(sent_at=timestamp_at_minute(1, micros=-1), message=text)
            for text in texts
        ]

    batches = (
        create_burst("a", "a"),
        [message(sent_at=timestamp_at_minute(1))],
        create_burst("a", "A", None),
    )
    result_df = process_batches_with_replay(
        spark, FloodAlerts(store, threshold=4), *batches
    )
    assert collect_sorted_rows(result_df) == [("900", "1", MIDNIGHT, 5, 2)]


@pytest.mark.parametrize("kind", [Conversations, FloodAlerts, MentionAnswers])
def test_files_read_per_batch_stay_bounded_as_history_grows(
    spark, store, monkeypatch, kind
):
    job = kind(store)
    files_per_batch = []
    original_read = DayPartitionedTable.read

    def read_and_track_files(*args):
        df = original_read(*args)
        files_per_batch[-1].update(df.inputFiles())
        return df

    monkeypatch.setattr(DayPartitionedTable, "read", read_and_track_files)
    for batch_id, days in enumerate([*zip(range(30)), (30, 3)]):
        files_per_batch.append(set())
        rows = [
            message(sent_at=timestamp_at_minute(day * 1440 + 720), message="<@2>")
            for day in days
        ]
        job.add(create_messages_df(spark, rows), Batch("stream", batch_id))
    assert (
        max(map(len, files_per_batch[:30])) <= 1 and 1 <= len(files_per_batch[30]) <= 3
    )


def test_conversations_spanning_partitions_handle_out_of_order_messages(spark, store):
    rng, minute_offsets = random.Random(5), [0]
    while len(minute_offsets) < 120:
        minute_offsets.append(
            minute_offsets[-1] + rng.choice([0, 5, 10, 20, 25, 30] * 3 + [31])
        )
    rows = [
        message(sent_at=timestamp_at_minute(offset), user_id=str(rng.randrange(9)))
        for offset in minute_offsets
    ]
    sessions = []
    for row in rows:
        if not sessions or row["sent_at"] - sessions[-1][-1]["sent_at"] > timedelta(
            minutes=30
        ):
            sessions.append([])
        sessions[-1].append(row)
    rng.shuffle(rows)
    batches = [rows[:60], rows[60:100], rows[100:112], *([row] for row in rows[112:])]
    result_df = process_batches_with_replay(
        spark, Conversations(store, folder_period=timedelta(hours=1)), *batches
    )
    assert collect_sorted_rows(result_df.drop("server_id", "channel")) == [
        (
            session[0]["sent_at"],
            session[-1]["sent_at"],
            len(session),
            len({row["user_id"] for row in session}),
        )
        for session in sessions
    ]


def test_dashboard_history_has_cumulative_counts_per_batch(spark, store):
    first_batch = [message(sent_at=at("2023-12-31"), message="b")]
    second_batch = [message(batch_no=4, user_id=None, message="a")]
    result_df = process_batches_with_replay(
        spark,
        DashboardHistory(store, create_stop_words_df(spark)),
        first_batch,
        second_batch,
    )
    assert result_df.count() == 6 + 2 * 12
    assert collect_sorted_rows(result_df.filter("count > 0")) == [
        (0, "top_users", 1, "1", 1),
        (0, "top_words", 1, "b", 1),
        (0, "year_activity", 12, "2023-12", 1),
        (4, "top_users", 1, "1", 1),
        (4, "top_users", 2, None, 1),
        (4, "top_words", 1, "a", 1),
        (4, "top_words", 2, "b", 1),
        (4, "year_activity", 1, "2024-01", 1),
    ]


def test_year_is_available_once_its_first_dated_message_arrives(spark, store):
    job = YearChoices(store)
    event_years_by_arrival = {2022: [None], 2023: [2023], 2024: [2021, 2023, None]}
    for batch_id, (arrival_year, event_years) in enumerate(
        event_years_by_arrival.items()
    ):
        rows = [
            (at(f"{arrival_year}-01-01"), year and at(f"{year}-01-01"))
            for year in event_years
        ]
        job.add(
            frame(spark, "appended_at timestamp, sent_at timestamp", rows),
            Batch("s", batch_id),
        )
    assert collect_sorted_rows(job.read()) == [
        ("2023", "2023", 1, True),
        ("2024", "2021", 1, False),
        ("2024", "2023", 2, True),
    ]


def test_message_is_late_only_if_older_than_watermark_from_prior_batches(spark, store):
    first_batch = [
        message(sent_at=timestamp_at_minute(10)),
        message(sent_at=timestamp_at_minute(-600)),
    ]
    second_batch = [
        message(sent_at=t)
        for t in (
            timestamp_at_minute(0),
            timestamp_at_minute(0, micros=-1),
            timestamp_at_minute(600),
            None,
        )
    ]
    result_df = process_batches_with_replay(
        spark, LateMessages(store), first_batch, second_batch
    )
    assert collect_sorted_rows(result_df) == [
        (None, 1, 0),
        ("2024-01", 2, 1),
        ("2024-02", 3, 0),
    ]


def test_closed_window_is_evicted_from_state_and_never_updated(spark, store):
    arrivals = [(0, 5), (0, 20), (1, 9), (1, 10), (2, 29)]
    messages_df = create_messages_df(
        spark,
        [
            message(batch_no=batch_no, sent_at=timestamp_at_minute(minute))
            for batch_no, minute in arrivals
        ],
    )
    job, queries = WindowedActivity(store), []
    replay(messages_df, lambda *args: queries.append(job.start(*args)) or queries[0])
    windows = collect_sorted_rows(job.read().drop("server_id"))
    assert windows == [
        (timestamp_at_minute(0), 1),
        (timestamp_at_minute(10), 1),
        (timestamp_at_minute(20), 2),
    ]
    assert queries[0].lastProgress.stateOperators[0].numRowsTotal == 2


def test_pre_epoch_messages_in_first_batch_are_not_late(spark, store):
    job = WindowedActivity(store)
    replay(
        create_messages_df(spark, [message(sent_at=at("1969-07-20 20:17"))]), job.start
    )
    assert collect_sorted_rows(job.read()) == [("900", at("1969-07-20 20:10"), 1)]


def test_weekly_top_word_need_not_be_a_daily_top_word(spark, store):
    week_messages = [
        message(
            sent_at=MIDNIGHT + timedelta(days=day), message="steady " + f"fad{day} " * 6
        )
        for day in range(7)
    ]
    job = SlidingTopWords(store, create_stop_words_df(spark))
    process_batches_with_replay(spark, job, week_messages)
    full_week_df = job.read(k=1).filter("last_day = '2024-02-07'")
    assert collect_sorted_rows(full_week_df.select("word", "count")) == [("steady", 7)]


def test_sliding_window_counts_accumulate_across_batches(spark, store):
    job = SlidingTopWords(store, create_stop_words_df(spark))
    first_batch = [
        message(sent_at=timestamp_at_minute(0), message="b b"),
        message(sent_at=timestamp_at_minute(-1), message="a"),
    ]
    process_batches_with_replay(
        spark, job, first_batch, [message(sent_at=timestamp_at_minute(-2), message="a")]
    )
    top_words = [
        (str(day), word, count)
        for day, _, word, count in collect_sorted_rows(job.read(days=2, k=1))
    ]
    assert top_words == [
        ("2024-01-31", "a", 2),
        ("2024-02-01", "a", 2),
        ("2024-02-02", "b", 2),
    ]


def test_member_becomes_established_exactly_seven_days_after_joining(spark, store):
    join_dates = ["2024-01-25 00:00:00", "2024-01-31 00:00:00", "0000-00-00 00:00:00"]
    job = NewcomerActivity(
        store,
        frame(
            spark,
            MEMBER_SCHEMA,
            [("1", "", "", joined_at, "") for joined_at in join_dates],
        ),
    )
    first_batch = [
        message(sent_at=timestamp_at_minute(0, micros=-1)),
        message(sent_at=timestamp_at_minute(0)),
    ]
    second_batch = [
        message(sent_at=timestamp_at_minute(1)),
        message(sent_at=timestamp_at_minute(1), user_id=None),
    ]
    assert collect_sorted_rows(
        process_batches_with_replay(spark, job, first_batch, second_batch)
    ) == [
        ("2024-01", "newcomer", 1),
        ("2024-02", "established", 2),
        ("2024-02", "unknown", 1),
    ]
