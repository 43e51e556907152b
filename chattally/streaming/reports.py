"""Incremental reports over the message stream. Each batch adds its counts to a stored table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattally.functions.times import (
    DAY,
    to_micros,
    micros_between,
    utc_month,
    year_part,
)
from chattally.jobs.count_tables import CountTables
from chattally.operators import reports, vocabulary
from chattally.operators.counts import COUNT_INPUT_COLUMNS
from chattally.operators.members import join_times
from chattally.operators.payloads import decode
from chattally.sources.store import Store
from chattally.sources.tables import Batch
from chattally.streaming.counts import register_count_strategy
from chattally.streaming.runner import StreamRunner
from chattally.workspace import cached, materialize


class DashboardHistory:
    """Stores a snapshot of the dashboard after each delivery.

    One query updates all three count tables, so every snapshot is consistent across them.
    """

    COLUMNS = ("batch_no", *COUNT_INPUT_COLUMNS.values())

    def __init__(self, store: Store, stop_words: DataFrame):
        schema = "batch_no int, report string, place int, label string, count bigint"
        self._history = store.table("dashboard_history", schema)
        self._counts = CountTables(store)
        self._stop_words = materialize(stop_words)

    def start(self, messages: DataFrame, runner: StreamRunner) -> StreamingQuery:
        return runner.start(
            "dashboard_history", messages.select(*self.COLUMNS), self.add
        )

    def add(self, messages: DataFrame, batch: Batch) -> None:
        with cached(messages):
            (delivery_no,) = messages.agg(F.max("batch_no")).first()
            self._counts.add(messages, self._stop_words, batch)
        if delivery_no is not None:
            count_dfs = (
                self._counts[name].read() for name in ("word", "month", "user")
            )
            snapshot_df = reports.dashboard(*count_dfs).withColumn(
                "batch_no", F.lit(delivery_no)
            )
            self._history.append(snapshot_df, batch)

    def read(self) -> DataFrame:
        return self._history.read()


class YearChoices:
    """Stores a snapshot of the dashboard's selectable years after each log delivery.

    Each snapshot is derived from the current month table and labeled with the year in which the
    delivery's last entry was appended.
    """

    def __init__(self, store: Store):
        schema = "delivery_year string, year string, count bigint, is_default boolean"
        self._history = store.table("year_choices", schema)
        self._counts = CountTables(store, ["month"])

    def start(self, entries: DataFrame, runner: StreamRunner) -> StreamingQuery:
        register_count_strategy(self._counts.tables(), "year_choices")
        timestamps_df = decode(entries, ["sent_at"]).select("appended_at", "sent_at")
        return runner.start("year_choices", timestamps_df, self.add)

    def add(self, messages: DataFrame, batch: Batch) -> None:
        with cached(messages):
            (delivery_year,) = messages.agg(
                year_part(utc_month(F.max("appended_at")))
            ).first()
            self._counts.add(messages, None, batch)
        if delivery_year is not None:
            choices_df = reports.year_choices(self._counts["month"].read())
            self._history.append(
                choices_df.withColumn("delivery_year", F.lit(delivery_year)), batch
            )

    def read(self) -> DataFrame:
        return self._history.read()


class SlidingTopWords:
    """Reports the most frequent words for each day over a trailing sliding window.

    Counts are stored per day rather than per window to avoid duplicating them across overlapping
    windows.
    """

    def __init__(self, store: Store, stop_words: DataFrame):
        schema = "day date, word string, count bigint"
        self._table = store.keyed_table("daily_word_counts", schema, ["day", "word"])
        self._stop_words = materialize(stop_words)

    def start(self, messages: DataFrame, runner: StreamRunner) -> StreamingQuery:
        return runner.start(
            "daily_word_counts", messages.select("sent_at", "message"), self.add
        )

    def add(self, messages: DataFrame, batch: Batch) -> None:
        self._table.add(vocabulary.daily_word_counts(messages, self._stop_words), batch)

    def read(self, days: int = 7, k: int = 10) -> DataFrame:
        return vocabulary.sliding_top_words(self._table.read(), days, k)


class NewcomerActivity:
    """Counts monthly messages by newcomers, established members and authors without a join time."""

    def __init__(
        self, store: Store, members: DataFrame, newcomer_period: timedelta = 7 * DAY
    ):
        schema = "month string, standing string, count bigint"
        self._table = store.keyed_table(
            "newcomer_activity", schema, ["month", "standing"]
        )
        self._join_times = materialize(join_times(members))
        self._settling_in = newcomer_period

    def start(self, messages: DataFrame, runner: StreamRunner) -> StreamingQuery:
        return runner.start(
            "newcomer_activity", messages.select("sent_at", "user_id"), self.add
        )

    def add(self, messages: DataFrame, batch: Batch) -> None:
        """Add a batch's message counts by month and member status.

        ``joined_at`` has second precision, so messages are pre-aggregated per user and second.
        This limits join skew from high-volume users such as bots.
        """
        member_status = (
            F.when(F.col("joined_at").isNull(), "unknown")
            .when(
                micros_between("joined_at", "sent_at") < to_micros(self._settling_in),
                "newcomer",
            )
            .otherwise("established")
        )
        increments_df = (
            messages.filter(F.col("sent_at").isNotNull())
            .groupBy(
                "user_id",
                F.timestamp_seconds(F.unix_seconds("sent_at")).alias("sent_at"),
            )
            .count()
            .join(self._join_times, "user_id", "left")
            .groupBy(
                utc_month("sent_at").alias("month"), member_status.alias("standing")
            )
            .agg(F.sum("count").alias("count"))
        )
        self._table.add(increments_df, batch)

    def read(self) -> DataFrame:
        return self._table.read()
