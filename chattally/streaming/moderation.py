"""Flood alerts and unanswered mentions, with exact results for arbitrarily late messages.

Without a watermark, streaming state would grow with every message. These jobs instead keep a narrow
history table partitioned by day, and read and recompute only the part that a batch affects.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattally.functions.markup import extract_mentioned_ids
from chattally.functions.text import digest, all_non_empty
from chattally.functions.times import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    time_bucket_index,
)
from chattally.operators.joins import skew_join
from chattally.operators.series import (
    SLICE_DURATION,
    time_slice,
    time_slices_within,
    with_previous_value,
)
from chattally.sources.day_folders import DayPartitionedTable
from chattally.sources.store import Store
from chattally.sources.tables import Batch
from chattally.streaming.runner import StreamRunner
from chattally.workspace import materialize, temporary_folder


class _TimeBucketedHistory:
    """Stores rows grouped by key and time bucket, so each group can be recomputed independently."""

    def __init__(
        self,
        history: DayPartitionedTable,
        keys: Sequence[str],
        bucket_duration: timedelta,
    ):
        self._history = history
        self._slot = bucket_duration
        self.cell = [*keys, "slot"]

    def add(self, batch_df: DataFrame, batch: Batch) -> DataFrame:
        """Store a batch's rows and return them with all earlier rows in the affected groups."""
        day = self._history.day_of(
            F.timestamp_micros(F.col("slot") * to_micros(self._slot))
        )
        history_df = self._history.read(
            self._history.add(batch_df.withColumn("day", day), batch)
        )
        is_current_batch = F.col("batch") == str(batch)
        affected_keys_df = (
            history_df.filter(is_current_batch).select(*self.cell).distinct()
        )
        existing_df = skew_join(
            history_df.filter(~is_current_batch),
            affected_keys_df,
            self.cell,
            "left_semi",
        )
        return (
            history_df.filter(is_current_batch).unionByName(existing_df).drop("batch")
        )


class FloodAlerts:
    """Emits one alert per user, server and clock minute with at least ``threshold`` messages."""

    COLUMNS = ("server_id", "user_id", "sent_at", "message")

    def __init__(
        self, store: Store, threshold: int = 10, folder_period: timedelta = DAY
    ):
        author_schema = "server_id string, user_id string"
        keys = ["server_id", "user_id"]
        alert_schema = f"{author_schema}, minute_start timestamp, message_count bigint, distinct_texts bigint"
        text_count_schema = f"{author_schema}, slot bigint, text binary, count bigint"
        history = DayPartitionedTable(
            store.folder / "minute_texts", text_count_schema, folder_period
        )
        self._texts = _TimeBucketedHistory(history, keys, MINUTE)
        self._alerts = store.keyed_table(
            "flood_alerts", alert_schema, [*keys, "minute_start"]
        )
        self._threshold = threshold

    def start(self, messages: DataFrame, runner: StreamRunner) -> StreamingQuery:
        return runner.start("flood_alerts", messages.select(*self.COLUMNS), self.add)

    def add(self, messages: DataFrame, batch: Batch) -> None:
        """Upsert a batch's alerts, counting distinct texts only in groups that meet the threshold."""
        group_keys = self._texts.cell
        batch_counts_df = (
            messages.filter(
                all_non_empty("server_id", "user_id") & F.col("sent_at").isNotNull()
            )
            .withColumn("slot", time_bucket_index("sent_at", MINUTE))
            .groupBy(*group_keys, digest("message").alias("text"))
            .count()
        )
        text_counts_df = self._texts.add(batch_counts_df, batch)
        group_sizes_df = text_counts_df.groupBy(*group_keys).agg(
            F.sum("count").alias("size")
        )
        floods_df = group_sizes_df.filter(F.col("size") >= self._threshold)
        minute_start = F.timestamp_micros(F.col("slot") * to_micros(MINUTE)).alias(
            "minute_start"
        )
        with temporary_folder(messages.sparkSession) as folder:
            alerts_df = (
                text_counts_df.join(
                    materialize(floods_df, folder), group_keys, "left_semi"
                )
                .groupBy("server_id", "user_id", minute_start)
                .agg(
                    F.sum("count").alias("message_count"),
                    F.count_distinct("text").alias("distinct_texts"),
                )
            )
            self._alerts.upsert(alerts_df, batch)

    def read(self) -> DataFrame:
        return self._alerts.read()


class MentionAnswers:
    """Records when each mentioned user next posted in the channel, if within the response timeout.

    Every user has a timeline per channel that holds their own messages and the mentions of them.
    Scanning it in descending time order finds each mention's answer without a self-join.
    """

    COLUMNS = ("server_id", "channel", "user_id", "sent_at", "message")

    def __init__(
        self,
        store: Store,
        response_timeout: timedelta = 10 * MINUTE,
        folder_period: timedelta = DAY,
    ):
        timeline_keys = ["server_id", "channel", "mentioned_id"]
        event_schema = (
            "server_id string, channel string, user_id string, mentioned_id string, "
            "sent_at timestamp"
        )
        history = DayPartitionedTable(
            store.folder / "timelines", f"{event_schema}, slot bigint", folder_period
        )
        self._timelines = _TimeBucketedHistory(history, timeline_keys, SLICE_DURATION)
        self._answers = store.keyed_table(
            "mention_answers",
            f"{event_schema}, answered_at timestamp",
            [*timeline_keys, "user_id", "sent_at"],
        )
        self._patience = response_timeout

    def start(self, messages: DataFrame, runner: StreamRunner) -> StreamingQuery:
        return runner.start("mention_answers", messages.select(*self.COLUMNS), self.add)

    def add(self, messages: DataFrame, batch: Batch) -> None:
        # Each message is added to its author's timeline as a self-mention.
        is_own_message = F.col("mentioned_id") == F.col("user_id")
        mentioned_ids = extract_mentioned_ids(F.coalesce("message", F.lit("")))
        lookback_slices = F.when(
            is_own_message, time_slices_within("sent_at", -self._patience)
        )
        events_df = (
            messages.filter(
                all_non_empty("server_id", "channel", "user_id")
                & F.col("sent_at").isNotNull()
            )
            .withColumn(
                "mentioned_id",
                F.explode(F.array_append(mentioned_ids, F.col("user_id"))),
            )
            .withColumn(
                "slot",
                F.explode(lookback_slices.otherwise(F.array(time_slice("sent_at")))),
            )
            .select(*self._timelines.cell, "user_id", "sent_at")
            .distinct()
        )
        # Mentions sort first on timestamp ties, because an answer must be strictly later.
        sort_order = [F.desc("sent_at"), is_own_message]
        timelines_df = self._timelines.add(events_df, batch)
        own_sent_at = F.when(is_own_message, F.col("sent_at"))
        is_within_timeout = micros_between("sent_at", "next_own") <= to_micros(
            self._patience
        )
        with temporary_folder(messages.sparkSession) as folder:
            answers_df = (
                with_previous_value(
                    timelines_df, self._timelines.cell, sort_order, own_sent_at, folder
                )
                .withColumnRenamed("previous", "next_own")
                .filter(~is_own_message)
                .withColumn("answered_at", F.when(is_within_timeout, F.col("next_own")))
            )
            self._answers.upsert(answers_df, batch)

    def read(self) -> DataFrame:
        return self._answers.read()
