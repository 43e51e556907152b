"""Sessionize each channel's messages into conversations separated by an inactivity gap.

Spark's session windows require a watermark and drop late data. Here an arbitrarily late message
can extend a stored conversation or merge two into one.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattally.functions.text import all_non_empty
from chattally.functions.times import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    shift_timestamp,
    time_bucket_index,
)
from chattally.operators.joins import skew_join
from chattally.sources.day_folders import DayPartitionedTable
from chattally.sources.files import Folder
from chattally.sources.store import Store
from chattally.sources.tables import Batch
from chattally.streaming.runner import StreamRunner
from chattally.workspace import materialize, materialize_with_metrics, temporary_folder

_CHANNEL_KEYS = ["server_id", "channel"]
_CONVERSATION_KEYS = [*_CHANNEL_KEYS, "started_at"]
_MERGED_KEYS = [*_CHANNEL_KEYS, "merged_start"]


class Conversations:
    """Maintains the conversations table and the state history needed for incremental updates.

    A conversation is keyed by channel and start time. Conversations only grow, so a key that has
    been merged into another is never reused. Each version of a conversation's state is written to
    the day partitions of its newly added messages and of its end time. Participants are
    partitioned by the conversation's start day.
    """

    COLUMNS = (*_CHANNEL_KEYS, "user_id", "sent_at")

    def __init__(
        self,
        store: Store,
        max_gap: timedelta = 30 * MINUTE,
        folder_period: timedelta = DAY,
    ):
        key_ddl = "server_id string, channel string, started_at timestamp"
        state_ddl = (
            f"{key_ddl}, ended_at timestamp, message_count bigint, user_count bigint"
        )
        participant_ddl = f"{key_ddl}, user_id string"
        self._conversations = store.keyed_table(
            "conversations", state_ddl, _CONVERSATION_KEYS
        )
        self._states = DayPartitionedTable(
            store.folder / "conversation_states", state_ddl, folder_period
        )
        self._participants = DayPartitionedTable(
            store.folder / "participants", participant_ddl, folder_period
        )
        self._spark = store.spark
        self._max_gap = max_gap

    def start(self, messages: DataFrame, runner: StreamRunner) -> StreamingQuery:
        return runner.start("conversations", messages.select(*self.COLUMNS), self.add)

    def add(self, messages: DataFrame, batch: Batch) -> None:
        """Merge one batch. Only state from earlier batches is read, so retries are idempotent."""
        day_of = self._states.day_of
        with temporary_folder(self._spark) as folder:
            activity, days = self._materialize_with_days(self._turns(messages), folder)
            segments, start_days = self._all_pieces(
                activity, set().union(*days.values()), batch, folder
            )
            stored_participants = self._participants.read_before(batch, start_days)
            new_participants = materialize(
                _find_new_participants(activity, segments, stored_participants), folder
            )
            changes = materialize(
                _build_conversation_changes(
                    segments, new_participants, day_of("started_at")
                ),
                folder,
            )
            state_days = F.explode(
                F.array_union("new_days", F.array(day_of("ended_at")))
            )
            states = changes.filter(~F.col("is_deleted")).withColumn("day", state_days)
            self._participants.add(
                new_participants.withColumn("day", day_of("started_at")), batch
            )
            self._states.add(states, batch)
            self._conversations.upsert(changes, batch)

    def read(self) -> DataFrame:
        return self._conversations.read()

    def _turns(self, messages: DataFrame) -> DataFrame:
        """Aggregate messages by channel, time bucket (``slot``) and user.

        Buckets are ``max_gap`` wide, so a bucket never spans two conversations.
        """
        return (
            messages.filter(
                all_non_empty(*_CHANNEL_KEYS) & F.col("sent_at").isNotNull()
            )
            .groupBy(
                *_CHANNEL_KEYS,
                time_bucket_index("sent_at", self._max_gap).alias("slot"),
                "user_id",
            )
            .agg(
                F.min("sent_at").alias("started_at"),
                F.max("sent_at").alias("ended_at"),
                F.count("*").alias("message_count"),
            )
        )

    def _materialize_with_days(
        self, intervals: DataFrame, folder: Folder
    ) -> tuple[DataFrame, dict]:
        """Materialize intervals and collect the days at and ``max_gap`` beyond their endpoints."""
        boundaries = {
            "before": shift_timestamp("started_at", -self._max_gap),
            "first": "started_at",
            "last": "ended_at",
            "after": shift_timestamp("ended_at", self._max_gap),
        }
        day_aggs = {
            name: F.collect_set(self._states.day_of(ts))
            for name, ts in boundaries.items()
        }
        return materialize_with_metrics(intervals, folder, **day_aggs)

    def _all_pieces(
        self, activity: DataFrame, days: set[int], batch: Batch, folder: Folder
    ) -> tuple[DataFrame, list[int]]:
        """Return the segments of all changed conversations and their start days.

        A late message may match an outdated state of its conversation. Newer states are found by
        extending the scan to later day partitions until the conversation ends.
        """
        while True:
            segments = self._pieces(activity, self._states.read_before(batch, days))
            segments, boundary_days = self._materialize_with_days(segments, folder)
            if days.issuperset(boundary_days["last"] + boundary_days["after"]):
                return segments, boundary_days["first"]
            days = days.union(boundary_days["last"], boundary_days["after"])

    def _pieces(self, activity: DataFrame, states: DataFrame) -> DataFrame:
        """Assign ``merged_start`` to the batch's buckets and the stored conversations they affect.

        A channel has only a few segments per time bucket and batch, regardless of message volume.
        A state whose interval is contained in another is an older version of the same conversation.
        """
        buckets = activity.groupBy(*_CHANNEL_KEYS, "slot").agg(
            F.min("started_at").alias("started_at"), *_conversation_aggs()
        )
        candidate_states = skew_join(
            states,
            activity.select(*_CHANNEL_KEYS).distinct(),
            _CHANNEL_KEYS,
            "left_semi",
        )
        window = Window.partitionBy(*_CHANNEL_KEYS).orderBy(
            "started_at", F.desc("message_count")
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        gap = micros_between(F.max("ended_at").over(preceding_window), "started_at")
        opened_at = F.when(gap <= to_micros(self._max_gap), None).otherwise(
            F.col("started_at")
        )
        stored_end = F.when(F.col("slot").isNull(), F.col("ended_at"))
        is_outdated = (
            stored_end <= F.max(stored_end).over(preceding_window)
        ).eqNullSafe(True)
        return (
            buckets.unionByName(candidate_states, allowMissingColumns=True)
            .withColumns({"opened_at": opened_at, "is_outdated": is_outdated})
            .withColumn("merged_start", F.max("opened_at").over(window))
            .withColumn(
                "new_slots", F.count("slot").over(Window.partitionBy(*_MERGED_KEYS))
            )
            .filter((F.col("new_slots") > 0) & ~F.col("is_outdated"))
            .drop("opened_at", "is_outdated", "new_slots")
        )


def _find_new_participants(
    activity: DataFrame, segments: DataFrame, stored_participants: DataFrame
) -> DataFrame:
    """Return participants of changed conversations not yet stored under the merged start time."""
    incoming_df = activity.filter(all_non_empty("user_id")).join(
        segments, [*_CHANNEL_KEYS, "slot"]
    )
    existing_df = stored_participants.join(
        _filter_stored_segments(segments), _CONVERSATION_KEYS
    )
    is_stored = F.col("started_at") == F.col("merged_start")
    return (
        incoming_df.select(*_MERGED_KEYS, "user_id", F.lit(False).alias("is_filed"))
        .unionByName(
            existing_df.select(*_MERGED_KEYS, "user_id", is_stored.alias("is_filed"))
        )
        .groupBy(*_MERGED_KEYS, "user_id")
        .agg(F.max("is_filed").alias("is_filed"))
        .filter(~F.col("is_filed"))
        .withColumnRenamed("merged_start", "started_at")
    )


def _build_conversation_changes(
    segments: DataFrame, new_participants: DataFrame, day: Column
) -> DataFrame:
    """Build upserts for merged conversations, with ``new_days``, and deletes for obsolete keys."""
    rekeyed_segments = segments.withColumn(
        "new_day", F.when(F.col("slot").isNotNull(), day)
    ).select(
        *_CHANNEL_KEYS,
        F.col("merged_start").alias("started_at"),
        "ended_at",
        "message_count",
        "new_day",
    )
    user_counts = (
        _filter_stored_segments(segments)
        .select(*_CONVERSATION_KEYS, "user_count")
        .union(new_participants.select(*_CONVERSATION_KEYS, F.lit(1)))
    )
    return (
        rekeyed_segments.unionByName(user_counts, allowMissingColumns=True)
        .groupBy(*_CONVERSATION_KEYS)
        .agg(
            *_conversation_aggs(),
            F.zeroifnull(F.sum("user_count")).alias("user_count"),
            F.collect_set("new_day").alias("new_days"),
        )
        .withColumn("is_deleted", F.col("message_count").isNull())
    )


def _filter_stored_segments(segments: DataFrame) -> DataFrame:
    return segments.filter(F.col("slot").isNull())


def _conversation_aggs() -> list[Column]:
    return [
        F.max("ended_at").alias("ended_at"),
        F.sum("message_count").alias("message_count"),
    ]
