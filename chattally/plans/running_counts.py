"""Running counts over the message log, including restart, recovery, backfill and cutover."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally.jobs.count_tables import CountTables
from chattally.operators.joins import null_safe_join
from chattally.plans.common import (
    DECODED_LOG,
    MONTH_EXPR,
    build_counts_sql,
    scratch_runner,
    scratch_store,
    build_words_sql,
)
from chattally.sources.dataset import Dataset
from chattally.sources.log import FileLog
from chattally.sources.tables import Batch
from chattally.streaming import counts as streams
from chattally.streaming.replay import deliveries_of, replay, replay_runner
from chattally.streaming.runner import await_all
from chattally.workspace import materialize


def maintain_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the word, month and user tables concurrently, and return all three.

    Each count runs as a separate query that upserts the changed totals after every batch. The
    result is the union of the tables, keyed by ``table_name`` and ``count_key``.
    """
    return _build_log_counts(spark, data_dir, "word", "month", "user").read()


LOG_COUNTS_SQL = f"SELECT * FROM {build_counts_sql(DECODED_LOG)}"


def stream_additive_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three count tables with a single stateless query that decodes the log once."""
    dataset = Dataset(spark, data_dir)
    count_tables = CountTables(scratch_store(spark))
    runner = scratch_runner(spark)
    await_all(
        streams.start_additive_counts(
            dataset.log, count_tables, runner, dataset.stop_words
        )
    )
    return count_tables.read()


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the table of all-time word counts.

    Event time is ignored, so late messages and messages without a timestamp are included.
    """
    return _build_log_counts(spark, data_dir, "word")["word"].read()


LOG_WORD_COUNTS_SQL = (
    f"SELECT word, count(*) AS count FROM {build_words_sql(DECODED_LOG)} GROUP BY word"
)


def stream_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the table of message counts per UTC month.

    Entries without a valid date are grouped under a null month, so totals reconcile with the log.
    """
    return _build_log_counts(spark, data_dir, "month")["month"].read()


LOG_MONTH_COUNTS_SQL = (
    f"SELECT {MONTH_EXPR} AS month, count(*) AS count FROM {DECODED_LOG} GROUP BY 1"
)


def stream_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the table of message counts per user.

    Entries without a user are grouped under a null id, so totals reconcile with the log.
    """
    return _build_log_counts(spark, data_dir, "user")["user"].read()


LOG_USER_COUNTS_SQL = (
    f"SELECT user_id, count(*) AS count FROM {DECODED_LOG} GROUP BY user_id"
)


def _build_log_counts(
    spark: SparkSession, data_dir: str, *table_names: str
) -> CountTables:
    dataset = Dataset(spark, data_dir)
    runner = scratch_runner(spark)
    count_tables = CountTables(scratch_store(spark), table_names)
    await_all(
        *streams.start_running_counts(
            dataset.log, count_tables, runner, dataset.stop_words
        )
    )
    return count_tables


def stream_user_counts_readded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inflated user counts produced by re-adding running totals after every batch.

    Batches of 2, 1 and 1 messages store 2 + 3 + 4. Use this only to maintain or explain tables
    that were populated that way; ``stream_user_counts`` returns the correct counts.
    """
    table = CountTables(scratch_store(spark))["user"]
    replay(
        Dataset(spark, data_dir).messages.select("user_id", "batch_no"),
        lambda messages, runner: streams.start_readded_user_counts(
            messages, runner, table
        ),
    )
    return table.read()


READDED_USER_COUNTS_SQL = """
    SELECT user_id, sum(running)::BIGINT AS count
    FROM (SELECT user_id, sum(count(*)) OVER (PARTITION BY user_id ORDER BY batch_no) AS running
          FROM messages GROUP BY user_id, batch_no)
    GROUP BY user_id
"""


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per user from the log, deduplicating byte-identical payloads.

    This prevents double counting when an export is published twice. However, it keeps state for
    every payload, and two identical messages from a user with the same timestamp count as one.
    """
    log = Dataset(spark, data_dir).log
    table = CountTables(scratch_store(spark))["user"]
    await_all(streams.start_deduplicated_user_counts(log, scratch_runner(spark), table))
    return table.read()


DEDUPLICATED_USER_COUNTS_SQL = f"""
    SELECT user_id, count(*) AS count
    FROM (SELECT DISTINCT payload, user_id FROM {DECODED_LOG}) GROUP BY user_id
"""


def resume_counts_after_stop(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2023, 6, 1, tzinfo=UTC),
) -> DataFrame:
    """Process the log up to ``stop_at``, stop and resume, returning the counts after each run.

    The restart reads only new entries and produces the same totals as an uninterrupted run.
    """
    dataset = Dataset(spark, data_dir)
    count_tables = CountTables(scratch_store(spark))
    runner = scratch_runner(spark)
    with deliveries_of(
        dataset.log.read(), F.col("appended_at") >= stop_at
    ) as deliveries:
        log = FileLog(deliveries.inbox)
        deliveries.release(0)
        await_all(
            *streams.start_running_counts(log, count_tables, runner, dataset.stop_words)
        )
        counts_at_stop = materialize(
            count_tables.read().withColumnRenamed("count", "count_at_stop")
        )

        deliveries.release(1)
        await_all(
            *streams.start_running_counts(log, count_tables, runner, dataset.stop_words)
        )
    joined = null_safe_join(
        count_tables.read(), counts_at_stop, ["table_name", "count_key"], "left"
    )
    return joined.select("table_name", "count_key", "count_at_stop", "count").fillna(0)


_EARLY_LOG = f"(SELECT * FROM {DECODED_LOG} WHERE appended_at < '2023-06-01')"
RESUMED_COUNTS_SQL = f"""
    SELECT late.table_name, late.count_key, coalesce(early.count, 0) AS count_at_stop, late.count
    FROM {build_counts_sql(DECODED_LOG)} AS late LEFT JOIN {build_counts_sql(_EARLY_LOG)} AS early
        ON late.table_name = early.table_name
        AND late.count_key IS NOT DISTINCT FROM early.count_key
"""


def replay_batch_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash and recovery, then return the additive user counts.

    The job fails after writing its middle batch but before committing the checkpoint. That batch
    is replayed on restart, so the write must be idempotent.
    """
    messages = Dataset(spark, data_dir).messages.select("user_id", "batch_no")
    table = streams.delivered_counts_table(scratch_store(spark))
    runner = replay_runner(spark)
    crash_message = "recovery drill: failing on purpose"

    def write_batch(
        batch_df: DataFrame, batch: Batch, crash_after: int | None = None
    ) -> None:
        streams.add_delivery(table, batch_df, batch)
        if batch.number == crash_after:
            raise RuntimeError(crash_message)

    with deliveries_of(messages, F.col("batch_no")) as deliveries:
        write_and_crash = partial(
            write_batch, crash_after=len(deliveries.waiting()) // 2
        )
        try:
            deliveries.feed(
                runner.start("user_counts", deliveries.stream(), write_and_crash)
            )
        except StreamingQueryException as exc:
            if crash_message not in str(exc):
                raise
        deliveries.feed(runner.start("user_counts", deliveries.stream(), write_batch))
    return table.read()


DELIVERED_USER_COUNTS_SQL = """
    SELECT user_id, count(*) AS count, max(batch_no) AS last_batch_no
    FROM messages GROUP BY user_id
"""


def backfill_in_bounded_batches(
    spark: SparkSession, data_dir: str, max_entries: int | None = None
) -> DataFrame:
    """Backfill month and user counts from the full log in batches of at most ``max_entries``.

    Small batches limit memory use on a backlog and the work lost to a failure. The default is one
    million entries per core or 40% of the log, whichever is smaller.
    """
    log = Dataset(spark, data_dir).log
    store = scratch_store(spark)
    if max_entries is None:
        batch_size_limit = 1_000_000 * spark.sparkContext.defaultParallelism
        max_entries = min(batch_size_limit, max(1, math.ceil(0.4 * log.read().count())))
    count_tables = CountTables(store, ["month", "user"])
    batch_sizes = streams.batch_size_table(store)
    streams.backfill(log, count_tables, batch_sizes, scratch_runner(spark), max_entries)
    return count_tables.read()


BACKFILLED_COUNTS_SQL = f"{LOG_COUNTS_SQL} WHERE table_name <> 'word'"


def preload_counts_then_stream(
    spark: SparkSession,
    data_dir: str,
    cutover: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Preload user counts from the archive before ``cutover``, then stream the rest from the log.

    This bootstraps a table whose history the log no longer retains. Event time determines which
    source a message is counted from, so messages without a timestamp are excluded from both.
    """
    dataset = Dataset(spark, data_dir)
    table = streams.handover_table(scratch_store(spark))
    runner = scratch_runner(spark)
    await_all(
        streams.start_from_archive(
            dataset.messages, dataset.log, cutover, runner, table
        )
    )
    return table.read()


HANDED_OVER_USER_COUNTS_SQL = f"""
    SELECT user_id, sum(preloaded)::BIGINT AS preloaded_count, count(*) AS count
    FROM (SELECT user_id, 1 AS preloaded FROM messages WHERE sent_at < '2024-01-01'
          UNION ALL SELECT user_id, 0 FROM {DECODED_LOG} WHERE sent_at >= '2024-01-01')
    GROUP BY user_id
"""
