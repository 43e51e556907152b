"""Streaming queries that keep the count tables up to date.

These are all-time counts: a message is counted no matter how late it arrives.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from contextlib import ExitStack
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattally.functions.text import digest
from chattally.jobs.count_tables import CountTables
from chattally.operators.counts import COUNT_INPUT_COLUMNS, count, user_counts
from chattally.operators.payloads import decode
from chattally.sources.files import Folder
from chattally.sources.log import FileLog, MessageLog
from chattally.sources.store import Store
from chattally.sources.tables import AppendTable, Batch, KeyedTable
from chattally.streaming.runner import BatchHandler, StreamRunner, await_all
from chattally.workspace import cached, materialize, single_row_df

logger = logging.getLogger(__name__)

_ADDITIVE_QUERY_NAME = "additive_counts"
_STRATEGY_MARKER_PREFIX = "_counted_by_"


def start_running_counts(
    log: MessageLog,
    counts: CountTables,
    runner: StreamRunner,
    stop_words: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Start one query per count table, each upserting the totals that changed in a micro-batch.

    The queries run concurrently and restart independently. Each decodes only the field that it
    counts. Stop words are read once, so editing them does not affect a running query.
    """
    register_count_strategy(counts.tables(), "independent_counts")
    if "word" in counts.names:
        stop_words = materialize(stop_words)
    queries = []
    with ExitStack() as cleanup_stack:
        for name in counts.names:
            totals_df = count(
                name, _decode_count_fields(log.stream(), [name]), stop_words
            )
            queries.append(
                runner.start_aggregation(
                    f"{name}_counts", totals_df, counts[name].upsert
                )
            )
            cleanup_stack.callback(queries[-1].stop)
        cleanup_stack.pop_all()
    return queries


def start_additive_counts(
    log: MessageLog, counts: CountTables, runner: StreamRunner, stop_words: DataFrame
) -> StreamingQuery:
    """Start one query that decodes the log once and adds each batch's counts to all the tables.

    Totals are stored only in the tables, not in streaming state, so later batches do not
    overwrite repairs or erasures.
    """
    register_additive_strategy(counts, runner)
    batch_handler = partial(_add_entries, counts, materialize(stop_words))
    return runner.start(
        _ADDITIVE_QUERY_NAME,
        _BackfilledFiles(runner).rest_of(log).select("payload"),
        batch_handler,
    )


def start_readded_user_counts(
    messages: DataFrame, runner: StreamRunner, table: KeyedTable
) -> StreamingQuery:
    """Add running totals to the stored counts, so batches of 2, 1 and 1 messages sum to 9.

    The overcounting is intentional, for compatibility with user tables populated this way.
    """
    register_count_strategy([table], "readded_counts")
    return runner.start_aggregation(
        "readded_user_counts", user_counts(messages), table.add
    )


def start_deduplicated_user_counts(
    log: MessageLog, runner: StreamRunner, table: KeyedTable
) -> StreamingQuery:
    """Count messages per user, deduplicating byte-identical payloads across all batches.

    The state holds one digest per payload. An aggregation avoids the skew of ``dropDuplicates``,
    which would shuffle every copy of a heavily duplicated payload to one task. A digest is new if
    its first and last batch timestamps are equal.
    """
    register_count_strategy([table], "deduplicated_counts")
    digests_df = (
        decode(log.stream(), ["user_id"])
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(digest("payload").alias("digest"), "user_id")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def count_new_payloads(batch_df: DataFrame, batch: Batch) -> None:
        table.add(user_counts(batch_df.filter("is_new")), batch)

    return runner.start_aggregation(
        "deduplicated_user_counts", digests_df, count_new_payloads
    )


def delivered_counts_table(store: Store) -> KeyedTable:
    schema = "user_id string, count bigint, last_batch_no int"
    return store.keyed_table(
        "delivered_user_counts", schema, ["user_id"], {"last_batch_no": "max"}
    )


def add_delivery(table: KeyedTable, messages: DataFrame, batch: Batch) -> None:
    """Add a batch's per-user message counts to the table's totals, without streaming state."""
    increments_df = messages.groupBy("user_id").agg(
        F.count("*").alias("count"), F.max("batch_no").alias("last_batch_no")
    )
    table.add(increments_df, batch)


def handover_table(store: Store) -> KeyedTable:
    schema = "user_id string, preloaded_count bigint, count bigint"
    return store.keyed_table("handover_user_counts", schema, ["user_id"])


def start_from_archive(
    archive_df: DataFrame,
    log: MessageLog,
    cutover: datetime,
    runner: StreamRunner,
    table: KeyedTable,
) -> StreamingQuery:
    """Bootstrap pre-cutover user counts from the archive once, then stream the rest from the log."""
    if not table.exists():
        initial_counts_df = user_counts(archive_df.filter(F.col("sent_at") < cutover))
        table.overwrite(initial_counts_df.withColumn("preloaded_count", F.col("count")))
    post_cutover_df = decode(log.stream(), ["sent_at", "user_id"]).filter(
        F.col("sent_at") >= cutover
    )

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        table.add(user_counts(messages).withColumn("preloaded_count", F.lit(0)), batch)

    return runner.start(
        "handover_user_counts", post_cutover_df.select("user_id"), process_batch
    )


def batch_size_table(store: Store) -> AppendTable:
    return store.table("backfill_batches", "batch_no bigint, entry_count bigint")


def backfill(
    log: MessageLog,
    counts: CountTables,
    batch_sizes: AppendTable,
    runner: StreamRunner,
    max_entries: int,
    stop_words: DataFrame | None = None,
) -> None:
    """Count a backlog in batches of at most ``max_entries``, recording the size of each.

    The log is read in place, sharing a checkpoint with ``start_additive_counts``, which can resume
    from any point. Only log files that individually exceed the limit are split into chunks. The
    chunks are counted first, and until all of them are done, only a backfill can resume.
    """
    if max_entries < 1:
        raise ValueError("max_entries must be at least 1")
    register_count_strategy(counts.tables(), _ADDITIVE_QUERY_NAME)

    def process_batch(entries: DataFrame, batch: Batch) -> None:
        entry_count = _add_entries(counts, stop_words, entries, batch)
        batch_size_df = single_row_df(
            counts.spark, batch_no=batch_sizes.version(), entry_count=entry_count
        )
        batch_sizes.append(batch_size_df, batch)
        logger.info("counted a batch of %d entries", entry_count)

    backfilled_files = _BackfilledFiles(runner)
    if isinstance(log, FileLog):
        backfilled_files.count(log, max_entries, process_batch)
    await_all(
        runner.start(
            _ADDITIVE_QUERY_NAME,
            backfilled_files.rest_of(log, max_entries),
            process_batch,
        )
    )


def register_count_strategy(tables: Iterable[KeyedTable], strategy: str) -> None:
    """Record the tables' counting strategy, and raise if a different one is already registered."""
    folders = [table.folder for table in tables]
    for folder in folders:
        for conflicting_marker in set(folder.names(_STRATEGY_MARKER_PREFIX)) - {
            _STRATEGY_MARKER_PREFIX + strategy
        }:
            raise ValueError(
                f"{folder.path} holds the {conflicting_marker.removeprefix(_STRATEGY_MARKER_PREFIX)} of the log; "
                f"the {strategy} would count it twice"
            )
    for folder in folders:
        (folder / (_STRATEGY_MARKER_PREFIX + strategy)).create()


def register_additive_strategy(counts: CountTables, runner: StreamRunner) -> None:
    """Register the additive strategy, raising on a strategy conflict or an unfinished backfill."""
    register_count_strategy(counts.tables(), _ADDITIVE_QUERY_NAME)
    if _BackfilledFiles(runner).is_unfinished():
        raise ValueError(
            f"a backfill in {runner.progress.path} was stopped; run it again first"
        )


class _BackfilledFiles:
    """Tracks oversized log files that were backfilled in chunks, so the main stream skips them."""

    def __init__(self, runner: StreamRunner):
        self._runner = runner
        self._counted = AppendTable(runner.progress / "counted_files", "origin string")

    def is_unfinished(self) -> bool:
        return FileLog(self._pieces_folder()).exists()

    def count(
        self, log: FileLog, max_entries: int, batch_handler: BatchHandler
    ) -> None:
        if self.is_unfinished():
            self._count_pieces(max_entries, batch_handler)
        oversized_files = {
            file
            for file, entry_count in log.file_lengths().items()
            if entry_count > max_entries
        }
        if (
            pending_files := oversized_files
            - self._paths()
            - self._runner.files_taken(_ADDITIVE_QUERY_NAME)
        ):
            folder = self._pieces_folder()
            files_per_batch = min(
                folder.spark.sparkContext.defaultParallelism, max_entries
            )
            owns_folder = not folder.exists()
            FileLog(folder, max_entries // files_per_batch).publish(
                log.read_files(pending_files)
            )
            self._count_pieces(max_entries, batch_handler)
            if owns_folder:
                folder.remove()

    def rest_of(self, log: MessageLog, max_entries: int | None = None) -> DataFrame:
        backfilled_paths = self._paths()
        return (
            log.stream(max_entries, without=backfilled_paths)
            if backfilled_paths
            else log.stream(max_entries)
        )

    def _count_pieces(self, max_entries: int, batch_handler: BatchHandler) -> None:
        chunk_log = FileLog(self._pieces_folder())
        query_name = f"piece_counts_{self._counted.version()}"
        await_all(
            self._runner.start(query_name, chunk_log.stream(max_entries), batch_handler)
        )
        self._counted.append(chunk_log.read().select("origin").distinct())

    def _pieces_folder(self) -> Folder:
        return self._runner.progress / f"pieces_{self._counted.version()}"

    def _paths(self) -> set[str]:
        rows = self._counted.read().collect() if self._counted.exists() else []
        return {path for (path,) in rows}


def _add_entries(
    counts: CountTables, stop_words: DataFrame | None, entries: DataFrame, batch: Batch
) -> int:
    """Add a batch to the count tables and return its entry count."""
    with cached(_decode_count_fields(entries, counts.names)) as messages:
        # Populate the cache first, or the concurrent count jobs would each decode the batch.
        entry_count = messages.count()
        counts.add(messages, stop_words, batch)
    return entry_count


def _decode_count_fields(entries: DataFrame, count_names: Sequence[str]) -> DataFrame:
    columns = [COUNT_INPUT_COLUMNS[name] for name in count_names]
    return decode(entries, columns).select(*columns)
