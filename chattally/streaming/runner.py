"""Start checkpointed streaming queries and await their termination."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chattally.sources.file_streams import normalize_file_uri
from chattally.sources.files import Folder
from chattally.sources.tables import Batch
from chattally.workspace import is_local_mode, session_settings

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, Batch], None]

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_ROCKSDB_PROVIDER = f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
_FS_CHECKPOINT_MANAGER = (
    f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
)
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries with a common checkpoint root (``progress``) and trigger.

    Without an ``interval``, a query processes all available input and terminates. With one, such
    as ``"10 seconds"``, it triggers at that interval until it is stopped.
    """

    progress: Folder
    interval: str | None = None

    def files_taken(self, query_name: str) -> set[str]:
        """Return the normalized paths of the files that the query has assigned to a batch."""
        source_log_folder = self.progress / query_name / "sources" / "0"
        if not source_log_folder.names():
            return set()
        files_df = (
            self.progress.spark.read.schema("path string")
            .json(source_log_folder.path)
            .dropna()
        )
        return {
            path
            for (path,) in files_df.select(normalize_file_uri("path"))
            .distinct()
            .collect()
        }

    def start(
        self,
        query_name: str,
        stream_df: DataFrame,
        batch_handler: BatchHandler,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start or resume a query that passes each batch's new or updated rows to ``batch_handler``.

        The checkpoint is identified by ``query_name``. After a crash, the last batch is replayed
        with the same ``Batch``, which tables use to make their writes idempotent.
        """
        spark = stream_df.sparkSession
        query_id: Future[str] = Future()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            start_time = time.monotonic()
            batch_handler(batch_df, Batch(query_id.result(), batch_id))
            logger.info(
                "%s: batch %d took %.1f s",
                query_name,
                batch_id,
                time.monotonic() - start_time,
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", (self.progress / query_name).path)
            .trigger(**trigger)
        )
        with session_settings(
            spark, {**_default_settings(self.progress), **(settings or {})}
        ):
            query = writer.start()
        query_id.set_result(str(query.id))
        return query

    def start_aggregation(
        self,
        query_name: str,
        aggregated_df: DataFrame,
        batch_handler: BatchHandler,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Like ``start``, but also configure the state store for a stateful aggregation."""
        state_store_settings = _resolve_settings(aggregated_df.sparkSession)
        return self.start(
            query_name,
            aggregated_df,
            batch_handler,
            {**state_store_settings, **(settings or {})},
        )


@contextmanager
def stopping(queries: Sequence[StreamingQuery]) -> Iterator[None]:
    """Stop all the queries when the block exits, even if it raises."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. On the first failure, stop the others and re-raise."""
    with stopping(queries):
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]


def _default_settings(checkpoint_root: Folder) -> dict[str, str]:
    """Return defaults that reduce local micro-batch overhead. Session settings take precedence."""
    spark, defaults = checkpoint_root.spark, {}
    if is_local_mode(spark):
        defaults[_SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    # On a local filesystem, the default manager spawns several shell commands per checkpoint file.
    if checkpoint_root.is_local():
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_MANAGER
        )
    return _unless_set(spark, defaults)


def _resolve_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings for stateful queries.

    All-time counts never evict keys, so state defaults to RocksDB on disk rather than the heap.
    Each state partition costs a commit per batch, so local mode uses at most one per core.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    settings = _unless_set(spark, defaults)
    if is_local_mode(spark):
        num_cores = spark.sparkContext.defaultParallelism
        settings[_SHUFFLE_PARTITIONS_KEY] = str(
            min(num_cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
        )
    return settings


def _unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> dict[str, str]:
    return {key: spark.conf.get(key, value) for key, value in defaults.items()}
