"""Streaming ingestion: publish export files to the log, and load the log into message tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattally.functions.delimited import STANDARD, CsvDialect
from chattally.jobs.archive import Archive
from chattally.jobs.publishing import publish_records
from chattally.operators.payloads import decode, dead_letter_reason
from chattally.schemas import LOG_POSITION_SCHEMA, MESSAGE_SCHEMA
from chattally.sources.exports import extract_records, stream_export_texts
from chattally.sources.log import MessageLog
from chattally.sources.store import Store
from chattally.sources.tables import AppendTable, Batch
from chattally.streaming.runner import StreamRunner
from chattally.workspace import cached, temporary_folder


class ExportPublisher:
    """Publishes each export file that arrives in a folder once, even across restarts.

    The checkpoint tracks processed files. If a batch is replayed after a crash, a file log
    deduplicates it, but a Kafka topic receives it again.
    """

    def __init__(
        self, log: MessageLog, quarantine: AppendTable, dialect: CsvDialect = STANDARD
    ):
        self._log = log
        self._quarantine = quarantine
        self._dialect = dialect

    def watch_files(
        self, spark: SparkSession, path: str, runner: StreamRunner
    ) -> StreamingQuery:
        """Watch ``path`` for CSV files, which must be moved into it atomically."""

        def publish_batch(texts_df: DataFrame, batch: Batch) -> None:
            with temporary_folder(spark) as folder:
                records = extract_records(texts_df, self._dialect, folder)
                publish_records(
                    records, self._log, self._quarantine, self._dialect, batch
                )

        return runner.start(
            "publishing", stream_export_texts(spark, path, self._dialect), publish_batch
        )


def start_archiving(
    log: MessageLog, archive: Archive, runner: StreamRunner
) -> StreamingQuery:
    """Decode every log entry and append it to the archive exactly once."""
    return runner.start("archive", log.stream(), archive.append_entries)


class DeadLetterRouter:
    """Routes each log entry to either the clean table (decoded) or the dead-letter table (raw
    payload and failure reason)."""

    def __init__(self, store: Store):
        self.clean = store.table(
            "clean_messages", f"{LOG_POSITION_SCHEMA}, {MESSAGE_SCHEMA}"
        )
        self.faulty = store.table(
            "dead_letters", f"{LOG_POSITION_SCHEMA}, reason string, payload binary"
        )

    def start(self, log: MessageLog, runner: StreamRunner) -> StreamingQuery:
        classified_df = (
            decode(log.stream())
            .withColumn("reason", dead_letter_reason())
            .withColumn(
                "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
            )
        )
        return runner.start("dead_letters", classified_df, self._route)

    def _route(self, entries: DataFrame, batch: Batch) -> None:
        with cached(entries):
            self.faulty.append(entries.filter(F.col("reason").isNotNull()), batch)
            self.clean.append(entries.filter(F.col("reason").isNull()), batch)
