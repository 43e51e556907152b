"""Publish CSV exports to the message log."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.functions.delimited import STANDARD, CsvDialect
from chattally.operators import records as validation
from chattally.operators.payloads import encode
from chattally.sources.log import MessageLog
from chattally.sources.store import Store
from chattally.sources.tables import AppendTable, Batch
from chattally.workspace import (
    materialize_with_metrics,
    run_concurrently,
    temporary_folder,
)

logger = logging.getLogger(__name__)

_QUARANTINE_SCHEMA = "file_id string, record_no bigint, reason string, field_count int, record_text string"


@dataclass(frozen=True)
class RecordCounts:
    """Record counts for an export, by validation result."""

    headers: int
    accepted: int
    rejected: int


def get_quarantine_table(store: Store) -> AppendTable:
    return store.table("quarantine", _QUARANTINE_SCHEMA)


def quarantine_records(
    records: DataFrame, quarantine: AppendTable, dialect: CsvDialect = STANDARD
) -> RecordCounts:
    """Quarantine invalid records with their raw text and rejection reason for later repair."""
    with _validate_records(records, dialect) as (validated, counts, content_batch):
        _write_rejected_records(validated, counts, quarantine, dialect, content_batch)
    return counts


def publish_records(
    records: DataFrame,
    log: MessageLog,
    quarantine: AppendTable,
    dialect: CsvDialect = STANDARD,
    batch: Batch | None = None,
) -> RecordCounts:
    """Quarantine invalid records and append valid ones to the log, without a shuffle.

    Each entry's ``origin`` is its source file. Both writes are idempotent per ``batch``. The
    default batch id is derived from the records and their files, so retrying a failed run writes
    no duplicates.
    """
    with _validate_records(records, dialect) as (validated, counts, content_batch):
        parsed = validation.parse_accepted_records(
            validated.filter("verdict = 'accepted'"), dialect
        )
        entries = encode(parsed, keep=[F.col("file_id").alias("origin")])
        writes = [
            lambda: _write_rejected_records(
                validated, counts, quarantine, dialect, batch or content_batch
            ),
            lambda: log.publish(entries, batch or content_batch),
        ]
        run_concurrently(records.sparkSession, writes)
    logger.info("the log holds the %d accepted records", counts.accepted)
    return counts


@contextmanager
def _validate_records(
    records: DataFrame, dialect: CsvDialect
) -> Iterator[tuple[DataFrame, RecordCounts, Batch]]:
    """Validate the records in a single pass.

    Yield the materialized records with their ``verdict``, the counts per verdict, and a batch id
    derived from a content hash.
    """
    verdict = F.col("verdict")
    with temporary_folder(records.sparkSession) as folder:
        validated, metrics = materialize_with_metrics(
            records.withColumn("verdict", validation.verdict(dialect)),
            folder,
            records=F.count("*"),
            content=F.bit_xor(F.xxhash64("file_id", "record_no", "record_text")),
            **{
                kind: F.count_if(verdict == kind)
                for kind in ("header", "accepted", "rejected")
            },
        )
        counts = RecordCounts(
            metrics["header"], metrics["accepted"], metrics["rejected"]
        )
        if counts.headers + counts.accepted + counts.rejected != metrics["records"]:
            raise RuntimeError(
                f"{counts} does not add up to the {metrics['records']} records read"
            )
        yield validated, counts, Batch(
            f"exports{metrics['content'] or 0:x}", metrics["records"]
        )


def _write_rejected_records(
    validated: DataFrame,
    counts: RecordCounts,
    table: AppendTable,
    dialect: CsvDialect,
    batch: Batch,
) -> None:
    rejected = validation.with_rejection_reasons(
        validated.filter("verdict = 'rejected'"), dialect
    )
    table.append(rejected.withColumn("file_id", F.col("file_id").cast("string")), batch)
    if counts.rejected:
        logger.warning(
            "%d rejected records are in %s", counts.rejected, table.folder.path
        )
