"""Reconciliation of exports against the log and archive, and of tables against expected values.

Messages are compared by SHA-256 digest, so message text from the large side is never shuffled.
Duplicates are counted before joining, so even a heavily duplicated message is a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattally.functions.text import row_digest
from chattally.functions.times import parse_iso_timestamp
from chattally.operators.joins import null_safe_join
from chattally.operators.payloads import decode_fields
from chattally.schemas import EXPORT_COLUMNS, MESSAGE_COLUMNS
from chattally.workspace import materialize


def export_delivery(exported: DataFrame, entries: DataFrame) -> DataFrame:
    """Count each export file's accepted records found in the log and report the first missing one."""
    digest = row_digest(*EXPORT_COLUMNS).alias("content")
    copy_counts = materialize(
        exported.groupBy("file_id", digest).agg(
            F.count("*").alias("copies"), F.min("record_no").alias("record_no")
        )
    )
    is_delivered = F.col("held").isNotNull()
    return (
        _with_existing_copy_counts(copy_counts, decode_fields(entries).select(digest))
        .groupBy("file_id")
        .agg(
            F.sum("copies").alias("accepted_count"),
            F.sum(F.when(is_delivered, F.col("copies")).otherwise(0)).alias(
                "delivered_count"
            ),
            F.min(F.when(~is_delivered, F.col("record_no"))).alias(
                "first_missing_record_no"
            ),
        )
    )


def count_expected_copies(exported: DataFrame) -> DataFrame:
    """Return each distinct exported message with its expected count in the archive as ``due``.

    Identical records within a file are separate messages, while identical records across files
    come from overlapping exports. The expected count is therefore the maximum in any one file.
    """
    return (
        exported.withColumn("sent_at", parse_iso_timestamp(F.col("date_text")))
        .groupBy("file_id", *MESSAGE_COLUMNS)
        .count()
        .groupBy(*MESSAGE_COLUMNS)
        .agg(F.max("count").alias("due"))
    )


def find_missing_copies(expected: DataFrame, archived: DataFrame) -> DataFrame:
    """Return one row for each copy from ``count_expected_copies`` missing from the archive."""
    digest = row_digest(F.unix_micros("sent_at").cast("string"), *MESSAGE_COLUMNS[1:])
    copy_counts = _with_existing_copy_counts(
        expected.withColumn("content", digest), archived.select(digest.alias("content"))
    )
    missing_count = F.col("due") - F.coalesce("held", F.lit(0))
    return repeat_rows(copy_counts, missing_count).select(*MESSAGE_COLUMNS)


def repeat_rows(df: DataFrame, num_copies: Column, chunk: int = 10_000) -> DataFrame:
    """Repeat each row ``num_copies`` times, splitting large counts into chunks across tasks."""
    remaining = F.explode(
        F.sequence(num_copies.cast("bigint"), F.lit(1), F.lit(-chunk))
    )
    return (
        df.filter(num_copies > 0)
        .withColumn("copies_left", remaining)
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn(
            "copy",
            F.explode(F.sequence(F.lit(1), F.least("copies_left", F.lit(chunk)))),
        )
        .select(*df.columns)
    )


def diff_counts(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the keys that differ between two stacked count tables, with null for a missing side."""
    return null_safe_join(
        stored.withColumnRenamed("count", "stored_count"),
        recomputed.withColumnRenamed("count", "true_count"),
        ["table_name", "count_key"],
        "full",
    ).filter(~F.col("stored_count").eqNullSafe(F.col("true_count")))


def merge_outcomes(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], matched_outcome: Column
) -> DataFrame:
    """Label each key with its merge outcome: ``inserted``, ``kept`` or ``matched_outcome``.

    The non-key columns of each side are returned in the ``stored`` and ``incoming`` structs.
    """

    def nest_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *keys, F.struct(*(c for c in df.columns if c not in keys)).alias(name)
        )

    outcome = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("incoming").isNull(), "kept")
        .otherwise(matched_outcome)
    )
    joined = null_safe_join(
        nest_values(stored, "stored"), nest_values(incoming, "incoming"), keys, "full"
    )
    return joined.withColumn("outcome", outcome)


def _with_existing_copy_counts(expected: DataFrame, existing: DataFrame) -> DataFrame:
    """Add ``held``, the count of each expected ``content`` digest in ``existing``, null if absent.

    The semi join does not affect the result. When ``expected`` is small, Spark broadcasts it and
    pushes the semi join below the aggregation, so very little of the large side is shuffled.
    """
    counts = existing.groupBy("content").agg(F.count("*").alias("held"))
    return expected.join(
        counts.join(expected, "content", "left_semi"), "content", "left"
    )
