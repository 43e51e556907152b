"""Validation of export records, given as ``(file_id, record_no, record_text)``.

Record 0 of each file is always treated as the header. All other records are accepted or rejected
based only on their quoting and field count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattally.functions.delimited import STANDARD, CsvDialect
from chattally.schemas import EXPORT_COLUMNS

EXPORT_FIELD_COUNT = len(EXPORT_COLUMNS)


def verdict(dialect: CsvDialect = STANDARD) -> Column:
    """Classify a record as ``header``, ``accepted`` or ``rejected``."""
    return (
        F.when(F.col("record_no") == 0, "header")
        .when(dialect.has_width(F.col("record_text"), EXPORT_FIELD_COUNT), "accepted")
        .otherwise("rejected")
    )


def accepted(records: DataFrame, dialect: CsvDialect = STANDARD) -> DataFrame:
    """Return records with seven validly quoted fields, mapped by position to the export columns."""
    return parse_accepted_records(
        records.filter(verdict(dialect) == "accepted"), dialect
    )


def parse_accepted_records(
    accepted_df: DataFrame, dialect: CsvDialect = STANDARD
) -> DataFrame:
    """Parse already accepted records into the seven export columns."""
    fields = (F.get("values", i).alias(name) for i, name in enumerate(EXPORT_COLUMNS))
    parsed = accepted_df.withColumn("values", dialect.values(F.col("record_text")))
    return parsed.select("file_id", "record_no", *fields)


def rejected(records: DataFrame, dialect: CsvDialect = STANDARD) -> DataFrame:
    """Return rejected records with their raw text and rejection ``reason``."""
    return with_rejection_reasons(
        records.filter(verdict(dialect) == "rejected"), dialect
    )


def with_rejection_reasons(
    rejected_df: DataFrame, dialect: CsvDialect = STANDARD
) -> DataFrame:
    """Add ``reason`` and ``field_count`` to already rejected records."""
    field_count = F.col("field_count")
    reason = (
        F.when(field_count.isNull(), "bad_quoting")
        .when(field_count < EXPORT_FIELD_COUNT, "too_few_fields")
        .otherwise("too_many_fields")
    )
    with_counts = rejected_df.withColumn(
        "field_count", dialect.field_count(F.col("record_text"))
    )
    return with_counts.select(
        "file_id", "record_no", reason.alias("reason"), "field_count", "record_text"
    )


def recover_rejected_records(
    rejected_df: DataFrame, dialect: CsvDialect = STANDARD
) -> DataFrame:
    """Propose repairs for ``rejected`` records that are well formed up to the message field.

    Both ids must be in their expected positions. The message extends to the next field that is
    empty or a URL, and URLs from that point on become the attachments. Any other trailing text goes
    into ``unused_text`` and may be the rest of the message. ``repair`` records the assumption made,
    so it can be reviewed before the records are published.
    """

    def is_url(value: Column) -> Column:
        return value.rlike(r"\Ahttps?://")

    message_idx = EXPORT_COLUMNS.index("message")
    leading_fields = {
        name: F.get("values", i) for i, name in enumerate(EXPORT_COLUMNS[:message_idx])
    }
    trailing_fields = F.array_append(
        F.slice("values", message_idx + 2, F.col("field_count")), ""
    )
    fragment_count = F.array_position(
        F.transform(trailing_fields, lambda v: (v == "") | is_url(v)), True
    )
    after_message = F.slice(trailing_fields, F.col("pieces"), F.col("field_count"))
    unused_fields = F.filter(
        after_message, lambda value: (value != "") & ~is_url(value)
    )
    repair = (
        F.when(F.col("field_count") < EXPORT_FIELD_COUNT, "missing_attachments")
        .when(F.col("pieces") > 1, "unquoted_commas")
        .otherwise("extra_fields")
    )
    return (
        rejected_df.filter(F.col("field_count") > message_idx)
        .withColumn("values", dialect.values(F.col("record_text")))
        .withColumns({**leading_fields, "pieces": fragment_count.cast("int")})
        .filter(F.concat_ws(",", "server_id", "user_id").rlike(r"\A[0-9]+,[0-9]+\z"))
        .select(
            "file_id",
            "record_no",
            repair.alias("repair"),
            *leading_fields,
            F.array_join(
                F.slice("values", message_idx + 1, F.col("pieces")), ","
            ).alias("message"),
            F.array_join(F.filter(trailing_fields, is_url), ",").alias("attachments"),
            F.array_join(unused_fields, ",").alias("unused_text"),
        )
    )
