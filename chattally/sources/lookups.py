"""Readers for lookup data: the member directory and the stop word list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally.functions.delimited import split_member_fields
from chattally.functions.text import null_if_empty
from chattally.schemas import MEMBER_COLUMNS


def read_member_files(spark: SparkSession, path: str) -> DataFrame:
    """Read members from the semicolon-delimited files at ``path``, each with a header row."""
    # The CSV reader is only used to skip headers; this separator never occurs in the data.
    lines = spark.read.csv(
        path, "line_text string", header=True, sep="\x1e\x1f", quote=""
    )
    return _parse_members(lines)


def members_from_lines(lines: DataFrame) -> DataFrame:
    """Parse members from files ingested as ``(file_id, line_no, line_text)``, skipping headers."""
    return _parse_members(lines.filter(F.col("line_no") != 0))


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read distinct stop words, one per line, without trimming or case folding."""
    return spark.read.text(path).select(F.col("value").alias("word")).distinct()


def _parse_members(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into five string columns.

    Empty and missing fields become null, and extra fields are ignored.
    """
    # Filters are not pushed down through a generator, so they cannot cause a second parse.
    fields = F.explode(F.array(split_member_fields(F.col("line_text")))).alias("fields")
    return (
        lines.filter(F.trim("line_text") != "")
        .select(fields)
        .select(
            *(
                null_if_empty(F.get("fields", i)).alias(c)
                for i, c in enumerate(MEMBER_COLUMNS)
            )
        )
    )
