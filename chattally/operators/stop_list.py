"""Audit the stop word list and suggest additions to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.functions import text
from chattally.operators.words import count_items, drop_stop_words


def normalize_stop_words(stop_words: DataFrame) -> DataFrame:
    """Normalize stop words the same way as message tokens, then deduplicate them."""
    return stop_words.select(text.normalize_token("word").alias("word")).distinct()


def audit_stop_words(messages: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Report each stop word's line count, whether it can match, and the occurrences it removes."""
    removed_counts = count_items(messages, text.words, "word").toDF(
        "word", "removed_count"
    )
    return (
        stop_words.groupBy("word")
        .agg(F.count("*").alias("line_count"))
        .withColumn("can_match", text.is_word("word"))
        .join(removed_counts, "word", "left")
        .fillna(0, ["removed_count"])
    )


def stop_word_candidates(
    messages: DataFrame, stop_words: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Suggest new stop words: normalized forms of entries, and words with high document frequency.

    Entries are matched verbatim, so an accented entry does not filter out its normalized form.
    """
    normalized_entries = normalize_stop_words(stop_words).withColumn(
        "is_cleaned_entry", F.lit(True)
    )
    return (
        messages.select(
            F.explode(F.array_distinct(text.words("message"))).alias("word")
        )
        .groupBy("word")
        .agg(F.count("*").alias("message_count"))
        .transform(drop_stop_words, stop_words)
        .withColumn(
            "share", F.col("message_count") / messages.agg(F.count("*")).scalar()
        )
        .join(normalized_entries, "word", "left")
        .fillna(False, ["is_cleaned_entry"])
        .filter(F.col("is_cleaned_entry") | (F.col("share") >= min_share))
    )
