"""Counts per word, month and user, for both batch and streaming DataFrames.

All are partially aggregated before the shuffle, so a hot key produces only one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.functions.text import ASCII, Alphabet, words
from chattally.functions.times import format_month, month_number
from chattally.operators.words import count_items, count_words, drop_stop_words

# Map each count's name to its key column and to the only message column it reads.
COUNT_KEYS = {"word": "word", "month": "month", "user": "user_id"}
COUNT_INPUT_COLUMNS = {"word": "message", "month": "sent_at", "user": "user_id"}


def word_counts(
    messages: DataFrame, stop_words: DataFrame, alphabet: Alphabet = ASCII
) -> DataFrame:
    """Count occurrences of each word, including repeats within a message."""
    if messages.isStreaming:
        # A streaming query that updates its totals supports only one aggregation.
        return count_words(messages, stop_words, alphabet=alphabet)
    counts = count_items(messages, partial(words, alphabet=alphabet), "word")
    return drop_stop_words(counts, stop_words)


def month_counts(messages: DataFrame) -> DataFrame:
    """Count messages per UTC month, grouping null timestamps under a null month."""
    counts = messages.groupBy(month_number("sent_at").alias("month")).count()
    return counts.withColumn("month", format_month(F.col("month")))


def user_counts(messages: DataFrame) -> DataFrame:
    """Count messages per exact user id across all servers, grouping null ids into one row."""
    return messages.groupBy("user_id").count()


def count(
    name: str, messages: DataFrame, stop_words: DataFrame | None = None
) -> DataFrame:
    """Compute the ``word``, ``month`` or ``user`` count. Only ``word`` requires ``stop_words``."""
    if name == "word":
        return word_counts(messages, stop_words)
    return {"month": month_counts, "user": user_counts}[name](messages)


def stack_counts(counts: Mapping[str, DataFrame]) -> DataFrame:
    """Union several counts into one DataFrame keyed by ``table_name`` and ``count_key``."""
    labelled_dfs = (
        df.select(F.lit(name).alias("table_name"), "*").withColumnRenamed(
            COUNT_KEYS[name], "count_key"
        )
        for name, df in counts.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def unstack_counts(stacked: DataFrame, name: str) -> DataFrame:
    """Extract one count from a stacked DataFrame and restore its key column name."""
    df = stacked.filter(F.col("table_name") == name).drop("table_name")
    return df.withColumnRenamed("count_key", COUNT_KEYS[name])


def local_month_counts(messages: DataFrame, time_zones: Sequence[str]) -> DataFrame:
    """Count messages per local month for each time zone in a single pass."""
    zones = list(dict.fromkeys(time_zones))
    local_months = [
        month_number(F.from_utc_timestamp("sent_at", zone)).alias(f"month_{index}")
        for index, zone in enumerate(zones)
    ]
    zone_structs = (
        F.struct(
            F.lit(zone).alias("time_zone"),
            format_month(F.col(f"month_{i}")).alias("month"),
        )
        for i, zone in enumerate(zones)
    )
    return (
        messages.groupBy(*local_months)
        .count()
        .select(F.inline(F.array(*zone_structs)), "count")
        .groupBy("time_zone", "month")
        .agg(F.sum("count").alias("count"))
    )
