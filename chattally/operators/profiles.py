"""User profiles with one summary row per author."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chattally.functions.text import all_non_empty
from chattally.functions.times import epoch_day
from chattally.operators.ranking import desc_with_tie_breaker, top_per_group
from chattally.operators.words import count_words
from chattally.workspace import materialize_with_metrics

# Each task both counts and ranks words, so it gets less data than a regular shuffle partition.
_TASKS_PER_PARTITION = 4
# Keep each salted part well below the task size, since several may hash to the same task.
_PARTS_PER_TASK = 4
_MIN_PART_MESSAGES = 2_000


def user_profiles(messages: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each user's message count, active period, longest streak of UTC days and top word."""
    authored = messages.filter(all_non_empty("user_id"))
    activity, metrics = materialize_with_metrics(
        _user_activity_stats(authored), total=F.sum("message_count")
    )
    texts = _repartition_by_author(authored, activity, metrics["total"] or 0)
    return activity.join(_top_word_per_author(texts, stop_words), "user_id", "left")


def _repartition_by_author(
    messages: DataFrame, activity: DataFrame, total_messages: int
) -> DataFrame:
    """Repartition messages by author, which shuffles less data than a row per author and word.

    High-volume authors are salted with a ``part`` number; for everyone else ``part`` is null. There
    can only be a few such authors per task, so the shuffle partition count bounds the broadcast.
    """
    shuffle_partitions = int(
        messages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    max_parts = shuffle_partitions * _TASKS_PER_PARTITION * _PARTS_PER_TASK
    part_size = max(ceil(total_messages / max_parts), _MIN_PART_MESSAGES)
    num_tasks = max(ceil(total_messages / (part_size * _PARTS_PER_TASK)), 1)
    num_parts = F.ceil(F.col("message_count") / part_size).alias("parts")
    skewed_authors = activity.select("user_id", num_parts).filter(F.col("parts") > 1)
    # Include the input partition id in the hash so that identical messages are also distributed.
    salt = F.pmod(F.hash("message", F.spark_partition_id()), "parts").alias("part")
    return (
        messages.select("user_id", "message")
        .join(F.broadcast(skewed_authors), "user_id", "left")
        .select("user_id", salt, "message")
        .repartition(num_tasks, "user_id", "part")
    )


def _top_word_per_author(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each author's most frequent word.

    Tasks emit only the top word for unsalted authors, but all partial counts for salted authors.
    """
    order = desc_with_tie_breaker("count", "word")
    salted_word = F.when(F.col("part").isNotNull(), F.col("word")).alias(
        "unfinished_word"
    )
    counts = count_words(texts, stop_words, per=["user_id", "part"]).select(
        "*", salted_word
    )
    candidates = top_per_group(counts, ["user_id", "part", "unfinished_word"], order, 1)
    totals = candidates.groupBy("user_id", "word").agg(F.sum("count").alias("count"))
    top_words = top_per_group(totals, ["user_id"], order, 1)
    return top_words.select("user_id", F.col("word").alias("top_word"))


def _user_activity_stats(messages: DataFrame) -> DataFrame:
    """Aggregate each user's message count, active period, active days and longest streak.

    Streaks use gaps and islands: day minus row number is constant across consecutive days.
    """
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    activity_aggs = (
        F.sum("message_count").alias("message_count"),
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
    )
    return (
        messages.groupBy("user_id", epoch_day("sent_at").alias("day"))
        .agg(
            F.count("*").alias("message_count"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .withColumn("streak", F.col("day") - row_number)
        .groupBy("user_id", "streak")
        .agg(*activity_aggs, F.count("day").alias("days"))
        .groupBy("user_id")
        .agg(
            *activity_aggs,
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
        )
    )
