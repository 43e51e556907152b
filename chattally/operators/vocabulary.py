"""Vocabulary statistics: per-server rankings, trends, word pairs and spelling variants.

Each operator first aggregates occurrences by word and group, so only counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chattally.functions import text
from chattally.functions.times import format_month, month_number, utc_day
from chattally.operators.joins import skew_join
from chattally.operators.ranking import desc_with_tie_breaker, top_per_group
from chattally.operators.words import (
    count_items,
    count_words,
    drop_stop_words,
    word_sequences,
)
from chattally.workspace import materialize


def top_words_per_server(
    messages: DataFrame, stop_words: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent words for each server."""
    counts = _server_word_counts(messages, stop_words)
    top_k = top_per_group(
        counts, ["server_id"], desc_with_tie_breaker("count", "word"), k
    )
    return top_k.select("server_id", "place", "word", "count")


def signature_words(
    messages: DataFrame, stop_words: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` words per server by TF-IDF, treating each server as a document."""
    counts = materialize(_server_word_counts(messages, stop_words))
    num_servers = counts.agg(F.count_distinct("server_id")).scalar()
    word_idf = (
        counts.groupBy("word")
        .agg(F.count("*").alias("server_count"))
        .withColumn("rarity", F.log(num_servers / F.col("server_count")))
        .filter(F.col("rarity") > 0)
    )
    tf_idf = F.col("count") * F.col("rarity")
    scored = skew_join(counts, word_idf, ["word"]).withColumn("score", tf_idf)
    # Round so that mathematically equal scores tie despite floating-point error.
    top_k = top_per_group(
        scored, ["server_id"], desc_with_tie_breaker(F.round("score", 6), "word"), k
    )
    return top_k.select("server_id", "place", "word", "count", "server_count", "score")


def trending_words(
    messages: DataFrame, stop_words: DataFrame, k: int = 10, smoothing: int = 10
) -> DataFrame:
    """Return each month's ``k`` fastest-growing words. ``smoothing`` down-weights rare words."""
    previous_month_window = (
        Window.partitionBy("word").orderBy("month").rangeBetween(-1, -1)
    )
    rising_words = (
        _month_word_counts(messages, stop_words)
        .withColumn(
            "previous_count",
            F.coalesce(F.sum("count").over(previous_month_window), F.lit(0)),
        )
        .filter(F.col("count") > F.col("previous_count"))
        .withColumn("score", F.col("count") / (F.col("previous_count") + smoothing))
    )
    return (
        top_per_group(
            rising_words, ["month"], desc_with_tie_breaker("score", "word"), k
        )
        .withColumn("month", format_month(F.col("month")))
        .select("month", "place", "word", "count", "previous_count", "score")
    )


def vocabulary_growth(messages: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute monthly total, distinct and new word counts, and the cumulative vocabulary size."""
    is_new = F.col("month") == F.min("month").over(Window.partitionBy("word"))
    return (
        _month_word_counts(messages, stop_words)
        .withColumn("is_new", is_new)
        .groupBy("month")
        .agg(
            F.sum("count").alias("word_count"),
            F.count("*").alias("distinct_words"),
            F.count_if("is_new").alias("new_words"),
        )
        .withColumn("vocabulary_size", F.sum("new_words").over(Window.orderBy("month")))
        .withColumn("month", format_month(F.col("month")))
    )


def daily_word_counts(messages: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count occurrences per UTC day and word."""
    dated_messages = messages.filter(F.col("sent_at").isNotNull())
    return count_words(
        dated_messages, stop_words, per=[utc_day("sent_at").alias("day")]
    )


def sliding_top_words(
    daily_counts: DataFrame, window_days: int = 7, k: int = 10
) -> DataFrame:
    """Return the top ``k`` words per sliding window of ``window_days`` days, keyed by its last day.

    A top-k word's total is at least the ``k``-th highest count of any day in the window, so on its
    peak day it reaches at least ``1 / window_days`` of that day's threshold. Words that never do
    are pruned before daily rows are exploded into windows, which happens after the shuffle.
    """
    daily_top_k = top_per_group(daily_counts, ["day"], [F.desc("count")], k)
    daily_thresholds = daily_top_k.filter(F.col("place") == k).selectExpr(
        "day", "count AS bar"
    )
    candidate_words = (
        daily_counts.join(F.broadcast(daily_thresholds), "day", "left")
        .filter(F.col("count") * window_days >= F.zeroifnull("bar"))
        .select("word")
        .distinct()
    )
    last_day = F.date_add("day", F.col("days_later")).alias("last_day")
    window_totals = (
        daily_counts.repartition("word")
        .join(candidate_words, "word", "left_semi")
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(last_day, "word")
        .agg(F.sum("count").alias("count"))
    )
    top_k = top_per_group(
        window_totals, ["last_day"], desc_with_tie_breaker("count", "word"), k
    )
    return top_k.select("last_day", "place", "word", "count")


def word_pairs_at_distance(sequences: DataFrame, distance: int = 1) -> DataFrame:
    """Pair each word from ``word_sequences`` with the word ``distance`` positions after it."""
    shifted_words = F.slice("words", distance + 1, F.size("words"))
    pairs = F.arrays_zip(
        F.col("words").alias("first_word"), shifted_words.alias("second_word")
    )
    return sequences.select(F.inline(pairs)).filter(F.col("second_word").isNotNull())


def with_lift(pair_counts: DataFrame, min_count: int = 1) -> DataFrame:
    """Return pairs seen at least ``min_count`` times, with their lift (observed / expected count).

    The totals include pairs below ``min_count``. ``pair_counts`` is read several times and should
    be materialized.
    """

    def get_marginal_totals(word_col: str) -> DataFrame:
        return pair_counts.groupBy(word_col).agg(
            F.sum("count").cast("double").alias(f"{word_col}_total")
        )

    total_pairs = pair_counts.agg(F.sum("count").cast("double")).scalar()
    lift = (
        F.col("count")
        * total_pairs
        / (F.col("first_word_total") * F.col("second_word_total"))
    )
    return (
        pair_counts.filter(F.col("count") >= min_count)
        .transform(skew_join, get_marginal_totals("first_word"), ["first_word"])
        .transform(skew_join, get_marginal_totals("second_word"), ["second_word"])
        .select("first_word", "second_word", "count", lift.alias("lift"))
    )


def word_pairs(
    messages: DataFrame, stop_words: DataFrame, min_count: int = 5
) -> DataFrame:
    """Compute bigram counts and lift after removing stop words."""
    pairs = word_pairs_at_distance(word_sequences(messages, stop_words))
    return with_lift(
        materialize(pairs.groupBy("first_word", "second_word").count()), min_count
    )


def readable_word_counts(messages: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return word counts with each word's most common ``spelling``, including accented letters."""
    spellings = (
        count_items(messages, text.tokens, "token")
        .groupBy(
            text.normalize_token("token").alias("word"),
            text.normalize_token("token", text.UNICODE).alias("spelling"),
        )
        .agg(F.sum("count").alias("count"))
        .filter(text.all_non_empty("word"))
    )
    top_spelling = F.min(F.struct(-F.col("count"), "spelling"))["spelling"]
    counts = spellings.groupBy("word").agg(
        top_spelling.alias("spelling"), F.sum("count").alias("count")
    )
    return drop_stop_words(counts, stop_words)


def _server_word_counts(messages: DataFrame, stop_words: DataFrame) -> DataFrame:
    return count_words(
        messages.filter(text.all_non_empty("server_id")), stop_words, per=["server_id"]
    )


def _month_word_counts(messages: DataFrame, stop_words: DataFrame) -> DataFrame:
    dated_messages = messages.filter(F.col("sent_at").isNotNull())
    return count_words(
        dated_messages, stop_words, per=[month_number("sent_at").alias("month")]
    )
