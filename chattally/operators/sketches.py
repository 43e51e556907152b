"""Approximate aggregations using fixed-size, mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattally.functions.text import all_non_empty
from chattally.functions.times import format_month, month_number, utc_month
from chattally.operators.words import message_words

AUTHOR_SKETCH_SCHEMA = (
    "server_id string, month string, message_count bigint, authors binary"
)
AUDIENCE_SKETCH_SCHEMA = "month_number int, audience binary"

# 2^14 registers or samples give a standard error of 0.8%, so 5% is six standard errors.
_SKETCH_BITS = 14
_MERGE_TASKS = 256


def author_sketches(messages: DataFrame) -> DataFrame:
    """Compute the message count and a HyperLogLog author sketch (16 KB) per server and month."""
    return (
        messages.filter(
            all_non_empty("server_id", "user_id") & F.col("sent_at").isNotNull()
        )
        .groupBy("server_id", utc_month("sent_at").alias("month"))
        .agg(
            F.count("*").alias("message_count"),
            F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("authors"),
        )
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors at the server-month, server, month and total grains."""
    grain = F.get(
        F.lit(["server_month", "server", "month", "total"]), F.grouping_id().cast("int")
    )
    return (
        sketches.cube("server_id", "month")
        .agg(
            grain.alias("grain"),
            F.sum("message_count").alias("message_count"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("approx_users"),
        )
        .select("grain", "server_id", "month", "message_count", "approx_users")
    )


def audience_sketches(messages: DataFrame) -> DataFrame:
    """Build monthly theta sketches of authors (at most 256 KB each), which support intersection."""
    return (
        messages.filter(all_non_empty("user_id") & F.col("sent_at").isNotNull())
        .groupBy(month_number("sent_at").alias("month_number"))
        .agg(F.theta_sketch_agg("user_id", _SKETCH_BITS).alias("audience"))
    )


def estimate_audience_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the size of the author intersection and union for every pair of months.

    There is one sketch per calendar month, so neither the broadcast size nor the number of pairs
    grows with message volume.
    """
    month_a, month_b = F.col("first"), F.col("second")
    month_pairs = (
        sketches.select(F.col("month_number").alias("first"))
        .withColumn("latest", F.max(month_a).over(Window.partitionBy()))
        .filter(month_a < F.col("latest"))
        .select(month_a, F.explode(F.sequence(month_a + 1, "latest")).alias("second"))
        .repartition(
            sketches.sparkSession.sparkContext.defaultParallelism, "first", "second"
        )
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("audience_a", "audience_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("audience_a", "audience_b", _SKETCH_BITS)
    )
    return (
        month_pairs.join(F.broadcast(sketches.toDF("first", "audience_a")), "first")
        .join(F.broadcast(sketches.toDF("second", "audience_b")), "second")
        .select(
            format_month(month_a).alias("month_a"),
            format_month(month_b).alias("month_b"),
            F.least(intersection_size, union_size).alias("approx_both"),
            union_size.alias("approx_either"),
        )
    )


def frequent_words(
    messages: DataFrame, stop_words: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find every word with at least ``min_share`` of all occurrences, and none below half of that.

    A Misra-Gries sketch with m counters has an error of at most 3.5 / m of all occurrences. It is
    sized to keep the error within ``min_share / 5``, so ``0.75 * min_share`` is a safe threshold.
    Sketches are merged in two stages so that no task receives one from every input split.
    """
    num_counters = math.ceil(20 / min_share)
    num_candidates = math.ceil(2 / min_share)
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(summary, {num_counters}), {num_candidates})"
    return (
        message_words(messages, stop_words)
        .withColumn("merge_task", F.spark_partition_id() % _MERGE_TASKS)
        .groupBy("merge_task")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {num_counters})").alias("summary"),
            F.count("*").alias("words"),
        )
        # Without a grouping key, Spark would try to merge zero sketches when there are no words.
        .groupBy(F.lit("all"))
        .agg(F.expr(top_k_sql).alias("leaders"), F.sum("words").alias("total_words"))
        .select(F.inline("leaders").alias("word", "approx_count"), "total_words")
        .filter(F.col("approx_count") >= 0.75 * min_share * F.col("total_words"))
    )


def length_quantiles(
    messages: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute message length percentiles per server, in code points.

    Lengths are small integers, so a histogram is as compact as a sketch and gives exact results.
    """
    server_window = Window.partitionBy("server_id")

    def compute_percentile(percentile: int) -> Column:
        meets_percentile = 100 * F.col("up_to_here") >= percentile * F.col(
            "message_count"
        )
        return F.min(F.when(meets_percentile, F.col("length"))).alias(f"p{percentile}")

    return (
        messages.filter(all_non_empty("server_id") & F.col("message").isNotNull())
        .groupBy("server_id", F.length("message").alias("length"))
        .count()
        .withColumn("up_to_here", F.sum("count").over(server_window.orderBy("length")))
        .withColumn("message_count", F.sum("count").over(server_window))
        .groupBy("server_id", "message_count")
        .agg(*map(compute_percentile, percentiles))
    )
