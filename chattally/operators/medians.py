"""Exact medians for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattally.workspace import IterationCheckpointer


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, max_buckets: int = 65_536
) -> DataFrame:
    """Compute an integer column's ``median`` per group, as the mean of its one or two middle values.

    Spark's ``median`` collects a group's values in one task. This instead locates each middle rank
    by building a histogram and repeating the search within the bucket that contains it. No task
    receives more than ``max_buckets`` rows per group, and each pass shrinks the range by that
    factor. ``df`` is scanned once per pass and should be materialized; its keys must not be null.
    """
    if max_buckets < 2:
        raise ValueError("max_buckets must be at least 2")
    values = df.select(*keys, F.col(value_col).cast("bigint").alias("value")).dropna(
        subset="value"
    )
    middle_ranks = F.array(F.expr("(size + 1) div 2"), F.expr("size div 2 + 1"))
    search_ranges = (
        values.groupBy(*keys)
        .agg(*_value_range_aggs())
        .select("*", F.posexplode(F.array_distinct(middle_ranks)).alias("side", "rank"))
    )
    checkpointer = IterationCheckpointer(df.sparkSession)
    is_last_pass = False
    while not is_last_pass:
        search_ranges, metrics = checkpointer.save(
            search_ranges, values=F.max(_max_distinct_values())
        )
        is_last_pass = (metrics["values"] or 0) <= max_buckets
        search_ranges = _narrow_search_ranges(search_ranges, values, keys, max_buckets)
    return search_ranges.groupBy(*keys).agg(F.avg("low").alias("median"))


def _narrow_search_ranges(
    search_ranges: DataFrame, values: DataFrame, keys: Sequence[str], max_buckets: int
) -> DataFrame:
    """Narrow each range to the bucket containing its rank, or to a single value if few remain."""
    range_bucket = F.expr(f"(value - low) div ((high - low) div {max_buckets} + 1)")
    bucket = F.when(_max_distinct_values() <= max_buckets, F.col("value")).otherwise(
        range_bucket
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("search").orderBy("bucket"))
    # Wrap the keys in a struct. Grouping directly by the join keys would reuse the join's
    # partitioning, which prevents Spark from splitting skewed partitions.
    search_key = F.struct(*keys, "side").alias("search")
    return (
        values.join(search_ranges, list(keys))
        .filter(F.col("value").between(F.col("low"), F.col("high")))
        .groupBy(search_key, "rank", bucket.alias("bucket"))
        .agg(*_value_range_aggs())
        .withColumn("rank", F.col("rank") - (cumulative_size - F.col("size")))
        .filter(F.col("rank").between(1, F.col("size")))
        .select("search.*", "rank", "low", "high", "size")
    )


def _value_range_aggs() -> list[Column]:
    return [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("size"),
    ]


def _max_distinct_values() -> Column:
    return F.least("size", F.col("high") - F.col("low") + 1)
