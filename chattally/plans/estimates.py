"""Approximate queries based on sketches. The tests verify their error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chattally.operators import sketches
from chattally.plans.common import scratch_store
from chattally.sources.dataset import Dataset


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an author sketch per server and month, and roll them up to estimate active users.

    Distinct counts are not additive, but sketches are mergeable, so per-server, per-month and
    overall totals need no second pass. ``grain`` is the aggregation level. Message counts are
    exact.
    """
    table = scratch_store(spark).table("author_sketches", sketches.AUTHOR_SKETCH_SCHEMA)
    table.overwrite(sketches.author_sketches(Dataset(spark, data_dir).messages))
    return sketches.estimate_active_users(table.read())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an author sketch per month, and estimate the overlap between months.

    Returns one row per pair of months, with the intersection and union sizes of their author sets.
    This shows audience churn without joining on user ids.
    """
    table = scratch_store(spark).table(
        "audience_sketches", sketches.AUDIENCE_SKETCH_SCHEMA
    )
    table.overwrite(sketches.audience_sketches(Dataset(spark, data_dir).messages))
    return sketches.estimate_audience_overlap(table.read())


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words in bounded memory, regardless of vocabulary size.

    Includes every word with a frequency of at least 0.2% and none below 0.1%. The count error is
    less than 0.1% of ``total_words``, which is exact.
    """
    data = Dataset(spark, data_dir)
    return sketches.frequent_words(data.messages, data.stop_words)


def approx_message_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message length quantiles per server.

    Returns the median, 90th and 99th percentiles in code points, for choosing length limits. Empty
    messages have length 0 and null messages are ignored.
    """
    return sketches.length_quantiles(Dataset(spark, data_dir).messages)
