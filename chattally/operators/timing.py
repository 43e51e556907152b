"""Latency metrics: channel response times and log ingestion delays."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattally.functions.text import all_non_empty
from chattally.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    to_micros,
    micros_between,
    utc_month,
)
from chattally.operators.medians import exact_medians
from chattally.operators.payloads import decode
from chattally.operators.series import (
    SKEW_THRESHOLD_ROWS,
    time_slice,
    time_slices_within,
    with_previous_value,
)
from chattally.workspace import materialize

# Maximum delay between event time and arrival before a message counts as late.
LATENESS_ALLOWANCE = 10 * MINUTE


def response_times(
    messages: DataFrame,
    max_wait: timedelta = 30 * MINUTE,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Summarize the seconds between consecutive messages from different users, per channel.

    Each channel is sorted in overlapping time slices to spread a busy channel across many tasks.
    """
    channel_keys = ["server_id", "channel"]
    order_cols = ["sent_at", "user_id"]
    sliced_df = (
        messages.filter(
            all_non_empty(*channel_keys, "user_id") & F.col("sent_at").isNotNull()
        )
        .select(*channel_keys, *order_cols)
        .withColumn("slice", F.explode(time_slices_within("sent_at", max_wait)))
    )
    wait_times = materialize(
        with_previous_value(
            sliced_df,
            [*channel_keys, "slice"],
            order_cols,
            F.struct(*order_cols),
            crowded_rows=crowded_rows,
        )
        .filter(F.col("previous.user_id") != F.col("user_id"))
        .withColumn("wait", micros_between("previous.sent_at", "sent_at"))
        .filter(F.col("wait") <= to_micros(max_wait))
        .filter(F.col("slice") == time_slice("sent_at"))
        .select(*channel_keys, "wait")
    )
    return (
        wait_times.groupBy(*channel_keys)
        .agg(
            F.count("*").alias("response_count"),
            (F.avg("wait") / MICROS_PER_SECOND).alias("mean_wait"),
        )
        .join(exact_medians(wait_times, channel_keys, "wait"), channel_keys)
        .withColumn("median_wait", F.col("median") / MICROS_PER_SECOND)
        .drop("median")
    )


def log_delays(
    entries: DataFrame, allowance: timedelta = LATENESS_ALLOWANCE
) -> DataFrame:
    """Summarize ingestion delay in seconds per log partition and arrival month."""
    group_keys = ["log_partition", "month"]
    delays = materialize(
        decode(entries, ["sent_at"]).select(
            "log_partition",
            utc_month("appended_at").alias("month"),
            micros_between("sent_at", "appended_at").alias("delay"),
        )
    )
    return (
        delays.groupBy(*group_keys)
        .agg(
            F.count("*").alias("entry_count"),
            F.count_if(F.col("delay").isNull()).alias("undated_count"),
            F.count_if(F.col("delay") > to_micros(allowance)).alias("late_count"),
            F.max("delay").alias("longest"),
        )
        .join(exact_medians(delays, group_keys, "delay"), group_keys, "left")
        .withColumn("median_delay", F.col("median") / MICROS_PER_SECOND)
        .withColumn("max_delay", F.col("longest") / MICROS_PER_SECOND)
        .drop("median", "longest")
    )


def lateness_by_allowance(
    entries: DataFrame,
    allowances: Sequence[timedelta] = (
        MINUTE,
        LATENESS_ALLOWANCE,
        HOUR,
        DAY,
        7 * DAY,
        30 * DAY,
    ),
) -> DataFrame:
    """Count the timestamped entries that are late under each allowance, for tuning a watermark."""

    def count_late_entries(allowance: timedelta) -> Column:
        return F.struct(
            F.lit(int(allowance.total_seconds())).alias("allowance_seconds"),
            F.count_if(F.col("delay") > to_micros(allowance)).alias("late_count"),
        )

    return (
        decode(entries, ["sent_at"])
        .select(micros_between("sent_at", "appended_at").alias("delay"))
        .agg(
            F.count("delay").alias("dated"),
            F.array(*map(count_late_entries, allowances)).alias("outcomes"),
        )
        .filter(F.col("dated") > 0)
        .select(F.inline("outcomes"), "dated")
        .withColumn("late_share", F.col("late_count") / F.col("dated"))
        .drop("dated")
    )
