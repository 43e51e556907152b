"""Message volume by server, channel and time period.

Messages are pre-aggregated by calendar period, so each server's window partition holds one row per
period regardless of its message volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattally.functions import times
from chattally.functions.text import all_non_empty, null_if_empty
from chattally.operators.series import fill_gaps

_GRAINS = ["month", "channel", "server", "total"]
_HOURS_PER_WEEK = 168
# The Unix epoch (1 January 1970) was a Thursday, 72 hours into its week.
_EPOCH_HOUR_OF_WEEK = 72


def activity_rollup(messages: DataFrame) -> DataFrame:
    """Count messages and exact distinct authors at total, server, channel and channel-month grain.

    A distinct count in the rollup would shuffle each author's monthly rows once per grain, so
    authors are first converted to additive counts.
    """
    month = times.utc_month("sent_at").alias("month")
    author = null_if_empty("user_id").alias("user_id")
    level = F.bit_count(F.grouping_id())
    author_counts = F.array(*(F.sum(f"{grain}_authors") for grain in _GRAINS))
    return (
        messages.groupBy("server_id", "channel", month, author)
        .count()
        .transform(_additive_counts)
        .rollup("server_id", "channel", "month")
        .agg(
            F.get(F.lit(_GRAINS), level).alias("grain"),
            F.sum("count").alias("message_count"),
            F.get(author_counts, level).alias("user_count"),
        )
        # Per-author rows have null keys and only feed the total; drop the extra groups they create.
        .filter(F.col("message_count").isNotNull())
        .select("grain", "server_id", "channel", "month", "message_count", "user_count")
    )


def weekday_hour_activity(messages: DataFrame) -> DataFrame:
    """Count messages per server for all 168 UTC hours of the week. Monday is weekday 1."""
    hours = times.time_bucket_index("sent_at", times.HOUR) + _EPOCH_HOUR_OF_WEEK
    counts = server_counts(
        messages, F.pmod(hours, F.lit(_HOURS_PER_WEEK)).alias("slot")
    )
    filled_counts = fill_gaps(
        counts,
        ["server_id"],
        "slot",
        lambda _: F.lit(0),
        lambda _: F.lit(_HOURS_PER_WEEK - 1),
    )
    return filled_counts.select(
        "server_id",
        (F.floor(F.col("slot") / 24) + 1).cast("int").alias("weekday"),
        (F.col("slot") % 24).cast("int").alias("hour"),
        "count",
        (F.col("count") / F.sum("count").over(Window.partitionBy("server_id"))).alias(
            "share"
        ),
    )


def server_monthly_growth(messages: DataFrame) -> DataFrame:
    """Compute monthly message counts per server, with a running total and year-over-year change.

    Each server's series is padded to whole calendar years.
    """
    monthly_counts = fill_gaps(
        server_counts(messages, times.month_number("sent_at").alias("number")),
        ["server_id"],
        "number",
        start=lambda first: first - first % 12,
        end=lambda last: last - last % 12 + 11,
    )
    server_window = Window.partitionBy("server_id").orderBy("number")
    month_label = times.format_month(F.col("number"))
    return monthly_counts.select(
        "server_id",
        times.year_part(month_label).alias("year"),
        times.month_part(month_label).alias("month"),
        "count",
        F.sum("count").over(server_window).alias("running_count"),
        (F.col("count") - F.lag("count", 12).over(server_window)).alias(
            "yearly_change"
        ),
    )


def daily_volume_spikes(
    messages: DataFrame, baseline_days: int = 28, factor: float = 5, min_count: int = 20
) -> DataFrame:
    """Find days when a server's message count exceeds ``factor`` times its trailing daily mean."""
    server_window = Window.partitionBy("server_id").orderBy("day")
    trailing_sum = F.sum("count").over(server_window.rangeBetween(-baseline_days, -1))
    return (
        server_counts(messages, times.epoch_day("sent_at").alias("day"))
        .withColumn("earlier", F.coalesce(trailing_sum, F.lit(0)))
        .withColumn("age", F.col("day") - F.min("day").over(server_window))
        .filter((F.col("age") >= baseline_days) & (F.col("count") >= min_count))
        .filter(F.col("count") * baseline_days > F.col("earlier") * factor)
        .select(
            "server_id",
            F.date_from_unix_date("day").alias("day"),
            "count",
            (F.col("earlier") / baseline_days).alias("baseline"),
        )
    )


def server_counts(messages: DataFrame, period: Column) -> DataFrame:
    """Count messages per server and ``period``, skipping rows missing a server or timestamp."""
    valid_df = messages.filter(
        all_non_empty("server_id") & F.col("sent_at").isNotNull()
    )
    return valid_df.groupBy("server_id", period).count()


def _additive_counts(author_months: DataFrame) -> DataFrame:
    """Aggregate by channel and month into counts that sum to the distinct authors at each grain.

    An author is counted only in their first row for a channel or server. The grand total comes
    from one extra row per author with null keys and ``count``. This avoids skew: a window across
    all servers would send every row of a bot that posts everywhere to a single task.
    """
    keys = ["server_id", "channel", "month"]
    user_window = Window.partitionBy("server_id", "user_id").orderBy("channel", "month")
    new_to_server = F.row_number().over(user_window) == 1
    new_to_channel = new_to_server | ~F.lag("channel").over(user_window).eqNullSafe(
        F.col("channel")
    )
    has_author = F.col("user_id").isNotNull()
    is_month_grain = F.grouping("month") == 0
    return (
        author_months.withColumns(
            {
                "for_month": has_author,
                "for_channel": has_author & new_to_channel,
                "for_server": has_author & new_to_server,
            }
        )
        .groupingSets([keys, ["user_id"]], *keys, "user_id")
        .agg(
            F.when(is_month_grain, F.sum("count")).alias("count"),
            F.when(is_month_grain, F.count_if("for_month")).alias("month_authors"),
            F.when(is_month_grain, F.count_if("for_channel")).alias("channel_authors"),
            F.when(is_month_grain, F.count_if("for_server")).alias("server_authors"),
        )
        .withColumn("total_authors", has_author.cast("bigint"))
    )
