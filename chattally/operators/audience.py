"""Active user, retention and reactivation metrics, based on exact distinct author counts.

Messages are first deduplicated to one row per author and calendar period. This bounds each window
partition by the number of periods, even for an account that posts a third of all messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattally.functions.text import all_non_empty
from chattally.functions.times import epoch_day, format_month, month_number
from chattally.operators.members import join_times
from chattally.operators.series import fill_gaps


def rolling_active_users(
    messages: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """For each day, count distinct authors in each trailing window ending on that day.

    An author is counted from an active day until the window expires or their next active day,
    whichever comes first. Each active day therefore emits a +1 and a -1 delta per window, and the
    running sum of the deltas is the exact distinct count.
    """
    day = F.col("day")
    col_names = {days: f"users_{days}d" for days in window_days}

    def build_event(event_day: Column, deltas: dict[int, int], active: int) -> Column:
        fields = (
            F.lit(deltas.get(days, 0)).alias(name) for days, name in col_names.items()
        )
        return F.struct(event_day.alias("day"), F.lit(active).alias("active"), *fields)

    start_event = build_event(day, dict.fromkeys(window_days, 1), active=1)
    end_events = (
        build_event(F.least(day + days, "next_day"), {days: -1}, active=0)
        for days in window_days
    )
    daily_deltas = (
        _authors(messages, epoch_day("sent_at").alias("day"))
        .withColumn(
            "next_day", F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
        )
        .select(F.inline(F.array(start_event, *end_events)))
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in ("active", *col_names.values())))
    )
    cumulative_window = Window.orderBy("day")
    last_active_day = F.max(F.when(F.col("active") > 0, day)).over(Window.partitionBy())
    return (
        fill_gaps(daily_deltas, [], "day")
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in col_names.values()}
        )
        .withColumn("last_active_day", last_active_day)
        .filter(day <= F.col("last_active_day"))
        .select(F.date_from_unix_date(day).alias("day"), *col_names.values())
    )


def monthly_user_flow(messages: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and churned authors per server and month."""
    month = month_number("sent_at").alias("month")
    user_window = Window.partitionBy("server_id", "user_id").orderBy("month")
    inactive_months = F.col("absence")
    monthly_counts = (
        _authors(messages.filter(all_non_empty("server_id")), "server_id", month)
        .withColumn("absence", F.col("month") - F.lag("month").over(user_window) - 1)
        .groupBy("server_id", "month")
        .agg(
            F.count("*").alias("active"),
            F.count_if(inactive_months.isNull()).alias("new_users"),
            F.count_if(inactive_months == 0).alias("retained_users"),
            F.count_if(inactive_months > 0).alias("returned_users"),
        )
    )
    prev_active = F.lag("active", 1, 0).over(
        Window.partitionBy("server_id").orderBy("month")
    )
    return (
        fill_gaps(monthly_counts, ["server_id"], "month")
        .withColumn("lost_users", prev_active - F.col("retained_users"))
        .withColumn("month", format_month(F.col("month")))
        .drop("active")
    )


def cohort_retention(messages: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the fraction of each join-month cohort that posts in that and each later month."""
    member_join_times = join_times(members.filter(all_non_empty("member_id")))
    cohorts = member_join_times.select(
        "user_id", month_number("joined_at").alias("cohort")
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    return (
        _authors(messages, month_number("sent_at").alias("month"))
        .join(cohorts, "user_id")
        .filter(F.col("month") >= F.col("cohort"))
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
        .agg(F.count("*").alias("active_members"))
        .join(cohort_sizes, "cohort")
        .select(
            format_month(F.col("cohort")).alias("cohort"),
            "months_since",
            "cohort_size",
            "active_members",
            (F.col("active_members") / F.col("cohort_size")).alias("retention"),
        )
    )


def _authors(messages: DataFrame, *group_cols: Column | str) -> DataFrame:
    valid_df = messages.filter(all_non_empty("user_id") & F.col("sent_at").isNotNull())
    return valid_df.select("user_id", *group_cols).distinct()
