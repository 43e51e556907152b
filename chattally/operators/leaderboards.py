"""Leaderboards of the most active users per server and per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.functions.text import all_non_empty
from chattally.functions.times import format_month, month_number
from chattally.operators.members import with_leaderboard_names, with_display_names
from chattally.operators.ranking import desc_with_tie_breaker, top_per_group
from chattally.workspace import materialize


def top_users_per_server(
    messages: DataFrame, members: DataFrame, k: int = 3
) -> DataFrame:
    """Return each server's top ``k`` users with their display names and share of its messages."""
    counts = (
        messages.filter(all_non_empty("server_id", "user_id"))
        .groupBy("server_id", "user_id")
        .count()
    )
    totals = counts.groupBy("server_id").agg(F.sum("count").alias("total"))
    share = F.col("count") / F.col("total")
    return (
        top_per_group(
            counts, ["server_id"], desc_with_tie_breaker("count", "user_id"), k
        )
        .join(totals, "server_id")
        .transform(with_display_names, members)
        .select(
            "server_id",
            "place",
            "user_id",
            "display_name",
            "count",
            share.alias("share"),
        )
    )


def monthly_leaderboard(
    messages: DataFrame, members: DataFrame, k: int = 3
) -> DataFrame:
    """Return each month's top ``k`` users with their overall rank in the previous month.

    To avoid ranking a whole month, the previous rank is computed by counting the users ranked at or
    above each top user. The top users are broadcast, since there are only ``k`` per month.
    """
    counts = materialize(
        messages.filter(all_non_empty("user_id") & F.col("sent_at").isNotNull())
        .groupBy(month_number("sent_at").alias("month"), "user_id")
        .count()
    )
    previous_counts = counts.withColumn("month", F.col("month") + 1)
    top_users = materialize(
        top_per_group(
            counts, ["month"], desc_with_tie_breaker("count", "user_id"), k
        ).join(
            previous_counts.withColumnRenamed("count", "previous"),
            ["month", "user_id"],
            "left",
        )
    )
    rivals = previous_counts.withColumnsRenamed(
        {"user_id": "rival_id", "count": "rival_count"}
    )
    wins_tie = (F.col("rival_count") == F.col("previous")) & (
        F.col("rival_id") <= F.col("user_id")
    )
    previous_ranks = (
        rivals.join(F.broadcast(top_users), "month")
        .filter((F.col("rival_count") > F.col("previous")) | wins_tie)
        .groupBy("month", "place")
        .agg(F.count("*").cast("int").alias("previous_place"))
    )
    return (
        with_leaderboard_names(
            top_users.join(previous_ranks, ["month", "place"], "left"), members
        )
        .withColumn("month", format_month(F.col("month")))
        .select("month", "place", "user_id", "display_name", "count", "previous_place")
    )
