"""Transformations and joins for the member directory, which may contain duplicate ids.

Every join first reduces both sides to one row per id, so high-volume authors and duplicate
members cause neither fan-out nor skew.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.functions.text import all_non_empty, split_comma_list, null_if_empty
from chattally.functions.times import DAY, to_micros, micros_between, parse_join_time
from chattally.operators.counts import user_counts
from chattally.schemas import MEMBER_COLUMNS


def deduplicate_members(members: DataFrame) -> DataFrame:
    """Keep the row with the latest ``joined_at`` per id, breaking ties on the other columns.

    Empty values are converted to null.
    """
    cleaned = members.select(
        *(null_if_empty(name).alias(name) for name in MEMBER_COLUMNS)
    )
    latest = _max_row_per_member(
        cleaned, "joined_at", "nickname", "member_name", "role_list"
    )
    return latest.select(*MEMBER_COLUMNS)


def member_names(members: DataFrame) -> DataFrame:
    """Return a ``display_name`` per ``user_id``: nickname, falling back to account name, then id."""
    name = F.coalesce(
        null_if_empty("nickname"), null_if_empty("member_name"), "member_id"
    )
    latest = _max_row_per_member(members, "joined_at", "nickname", "member_name")
    return latest.select(
        F.col("member_id").alias("user_id"), name.alias("display_name")
    )


def with_display_names(users: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``display_name`` and ``is_member`` by ``user_id``. Non-members fall back to their id."""
    return users.join(member_names(members), "user_id", "left").select(
        *users.columns,
        F.coalesce("display_name", "user_id").alias("display_name"),
        F.col("display_name").isNotNull().alias("is_member"),
    )


def with_leaderboard_names(top_users: DataFrame, members: DataFrame) -> DataFrame:
    """Apply ``with_display_names`` to a bounded leaderboard without shuffling the directory."""
    ids = F.broadcast(top_users.select(F.col("user_id").alias("member_id")))
    return with_display_names(top_users, members.join(ids, "member_id", "left_semi"))


def join_times(members: DataFrame) -> DataFrame:
    """Return the earliest valid ``joined_at`` per ``user_id``, omitting users without one."""
    joined_at = parse_join_time(F.col("joined_at"))
    return (
        members.groupBy(F.col("member_id").alias("user_id"))
        .agg(F.min(joined_at).alias("joined_at"))
        .dropna()
    )


def member_roles(members: DataFrame) -> DataFrame:
    """Return all distinct ``(user_id, role_name)`` pairs, with a null role for users with none."""
    valid_members = members.filter(all_non_empty("member_id")).withColumnRenamed(
        "member_id", "user_id"
    )
    roles = valid_members.select(
        "user_id", F.explode(split_comma_list("role_list")).alias("role_name")
    )
    return (
        valid_members.select("user_id")
        .distinct()
        .join(roles.distinct(), "user_id", "left")
    )


def departed_user_ids(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return each ``user_id`` in the previous directory that is missing from the current one."""

    def distinct_ids(members: DataFrame) -> DataFrame:
        return members.select(F.col("member_id").alias("user_id")).distinct()

    return (
        distinct_ids(previous)
        .filter(all_non_empty("user_id"))
        .join(distinct_ids(current), "user_id", "left_anti")
    )


def role_activity(messages: DataFrame, members: DataFrame) -> DataFrame:
    """Count members, authors and messages per role. A message counts under each role of its author."""
    return (
        member_roles(members)
        .join(user_counts(messages), "user_id", "left")
        .groupBy("role_name")
        .agg(
            F.count("*").alias("member_count"),
            F.count("count").alias("active_members"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("message_count"),
        )
    )


def inactive_members(
    messages: DataFrame, members: DataFrame, inactivity_threshold: timedelta = 90 * DAY
) -> DataFrame:
    """Return members who have never posted or have stopped posting.

    ``inactivity_threshold`` is measured back from the latest message in the archive.
    """
    authors = messages.groupBy("user_id").agg(
        F.count("*").alias("message_count"), F.max("sent_at").alias("last_sent_at")
    )
    max_sent_at = messages.agg(F.max("sent_at")).scalar()
    is_lapsed = micros_between("last_sent_at", max_sent_at) > to_micros(
        inactivity_threshold
    )
    status = F.when(F.col("message_count").isNull(), "never_wrote").otherwise("lapsed")
    return (
        member_names(members.filter(all_non_empty("member_id")))
        .join(authors, "user_id", "left")
        .filter(F.col("last_sent_at").isNull() | is_lapsed)
        .select(
            "user_id",
            "display_name",
            status.alias("status"),
            F.coalesce("message_count", F.lit(0)).alias("message_count"),
            "last_sent_at",
        )
    )


def _max_row_per_member(members: DataFrame, *order_cols: str) -> DataFrame:
    return (
        members.dropna(subset="member_id")
        .groupBy("member_id")
        .agg(F.max(F.struct(*order_cols)).alias("greatest"))
        .select("member_id", "greatest.*")
    )
