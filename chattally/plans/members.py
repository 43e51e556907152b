"""Queries for the member directory and user activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chattally.jobs import directory
from chattally.operators import audience, counts, leaderboards, members, profiles
from chattally.plans.common import (
    EXPORTED_MEMBERS,
    JOIN_TIMES,
    MEMBER_NAMES,
    MESSAGE_WORDS,
    scratch_store,
)
from chattally.sources.dataset import Dataset
from chattally.sources.lookups import members_from_lines


def load_member_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the semicolon-delimited member files into a directory table with five string columns.

    Nothing is trimmed, validated or deduplicated, and ids stay strings to preserve all digits.
    Empty and missing fields become null, and blank lines are skipped.
    """
    exported_members = members_from_lines(Dataset(spark, data_dir).member_lines)
    return directory.load_directory(scratch_store(spark), exported_members)


LOADED_DIRECTORY_SQL = f"SELECT * FROM {EXPORTED_MEMBERS}"


def merge_member_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer member files into the directory table, keeping one row per member.

    A newer row fully replaces the existing one, and members missing from the files are retained.
    ``outcome`` is ``inserted``, ``updated``, ``unchanged`` or ``kept``.
    """
    data = Dataset(spark, data_dir)
    table = scratch_store(spark).members()
    table.overwrite(members.deduplicate_members(data.members))
    return directory.upsert_members(table, members_from_lines(data.member_lines))


def _build_deduplicated_members_sql(source_sql: str) -> str:
    return f"""(
        SELECT member_id, struct_pack(member_name, nickname, joined_at, role_list) AS details
        FROM (SELECT nullif(COLUMNS(*), '') AS '\\0' FROM {source_sql}) WHERE member_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY member_id
            ORDER BY joined_at DESC NULLS LAST, nickname DESC NULLS LAST,
                     member_name DESC NULLS LAST, role_list DESC NULLS LAST) = 1)"""


MERGED_DIRECTORY_SQL = f"""
    SELECT member_id, unnest(coalesce(newer.details, older.details)),
           CASE WHEN older.member_id IS NULL THEN 'inserted'
                WHEN newer.member_id IS NULL THEN 'kept'
                WHEN older.details IS NOT DISTINCT FROM newer.details THEN 'unchanged'
                ELSE 'updated' END AS outcome
    FROM {_build_deduplicated_members_sql("members")} AS older
    FULL JOIN {_build_deduplicated_members_sql(EXPORTED_MEMBERS)} AS newer USING (member_id)
"""


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name used in reports for each member in the directory."""
    return members.member_names(Dataset(spark, data_dir).members)


DISPLAY_NAMES_SQL = f"""
    SELECT user_id, coalesce(listed_name, user_id) AS display_name FROM {MEMBER_NAMES}
"""


def named_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's message count and display name, including authors not in the directory.

    ``is_member`` is false for unmatched authors. The counts sum to the total message count.
    """
    data = Dataset(spark, data_dir)
    named_counts = members.with_display_names(
        counts.user_counts(data.messages), data.members
    )
    return named_counts.select("user_id", "display_name", "is_member", "count")


NAMED_USER_COUNTS_SQL = f"""
    SELECT user_id, coalesce(listed_name, user_id) AS display_name,
           is_listed IS NOT NULL AS is_member, count(*) AS count
    FROM messages LEFT JOIN {MEMBER_NAMES} USING (user_id) GROUP BY ALL
"""


def top_users_per_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's three most active users, with their share of its messages.

    A large share means that activity is concentrated in a few users. Messages without a server or
    author are excluded from both the ranking and the total.
    """
    data = Dataset(spark, data_dir)
    return leaderboards.top_users_per_server(data.messages, data.members)


TOP_USERS_PER_SERVER_SQL = f"""
    SELECT server_id,
           row_number() OVER (PARTITION BY server_id ORDER BY count(*) DESC, user_id)::INT AS place,
           user_id, coalesce(listed_name, user_id) AS display_name, count(*) AS count,
           count(*) / sum(count(*)) OVER (PARTITION BY server_id) AS share
    FROM messages LEFT JOIN {MEMBER_NAMES} USING (user_id)
    WHERE server_id <> '' AND user_id <> ''
    GROUP BY server_id, user_id, listed_name QUALIFY place <= 3
"""


def monthly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's three most active users, with their rank in the previous month.

    ``previous_place`` is their rank among all that month's authors, or null if they did not post.
    """
    data = Dataset(spark, data_dir)
    return leaderboards.monthly_leaderboard(data.messages, data.members)


MONTHLY_LEADERBOARD_SQL = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY start ORDER BY count DESC, user_id)::INT AS place
        FROM (SELECT date_trunc('month', sent_at) AS start, user_id, count(*) AS count
              FROM messages WHERE sent_at IS NOT NULL AND user_id <> '' GROUP BY ALL))
    SELECT strftime(this.start, '%Y-%m') AS month, this.place, this.user_id,
           coalesce(listed_name, this.user_id) AS display_name, this.count,
           before.place AS previous_place
    FROM ranked AS this LEFT JOIN {MEMBER_NAMES} USING (user_id)
    LEFT JOIN ranked AS before
        ON before.user_id = this.user_id AND before.start + INTERVAL 1 MONTH = this.start
    WHERE this.place <= 3
"""


def role_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members, active members and messages for each role in the directory.

    Shows which roles are in use. A member's roles are the union across their directory rows, and
    members without any are grouped under a null role.
    """
    data = Dataset(spark, data_dir)
    return members.role_activity(data.messages, data.members)


ROLE_ACTIVITY_SQL = """
    WITH roles AS (
        SELECT DISTINCT member_id, role_name
        FROM (SELECT member_id, trim(unnest(split(role_list, ',')), ' ') AS role_name FROM members)
        WHERE role_name <> '')
    SELECT role_name, count(DISTINCT member_id) AS member_count,
           count(DISTINCT user_id) AS active_members, count(user_id) AS message_count
    FROM (SELECT DISTINCT member_id FROM members WHERE member_id <> '')
    LEFT JOIN roles USING (member_id) LEFT JOIN messages ON user_id = member_id
    GROUP BY role_name
"""


def inactive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members who have never posted or have been inactive for more than 90 days.

    These are candidates for a reminder or for pruning. Inactivity is measured relative to the
    archive's latest message, so the result does not depend on when the job runs.
    """
    data = Dataset(spark, data_dir)
    return members.inactive_members(data.messages, data.members)


INACTIVE_MEMBERS_SQL = f"""
    SELECT user_id, coalesce(listed_name, user_id) AS display_name,
           if(count(batch_no) = 0, 'never_wrote', 'lapsed') AS status,
           count(batch_no) AS message_count, max(sent_at) AS last_sent_at
    FROM {MEMBER_NAMES} LEFT JOIN messages USING (user_id)
    WHERE user_id <> '' GROUP BY user_id, listed_name
    HAVING last_sent_at IS NULL
        OR last_sent_at < (SELECT max(sent_at) FROM messages) - INTERVAL 90 DAY
"""


def join_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly join cohort that is still active in later months.

    Returns one row per cohort and month offset with any activity. A member's cohort is the month of
    their earliest valid join timestamp; members without one are excluded.
    """
    data = Dataset(spark, data_dir)
    return audience.cohort_retention(data.messages, data.members)


COHORT_RETENTION_SQL = f"""
    SELECT cohort, datediff('month', joined::DATE, sent_at::DATE)::INT AS months_since, cohort_size,
           count(DISTINCT user_id) AS active_members, active_members / cohort_size AS retention
    FROM (SELECT *, strftime(joined, '%Y-%m') AS cohort,
                 count(*) OVER (PARTITION BY cohort) AS cohort_size
          FROM {JOIN_TIMES} WHERE user_id <> '')
    JOIN messages USING (user_id)
    WHERE months_since >= 0 GROUP BY cohort, months_since, cohort_size
"""


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's message count, active period, longest daily streak and top word.

    Days are in UTC. Undated messages contribute only to the message count and the top word.
    """
    data = Dataset(spark, data_dir)
    return profiles.user_profiles(data.messages, data.stop_words)


USER_PROFILES_SQL = f"""
    WITH streaks AS (
        SELECT user_id, count(*) AS length
        FROM (SELECT user_id, day - row_number() OVER (PARTITION BY user_id ORDER BY day)::INT
                  AS streak
              FROM (SELECT DISTINCT user_id, sent_at::DATE AS day
                    FROM messages WHERE sent_at IS NOT NULL))
        GROUP BY user_id, streak),
    favourites AS (
        SELECT user_id, word AS top_word FROM {MESSAGE_WORDS} GROUP BY user_id, word
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, word) = 1)
    SELECT user_id, message_count, first_sent_at, last_sent_at, coalesce(days, 0) AS active_days,
           coalesce(longest, 0) AS longest_streak, top_word
    FROM (SELECT user_id, count(*) AS message_count, min(sent_at) AS first_sent_at,
                 max(sent_at) AS last_sent_at
          FROM messages WHERE user_id <> '' GROUP BY user_id)
    LEFT JOIN (SELECT user_id, sum(length)::BIGINT AS days, max(length) AS longest
               FROM streaks GROUP BY user_id) USING (user_id)
    LEFT JOIN favourites USING (user_id)
"""
