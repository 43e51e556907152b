"""Dashboard reports and SQL views over the count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chattally.jobs.count_tables import CountTables
from chattally.operators import reports

_SUMMARY_TOTALS_SQL = """
    SELECT
        (SELECT coalesce(sum(count), 0) FROM month_counts) AS message_count,
        (SELECT coalesce(sum(count) FILTER (WHERE month IS NULL), 0) FROM month_counts)
            AS undated_count,
        (SELECT min(month) FROM month_counts) AS first_month,
        (SELECT max(month) FROM month_counts) AS last_month,
        (SELECT coalesce(sum(count), 0) FROM word_counts) AS word_count,
        (SELECT count(*) FROM word_counts) AS distinct_words,
        (SELECT count(user_id) FROM user_counts) AS user_count,
        (SELECT count(*) FROM user_counts LEFT SEMI JOIN member_directory ON user_id = member_id)
            AS listed_user_count
"""


def register_views(counts: CountTables, members: DataFrame) -> None:
    """Register ``word_counts``, ``month_counts``, ``user_counts`` and ``member_directory``.

    These temp views are snapshots of the tables. Call this again to pick up later batches.
    """
    for name in counts.names:
        counts[name].read().createOrReplaceTempView(f"{name}_counts")
    members.createOrReplaceTempView("member_directory")


def refresh(
    counts: CountTables, members: DataFrame, year: int | None = None
) -> DataFrame:
    """Return the top words, top users and one year's monthly counts (default: the latest year)."""
    register_views(counts, members)
    views = ("word_counts", "month_counts", "user_counts", "member_directory")
    return reports.dashboard(*map(counts.spark.table, views), year)


def get_summary_totals(counts: CountTables, members: DataFrame) -> DataFrame:
    """Return a single row with the message, word and user totals and the month range."""
    register_views(counts, members)
    return counts.spark.sql(_SUMMARY_TOTALS_SQL)
