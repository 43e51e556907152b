"""Dashboard queries: the underlying counts, the three reports and their intermediate steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chattally.functions.times import utc_month
from chattally.jobs import application, dashboard
from chattally.jobs.count_tables import CountTables
from chattally.operators import counts, reports
from chattally.plans.common import (
    ACCEPTED_RECORDS,
    EXPORTED_MEMBERS,
    MEMBER_NAMES,
    MESSAGE_WORDS,
    MONTH_EXPR,
    build_dashboard_sql,
    scratch_log,
    scratch_runner,
    scratch_store,
)
from chattally.sources.dataset import Dataset
from chattally.sources.lookups import members_from_lines


def exports_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: publish exports, stream the log into the tables and build reports.

    The result has the same schema as ``refresh_dashboard``. Rejected records are written to a
    quarantine table and their count is logged.
    """
    data = Dataset(spark, data_dir)
    resources = scratch_log(spark), scratch_store(spark), scratch_runner(spark)
    return application.run(
        data.export_records, data.stop_words, data.members, *resources
    )


EXPORTS_DASHBOARD_SQL = (
    f"SELECT * FROM {build_dashboard_sql(ACCEPTED_RECORDS, 'members')}"
)


def refresh_dashboard(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Rebuild the three count tables from the archive and return the dashboard reports.

    Returns one row per ``report`` and ``place``: the top ten words, the top three users and the
    twelve months of ``year``, which defaults to the latest year with messages. Display names come
    from the member files.
    """
    data = Dataset(spark, data_dir)
    tables = CountTables(scratch_store(spark)).rebuild(data.messages, data.stop_words)
    return dashboard.refresh(tables, members_from_lines(data.member_lines), year)


ARCHIVE_DASHBOARD_SQL = (
    f"SELECT * FROM {build_dashboard_sql('messages', EXPORTED_MEMBERS)}"
)


def overall_totals_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary totals in SQL from the count tables and the member directory.

    Returns a single row with the message, word and user counts and the month range, for the
    dashboard header or for reconciling the tables with the archive.
    """
    data = Dataset(spark, data_dir)
    tables = CountTables(scratch_store(spark)).rebuild(data.messages, data.stop_words)
    return dashboard.get_summary_totals(tables, data.members)


OVERALL_TOTALS_SQL = f"""
    SELECT count(*) AS message_count, count(*) - count(sent_at) AS undated_count,
           min({MONTH_EXPR}) AS first_month, max({MONTH_EXPR}) AS last_month,
           (SELECT count(*) FROM {MESSAGE_WORDS}) AS word_count,
           (SELECT count(DISTINCT word) FROM {MESSAGE_WORDS}) AS distinct_words,
           count(DISTINCT user_id) AS user_count,
           count(DISTINCT user_id) FILTER (is_listed) AS listed_user_count
    FROM messages LEFT JOIN {MEMBER_NAMES} USING (user_id)
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used words.

    Every occurrence counts, stop words do not, and a tie goes to the smaller word.
    """
    data = Dataset(spark, data_dir)
    return reports.top_words(counts.word_counts(data.messages, data.stop_words))


TOP_WORDS_SQL = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INT AS place, word, count(*) AS count
    FROM {MESSAGE_WORDS} GROUP BY word QUALIFY place <= 10
"""


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three users by message count, with their display names.

    Authors without an id are grouped as one user. Ties are broken by id in ascending order, and a
    user with duplicate directory rows is ranked only once.
    """
    data = Dataset(spark, data_dir)
    return reports.top_users(counts.user_counts(data.messages), data.members)


TOP_USERS_SQL = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, user_id NULLS LAST)::INT AS place, user_id,
           coalesce(listed_name, user_id) AS display_name, count(*) AS count
    FROM messages LEFT JOIN {MEMBER_NAMES} USING (user_id)
    GROUP BY user_id, listed_name QUALIFY place <= 3
"""


def user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per user."""
    return counts.user_counts(Dataset(spark, data_dir).messages)


USER_COUNTS_SQL = "SELECT user_id, count(*) AS count FROM messages GROUP BY user_id"


def message_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's timestamp and UTC month."""
    return Dataset(spark, data_dir).messages.select(
        "sent_at", utc_month("sent_at").alias("month")
    )


MESSAGE_MONTHS_SQL = f"SELECT sent_at, {MONTH_EXPR} AS month FROM messages"


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per UTC month."""
    return counts.month_counts(Dataset(spark, data_dir).messages)


MONTHLY_COUNTS_SQL = (
    f"SELECT {MONTH_EXPR} AS month, count(*) AS count FROM messages GROUP BY 1"
)


def monthly_counts_local_time(
    spark: SparkSession,
    data_dir: str,
    time_zones: Sequence[str] = ("UTC", "Europe/Paris", "America/Toronto"),
) -> DataFrame:
    """Count messages per month in each of the dashboard viewers' time zones.

    A message sent near a month boundary can fall in different months in different time zones. Each
    zone's counts sum to the total message count, with a null month for undated messages.
    """
    return counts.local_month_counts(Dataset(spark, data_dir).messages, time_zones)


LOCAL_MONTHLY_COUNTS_SQL = """
    SELECT time_zone, strftime(timezone(time_zone, sent_at), '%Y-%m') AS month, count(*) AS count
    FROM (SELECT sent_at, unnest(['UTC', 'Europe/Paris', 'America/Toronto']) AS time_zone
          FROM messages)
    GROUP BY ALL
"""


def counts_by_year_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly counts with separate year and month columns."""
    return reports.split_year_month(monthly_counts(spark, data_dir))


YEAR_MONTH_COUNTS_SQL = """
    SELECT strftime(sent_at, '%Y') AS year, strftime(sent_at, '%m') AS month, count(*) AS count
    FROM messages GROUP BY ALL
"""


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts per year and month, numbered chronologically.

    This is the time series for an all-time chart. Undated messages sort first, and months without
    messages are omitted.
    """
    return reports.monthly_series(monthly_counts(spark, data_dir))


MONTHLY_SERIES_SQL = f"""
    SELECT row_number() OVER (ORDER BY year NULLS FIRST, month)::INT AS place, *
    FROM ({YEAR_MONTH_COUNTS_SQL})
"""


def months_of_year(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return the nonzero monthly counts for ``year``, which defaults to the latest year."""
    return reports.months_of_year(monthly_counts(spark, data_dir), year)


LATEST_YEAR_MONTHS_SQL = (
    f"FROM ({YEAR_MONTH_COUNTS_SQL}) QUALIFY year = max(year) OVER ()"
)


def full_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twelve monthly counts for each year with messages, zero-filling missing months."""
    return reports.full_years(monthly_counts(spark, data_dir))


def _build_full_years_sql(years_sql: str) -> str:
    return f"""
        SELECT year, month, coalesce(count, 0) AS count
        FROM (SELECT year, printf('%02d', unnest(range(1, 13))) AS month FROM ({years_sql}))
        LEFT JOIN ({YEAR_MONTH_COUNTS_SQL}) USING (year, month)"""


_YEARS = "SELECT DISTINCT strftime(sent_at, '%Y') AS year FROM messages WHERE sent_at IS NOT NULL"
FULL_YEARS_SQL = _build_full_years_sql(_YEARS)


def available_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the years in the monthly count table, flagging the latest as the default.

    These are the options for the dashboard's year filter.
    """
    return reports.available_years(_rebuild_month_counts(spark, data_dir))


AVAILABLE_YEARS_SQL = (
    f"SELECT year, year = max(year) OVER () AS is_default FROM ({_YEARS})"
)


def year_activity(
    spark: SparkSession, data_dir: str, year: int | None = 2022
) -> DataFrame:
    """Return twelve monthly counts for ``year`` from the count table; ``None`` selects the latest.

    Missing months are zero-filled, so the chart has no gaps even for a year without messages.
    """
    return reports.year_activity(_rebuild_month_counts(spark, data_dir), year)


YEAR_ACTIVITY_SQL = _build_full_years_sql("SELECT '2022' AS year")


def _rebuild_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = CountTables(scratch_store(spark), ["month"])
    return tables.rebuild(Dataset(spark, data_dir).messages)["month"].read()
