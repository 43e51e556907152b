"""Dashboard reports computed from the word, month and user count tables.

The month table has one row per calendar month, so unpartitioned windows over it are cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from chattally.functions.times import month_part, year_part
from chattally.operators.members import with_leaderboard_names
from chattally.operators.ranking import desc_with_tie_breaker, top_rows


def top_words(word_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words in rank order, breaking ties lexicographically."""
    return top_rows(word_counts, desc_with_tie_breaker("count", "word"), k)


def top_users(
    user_counts: DataFrame, members: DataFrame | None, k: int = 3
) -> DataFrame:
    """Return the ``k`` most active users in rank order.

    Display names come from the member directory and fall back to the user ID.
    """
    ranked_users = top_rows(user_counts, desc_with_tie_breaker("count", "user_id"), k)
    if members is None:
        named_users = ranked_users.withColumn("display_name", F.col("user_id"))
    else:
        named_users = (
            with_leaderboard_names(ranked_users, members).orderBy("place").limit(k)
        )
    return named_users.select("place", "user_id", "display_name", "count")


def split_year_month(month_counts: DataFrame) -> DataFrame:
    """Split the ``yyyy-MM`` month key into ``year`` and ``month`` string columns."""
    return month_counts.select(
        year_part("month").alias("year"), month_part("month").alias("month"), "count"
    )


def monthly_series(month_counts: DataFrame) -> DataFrame:
    """Number the months that have messages chronologically, with the null month first."""
    row_number = F.row_number().over(Window.orderBy("year", "month"))
    return split_year_month(month_counts).select(row_number.alias("place"), "*")


def year_choices(month_counts: DataFrame) -> DataFrame:
    """Return the message ``count`` per year in order, flagging the latest year as the default."""
    dated_counts = split_year_month(month_counts).dropna()
    years = dated_counts.groupBy("year").agg(F.sum("count").alias("count"))
    return years.withColumn(
        "is_default", F.lead("year").over(Window.orderBy("year")).isNull()
    )


def available_years(month_counts: DataFrame) -> DataFrame:
    return year_choices(month_counts).drop("count")


def months_of_year(month_counts: DataFrame, year: int | None = None) -> DataFrame:
    """Return the months that have messages in ``year``, which defaults to the latest year."""
    target_year = (
        F.max("year").over(Window.partitionBy())
        if year is None
        else F.lit(f"{year:04d}")
    )
    months = split_year_month(month_counts).withColumn("chosen", target_year)
    return months.filter(F.col("year") == F.col("chosen")).drop("chosen")


def full_years(month_counts: DataFrame) -> DataFrame:
    """Return twelve rows for each year that has messages, zero-filling missing months."""
    return _expand_to_twelve_months(
        split_year_month(month_counts).dropna().groupBy("year"), F.col("year")
    )


def year_activity(month_counts: DataFrame, year: int | None = None) -> DataFrame:
    """Return a year's twelve monthly counts in order, defaulting to the latest year, if any."""
    months = months_of_year(month_counts, year)
    if year is None:
        return _expand_to_twelve_months(months.groupBy("year"), F.col("year"))
    return _expand_to_twelve_months(months.groupBy(), F.lit(f"{year:04d}"))


def dashboard(
    word_counts: DataFrame,
    month_counts: DataFrame,
    user_counts: DataFrame,
    members: DataFrame | None = None,
    year: int | None = None,
) -> DataFrame:
    """Union the three reports into one table of ``report``, ``place``, ``label`` and ``count``."""

    def format_report(
        report: str, df: DataFrame, rank: Column, label: Column
    ) -> DataFrame:
        report_col = F.lit(report).alias("report")
        return df.select(
            report_col, rank.cast("int").alias("place"), label.alias("label"), "count"
        )

    rank = F.col("place")
    month = F.concat_ws("-", "year", "month")
    return (
        format_report("top_words", top_words(word_counts), rank, F.col("word"))
        .union(
            format_report(
                "top_users",
                top_users(user_counts, members),
                rank,
                F.col("display_name"),
            )
        )
        .union(
            format_report(
                "year_activity",
                year_activity(month_counts, year),
                F.col("month"),
                month,
            )
        )
    )


def _expand_to_twelve_months(grouped_by_year: GroupedData, year: Column) -> DataFrame:
    counts_by_month = F.map_from_entries(F.collect_list(F.struct("month", "count")))
    month = F.format_string("%02d", "number")
    count = F.zeroifnull(F.try_element_at("counts", month))
    return (
        grouped_by_year.agg(counts_by_month.alias("counts"))
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .select(year.alias("year"), month.alias("month"), count.alias("count"))
    )
