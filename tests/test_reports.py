"""Tests for the dashboard reports, using synthetic counts and members."""

from chattally.operators import reports
from chattally.schemas import MEMBER_SCHEMA
from tests.support import frame, in_order

MONTHLY_COUNTS_SCHEMA = "month string, count bigint"


def test_top_words_breaks_ties_at_cutoff_alphabetically(spark):
    counts_df = frame(
        spark, "word string, count bigint", [("b", 2), ("z", 3), ("a", 2)]
    )
    assert in_order(reports.top_words(counts_df, k=2)) == [(1, "z", 3), (2, "a", 2)]


def test_top_users_are_unique_and_display_nickname_then_name_then_id(spark):
    counts_df = frame(
        spark, "user_id string, count bigint", [(None, 5), ("3", 5), ("2", 7), ("1", 9)]
    )
    members = [
        ("1", "one", "Before", "2020-01-01 00:00:00", None),
        ("1", "one", "After", "2021-01-01 00:00:00", None),
        ("1", "one", "Undated", None, None),
        ("2", "two", "", None, None),
        (None, "nobody", None, None, None),
    ]
    assert in_order(
        reports.top_users(counts_df, frame(spark, MEMBER_SCHEMA, members), k=4)
    ) == [
        (1, "1", "After", 9),
        (2, "2", "two", 7),
        (3, "3", "3", 5),
        (4, None, None, 5),
    ]


def test_reports_default_to_latest_year_with_twelve_ordered_months(spark):
    monthly_df = frame(
        spark, MONTHLY_COUNTS_SCHEMA, [("2024-02", 7), (None, 1), ("2022-12", 4)]
    )
    assert in_order(reports.available_years(monthly_df)) == [
        ("2022", False),
        ("2024", True),
    ]
    assert in_order(reports.year_activity(monthly_df)) == [
        ("2024", f"{month:02d}", 7 if month == 2 else 0) for month in range(1, 13)
    ]
    assert [row[2] for row in in_order(reports.year_activity(monthly_df, 2023))] == [
        0
    ] * 12
    assert in_order(reports.monthly_series(monthly_df)) == [
        (1, None, None, 1),
        (2, "2022", "12", 4),
        (3, "2024", "02", 7),
    ]


def test_year_activity_is_empty_when_all_months_are_null(spark):
    assert (
        reports.year_activity(
            frame(spark, MONTHLY_COUNTS_SCHEMA, [(None, 3)])
        ).collect()
        == []
    )
