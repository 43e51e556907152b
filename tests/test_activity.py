"""Edge-case tests for server and member reports, with synthetic data and hand-computed results."""

from datetime import date, timedelta

import pytest

from chattally.jobs import dashboard
from chattally.jobs.count_tables import CountTables
from chattally.operators import (
    activity,
    audience,
    counts,
    forecasts,
    leaderboards,
    members,
    profiles,
    timing,
)
from chattally.schemas import LOG_ENTRY_SCHEMA, MEMBER_SCHEMA
from tests.support import (
    at,
    frame,
    message,
    create_messages_df,
    payload,
    collect_sorted_rows,
    create_stop_words_df,
)

NEW_YEAR = at("2024-01-01")
ONE_MICROSECOND = timedelta(microseconds=1)


def day(offset):
    return NEW_YEAR + timedelta(days=offset)


def make_daily_messages(counts_by_day, **overrides):
    return [
        message(sent_at=day(n), **overrides)
        for n, count in counts_by_day.items()
        for _ in range(count)
    ]


def make_monthly_messages(*users_by_month, **overrides):
    """Build one message per single-letter user ID, given one string per month from January."""
    return [
        message(sent_at=NEW_YEAR.replace(month=month), user_id=user, **overrides)
        for month, users in enumerate(users_by_month, 1)
        for user in users
    ]


def test_rollup_distinguishes_subtotals_from_null_keys_and_counts_distinct_authors(
    spark,
):
    rows = [
        *make_monthly_messages("a", "a"),
        message(channel=None, sent_at=None, user_id=""),
    ]
    assert collect_sorted_rows(
        activity.activity_rollup(create_messages_df(spark, rows))
    ) == [
        ("channel", "900", None, None, 1, 0),
        ("channel", "900", "general", None, 2, 1),
        ("month", "900", None, None, 1, 0),
        ("month", "900", "general", "2024-01", 1, 1),
        ("month", "900", "general", "2024-02", 1, 1),
        ("server", "900", None, None, 3, 1),
        ("total", None, None, None, 3, 1),
    ]


def test_rollup_groups_null_and_empty_keys_separately_at_every_grain(spark):
    keys = [
        (None, None, "a"),
        (None, None, "a"),
        (None, "", "a"),
        ("", "", "a"),
        ("", "", "b"),
    ]
    keys += [("", None, None), ("", None, "")]
    rows = [
        message(server_id=s, channel=c, user_id=u, sent_at=None) for s, c, u in keys
    ]
    rows += make_monthly_messages("a", server_id=None, channel=None)
    assert collect_sorted_rows(
        activity.activity_rollup(create_messages_df(spark, rows))
    ) == [
        ("channel", None, None, None, 3, 1),
        ("channel", None, "", None, 1, 1),
        ("channel", "", None, None, 2, 0),
        ("channel", "", "", None, 2, 2),
        ("month", None, None, None, 2, 1),
        ("month", None, None, "2024-01", 1, 1),
        ("month", None, "", None, 1, 1),
        ("month", "", None, None, 2, 0),
        ("month", "", "", None, 2, 2),
        ("server", None, None, None, 4, 1),
        ("server", "", None, None, 4, 2),
        ("total", None, None, None, 8, 2),
    ]


def test_rollup_of_empty_input_returns_no_rows(spark):
    assert activity.activity_rollup(create_messages_df(spark, [])).collect() == []


def test_week_starts_at_midnight_on_monday(spark):
    rows = [
        message(sent_at=NEW_YEAR - ONE_MICROSECOND),
        *make_daily_messages({0: 2, 7: 1}),
    ]
    hourly_rows = collect_sorted_rows(
        activity.weekday_hour_activity(create_messages_df(spark, rows)).drop(
            "server_id"
        )
    )
    assert len(hourly_rows) == 168
    assert (hourly_rows[0], hourly_rows[1], hourly_rows[-1]) == (
        (1, 0, 3, 0.75),
        (1, 1, 0, 0),
        (7, 23, 1, 0.25),
    )


def test_monthly_growth_is_year_over_year(spark):
    rows = [message(sent_at=at("2023-02-28"))] * 3 + make_monthly_messages("a", "a")
    monthly_rows = collect_sorted_rows(
        activity.server_monthly_growth(create_messages_df(spark, rows)).drop(
            "server_id"
        )
    )
    assert len(monthly_rows) == 24
    assert monthly_rows[:2] == [("2023", "01", 0, 0, None), ("2023", "02", 3, 3, None)]
    assert monthly_rows[12:14] == [("2024", "01", 1, 4, 1), ("2024", "02", 1, 5, -2)]


def test_spike_requires_28_days_20_messages_and_over_five_times_baseline(spark):
    counts_by_server = {
        "too young": {0: 1, 27: 99},
        "too few": {0: 1, 28: 19},
        "exactly five times": {0: 112, 28: 20},
        "just over": {0: 112, 28: 21},
        "after silence": {0: 112, 29: 20},
    }
    rows = [
        row
        for server_id, counts_by_day in counts_by_server.items()
        for row in make_daily_messages(counts_by_day, server_id=server_id)
    ]
    assert collect_sorted_rows(
        activity.daily_volume_spikes(create_messages_df(spark, rows))
    ) == [
        ("after silence", date(2024, 1, 30), 20, 0.0),
        ("just over", date(2024, 1, 29), 21, 4.0),
    ]


def test_rolling_active_users_use_7_and_30_day_windows(spark):
    rows = make_daily_messages({0: 2}, user_id="a") + make_daily_messages(
        {6: 1, 30: 1}, user_id="b"
    )
    daily_counts = [
        row[1:]
        for row in collect_sorted_rows(
            audience.rolling_active_users(create_messages_df(spark, rows))
        )
    ]
    assert len(daily_counts) == 31
    assert [daily_counts[n] for n in (6, 7, 29, 30)] == [
        (1, 2, 2),
        (0, 1, 2),
        (0, 0, 2),
        (1, 1, 1),
    ]


def test_users_churn_in_inactive_month_and_later_count_as_returned(spark):
    flow_df = audience.monthly_user_flow(
        create_messages_df(spark, make_monthly_messages("aab", "ac", "", "ad"))
    )
    columns = "month", "new_users", "retained_users", "returned_users", "lost_users"
    assert collect_sorted_rows(flow_df.select(*columns)) == [
        ("2024-01", 2, 0, 0, 0),
        ("2024-02", 1, 1, 0, 1),
        ("2024-03", 0, 0, 0, 2),
        ("2024-04", 1, 0, 1, 0),
    ]


def test_cohort_is_month_of_earliest_valid_join_date(spark):
    join_dates = [("a", "02-29"), ("a", "03-01"), ("silent", "02-01"), ("b", "02-30")]
    members_df = frame(
        spark,
        MEMBER_SCHEMA,
        [
            (user, "", "", f"2024-{month_day} 23:59:59")
            for user, month_day in join_dates
        ],
    )
    retention_df = audience.cohort_retention(
        create_messages_df(spark, make_monthly_messages("a", "b", "", "aa")), members_df
    )
    assert collect_sorted_rows(retention_df) == [("2024-02", 2, 2, 1, 0.5)]


def test_forecast_requires_six_months_of_history_and_is_non_negative(spark):
    def make_server_messages(server_id, *monthly_counts):
        return make_monthly_messages(
            *("a" * count for count in monthly_counts), server_id=server_id
        )

    rows = make_server_messages(
        "falling", 13, 11, 9, 7, 5, 3, 50
    ) + make_server_messages("young", 0, 1, 1, 1, 1, 1)
    assert collect_sorted_rows(
        forecasts.monthly_forecasts(create_messages_df(spark, rows))
    ) == [
        ("falling", "2024-07", 6, pytest.approx(1)),
        ("falling", "2024-08", 6, 0),
        ("falling", "2024-09", 6, 0),
    ]
    errors_df = forecasts.forecast_errors(
        create_messages_df(spark, make_server_messages("s", 1, 2, 3, 4, 5, 6, 10, 1))
    )
    assert collect_sorted_rows(errors_df) == [("s", 1, pytest.approx(3), 4)]


def test_top_users_break_ties_by_smaller_id_and_compute_shares_over_all_users(spark):
    messages_df = create_messages_df(
        spark, [*make_monthly_messages("ddddccba"), message(user_id=None)]
    )
    top_users_df = leaderboards.top_users_per_server(
        messages_df, frame(spark, MEMBER_SCHEMA, [("d", "Dee")])
    )
    assert collect_sorted_rows(top_users_df.drop("server_id")) == [
        (1, "d", "Dee", 4, 0.5),
        (2, "c", "c", 2, 0.25),
        (3, "a", "a", 1, 0.125),
    ]


def test_previous_rank_can_be_outside_top_k_and_is_null_after_inactive_month(spark):
    messages_df = create_messages_df(
        spark, make_monthly_messages("aabcde", "d", "", "d")
    )
    leaderboard_df = leaderboards.monthly_leaderboard(
        messages_df, frame(spark, MEMBER_SCHEMA, []), k=1
    )
    assert collect_sorted_rows(
        leaderboard_df.select("month", "user_id", "previous_place")
    ) == [
        ("2024-01", "a", None),
        ("2024-02", "d", 4),
        ("2024-04", "d", None),
    ]


def test_streak_spans_midnight_and_ends_at_gap(spark):
    rows = make_daily_messages({0: 2, 1: 1, 3: 1}, message="the b a")
    rows += [
        message(sent_at=sent_at, message="the")
        for sent_at in (NEW_YEAR - ONE_MICROSECOND, None)
    ]
    rows.append(message(user_id="2", sent_at=None, message=None))
    assert collect_sorted_rows(
        profiles.user_profiles(
            create_messages_df(spark, rows), create_stop_words_df(spark, "the")
        )
    ) == [
        ("1", 6, NEW_YEAR - ONE_MICROSECOND, day(3), 4, 3, "a"),
        ("2", 1, None, None, 0, 0, None),
    ]


def test_profiles_count_duplicate_rows_and_exclude_missing_user_ids(spark):
    texts = [("1", "b"), ("1", "b"), ("1", "a"), (" 1", "z y"), (None, "a"), ("", "a")]
    texts += [("2", text) for text in (None, "", "?!", "the")]
    rows = [
        message(sent_at=NEW_YEAR, user_id=user, message=text) for user, text in texts
    ]
    assert collect_sorted_rows(
        profiles.user_profiles(
            create_messages_df(spark, rows), create_stop_words_df(spark, "the")
        )
    ) == [
        (" 1", 1, NEW_YEAR, NEW_YEAR, 1, 1, "y"),
        ("1", 3, NEW_YEAR, NEW_YEAR, 1, 1, "b"),
        ("2", 4, NEW_YEAR, NEW_YEAR, 1, 1, None),
    ]


@pytest.mark.parametrize(
    "rows", [[], [message(user_id=None)]], ids=["empty", "unsigned"]
)
def test_profiles_are_empty_without_authors(spark, rows):
    assert (
        profiles.user_profiles(
            create_messages_df(spark, rows), create_stop_words_df(spark)
        ).collect()
        == []
    )


def test_top_word_of_high_volume_author_uses_counts_across_all_messages(spark):
    texts = [f"own{n} " * 25 + "shared" for n in range(30)] + [None]
    messages_df = create_messages_df(
        spark, [message(message=text) for text in texts] * 300
    ).coalesce(1)
    profiles_df = profiles.user_profiles(messages_df, create_stop_words_df(spark))
    assert collect_sorted_rows(
        profiles_df.select("user_id", "message_count", "top_word")
    ) == [("1", 9_300, "shared")]


def test_member_is_counted_once_per_role(spark):
    user_roles = [("a", "mod, mod,bot"), ("a", "mod"), ("b", " mod "), ("c", " , ")]
    members_df = frame(
        spark, MEMBER_SCHEMA, [(user, "", "", "", roles) for user, roles in user_roles]
    )
    role_activity_df = members.role_activity(
        create_messages_df(spark, make_monthly_messages("aacx")), members_df
    )
    assert collect_sorted_rows(role_activity_df) == [
        (None, 1, 1, 1),
        ("bot", 1, 1, 2),
        ("mod", 2, 1, 2),
    ]


def test_member_lapses_only_after_more_than_90_days(spark):
    sent_at_by_user = {
        "now": day(90),
        "exactly": day(0),
        "over": day(0) - ONE_MICROSECOND,
        "undated": None,
    }
    messages_df = create_messages_df(
        spark,
        [message(user_id=u, sent_at=sent_at) for u, sent_at in sent_at_by_user.items()],
    )
    members_df = frame(
        spark, MEMBER_SCHEMA, [(user,) for user in [*sent_at_by_user, "silent"]]
    )
    assert collect_sorted_rows(
        members.inactive_members(messages_df, members_df).drop("display_name")
    ) == [
        ("over", "lapsed", 1, day(0) - ONE_MICROSECOND),
        ("silent", "never_wrote", 0, None),
        ("undated", "lapsed", 1, None),
    ]


def test_local_month_ends_one_hour_earlier_during_dst(spark):
    month_boundaries = [at("2024-02-29 23:00"), at("2024-03-31 22:00")]
    rows = [
        message(sent_at=sent_at)
        for boundary in month_boundaries
        for sent_at in (boundary - ONE_MICROSECOND, boundary)
    ]
    assert collect_sorted_rows(
        counts.local_month_counts(create_messages_df(spark, rows), ["Europe/Paris"])
    ) == [
        ("Europe/Paris", "2024-02", 1),
        ("Europe/Paris", "2024-03", 2),
        ("Europe/Paris", "2024-04", 1),
    ]


def test_entry_is_late_only_when_delay_exceeds_allowed_lateness(spark):
    delays = [-2, 60, 600, 601]
    rows = [
        (0, 0, NEW_YEAR + timedelta(seconds=s), payload(Date="2024-01-01"))
        for s in delays
    ]
    entries_df = frame(spark, LOG_ENTRY_SCHEMA, [*rows, (0, 0, NEW_YEAR, None)])
    assert collect_sorted_rows(timing.log_delays(entries_df)) == [
        (0, "2023-12", 1, 0, 0, -2, -2),
        (0, "2024-01", 4, 1, 1, 600, 601),
    ]
    lateness_rows = collect_sorted_rows(timing.lateness_by_allowance(entries_df))
    assert lateness_rows[:3] == [(60, 2, 0.5), (600, 1, 0.25), (3600, 0, 0)]


def test_summary_totals_deduplicate_members(spark, store):
    rows = [
        *make_monthly_messages("ab", "", "a"),
        message(sent_at=None, user_id=None, message="the end"),
    ]
    tables = CountTables(store).rebuild(
        create_messages_df(spark, rows), create_stop_words_df(spark, "the")
    )
    totals_df = dashboard.get_summary_totals(
        tables, frame(spark, MEMBER_SCHEMA, [("a",), ("a",), (None,)])
    )
    assert collect_sorted_rows(totals_df) == [(4, 1, "2024-01", "2024-03", 4, 2, 2, 1)]
