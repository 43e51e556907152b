"""Compare estimates with exact results, using enough synthetic messages to fill the sketches."""

from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from chattally.operators import sketches
from chattally.plans import estimates, words
from tests.support import collect_sorted_rows, fetch_sql_rows, create_stop_words_df

NUM_AUTHORS = 120_000


@pytest.fixture(scope="module")
def crowd(spark):
    """Generate three months with ``NUM_AUTHORS`` authors each; adjacent months overlap by 50%."""
    month = F.floor(F.col("id") / NUM_AUTHORS)
    return spark.range(3 * NUM_AUTHORS).select(
        F.timestamp_seconds(month * 31 * 86_400).alias("sent_at"),
        F.lit("900").alias("server_id"),
        (F.col("id") - month * (NUM_AUTHORS // 2)).cast("string").alias("user_id"),
    )


def test_merged_author_sketches_are_within_five_percent(crowd):
    for row in sketches.estimate_active_users(
        sketches.author_sketches(crowd)
    ).collect():
        assert row.approx_users == pytest.approx(
            NUM_AUTHORS if row.month else 2 * NUM_AUTHORS, rel=0.05
        )


def test_overlap_error_is_within_five_percent_of_union_size(crowd):
    half = NUM_AUTHORS // 2
    expected = [(half, 3 * half), (0, 4 * half), (half, 3 * half)]
    actual = collect_sorted_rows(
        sketches.estimate_audience_overlap(sketches.audience_sketches(crowd))
    )
    for (*_, intersection, union), (exact_intersection, exact_union) in zip(
        actual, expected, strict=True
    ):
        assert (intersection, union) == pytest.approx(
            (exact_intersection, exact_union), abs=0.05 * exact_union
        )


def test_finds_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    word = (
        F.when(row_id < 600, "early")
        .when(row_id >= 299_400, "late")
        .when(row_id % 1_100 == 0, "rare")
        .otherwise(row_id.cast("string"))
    )
    messages_df = spark.range(0, 300_000, 1, 5).select(word.alias("message"))
    actual = collect_sorted_rows(
        sketches.frequent_words(messages_df, create_stop_words_df(spark))
    )
    assert actual == [
        (token, pytest.approx(600, abs=300), 300_000) for token in ("early", "late")
    ]


def test_approx_active_users_on_edge_case_messages(spark, awkward_dir):
    exact_rows = fetch_sql_rows(
        awkward_dir,
        """SELECT server_id, strftime(sent_at, '%Y-%m') AS month, count(*), count(DISTINCT user_id)
           FROM messages WHERE sent_at IS NOT NULL AND server_id <> '' AND user_id <> ''
           GROUP BY CUBE (server_id, month)""",
    )
    expected = {}
    for server_id, month, message_count, user_count in exact_rows:
        grain = (
            "_".join(["server"] * bool(server_id) + ["month"] * bool(month)) or "total"
        )
        expected[grain, server_id, month] = (
            message_count,
            pytest.approx(user_count, rel=0.05, abs=2),
        )
    actual = collect_sorted_rows(estimates.approx_active_users(spark, awkward_dir))
    assert {row[:3]: row[3:] for row in actual} == expected


def test_approx_audience_overlap_on_edge_case_messages(spark, awkward_dir):
    expected = fetch_sql_rows(
        awkward_dir,
        """WITH audience AS (
               SELECT strftime(sent_at, '%Y-%m') AS month, list(DISTINCT user_id) AS users
               FROM messages WHERE sent_at IS NOT NULL AND user_id <> '' GROUP BY month)
           SELECT a.month AS first, b.month AS second, len(list_intersect(a.users, b.users)),
                  len(list_distinct(a.users || b.users))
           FROM audience AS a JOIN audience AS b ON a.month < b.month ORDER BY ALL""",
    )
    assert (
        collect_sorted_rows(estimates.approx_audience_overlap(spark, awkward_dir))
        == expected
    )


def test_approx_frequent_words_on_edge_case_messages(spark, awkward_dir):
    exact_counts = Counter(dict(fetch_sql_rows(awkward_dir, words.WORD_COUNTS_SQL)))
    error_bound = exact_counts.total() / 1_000
    actual = collect_sorted_rows(estimates.approx_frequent_words(spark, awkward_dir))
    assert {word for word, *_ in actual} >= {
        word for word in exact_counts if exact_counts[word] >= 2 * error_bound
    }
    for word, count, total in actual:
        assert exact_counts[word] >= error_bound
        assert (count, total) == (
            pytest.approx(exact_counts[word], abs=error_bound),
            exact_counts.total(),
        )


def test_approx_length_quantiles_on_edge_case_messages(spark, awkward_dir):
    exact_sql = """SELECT server_id, list(length(message)) FROM messages
                   WHERE server_id <> '' AND message IS NOT NULL GROUP BY server_id ORDER BY 1"""
    actual = collect_sorted_rows(
        estimates.approx_message_length_quantiles(spark, awkward_dir)
    )
    for row, (server_id, lengths) in zip(
        actual, fetch_sql_rows(awkward_dir, exact_sql), strict=True
    ):
        assert row[:2] == (server_id, len(lengths))
        for estimate, quantile in zip(row[2:], (0.5, 0.9, 0.99)):
            assert fmean(length < estimate for length in lengths) <= quantile + 0.005
            assert fmean(length <= estimate for length in lengths) >= quantile - 0.005
