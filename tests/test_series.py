"""Check that ordering synthetic rows across partitions matches a single-partition sort."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from chattally.operators.series import with_previous_value
from chattally.operators.servers import name_history
from chattally.operators.timing import response_times
from chattally.plans.servers import RESPONSE_TIMES_SQL
from chattally.sources.dataset import Dataset
from chattally.workspace import session_settings
from tests.support import (
    assert_matches_sql,
    at,
    frame,
    message,
    create_messages_df,
    collect_sorted_rows,
    sort_rows,
)


@pytest.fixture(autouse=True)
def many_parts(spark):
    """Disable AQE partition coalescing, which would merge these small partitions into one."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("crowded_rows", [20, 1_000], ids=["in parts", "at once"])
def test_previous_value_is_forward_filled_across_all_null_partitions(
    spark, crowded_rows
):
    steps_by_key = {
        "raid": range(200),
        "second raid": range(50, 90),
        "calm": range(68, 73),
        "alone": [0],
    }
    rows = [(key, step) for key in steps_by_key for step in steps_by_key[key]]
    expected = [
        (
            key,
            step,
            min(
                (s for s in steps_by_key[key] if s > step and s % 70 == 0), default=None
            ),
        )
        for key, step in rows
    ]
    duplicated_df = frame(spark, "cell string, step int", rows * 2)
    sparse_value = F.when(F.col("step") % 70 == 0, F.col("step"))
    result_df = with_previous_value(
        duplicated_df,
        ["cell"],
        [F.desc("step")],
        sparse_value,
        crowded_rows=crowded_rows,
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_response_times_match_reference_sql_for_skewed_time_buckets(spark, awkward_dir):
    result_df = response_times(Dataset(spark, awkward_dir).messages, crowded_rows=5)
    assert_matches_sql(result_df, awkward_dir, RESPONSE_TIMES_SQL)


def test_name_history_tracks_many_server_renames_within_one_minute(spark):
    names = random.Random(9).choices(["Attic", "Cellar"], weights=[9, 1], k=300)
    rows = [
        message(
            sent_at=at("2024-01-15") + timedelta(milliseconds=offset_ms),
            server_name=name,
        )
        for offset_ms, name in enumerate(names)
    ]
    history_df = name_history(create_messages_df(spark, rows))
    expected = [
        (version_no, name, len(list(run)))
        for version_no, (name, run) in enumerate(groupby(names), 1)
    ]
    assert (
        collect_sorted_rows(
            history_df.select("version_no", "server_name", "message_count")
        )
        == expected
    )
