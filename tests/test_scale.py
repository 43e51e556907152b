"""Tests for physical plan properties that matter at scale, and for the shared directory."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chattally import workspace
from chattally.operators.activity import activity_rollup
from chattally.operators.joins import skew_join
from chattally.operators.medians import exact_medians
from chattally.operators.profiles import user_profiles
from chattally.plans import content, dashboard, ingest, members, servers, words
from chattally.sources.exports import read_export_files
from chattally.workspace import session_settings
from tests.support import get_executed_plan, create_stop_words_df, task_metrics

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_pre_shuffle_aggregates(plan):
    """Return the partial aggregate feeding each hash shuffle ("" if none), in top-down order."""
    return re.findall(r"Exchange hashpartitioning.*\n(?:.*(partial_[a-z]+))?", plan)


def generate_messages_df(spark, num_rows, **column_exprs):
    """Generate synthetic messages in 12 partitions from SQL expressions over the row's ``id``."""
    column_exprs = {"sent_at": "timestamp_seconds(0)", **column_exprs}
    return spark.range(0, num_rows, 1, 12).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


def get_shuffle_read_counts(tasks):
    """Return the number of shuffle records read by each task."""
    return [task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks]


def test_top_words_reads_one_column_and_shuffles_only_partial_counts(
    spark, awkward_dir
):
    plan = get_executed_plan(dashboard.top_words(spark, awkward_dir))
    assert "ReadSchema: struct<message:string>" in plan
    assert get_pre_shuffle_aggregates(plan) == ["partial_sum", "partial_count"]
    assert "TakeOrderedAndProject" in plan


def test_non_broadcast_stop_words_are_anti_joined_after_aggregation(spark, awkward_dir):
    with session_settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(words.top_words_per_server(spark, awkward_dir))
    assert plan.index("LeftAnti") < plan.index("partial_count") < plan.index("explode")


def test_small_export_audit_filters_log_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(ingest.audit_export_delivery(spark, awkward_dir))
    assert (
        plan.index("hashpartitioning(content")
        < plan.index("LeftSemi")
        < plan.index("from_json")
    )


def test_small_export_files_are_read_without_a_shuffle(spark, tmp_path):
    (tmp_path / "export.csv").write_text("header\na,b,c,d,e,f,g\n")
    assert "Exchange" not in get_executed_plan(read_export_files(spark, str(tmp_path)))


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark, awkward_dir):
    assert "row_number(), 10, Partial" in get_executed_plan(
        words.top_words_per_server(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        content.mention_edges,
        members.join_cohort_retention,
        members.top_users_per_server,
        servers.forecast_monthly_messages,
        servers.rolling_active_users,
        servers.weekday_hour_activity,
        words.stop_word_candidates,
    ],
)
def test_plans_require_no_broadcast_cross_join_or_python_udf(spark, awkward_dir, query):
    with session_settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(query(spark, awkward_dir))
    assert not any(node in plan for node in ("Broadcast", "Cartesian", "Python"))


@pytest.mark.parametrize(
    "job",
    [
        lambda df: skew_join(df, df.groupBy("key").count(), ["key"]),
        lambda df: exact_medians(df, ["key"], "value"),
    ],
    ids=["join to an aggregate", "medians"],
)
def test_skewed_key_is_split_across_tasks(spark, job):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(0, 90_000, 1, 6).select(
        key.alias("key"), F.hash("id").alias("value")
    )
    with session_settings(spark, NO_BROADCAST_CONF | skew_conf):
        assert "skew=true" in get_executed_plan(job(skewed_df))


def test_profiles_shuffle_one_row_per_message_not_per_word(spark, tmp_path):
    unique_words_expr = "array_join(sequence(10 * id, 10 * id + 9)::array<string>, ' ')"
    messages_df = generate_messages_df(
        spark, 1_000, user_id="string(id % 10)", message=unique_words_expr
    )
    with task_metrics(spark, tmp_path / "events") as tasks:
        assert (
            len(
                user_profiles(messages_df, create_stop_words_df(spark, "the")).collect()
            )
            == 10
        )
    assert sum(get_shuffle_read_counts(tasks)) < 1_500


def test_profiles_avoid_skew_when_author_repeats_one_message(spark, tmp_path):
    messages_df = generate_messages_df(
        spark, 120_000, user_id="'bot'", message="'hello'"
    )
    with task_metrics(spark, tmp_path / "events") as tasks:
        (profile,) = user_profiles(
            messages_df, create_stop_words_df(spark, "the")
        ).collect()
    assert (profile.message_count, profile.top_word) == (120_000, "hello")
    assert max(get_shuffle_read_counts(tasks)) <= 120_000 / 3


def test_rollup_does_not_shuffle_authors_once_per_grain(spark, tmp_path):
    messages_df = generate_messages_df(
        spark,
        4_000,
        server_id="'900'",
        channel="string(id % 4)",
        user_id="string(id DIV 4)",
    )
    with task_metrics(spark, tmp_path / "events") as tasks:
        assert len(activity_rollup(messages_df).collect()) == 10
    assert sum(get_shuffle_read_counts(tasks)) < 10_000


def test_rollup_avoids_skew_when_author_posts_in_every_server(spark, tmp_path):
    messages_df = generate_messages_df(
        spark,
        4_000,
        server_id="string(id DIV 4)",
        channel="string(id % 4)",
        user_id="'bot'",
    )
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, shuffle_conf), task_metrics(
        spark, tmp_path / "events"
    ) as tasks:
        assert len(activity_rollup(messages_df).collect()) == 9_001
    assert max(get_shuffle_read_counts(tasks)) <= 4_000 / 3


def test_intermediate_results_are_written_to_shared_directory(spark):
    file_path, *_ = workspace.materialize(spark.range(3)).inputFiles()
    assert workspace.shared_folder(spark).path.removeprefix("file:") in file_path


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(cluster_session)
