"""Server name history (SCD Type 2), derived from the server name recorded on each message."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chattally.functions.text import all_non_empty
from chattally.operators.series import in_ordered_parts, time_slice
from chattally.workspace import materialize

NAME_HISTORY_SCHEMA = (
    "server_id string, version_no int, server_name string, "
    "valid_from timestamp, valid_to timestamp, message_count bigint"
)
_SLICE_KEYS = ["server_id", "slice"]
_PART_KEYS = [*_SLICE_KEYS, "part"]


def name_history(messages: DataFrame) -> DataFrame:
    """Return one version per run of consecutive messages with the same server name.

    Each version is valid until the next one starts. Runs are detected within time slices, or range
    partitions of them, and numbered using offsets from one summary row per partition. No task has
    to sort all of a server's messages, even if the name changes on every message.
    """
    runs = _runs_within_slices(messages)
    versions = (
        runs.join(_part_version_offsets(runs), _PART_KEYS)
        .withColumn(
            "version_no", (F.col("versions_before") + F.col("run_no")).cast("int")
        )
        .groupBy("server_id", "version_no", "server_name")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("count").alias("message_count"),
        )
    )
    next_versions = versions.select(
        "server_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(next_versions, ["server_id", "version_no"], "left").select(
        "server_id",
        "version_no",
        "server_name",
        "valid_from",
        "valid_to",
        "message_count",
    )


def _runs_within_slices(messages: DataFrame) -> DataFrame:
    """Find the runs in each time slice, sorting only the few slices that have multiple names."""
    valid_df = messages.filter(
        all_non_empty("server_id", "server_name") & F.col("sent_at").isNotNull()
    )
    valid_df = valid_df.withColumn("slice", time_slice("sent_at"))
    name_counts = materialize(
        valid_df.groupBy(*_SLICE_KEYS, "server_name")
        .agg(F.min("sent_at").alias("valid_from"), F.count("*").alias("count"))
        .withColumn("is_mixed", F.count("*").over(Window.partitionBy(*_SLICE_KEYS)) > 1)
    )
    mixed_slices = materialize(
        name_counts.filter("is_mixed").select(*_SLICE_KEYS).distinct()
    )
    single_run_cols = {"part": F.lit(0), "run_no": F.lit(1)}
    single_runs = (
        name_counts.filter(~F.col("is_mixed"))
        .drop("is_mixed")
        .withColumns(single_run_cols)
    )
    return single_runs.unionByName(
        _ordered_runs(valid_df.join(mixed_slices, _SLICE_KEYS, "left_semi"))
    )


def _ordered_runs(messages: DataFrame) -> DataFrame:
    partition_window = Window.partitionBy(*_PART_KEYS).orderBy("sent_at", "server_name")
    is_renamed = (
        ~F.lag("server_name").over(partition_window).eqNullSafe(F.col("server_name"))
    )
    return materialize(
        messages.groupBy("server_id", "sent_at", "server_name")
        .count()
        .transform(in_ordered_parts, ["server_id", "sent_at", "server_name"])
        .withColumn("slice", time_slice("sent_at"))
        .withColumn("is_renamed", is_renamed)
        .withColumn("run_no", F.count_if("is_renamed").over(partition_window))
        .groupBy(*_PART_KEYS, "run_no", "server_name")
        .agg(F.min("sent_at").alias("valid_from"), F.sum("count").alias("count"))
    )


def _part_version_offsets(runs: DataFrame) -> DataFrame:
    """Compute the offset that converts each partition's run numbers to version numbers.

    A partition's first run may continue the previous partition's last run.
    """
    server_window = Window.partitionBy("server_id").orderBy("slice", "part")
    is_continuation = (
        F.lag("last_name").over(server_window).eqNullSafe(F.col("first_name"))
    )
    return (
        runs.groupBy(*_PART_KEYS)
        .agg(
            F.min_by("server_name", "run_no").alias("first_name"),
            F.max_by("server_name", "run_no").alias("last_name"),
            F.count("*").alias("runs"),
        )
        .withColumn("new_versions", F.col("runs") - is_continuation.cast("int"))
        .withColumn(
            "versions_before", F.sum("new_versions").over(server_window) - F.col("runs")
        )
        .select(*_PART_KEYS, "versions_before")
    )
