import random
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chattally.sources.day_folders import DayPartitionedTable
from chattally.sources.delta import build_merge_sql
from chattally.sources.tables import Batch, KeyedTable
from chattally.workspace import session_settings
from tests.support import (
    get_executed_plan,
    frame,
    collect_sorted_rows,
    sort_rows,
    task_metrics,
)

WORD_COUNTS_SCHEMA = "word string, count bigint"
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def table(store):
    return store.keyed_table("counts", WORD_COUNTS_SCHEMA, ["word"])


def counts(spark, values):
    return frame(spark, WORD_COUNTS_SCHEMA, values.items())


def test_missing_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().dtypes == [("word", "string"), ("count", "bigint")]
    assert table.read().collect() == []


def test_upsert_updates_inserts_and_preserves_rows_with_null_safe_keys(spark, table):
    table.upsert(counts(spark, {"kept": 1, "replaced": 2, None: 3}))
    table.upsert(counts(spark, {"replaced": 5, "inserted": 6, None: 7}))
    assert collect_sorted_rows(table.read()) == [
        (None, 7),
        ("inserted", 6),
        ("kept", 1),
        ("replaced", 5),
    ]


def test_add_applies_per_column_aggregations(spark, store):
    schema = "key string, total bigint, low int, high int"
    table = store.keyed_table("rules", schema, ["key"], {"low": "min", "high": "max"})
    for row in [(None, 1, None, 5), (None, 2, 4, 3), (None, 4, 9, None)]:
        table.add(frame(spark, schema, [row]))
    assert collect_sorted_rows(table.read()) == [(None, 7, 4, 5)]


@pytest.mark.parametrize(
    "limit", ["10m", "-1"], ids=["small increments", "large increments"]
)
def test_add_aggregates_null_empty_and_repeated_keys_with_and_without_broadcast(
    spark, store, limit
):
    schema = "key string, total bigint, low int, high int"
    table = store.keyed_table("rules", schema, ["key"], {"low": "min", "high": "max"})
    for rows in [
        [(None, 1, None, 5), ("", 2, 2, 2), ("kept", None, None, 1)],
        [(None, 2, 4, 3), ("new", None, 7, None)],
        [],
        [(None, 4, 9, None), ("", -2, 1, 1), ("new", 3, 8, None)],
    ]:
        table.add(frame(spark, schema, rows))
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        assert collect_sorted_rows(table.read()) == [
            (None, 7, 4, 5),
            ("", 0, 1, 2),
            ("kept", None, None, 1),
            ("new", 3, 7, None),
        ]


def test_large_increments_are_read_and_shuffled_once(spark, table, tmp_path):
    for words in ("abc", "bcd", "cde"):
        table.add(counts(spark, dict.fromkeys(words, 1)))
    with (
        session_settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}),
        task_metrics(spark, tmp_path / "events") as tasks,
    ):
        plan = get_executed_plan(table.read())
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) == 9
    assert plan.count("Exchange") == 1


def test_small_increments_do_not_shuffle_unchanged_rows(spark, table, tmp_path):
    table.add(counts(spark, {str(i): 1 for i in range(1_000)}))
    table.add(counts(spark, {"7": 1}))
    with task_metrics(spark, tmp_path / "events") as tasks:
        assert len(table.read().collect()) == 1_000
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        == 2
    )


def test_random_merges_and_compactions_match_reference_dict(spark, store):
    table = KeyedTable(
        store.folder / "counts", WORD_COUNTS_SCHEMA, ["word"], compact_every=5
    )
    rng, expected = random.Random(3), {}
    for batch_id in range(14):
        values = {
            word: rng.randrange(4) for word in rng.sample(["a", "b", "c", "", None], 3)
        }
        batch_df = counts(spark, values)
        if rng.random() < 0.5:
            merge = table.add
            expected |= {
                word: expected.get(word, 0) + count for word, count in values.items()
            }
        else:
            merge = table.upsert
            batch_df = batch_df.withColumn("is_deleted", F.col("count") == 0)
            expected = {
                w: c for w, c in (expected | values).items() if values.get(w) != 0
            }
        for _attempt in range(2):
            merge(batch_df, Batch("stream", batch_id))
        assert collect_sorted_rows(table.read()) == sort_rows(expected.items())
    assert len(table.folder.names()) < 14


def test_merge_writes_only_incoming_rows(spark, table):
    table.upsert(counts(spark, {str(i): i for i in range(5_000)}))
    table.upsert(counts(spark, {"7": 0}))
    latest_folder = table.folder / table.folder.names()[-1]
    assert spark.read.parquet(latest_folder.path).count() == 1
    assert table.read().count() == 5_000


def test_batches_are_deduplicated_per_writer(spark, table):
    for writer in ("first", "second", "first"):
        table.add(counts(spark, {"a": 1}), Batch(writer, 0))
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.add(counts(spark, {"a": 1}))
    failing_df = spark.range(0, 4, 1, 4).select(
        F.col("id").cast("string").alias("word"),
        F.when(F.col("id") == 3, F.raise_error("disk full"))
        .otherwise(1)
        .alias("count"),
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.add(failing_df, Batch("stream", 1))
    assert (
        collect_sorted_rows(table.read()) == [("a", 1)]
        and len(table.folder.names()) == 1
    )
    table.add(counts(spark, {"a": 1}), Batch("stream", 1))
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_read_snapshot_is_unaffected_by_overwrite(spark, table):
    table.overwrite(counts(spark, {"old": 1}))
    snapshot_df = table.read()
    table.overwrite(counts(spark, {"new": 1}))
    assert collect_sorted_rows(snapshot_df) == [("old", 1)]


def test_purge_removes_only_writes_from_same_instance(spark, store, table):
    store.keyed_table("counts", WORD_COUNTS_SCHEMA, ["word"]).overwrite(
        counts(spark, {"earlier run": 1})
    )
    (previous_version,) = table.folder.names()
    Path(table.folder.path, "notes.txt").write_text("not the table's")
    for count in range(3):
        table.overwrite(counts(spark, {"a": count}))
    assert table.purge() == [(table.folder / previous_version).path]
    assert table.folder.names()[:-1] == ["notes.txt", previous_version]
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_append_is_idempotent_per_batch(spark, store):
    table = store.table("rows", WORD_COUNTS_SCHEMA)
    for batch_id in (0, 1, 1):
        table.append(counts(spark, {"a": batch_id}), Batch("stream", batch_id))
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1)]


def test_day_partitioned_table_deduplicates_batches_and_reads_prior_state(spark, store):
    history = DayPartitionedTable(store.folder / "rows", WORD_COUNTS_SCHEMA)
    for batch_id in (0, 1, 1):
        batch_df = counts(spark, {"a": batch_id}).selectExpr(
            "*", "explode(array(-3, 7)) AS day"
        )
        assert history.add(batch_df, Batch("stream", batch_id)) == [-3, 7]
    assert collect_sorted_rows(history.read([7, 8])) == [
        ("a", 0, "stream-0"),
        ("a", 1, "stream-1"),
    ]
    assert collect_sorted_rows(history.read_before(Batch("stream", 1), [-3])) == [
        ("a", 0)
    ]


def test_delta_merge_sql_fails_only_on_unsupported_table_format(spark, tmp_path):
    counts(spark, {"a": 1}).write.parquet(str(tmp_path / "plain"))
    statement = build_merge_sql(
        f"parquet.`{tmp_path / 'plain'}`",
        ["word"],
        {"count": "stored.count + incoming.count"},
    )
    with pytest.raises(PySparkException, match="MERGE INTO TABLE"):
        spark.sql(
            statement,
            rows=counts(spark, {"a": 1}).withColumn("is_deleted", F.lit(False)),
        )


def test_delta_merge_sql_updates_inserts_and_deletes_in_duckdb():
    statement = build_merge_sql(
        "counts", ["word"], {"count": "stored.count + incoming.count"}
    )
    with duckdb.connect() as conn:
        conn.execute(
            """CREATE TABLE counts AS
                   FROM (VALUES ('kept', 1), (NULL, 2), ('gone', 3)) AS t(word, count);
               CREATE TABLE changes AS
                   FROM (VALUES (NULL, 4, false), ('new', 5, false), ('gone', 0, true),
                                ('never there', 0, true)) AS t(word, count, is_deleted)"""
        )
        conn.execute(
            statement.format(rows="changes").replace("<=>", "IS NOT DISTINCT FROM")
        )
        assert dict(conn.sql("FROM counts").fetchall()) == {
            "kept": 1,
            None: 6,
            "new": 5,
        }


def test_folder_listing_preserves_special_characters(store):
    names = ["a, b", "c%20d", "é=1"]
    for name in names:
        Path(store.folder.path, name).mkdir(parents=True)
    assert store.folder.names() == names
    assert (store.folder / names[0]).names() == (store.folder / "absent").names() == []
