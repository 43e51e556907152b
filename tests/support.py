"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chattally import schemas
from chattally.streaming.runner import StreamRunner


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def message(**overrides) -> dict:
    """Build a test message, using defaults for unspecified fields."""
    defaults = {
        "sent_at": at("2024-01-15 12:00"),
        "channel": "general",
        "server_id": "900",
        "server_name": "Attic",
        "user_id": "1",
        "message": "hello",
        "attachments": "",
        "batch_no": 0,
    }
    return {**defaults, **overrides}


def create_messages_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, schemas.DELIVERED_MESSAGE_SCHEMA, rows)


def create_stop_words_df(spark: SparkSession, *words: str) -> DataFrame:
    return frame(spark, schemas.STOP_WORD_SCHEMA, [(word,) for word in words])


def payload(**overrides) -> bytes:
    """Build the JSON payload for a test log entry."""
    return json.dumps(
        {"Date": "2024-01-15", "UserID": "1", "Message": "hello", **overrides}
    ).encode()


def create_payloads_df(
    spark: SparkSession, payloads: Iterable[bytes | None]
) -> DataFrame:
    return frame(spark, "payload binary", [(content,) for content in payloads])


def in_order(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in result order, with timezone-aware timestamps."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. The sort key excludes floats, as their rounding may differ."""
    return sorted(
        rows, key=lambda row: [(v is not None, v) for v in row if type(v) is not float]
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(in_order(df))


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(connection.sql(sql))


def fetch_sql_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    expected_table = run_sql(data_dir, sql)
    assert df.columns == expected_table.column_names
    expected_rows = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if type(v) is float else v for v in row
        )
        for row in sort_rows(tuple(row.values()) for row in expected_table.to_pylist())
    ]
    actual_rows = collect_sorted_rows(df)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def task_metrics(spark: SparkSession, new_folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with event log metrics for each task in the block."""
    new_folder.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = []
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(new_folder.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
    with (new_folder / "events").open() as event_log:
        metrics += [
            e["Task Metrics"] for e in map(json.loads, event_log) if "Task Metrics" in e
        ]


def delete_last_commit(runner: StreamRunner, stream_name: str) -> None:
    """Simulate a crash after the last batch was written but before its checkpoint commit."""
    commits_dir = Path(runner.progress.path, stream_name, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink()
