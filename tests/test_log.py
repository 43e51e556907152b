"""Tests for the message log, using synthetic entries."""

import pytest
from pyspark.sql import functions as F

from chattally.sources.log import (
    FileLog,
    KafkaLog,
    from_kafka_records,
    to_kafka_records,
    open_log,
)
from chattally.sources.tables import Batch
from tests.support import at, create_payloads_df, frame, payload, collect_sorted_rows


def test_entries_have_unique_partition_offset_pairs(spark, log):
    for batch_no in (0, 1, 1):
        log.publish(
            create_payloads_df(spark, [payload()] * 20).repartition(3),
            Batch("exports", batch_no),
        )
    entries_df = log.read()
    assert (
        entries_df.count()
        == entries_df.select("log_partition", "log_offset").distinct().count()
        == 40
    )


def test_open_log_selects_kafka_or_file_log_by_location(spark, tmp_path):
    assert isinstance(open_log(spark, "kafka://a:9092,b:9092/messages"), KafkaLog)
    assert isinstance(open_log(spark, str(tmp_path)), FileLog)
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_log(spark, "kafka://a:9092")


def test_kafka_subscription_starts_at_earliest_offset(spark):
    options = open_log(spark, "kafka://a:9092,b:9092/messages").subscription()
    assert options["kafka.bootstrap.servers"] == "a:9092,b:9092"
    assert (options["subscribe"], options["startingOffsets"]) == (
        "messages",
        "earliest",
    )


def test_entries_round_trip_through_keyless_kafka_records(spark):
    entries = [(None, None), (payload(), "first.csv")]
    produced_df = to_kafka_records(
        frame(spark, "payload binary, origin string", entries)
    )
    assert produced_df.columns == ["value", "headers"]
    metadata = {"partition": 2, "offset": 2**40, "timestamp": at("2024-01-15")}
    consumed_df = produced_df.withColumns(
        {name: F.lit(value) for name, value in metadata.items()}
    )
    assert collect_sorted_rows(from_kafka_records(consumed_df)) == [
        (*metadata.values(), *entry) for entry in entries
    ]
