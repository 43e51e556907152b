from pyspark.sql import functions as F

from chattally.functions import times
from tests.support import at, frame, in_order

TIMESTAMP_CASES = {
    "2024-01-31T23:30:00.250+02:00": at("2024-01-31 21:30:00.250"),
    "2024-01-31T23:30:00-0200": at("2024-02-01 01:30"),
    "2024-01-31T23:30+02": at("2024-01-31 21:30"),
    "2024-01-31T21:30:00.123456789Z": at("2024-01-31 21:30:00.123456"),
    "2024-01-31 21:30:00": at("2024-01-31 21:30"),
    "2024-03-10 02:30": at("2024-03-10 02:30"),
    "2024-02-29": at("2024-02-29"),
    "2023-02-29": None,
    "2024-01-31 25:00:00": None,
    "31/01/2024": None,
    "2024-1-5": None,
    "2024": None,
    "12:30": None,
    " 2024-01-31": None,
    "2024-01-31\n": None,
    "now": None,
    "": None,
    None: None,
}


def test_parses_only_valid_iso_timestamps_and_defaults_to_utc(spark):
    texts_df = frame(spark, "text string", [(text,) for text in TIMESTAMP_CASES])
    assert (
        dict(
            in_order(texts_df.select("text", times.parse_iso_timestamp(F.col("text"))))
        )
        == TIMESTAMP_CASES
    )


def test_date_parts_use_utc_before_and_after_epoch(spark):
    timestamps = [
        (at("1969-12-31 23:59:59.999999"),),
        (at("2024-03-01 00:00"),),
        (None,),
    ]
    date_parts_df = frame(spark, "t timestamp", timestamps).select(
        times.epoch_day("t"),
        times.utc_hour("t"),
        times.utc_month("t"),
        times.format_month(times.month_number("t") + 1),
    )
    assert in_order(date_parts_df) == [
        (-1, 23, "1969-12", "1970-01"),
        (19783, 0, "2024-03", "2024-04"),
        (None, None, None, None),
    ]


def test_elapsed_time_ignores_daylight_saving(spark):
    dst_interval_df = frame(
        spark, "a timestamp, b timestamp", [(at("2024-03-10"), at("2024-03-11"))]
    )
    assert in_order(dst_interval_df.select(times.micros_between("a", "b"))) == [
        (times.to_micros(times.DAY),)
    ]


def test_month_formatting_handles_extreme_timestamps(spark):
    texts_df = frame(
        spark, "text string", [("0000-01-01T00:00+02:00",), ("9999-12-31T23:00-02:00",)]
    )
    timestamp = times.parse_iso_timestamp(F.col("text"))
    months_df = texts_df.select(
        times.format_month(times.month_number(timestamp)), times.utc_month(timestamp)
    )
    assert all(
        from_number == from_timestamp
        for from_number, from_timestamp in in_order(months_df)
    )
