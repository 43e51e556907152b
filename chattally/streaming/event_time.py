"""Two ways to handle late messages: count them anyway, or finalize windows with a watermark."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattally.functions.text import all_non_empty
from chattally.functions.times import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    shift_timestamp,
    utc_month,
)
from chattally.operators.timing import LATENESS_ALLOWANCE
from chattally.sources.store import Store
from chattally.sources.tables import Batch
from chattally.streaming.runner import StreamRunner

# By default, Spark drops late rows using the previous batch's watermark, so results depend on
# whether an empty batch ran in between. A query with one stateful operator can disable this.
_CURRENT_WATERMARK_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# The initial watermark is the Unix epoch and would drop pre-1970 rows, so event times are shifted
# forward by at least this offset before windowing.
_EVENT_TIME_OFFSET = 2_000 * 366 * DAY


class LateMessages:
    """Maintains monthly message counts, including late messages, and a separate late count.

    A message is late if it trails the maximum event time of all earlier batches by more than the
    allowed lateness. That maximum is stored in the table, so it is committed with the counts.
    """

    def __init__(self, store: Store, allowed_lateness: timedelta = LATENESS_ALLOWANCE):
        schema = "month string, count bigint, late_count bigint, newest timestamp"
        self._table = store.keyed_table(
            "late_messages", schema, ["month"], {"newest": "max"}
        )
        self._allowance = allowed_lateness

    def start(self, messages: DataFrame, runner: StreamRunner) -> StreamingQuery:
        return runner.start("late_messages", messages.select("sent_at"), self.add)

    def add(self, messages: DataFrame, batch: Batch) -> None:
        previous_max_event_time = self._table.read().agg(F.max("newest")).scalar()
        is_late = micros_between("sent_at", previous_max_event_time) > to_micros(
            self._allowance
        )
        increments_df = (
            messages.withColumn("is_late", is_late)
            .groupBy(utc_month("sent_at").alias("month"))
            .agg(
                F.count("*").alias("count"),
                F.count_if("is_late").alias("late_count"),
                F.max("sent_at").alias("newest"),
            )
        )
        self._table.add(increments_df, batch)

    def read(self) -> DataFrame:
        return self._table.read().drop("newest")


class WindowedActivity:
    """Counts messages per server in tumbling windows, watermarked by the allowed lateness.

    Once the watermark passes a window, its state is evicted, its count is final, and any further
    messages for it are dropped.
    """

    def __init__(
        self,
        store: Store,
        window_duration: timedelta = 10 * MINUTE,
        allowed_lateness: timedelta = LATENESS_ALLOWANCE,
    ):
        schema = "server_id string, window_start timestamp, count bigint"
        self._table = store.keyed_table(
            "window_counts", schema, ["server_id", "window_start"]
        )
        self._length = window_duration
        self._allowance = allowed_lateness

    def start(self, messages: DataFrame, runner: StreamRunner) -> StreamingQuery:
        aligned_offset = (_EVENT_TIME_OFFSET // self._length + 1) * self._length
        totals_df = (
            messages.filter(all_non_empty("server_id") & F.col("sent_at").isNotNull())
            .withColumn("sent_at", shift_timestamp("sent_at", aligned_offset))
            .withWatermark("sent_at", f"{to_micros(self._allowance)} microseconds")
            .groupBy(
                "server_id",
                F.window("sent_at", f"{to_micros(self._length)} microseconds"),
            )
            .count()
            .select(
                "server_id",
                shift_timestamp("window.start", -aligned_offset).alias("window_start"),
                "count",
            )
        )
        return runner.start_aggregation(
            "window_counts", totals_df, self._table.upsert, _CURRENT_WATERMARK_CONF
        )

    def read(self) -> DataFrame:
        return self._table.read()
