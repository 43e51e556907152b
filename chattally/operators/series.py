"""Time series operators that avoid processing a hot key's entire history in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chattally.functions.times import HOUR, shift_timestamp, time_bucket_index
from chattally.sources.files import Folder
from chattally.workspace import materialize, materialize_with_metrics

# Row-level windows are partitioned into time slices of this duration.
SLICE_DURATION = 2 * HOUR
# Slices with more rows than this are split. Their size is estimated from a 0.1% sample.
SKEW_THRESHOLD_ROWS = 100_000
_MIN_SAMPLE_ROWS = 100
_MAX_BROADCAST_CELLS = 1_000_000


def fill_gaps(
    series: DataFrame,
    keys: Sequence[str],
    period_col: str,
    start: Callable[[Column], Column] = lambda first: first,
    end: Callable[[Column], Column] = lambda last: last,
) -> DataFrame:
    """Add zero-filled rows for each key's missing periods in the integer ``period_col``.

    ``series`` must have at most one row per key and period. A key's range runs from its first
    period to its last, and ``start`` and ``end`` can extend it. Each row is exploded to fill the
    gap that follows it, which avoids joining a calendar table.
    """
    key_window = Window.partitionBy(*keys).orderBy(period_col)
    period = F.col(period_col)
    fill_start = F.when(
        F.lag(period).over(key_window).isNull(), start(period)
    ).otherwise(period)
    fill_end = F.coalesce(F.lead(period).over(key_window) - 1, end(period))
    measures = [name for name in series.columns if name not in (*keys, period_col)]
    return (
        series.withColumns({"since": fill_start, "until": fill_end})
        .withColumn("step", F.explode(F.sequence("since", "until")))
        .select(
            *keys,
            F.col("step").alias(period_col),
            *(
                F.when(F.col("step") == period, F.col(m)).otherwise(0).alias(m)
                for m in measures
            ),
        )
    )


def time_slice(timestamp: Column | str) -> Column:
    return time_bucket_index(timestamp, SLICE_DURATION)


def time_slices_within(timestamp: Column | str, offset: timedelta) -> Column:
    """Return the slice indexes from ``timestamp`` to ``timestamp + offset``, inclusive.

    ``offset`` may be negative. Replicating a row into all of these slices makes it available to
    every neighbouring row within ``offset``, in that neighbour's own slice.
    """
    return F.sequence(
        time_slice(timestamp), time_slice(shift_timestamp(timestamp, offset))
    )


def in_ordered_parts(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows by ``order`` and add the ascending partition ID as ``part``.

    Partition boundaries are nondeterministic, so the result must be materialized if it is used
    more than once.
    """
    return rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id())


def with_previous_value(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    folder: Folder | None = None,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Deduplicate the rows and add the last preceding non-null ``value`` as ``previous``.

    Rows are grouped by ``keys``, which must not be null, and each group is normally sorted in one
    task. Skewed groups (over ``crowded_rows`` rows, e.g. during a chat raid) are range-partitioned
    instead, and the last value is carried forward across partition boundaries. Both strategies
    give the same result, so an estimated group size is enough to choose between them.
    """

    def get_previous_non_null(column: Column, window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(column, ignorenulls=True).over(preceding_window)

    def process_unskewed(df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        distinct_rows = df.repartition(*keys).distinct()
        return distinct_rows.withColumn(
            "previous", get_previous_non_null(value, key_window)
        )

    sample_fraction = min(1.0, _MIN_SAMPLE_ROWS / crowded_rows)
    sample_counts = rows.sample(sample_fraction, seed=0).groupBy(*keys).count()
    skewed_keys, metrics = materialize_with_metrics(
        sample_counts.filter(F.col("count") > crowded_rows * sample_fraction),
        folder,
        cells=F.count("*"),
    )
    if not metrics["cells"]:
        return process_unskewed(rows)

    if metrics["cells"] <= _MAX_BROADCAST_CELLS:
        skewed_keys = F.broadcast(skewed_keys)
    skewed_rows = rows.distinct().join(skewed_keys, list(keys), "left_semi")
    partition_window = Window.partitionBy(*keys, "part").orderBy(*order)
    partitioned_rows = materialize(
        in_ordered_parts(skewed_rows, [*keys, *order])
        .withColumn("previous", get_previous_non_null(value, partition_window))
        .withColumn("is_last", F.lead("part").over(partition_window).isNull()),
        folder,
    )
    carryover = get_previous_non_null(
        F.coalesce(value, "previous"), Window.partitionBy(*keys).orderBy("part")
    )
    carryovers = partitioned_rows.filter("is_last").select(
        *keys, "part", carryover.alias("carried")
    )
    return process_unskewed(
        rows.join(skewed_keys, list(keys), "left_anti")
    ).unionByName(
        partitioned_rows.join(carryovers, [*keys, "part"]).select(
            *rows.columns, F.coalesce("previous", "carried").alias("previous")
        )
    )
