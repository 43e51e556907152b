"""Stream history partitioned by day, so each batch reads only the partitions it needs."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chattally.functions.times import DAY, time_bucket_index
from chattally.sources.files import Folder
from chattally.sources.tables import Batch
from chattally.workspace import NO_SUCCESS_MARKER_OPTIONS

_PARTITION_PREFIX = "day="


class DayPartitionedTable:
    """A table partitioned as ``day=<number>/batch=<name>``, with days numbered from the Unix epoch.

    Each ``day`` partition spans one ``period``. A day suits a live stream, and a month suits a
    multi-year backfill in a few batches. The period must not change for the lifetime of the table.
    """

    def __init__(self, folder: Folder, schema: str, period: timedelta = DAY):
        self._folder = folder
        self._ddl = schema
        self._period = period

    def day_of(self, timestamp: Column | str) -> Column:
        return time_bucket_index(timestamp, self._period)

    def add(self, df: DataFrame, batch: Batch) -> list[int]:
        """Append a batch partitioned by ``day`` and return its partition values.

        Each partition is committed atomically, and a retried batch adds only the missing ones.
        """
        staging_dir = self._folder / f"_{uuid.uuid4().hex}"
        rebalanced = df.to(StructType.fromDDL(f"{self._ddl}, day bigint")).hint(
            "rebalance", "day"
        )
        try:
            rebalanced.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
                staging_dir.path, partitionBy="day"
            )
            partition_names = staging_dir.names(_PARTITION_PREFIX)
            for name in partition_names:
                batch_dir = (self._folder / name).create() / f"batch={batch}"
                if not batch_dir.exists():
                    (staging_dir / name).move_to(batch_dir)
        finally:
            staging_dir.remove()
        return [int(name.removeprefix(_PARTITION_PREFIX)) for name in partition_names]

    def read(self, days: Iterable[int]) -> DataFrame:
        """Read the given days, including the ``batch`` column, without listing other partitions."""
        spark = self._folder.spark
        schema = f"{self._ddl}, day bigint, batch string"
        partition_dirs = (
            self._folder / f"{_PARTITION_PREFIX}{day}" for day in sorted(set(days))
        )
        if paths := [folder.path for folder in partition_dirs if folder.exists()]:
            df = (
                spark.read.schema(schema)
                .option("basePath", self._folder.path)
                .parquet(*paths)
            )
        else:
            df = spark.createDataFrame([], schema).limit(0)
        return df.drop("day")

    def read_before(self, batch: Batch, days: Iterable[int]) -> DataFrame:
        """Read the given days, excluding rows from ``batch`` so a retry sees the same history."""
        return self.read(days).filter(F.col("batch") != str(batch)).drop("batch")
