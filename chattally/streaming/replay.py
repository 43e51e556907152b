"""Replay stored rows through a streaming job in their original batches (deliveries).

Whether a message is late depends on what arrived before it, so rebuilding a table that tracks
lateness from the archive requires the original batch boundaries, not just the original rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattally.sources.files import Folder
from chattally.streaming.runner import StreamRunner, stopping
from chattally.workspace import scratch_folder, temporary_folder

_PARTITION_PREFIX = "delivery="
# One task may write most of a delivery. Small row groups let many tasks read it in parallel.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 2 * 1024 * 1024}


class StagedDeliveries:
    """Partitions rows by delivery number in one parallel write and stages them for an inbox folder.

    A delivery is a folder of any number of files. It is moved into the inbox atomically, so a
    stream never sees a partial delivery.
    """

    def __init__(self, rows: DataFrame, delivery: Column, folder: Folder):
        self.inbox = (folder / "inbox").create()
        self._waiting = folder / "waiting"
        self._schema = rows.schema
        deliveries_df = rows.withColumn("delivery", delivery.cast("bigint"))
        deliveries_df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
            self._waiting.path, partitionBy="delivery"
        )

    def waiting(self) -> list[int]:
        """Return the sorted numbers of the non-empty deliveries that are still staged."""
        return sorted(
            int(name.removeprefix(_PARTITION_PREFIX))
            for name in self._waiting.names(_PARTITION_PREFIX)
        )

    def release(self, delivery_no: int) -> None:
        """Move a staged delivery into the inbox. This is a no-op for an empty delivery."""
        partition_folder = self._waiting / f"{_PARTITION_PREFIX}{delivery_no}"
        if partition_folder.exists():
            partition_folder.move_to(self.inbox / str(delivery_no))

    def stream(self) -> DataFrame:
        """Read the inbox as a stream that processes all available files in one micro-batch."""
        reader = self.inbox.spark.readStream.schema(self._schema)
        return reader.parquet(self.inbox.path, recursiveFileLookup=True)

    def feed(self, query: StreamingQuery) -> None:
        """Release the staged deliveries to a running query, one per micro-batch, then stop it."""
        with stopping([query]):
            query.processAllAvailable()
            for delivery_no in self.waiting():
                self.release(delivery_no)
                query.processAllAvailable()


@contextmanager
def deliveries_of(rows: DataFrame, delivery: Column) -> Iterator[StagedDeliveries]:
    """Yield ``StagedDeliveries`` backed by a temporary folder that is deleted on exit."""
    with temporary_folder(rows.sparkSession) as folder:
        yield StagedDeliveries(rows, delivery, folder)


def replay_runner(spark: SparkSession) -> StreamRunner:
    """Create a runner with a fresh checkpoint folder that triggers as soon as data arrives."""
    return StreamRunner(scratch_folder(spark), interval="0 seconds")


def replay(
    messages: DataFrame,
    start_query: Callable[[DataFrame, StreamRunner], StreamingQuery],
) -> None:
    """Replay archived messages through a streaming query, one micro-batch per ``batch_no``."""
    with deliveries_of(messages, F.col("batch_no")) as deliveries:
        deliveries.feed(
            start_query(deliveries.stream(), replay_runner(messages.sparkSession))
        )
