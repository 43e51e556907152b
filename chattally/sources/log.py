"""The message log: keyless JSON entries in a Kafka topic or in a folder.

Both backends accept rows with a ``payload`` and an optional ``origin``. Both return
``(log_partition, log_offset, appended_at, payload)``, starting at the earliest entry.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally.schemas import LOG_ENTRY_SCHEMA
from chattally.sources.file_streams import file_stream_reader, normalize_file_uri
from chattally.sources.files import Folder
from chattally.sources.tables import AppendTable, Batch

_KAFKA_SCHEME = "kafka://"
_STORED_ENTRY_SCHEMA = f"{LOG_ENTRY_SCHEMA}, origin string"
# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33
_BATCH_ENTRIES_PER_CORE = 2_000_000


class FileLog:
    """A Parquet-backed log, for deployments without a broker and for stored topic dumps."""

    def __init__(self, folder: Folder, max_file_entries: int = 1_000_000):
        self._folder = folder
        self._table = AppendTable(
            folder, _STORED_ENTRY_SCHEMA, max_file_rows=max_file_entries
        )

    def exists(self) -> bool:
        """Return whether anything has been published to the log."""
        return self._table.exists()

    def publish(self, entries: DataFrame, batch: Batch | None = None) -> None:
        """Append the entries atomically, skipping a batch that is already committed."""
        row_index = F.monotonically_increasing_id() % _ROWS_PER_TASK
        entries_with_offsets = _with_origin(entries).withColumns(
            {
                "log_partition": F.spark_partition_id(),
                "log_offset": row_index + self._table.version() * _ROWS_PER_TASK,
                "appended_at": F.current_timestamp(),
            }
        )
        self._table.append(entries_with_offsets, batch)

    def read(self) -> DataFrame:
        """Read all published entries, including their ``origin``."""
        reader = self._folder.spark.read.schema(_STORED_ENTRY_SCHEMA)
        return reader.parquet(self._folder.path, recursiveFileLookup=True)

    def file_lengths(self) -> dict[str, int]:
        """Return the entry count of each non-empty file, keyed by ``normalize_file_uri`` path."""
        file_counts = (
            self.read().groupBy(F.col("_metadata.file_path").alias("file")).count()
        )
        return dict(file_counts.select(normalize_file_uri("file"), "count").collect())

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read entries from the given files, setting ``origin`` to each entry's file path."""
        file_path = normalize_file_uri("_metadata.file_path")
        return (
            self.read()
            .filter(file_path.isin(list(files)))
            .withColumn("origin", file_path)
        )

    def stream(
        self, max_entries: int | None = None, without: Collection[str] = ()
    ) -> DataFrame:
        """Stream the log in micro-batches of up to ``max_entries``, but at least one whole file.

        Files listed in ``without`` are skipped and never opened by the stream.
        """
        max_files = None
        if max_entries is not None:
            counts = (
                count
                for path, count in self.file_lengths().items()
                if path not in without
            )
            max_files = max(1, max_entries // max(counts, default=1))
        reader = file_stream_reader(self._folder.spark, max_files)
        entries = reader.schema(LOG_ENTRY_SCHEMA).parquet(self._folder.path)
        if not without:
            return entries
        return entries.filter(
            ~normalize_file_uri("_metadata.file_path").isin(list(without))
        )


class KafkaLog:
    """A log backed by a Kafka topic. Requires Spark's Kafka connector on the cluster."""

    def __init__(self, spark: SparkSession, servers: str, topic: str):
        self._spark = spark
        self._servers = {"kafka.bootstrap.servers": servers}
        self._topic = topic

    def publish(self, entries: DataFrame, batch: Batch | None = None) -> None:
        """Publish entries with at-least-once delivery, as Kafka cannot deduplicate by ``batch``."""
        to_kafka_records(entries).write.save(
            format="kafka", topic=self._topic, **self._servers
        )

    def read(self) -> DataFrame:
        """Read all published entries, including their ``origin``."""
        return from_kafka_records(
            self._spark.read.load(format="kafka", **self.subscription())
        )

    def stream(self, max_entries: int | None = None) -> DataFrame:
        """Stream up to ``max_entries`` per micro-batch. The default scales with the core count."""
        cores = self._spark.sparkContext.defaultParallelism
        rate_limit = {
            "maxOffsetsPerTrigger": max_entries or cores * _BATCH_ENTRIES_PER_CORE
        }
        records = self._spark.readStream.load(
            format="kafka", **self.subscription(), **rate_limit
        )
        return from_kafka_records(records).drop("origin")

    def subscription(self) -> dict:
        """Return Kafka reader options that use all cores, even for a single-partition topic."""
        return self._servers | {
            "subscribe": self._topic,
            "startingOffsets": "earliest",
            "includeHeaders": True,
            "minPartitions": self._spark.sparkContext.defaultParallelism,
        }


MessageLog = FileLog | KafkaLog


def open_log(spark: SparkSession, location: str) -> MessageLog:
    """Open the log at ``location``: a ``kafka://host:port[,host:port]/topic`` URI or a folder."""
    if not location.startswith(_KAFKA_SCHEME):
        return FileLog(Folder(spark, location))
    servers, _, topic = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected kafka://host:port/topic, got {location!r}")
    return KafkaLog(spark, servers, topic)


def to_kafka_records(entries: DataFrame) -> DataFrame:
    """Convert log entries to keyless Kafka records, with the origin in a header."""
    header = F.struct(
        F.lit("origin").alias("key"), F.col("origin").cast("binary").alias("value")
    )
    return _with_origin(entries).select(
        F.col("payload").alias("value"), F.array(header).alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to log entries."""
    origin_headers = F.filter("headers", lambda header: header["key"] == "origin")
    return records.select(
        F.col("partition").cast("bigint").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").alias("payload"),
        F.get(origin_headers, 0)["value"].cast("string").alias("origin"),
    )


def _with_origin(entries: DataFrame) -> DataFrame:
    origin = F.col("origin") if "origin" in entries.columns else F.lit(None)
    return entries.select("payload", origin.cast("string").alias("origin"))
