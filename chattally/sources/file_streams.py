"""Shared configuration for streaming file sources."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a recursive, oldest-first file stream reader with bounded micro-batches.

    By default Spark skips files more than a week older than the newest one, which would silently
    drop late-arriving exports. ``maxFileAge`` is raised to effectively disable that limit.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if max_files is not None:
        return reader.option("maxFilesPerTrigger", max_files)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)


def normalize_file_uri(uri: Column | str) -> Column:
    """Strip the scheme from a URI, since Spark reports both ``file:/a`` and ``file:///a``."""
    return F.regexp_replace(uri, "^[^:/]+:/+", "/")
