"""Helpers for running NumPy code on Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chattally.workspace import ship_library

# Processing uses tens of bytes of memory per byte of text, so Spark's default batch is too large.
BATCH_SIZE_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 2 * 2**20


def make_arrow_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Wrap ``func``, which operates on Arrow arrays, in a UDF that Spark evaluates once per row.

    The UDF is marked nondeterministic because Spark would otherwise inline it into every filter
    and column that uses its result.
    """

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for arrays in batches:
            yield func(*arrays) if isinstance(arrays, tuple) else func(arrays)
        # Workers are reused, so the Arrow and NumPy allocators would each retain their peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    prepare_workers(spark)
    return F.arrow_udf(process_batches, return_type).asNondeterministic()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to Python workers and cap the Arrow batch size unless it is already set."""
    if spark.conf.get(BATCH_SIZE_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_SIZE_CONFIG_KEY, MAX_BATCH_BYTES)
    ship_library(spark)


def sanitize_utf8(text_col: str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text_col), F.lit(""))


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and their n + 1 boundary offsets."""
    strings = pc.fill_null(strings.cast(pa.large_binary()), b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``flatten_strings``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of ``lists`` and their n + 1 boundary offsets."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_by_offsets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Split ``values`` into the slices between consecutive offsets."""
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def permute_hashes(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a bijective hash to uint64 values, giving a different ordering for each seed."""
    # Constants from the SplitMix64 generator.
    values = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
