"""Materialization of intermediate results to survive executor loss, and other job utilities."""

from __future__ import annotations

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chattally.sources.files import Folder

# Skip the _SUCCESS marker for output that is only read after the write has returned.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> Folder:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder. On a cluster that would be a different
    folder on every machine, so there the setting is required.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chattally-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def scratch_folder(spark: SparkSession) -> Folder:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    folder = _create_unique_folder(spark)
    folder.remove_at_exit()
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a new subfolder of the shared folder and delete it when the block exits."""
    folder = _create_unique_folder(spark)
    try:
        yield folder
    finally:
        folder.remove()


def materialize(rows: DataFrame, parent_folder: Folder | None = None) -> DataFrame:
    """Write ``rows`` to Parquet, in a scratch folder by default, and read them back.

    This truncates the lineage and gives the planner accurate size statistics, so that a join
    broadcasts the data only if it is small and can split skewed keys otherwise.
    """
    spark = rows.sparkSession
    folder = (
        parent_folder / uuid.uuid4().hex if parent_folder else scratch_folder(spark)
    )
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(folder.path, mode="append")
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_with_metrics(
    rows: DataFrame, parent_folder: Folder | None = None, **measures: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return aggregate metrics observed during the write."""
    if not measures:
        return materialize(rows, parent_folder), {}
    observation = Observation()
    observed_df = rows.observe(
        observation, *(c.alias(name) for name, c in measures.items())
    )
    return materialize(observed_df, parent_folder), observation.get


class IterationCheckpointer:
    """Checkpoints each iteration of a loop so that earlier iterations are never recomputed.

    An iteration may depend on the previous checkpoint. Older checkpoints are deleted.
    """

    def __init__(self, spark: SparkSession):
        self._folder = scratch_folder(spark)
        self._saved = 0

    def save(self, rows: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
        """Write the next checkpoint and return it with the metrics observed during the write."""
        result = materialize_with_metrics(
            rows, self._folder / str(self._saved), **measures
        )
        if self._saved >= 2:
            (self._folder / str(self._saved - 2)).remove()
        self._saved += 1
        return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` cached for the actions inside the block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def force_evaluation(rows: DataFrame) -> None:
    """Execute a plan only for its side effects, such as populating a cache."""
    rows.write.format("noop").mode("append").save()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent Spark actions concurrently; return their results or propagate a failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def single_row_df(spark: SparkSession, **values) -> DataFrame:
    """Build a single-row DataFrame of literals in the JVM, without starting a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        *(F.lit(v).alias(name) for name, v in values.items())
    )


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to Python workers, once per SparkContext.

    Skipped when running from an archive, which has already been distributed.
    """
    package_dir = Path(__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = scratch_folder(spark) / f"{package_dir.name}-workers.zip"
    zip_path.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri())
    _contexts_with_library.add(spark.sparkContext)


def _create_unique_folder(spark: SparkSession) -> Folder:
    return (shared_folder(spark) / f"chattally-{uuid.uuid4().hex}").create()
