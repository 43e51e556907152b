"""Keyed tables backed by Delta Lake, for clusters where it is available."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chattally.sources.files import Folder
from chattally.sources.tables import Batch
from chattally.workspace import cached, force_evaluation, session_settings

_MERGE_EXPRESSIONS = {
    "sum": "stored.{0} + incoming.{0}",
    "min": "least(stored.{0}, incoming.{0})",
    "max": "greatest(stored.{0}, incoming.{0})",
}
_SESSION_LOCKS: WeakKeyDictionary[SparkSession, Lock] = WeakKeyDictionary()


class DeltaKeyedTable:
    """Implements the ``KeyedTable`` operations with Delta writes and ``MERGE`` statements."""

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        combine: Mapping[str, str] | None = None,
    ):
        self.folder = folder
        self.keys = list(keys)
        self._schema = StructType.fromDDL(schema)
        self._combine = combine or {}

    def exists(self) -> bool:
        return is_delta_table(self.folder)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.folder.spark.createDataFrame([], self._schema).limit(0)
        return self.folder.spark.read.format("delta").load(self.folder.path)

    def overwrite(self, df: DataFrame, batch: Batch | None = None) -> None:
        with _idempotent_write(df.sparkSession, batch):
            df.to(self._schema).write.format("delta").mode("overwrite").save(
                self.folder.path
            )

    def purge(self) -> list[str]:
        """Return the table path. Obsolete files remain there until the owner runs ``VACUUM``."""
        return [self.folder.path]

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> None:
        if "is_deleted" not in df.columns:
            df = df.withColumn("is_deleted", F.lit(False))
        self._merge(df, {name: f"incoming.{name}" for name in self._values}, batch)

    def add(self, df: DataFrame, batch: Batch | None = None) -> None:
        updates = {
            c: _MERGE_EXPRESSIONS[self._combine.get(c, "sum")].format(c)
            for c in self._values
        }
        self._merge(df.withColumn("is_deleted", F.lit(False)), updates, batch)

    @property
    def _values(self) -> list[str]:
        return [name for name in self._schema.names if name not in self.keys]

    def _merge(
        self, df: DataFrame, updates: Mapping[str, str], batch: Batch | None
    ) -> None:
        if not self.exists():
            self.overwrite(df.filter(~F.col("is_deleted")), batch)
            return
        merge_sql = build_merge_sql(f"delta.`{self.folder.path}`", self.keys, updates)
        with cached(df), _idempotent_write(df.sparkSession, batch):
            # The batch must be evaluated to commit streaming state, even if Delta skips the write.
            force_evaluation(df)
            df.sparkSession.sql(merge_sql, rows=df)


def is_delta_table(folder: Folder) -> bool:
    return bool((folder / "_delta_log").names("0"))


def build_merge_sql(table: str, keys: Sequence[str], updates: Mapping[str, str]) -> str:
    """Build a null-safe ``MERGE`` into ``table``, with a ``{rows}`` placeholder as the source."""
    columns = [*keys, *updates]
    return f"""
        MERGE INTO {table} AS stored USING {{rows}} AS incoming
        ON {" AND ".join(f"stored.{key} <=> incoming.{key}" for key in keys)}
        WHEN MATCHED AND incoming.is_deleted THEN DELETE
        WHEN MATCHED THEN UPDATE SET {", ".join(f"{c} = {value}" for c, value in updates.items())}
        WHEN NOT MATCHED AND NOT incoming.is_deleted THEN
            INSERT ({", ".join(columns)}) VALUES ({", ".join(f"incoming.{c}" for c in columns)})
    """


@contextmanager
def _idempotent_write(spark: SparkSession, batch: Batch | None) -> Iterator[None]:
    """Make Delta Lake skip the enclosed write if the batch is already committed.

    The transaction ID is set in the session config, so threads sharing a session use a lock.
    """
    settings = {}
    if batch is not None:
        settings["spark.databricks.delta.write.txnAppId"] = batch.writer
        settings["spark.databricks.delta.write.txnVersion"] = str(batch.number)
    with _SESSION_LOCKS.setdefault(spark, Lock()), session_settings(spark, settings):
        yield
