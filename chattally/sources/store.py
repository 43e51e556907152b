"""Access to the tables stored under a root folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from chattally.schemas import (
    DELIVERED_MESSAGE_SCHEMA,
    LOG_POSITION_SCHEMA,
    MEMBER_SCHEMA,
    STOP_WORD_SCHEMA,
)
from chattally.sources.delta import DeltaKeyedTable, is_delta_table
from chattally.sources.files import Folder
from chattally.sources.tables import AppendTable, KeyedTable, PartitionedTable

KEYED_FORMATS = {"parquet": KeyedTable, "delta": DeltaKeyedTable}


class Store:
    """Opens tables by name. Keyed tables use ``keyed_format``; all others use Parquet."""

    def __init__(self, spark: SparkSession, path: str, keyed_format: str = "parquet"):
        self.spark = spark
        self.folder = Folder(spark, str(path))
        self._keyed_table = KEYED_FORMATS[keyed_format]

    def table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.folder / name, schema)

    def keyed_table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        combine: Mapping[str, str] | None = None,
    ) -> KeyedTable | DeltaKeyedTable:
        """Open a keyed table. Existing Delta tables use Delta regardless of ``keyed_format``."""
        folder = self.folder / name
        table_cls = DeltaKeyedTable if is_delta_table(folder) else self._keyed_table
        return table_cls(folder, schema, keys, combine)

    def archive(self, max_file_rows: int | None = None) -> PartitionedTable:
        """Open the archive of decoded messages, partitioned by ``month``.

        Rows include delivery metadata and, where available, the log position.
        """
        schema = f"{LOG_POSITION_SCHEMA}, {DELIVERED_MESSAGE_SCHEMA}, month string"
        return PartitionedTable(self.folder / "archive", schema, "month", max_file_rows)

    def members(self) -> KeyedTable:
        """Open the member directory, which has one row per member."""
        return self.keyed_table("members", MEMBER_SCHEMA, ["member_id"])

    def stop_words(self) -> AppendTable:
        """Open the stop word list most recently applied to the word table."""
        return self.table("stop_words", STOP_WORD_SCHEMA)

    def new_model_path(self, name: str) -> str:
        """Return the path for the next version of a model. Earlier versions are retained."""
        versions = (
            int(version)
            for version in (self.folder / name).names()
            if version.isdigit()
        )
        return (self.folder / name / str(max(versions, default=0) + 1)).path
