"""Reader for a dataset directory containing one Parquet table per input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chattally import schemas
from chattally.sources.file_streams import file_stream_reader
from chattally.sources.files import Folder
from chattally.sources.log import FileLog
from chattally.sources.store import Store


class Dataset:
    """Reads ``<path>/<table>.parquet``, a file or directory, with the table's declared schema.

    ``path`` may also be the root of a ``Store``, in which case its archive, members and stop words
    are read in place.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, str(path))
        self._store = Store(spark, path)

    @property
    def messages(self) -> DataFrame:
        """The archive of decoded messages."""
        return self._read(
            "messages", schemas.DELIVERED_MESSAGE_SCHEMA, self._store.archive
        )

    @property
    def message_stream(self) -> DataFrame:
        """The archive as a streaming DataFrame, read in place."""
        reader = file_stream_reader(self._spark).schema(
            schemas.DELIVERED_MESSAGE_SCHEMA
        )
        return reader.parquet(self._table("messages").path)

    @property
    def log(self) -> FileLog:
        """The raw entries of the message topic, as received by a consumer."""
        return FileLog(self._table("message_log"))

    @property
    def export_records(self) -> DataFrame:
        """CSV message exports, one row per record."""
        return self._read("export_records", schemas.EXPORT_RECORD_SCHEMA)

    @property
    def legacy_exports(self) -> DataFrame:
        """Exports in the legacy dialect, one row per file."""
        return self._read("legacy_exports", schemas.EXPORT_FILE_SCHEMA)

    @property
    def members(self) -> DataFrame:
        """The most recently loaded member directory."""
        return self._read("members", schemas.MEMBER_SCHEMA, self._store.members)

    @property
    def member_lines(self) -> DataFrame:
        """A newer export of the member directory, one row per line."""
        return self._read("member_lines", schemas.MEMBER_LINE_SCHEMA)

    @property
    def stop_words(self) -> DataFrame:
        """The stop word list, one row per line."""
        return self._read(
            "stop_words", schemas.STOP_WORD_SCHEMA, self._store.stop_words
        )

    def _table(self, name: str) -> Folder:
        return self._folder / f"{name}.parquet"

    def _read(
        self, name: str, schema: str, get_stored_table: Callable | None = None
    ) -> DataFrame:
        table = self._table(name)
        if get_stored_table and not table.exists() and get_stored_table().exists():
            return get_stored_table().read().to(StructType.fromDDL(schema))
        return self._spark.read.schema(schema).parquet(table.path)
