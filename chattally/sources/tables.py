"""Parquet tables with idempotent batch appends and merges.

Every write is staged in a hidden folder and committed by renaming it to
``write=<number>.<kind>.<batch>``. Readers therefore never see a partial write, and a batch replayed
after a crash is detected by its folder name. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chattally.operators.merges import upsert_increments, upsert_rows
from chattally.sources.files import Folder
from chattally.workspace import NO_SUCCESS_MARKER_OPTIONS, force_evaluation

_PREFIX, _HIDDEN = "write=", "_unfinished-"
_MAX_MERGES = 256
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Batch(NamedTuple):
    """Identifies a batch that must be committed to a table at most once."""

    writer: str
    number: int

    def __str__(self) -> str:
        return f"{self.writer}-{self.number}"


class _Commit(NamedTuple):
    number: int
    kind: str
    batch: str

    @property
    def name(self) -> str:
        return f"{_PREFIX}{self.number:010d}.{self.kind}.{self.batch}"


class _Table:
    """Base class for tables of numbered commits. The latest full commit is the base snapshot."""

    def __init__(
        self,
        folder: Folder,
        schema: str,
        partition_by: str | None = None,
        max_file_rows: int | None = None,
    ):
        self.folder = folder
        self._ddl = schema
        self._schema = StructType.fromDDL(schema)
        self._partition_by = partition_by
        self._options = NO_SUCCESS_MARKER_OPTIONS | (
            {"maxRecordsPerFile": max_file_rows} if max_file_rows else {}
        )
        self._own_writes: set[_Commit] = set()

    def exists(self) -> bool:
        return bool(self._writes())

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return max((commit.number for commit in self._writes()), default=0)

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the batch is already committed."""
        return batch is not None and any(
            commit.batch == str(batch) for commit in self._writes()
        )

    def overwrite(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with ``df``, retaining the previous snapshot for active readers."""
        previous_commits = self._current_writes()
        if self._write(df.to(self._schema), "full", batch) and previous_commits:
            self._remove_own_writes(before=previous_commits[0].number)

    def purge(self) -> list[str]:
        """Delete obsolete data written by this instance.

        Returns the obsolete and uncommitted folders from earlier runs, for their owner to remove.
        """
        active_commits = self._current_writes()
        if active_commits:
            self._remove_own_writes(before=active_commits[0].number)
        obsolete_names = [
            commit.name for commit in self._writes() if commit not in active_commits
        ]
        return [
            (self.folder / name).path
            for name in obsolete_names + self.folder.names(_HIDDEN)
        ]

    def _write(
        self,
        df: DataFrame,
        kind: str,
        batch: Batch | None,
        pre_commit: Callable[[Folder], None] = lambda staging: None,
    ) -> bool:
        if self.holds(batch):
            return False
        attempt_id = uuid.uuid4().hex
        staging = self.folder / f"{_HIDDEN}{attempt_id}"
        try:
            df.write.options(**self._options).parquet(
                staging.path, partitionBy=self._partition_by
            )
            pre_commit(staging)
            commit = _Commit(self.version() + 1, kind, str(batch or attempt_id))
            staging.move_to(self.folder / commit.name)
        except Exception:
            staging.remove()
            raise
        self._own_writes.add(commit)
        return True

    def _writes(self) -> list[_Commit]:
        name_parts = (
            name.removeprefix(_PREFIX).split(".", 2)
            for name in self.folder.names(_PREFIX)
        )
        return [_Commit(int(number), kind, batch) for number, kind, batch in name_parts]

    def _current_writes(self) -> list[_Commit]:
        commits = self._writes()
        base_index = max(
            (i for i, commit in enumerate(commits) if commit.kind == "full"), default=0
        )
        return commits[base_index:]

    def _remove_own_writes(self, before: int) -> None:
        for commit in [commit for commit in self._own_writes if commit.number < before]:
            (self.folder / commit.name).remove()
            self._own_writes.remove(commit)

    def _scan(self, commits: Sequence[_Commit], **extra_columns: str) -> DataFrame:
        return self._scan_folders(
            [self.folder / commit.name for commit in commits], **extra_columns
        )

    def _scan_folders(
        self, folders: Sequence[Folder], **extra_columns: str
    ) -> DataFrame:
        spark = self.folder.spark
        if not folders:
            return spark.createDataFrame([], self._schema).limit(0)
        schema = ", ".join(
            [self._ddl, *(f"{c} {dtype}" for c, dtype in extra_columns.items())]
        )
        paths = [folder.path for folder in folders]
        df = (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        return df.select(*self._schema.names, *extra_columns)


class AppendTable(_Table):
    """An appendable table without a primary key."""

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if the table does not exist."""
        return self._scan(self._current_writes())

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        self._write(df.to(self._schema), "append", batch)


class PartitionedTable(AppendTable):
    """A table without a primary key that supports overwriting individual partitions."""

    def read(self) -> DataFrame:
        return self._scan_folders(self._live_and_replaced()[0])

    def replace(
        self,
        partitions: Collection[str | None],
        df: DataFrame,
        size: int,
        batch: Batch | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``. Fails unless exactly ``size`` rows are written."""

        def pre_commit(staging: Folder) -> None:
            row_count = (
                self.folder.spark.read.schema(self._schema)
                .parquet(staging.path)
                .count()
            )
            if row_count != size:
                raise RuntimeError(f"{row_count} rows were written instead of {size}")
            for value in partitions:
                (staging / f"{self._partition_by}={value or _NULL_PARTITION}").create()

        self._write(df.to(self._schema), "replace", batch, pre_commit)

    def purge(self) -> list[str]:
        remaining_paths = super().purge()
        for commit, folder in self._live_and_replaced()[1]:
            if commit in self._own_writes:
                folder.remove()
            else:
                remaining_paths.append(folder.path)
        return remaining_paths

    def _live_and_replaced(self) -> tuple[list[Folder], list[tuple[_Commit, Folder]]]:
        active, obsolete, overwritten = [], [], set()
        for commit in reversed(self._current_writes()):
            folder, is_replace = self.folder / commit.name, commit.kind == "replace"
            names = set(
                folder.names(f"{self._partition_by}=")
                if overwritten or is_replace
                else ()
            )
            active += (
                [folder / name for name in sorted(names - overwritten)]
                if overwritten
                else [folder]
            )
            obsolete += [
                (commit, folder / name) for name in sorted(names & overwritten)
            ]
            if is_replace:
                overwritten |= names
        return active, obsolete


class KeyedTable(_Table):
    """A merge-on-read table with one row per key and null-safe key matching.

    A merge writes only the incoming rows, so its cost scales with the batch rather than the table;
    ``read`` applies the changes. Every ``compact_every`` merges, the table is compacted if the
    pending merges total at least half the base snapshot's size or are too many to read quickly.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        combine: Mapping[str, str] | None = None,
        compact_every: int = 16,
    ):
        super().__init__(folder, schema)
        self.keys = list(keys)
        self._combine = combine or {}
        self._compact_every = compact_every

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if the table does not exist."""
        commits = self._current_writes()
        df = self._scan(commits[:1])
        for kind, group in groupby(commits[1:], key=lambda commit: commit.kind):
            if kind == "add":
                df = upsert_increments(
                    df, self._scan(list(group)), self.keys, self._combine
                )
            else:
                df = upsert_rows(df, self._latest_changes(list(group)), self.keys)
        return df

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Update matching rows and insert new ones, creating the table if it does not exist.

        Keys must be unique in ``df``. A true value in the optional ``is_deleted`` column deletes
        the key instead.
        """
        if "is_deleted" not in df.columns:
            df = df.withColumn("is_deleted", F.lit(False))
        if self.exists():
            changes = df.to(StructType.fromDDL(f"{self._ddl}, is_deleted boolean"))
            self._merge(changes, "upsert", batch)
        else:
            self.overwrite(df.filter(~F.col("is_deleted")), batch)

    def add(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Increment matching rows and insert new ones, creating the table if it does not exist.

        Keys must be unique in ``df``.
        """
        if self.exists():
            self._merge(df.to(self._schema), "add", batch)
        else:
            self.overwrite(df, batch)

    def _merge(self, df: DataFrame, kind: str, batch: Batch | None) -> None:
        if not self._write(df, kind, batch):
            # A replayed batch must still be evaluated to commit streaming state.
            force_evaluation(df)
            return
        base, *merges = (self.folder / commit.name for commit in self._current_writes())
        if len(merges) % self._compact_every:
            return
        if (
            len(merges) >= _MAX_MERGES
            or 2 * sum(merge.size() for merge in merges) >= base.size()
        ):
            self.overwrite(self.read().hint("rebalance"))

    def _latest_changes(self, commits: Sequence[_Commit]) -> DataFrame:
        changes = self._scan(commits, is_deleted="boolean", write="string")
        if len(commits) == 1:
            return changes
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("write"))
        )
        return changes.withColumn("age", recency_rank).filter(F.col("age") == 1)
