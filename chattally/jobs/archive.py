"""The message archive table, partitioned by month."""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattally.functions.times import utc_month
from chattally.jobs.count_tables import CountTables
from chattally.operators.joins import null_safe_join
from chattally.operators.payloads import decode
from chattally.operators.reconcile import count_expected_copies, find_missing_copies
from chattally.schemas import LOG_POSITION_COLUMNS, MESSAGE_COLUMNS
from chattally.sources.store import Store
from chattally.sources.tables import Batch
from chattally.workspace import materialize, temporary_folder

logger = logging.getLogger(__name__)


class Archive:
    """A table of decoded messages with their ``month`` and, where available, their log position.

    Each output file contains at most ``max_file_rows`` rows.
    """

    def __init__(self, store: Store, max_file_rows: int = 500_000):
        self._table = store.archive(max_file_rows)
        self._max_file_rows = max_file_rows
        self._erasure = store.table(
            "erasure", "table_name string, count_key string, count bigint"
        )

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        """Read all messages. Filtering on ``month`` enables partition pruning."""
        return self._table.read()

    def append(self, messages: DataFrame, batch: Batch | None = None) -> None:
        """Append messages, assigning the next ``batch_no`` if that column is missing."""
        defaults = dict.fromkeys(LOG_POSITION_COLUMNS, F.lit(None).cast("bigint"))
        defaults["batch_no"] = F.lit(self._table.version())
        missing = {
            name: value
            for name, value in defaults.items()
            if name not in messages.columns
        }
        output_df = messages.withColumns({**missing, "month": utc_month("sent_at")})
        self._table.append(
            _rebalance_by_month(output_df.select(*defaults, *MESSAGE_COLUMNS, "month")),
            batch,
        )

    def append_entries(self, entries: DataFrame, batch: Batch | None = None) -> None:
        """Decode and append log entries. Malformed entries become all-null messages."""
        self.append(decode(entries), batch)

    def compact(self) -> list[str]:
        """Rewrite month partitions whose files are oversized or under half full on average.

        Other partitions are untouched. New files replace the old ones atomically after a row count
        check, so an interrupted run leaves the table unchanged. Returns the obsolete directories
        from earlier runs, which the table's owner is responsible for deleting.
        """
        max_rows = self._max_file_rows
        total_rows = F.sum("count")
        needs_rewrite = (F.max("count") > max_rows) | (
            F.count("*") > 1 + 2 * total_rows / max_rows
        )
        files_df = (
            self.read().select("month", F.input_file_name()).toDF("month", "file")
        )
        file_row_counts = files_df.groupBy("month", "file").count()
        months_df = file_row_counts.groupBy("month").agg(
            F.when(needs_rewrite, total_rows).alias("rows")
        )
        if row_counts := dict(months_df.dropna(subset="rows").collect()):
            compacted_df = _repartition_for_compaction(
                self.read().filter(_month_filter(row_counts)), row_counts, max_rows
            )
            self._table.replace(row_counts, compacted_df, sum(row_counts.values()))
        return self._table.purge()

    def log_coverage(self) -> DataFrame:
        """Return the archived entry count and offset range for each log partition."""
        log_messages = self.read().dropna(subset="log_partition")
        return log_messages.groupBy("log_partition").agg(
            F.count("*").alias("entry_count"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
        )

    def merge_exports(self, exported_df: DataFrame) -> None:
        """Append accepted export records, deduplicating across exports and against the archive.

        Only the month partitions covered by the exports and the null partition are scanned.
        """
        expected_df = materialize(count_expected_copies(exported_df))
        months = [
            row[0]
            for row in expected_df.select(utc_month("sent_at")).distinct().collect()
        ]
        existing_df = self.read().filter(
            F.col("month").isin(months) | F.col("month").isNull()
        )
        self.append(find_missing_copies(expected_df, existing_df))

    def erase(
        self, user_ids: DataFrame, counts: CountTables, stop_words: DataFrame
    ) -> DataFrame:
        """Delete the given users' messages and subtract them from the count tables.

        Returns the changed keys with their ``removed_count`` and ``remaining_count``. Only affected
        month partitions are rewritten, and no active data file retains an erased key.

        The count decrements are persisted first. Replacing the partitions commits the erasure, and
        the next erasure applies any decrements still pending. A failed run can therefore be safely
        followed by any other write, including an erasure of different users.
        """
        decrements = [self._finish_erasure(counts)]
        with temporary_folder(counts.spark) as folder:
            user_ids = materialize(user_ids, folder)
            erased_df = materialize(
                self.read().join(user_ids, "user_id", "left_semi"), folder
            )
            if erased_by_month := dict(erased_df.groupBy("month").count().collect()):
                self._erasure.overwrite(counts.count(erased_df, stop_words))
                affected_df = self.read().filter(_month_filter(erased_by_month))
                retained_df = _rebalance_by_month(
                    affected_df.join(user_ids, "user_id", "left_anti")
                )
                expected_rows = affected_df.count() - sum(erased_by_month.values())
                self._table.replace(
                    erased_by_month, retained_df, expected_rows, self._latest_erasure()
                )
                decrements.append(self._finish_erasure(counts))
        for folder in self._table.purge() + counts.purge() + self._erasure.purge():
            logger.warning(
                "%s has files that are no longer read but may hold erased data", folder
            )
        keys = ["table_name", "count_key"]
        totals = (
            reduce(DataFrame.union, decrements)
            .groupBy(*keys)
            .sum()
            .toDF(*keys, "removed_count")
        )
        remaining_count = F.zeroifnull("count").alias("remaining_count")
        changes = null_safe_join(totals, counts.read(), keys, "left")
        return materialize(changes.select(*totals.columns, remaining_count))

    def _latest_erasure(self) -> Batch:
        return Batch("erased", self._erasure.version())

    def _finish_erasure(self, counts: CountTables) -> DataFrame:
        """Apply the pending decrements if the erasure was committed to the archive.

        Clears the erasure table either way and returns the committed decrements.
        """
        decrements = self._erasure.read().limit(0)
        if self._table.holds(self._latest_erasure()):
            decrements = materialize(self._erasure.read())
            counts.subtract(decrements, self._latest_erasure())
        if self._erasure.exists():
            self._erasure.overwrite(decrements.limit(0))
        return decrements


def _month_filter(months: Collection[str | None]) -> Column:
    in_months = F.col("month").isin([month for month in months if month])
    return in_months | F.col("month").isNull() if None in months else in_months


def _rebalance_by_month(messages: DataFrame) -> DataFrame:
    """Rebalance by month to avoid small files while splitting skewed months across tasks."""
    return messages.hint("rebalance", "month")


def _repartition_for_compaction(
    messages: DataFrame, row_counts: Mapping[str | None, int], max_rows: int
) -> DataFrame:
    """Salt each month into buckets of nearly ``max_rows`` rows, each written by a single task.

    The salt is random rather than hash-based because duplicate rows may span many files.
    """
    num_buckets = {
        month: math.ceil(count / (0.9 * max_rows))
        for month, count in row_counts.items()
    }
    bucket_map = F.map_from_arrays(
        F.lit([month or "" for month in num_buckets]), F.lit([*num_buckets.values()])
    )
    salt = F.floor(F.rand(0) * bucket_map[F.coalesce("month", F.lit(""))])
    return messages.withColumn("part", salt).repartition(
        sum(num_buckets.values()), "month", "part"
    )
