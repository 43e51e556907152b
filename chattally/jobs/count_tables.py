"""The word, month and user count tables, and the batch jobs that maintain them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.operators import counts
from chattally.operators.counts import COUNT_KEYS
from chattally.operators.joins import null_safe_join
from chattally.operators.merges import upsert_increments
from chattally.operators.reconcile import diff_counts, merge_outcomes
from chattally.sources.store import Store
from chattally.sources.tables import Batch, KeyedTable
from chattally.workspace import materialize, run_concurrently


class CountTables:
    """A store's count tables, indexed by name: ``word``, ``month`` and ``user``, or a subset."""

    def __init__(self, store: Store, names: Sequence[str] = tuple(COUNT_KEYS)):
        self.spark = store.spark
        self.names = list(names)
        self._tables = {
            name: store.keyed_table(
                f"{name}_counts",
                f"{COUNT_KEYS[name]} string, count bigint",
                [COUNT_KEYS[name]],
            )
            for name in names
        }

    def __getitem__(self, name: str) -> KeyedTable:
        return self._tables[name]

    def tables(self) -> list[KeyedTable]:
        return list(self._tables.values())

    def read(self) -> DataFrame:
        """Read each table's current snapshot as ``table_name``, ``count_key`` and ``count``."""
        return counts.stack_counts({name: self[name].read() for name in self.names})

    def rebuild(
        self, messages: DataFrame, stop_words: DataFrame | None = None
    ) -> CountTables:
        """Overwrite every table with counts recomputed from ``messages``."""
        self._for_each(
            lambda name: self[name].overwrite(counts.count(name, messages, stop_words))
        )
        return self

    def add(
        self, messages: DataFrame, stop_words: DataFrame | None, batch: Batch
    ) -> None:
        """Increment the counts with a batch of new messages. Idempotent per batch."""
        self._for_each(
            lambda name: self[name].add(counts.count(name, messages, stop_words), batch)
        )

    def count(self, messages: DataFrame, stop_words: DataFrame) -> DataFrame:
        """Compute each table's counts for ``messages``, with the same schema as ``read``."""
        return counts.stack_counts(
            {name: counts.count(name, messages, stop_words) for name in self.names}
        )

    def subtract(self, decrements: DataFrame, batch: Batch) -> None:
        """Decrement the counts, rewriting the tables without the keys that reach zero.

        Idempotent per batch.
        """
        deltas = decrements.withColumn("count", -F.col("count"))

        def apply_deltas(name: str) -> None:
            table = self[name]
            updated_df = upsert_increments(
                table.read(), counts.unstack_counts(deltas, name), table.keys, {}
            )
            table.overwrite(updated_df.filter(F.col("count") > 0), batch)

        self._for_each(apply_deltas)

    def purge(self) -> list[str]:
        """Delete this run's obsolete files and return the obsolete directories of earlier runs."""
        return [folder for name in self.names for folder in self[name].purge()]

    def repair(self, messages: DataFrame, stop_words: DataFrame) -> DataFrame:
        """Reconcile the tables with counts recomputed from ``messages`` and verify the result.

        Returns the mismatched keys with their ``stored_count`` and ``true_count``.
        """
        expected_df = materialize(self.count(messages, stop_words))
        mismatches = materialize(diff_counts(self.read(), expected_df))
        self._set(mismatches, "true_count")
        if not diff_counts(self.read(), expected_df).isEmpty():
            raise RuntimeError(
                "the count tables still differ from the archive after the repair"
            )
        return mismatches

    def change_stop_list(
        self,
        old_stop_words: DataFrame,
        new_stop_words: DataFrame,
        messages: DataFrame | None = None,
    ) -> DataFrame:
        """Apply an updated stop word list to the word table and return the changed words.

        New stop words are deleted from the table. ``messages`` is required only if stop words were
        removed from the list, in order to backfill their counts.
        """
        excluded_df = self["word"].read().join(new_stop_words, "word", "left_semi")
        changes = excluded_df.withColumn("is_deleted", F.lit(True))
        removed_stop_words = old_stop_words.join(new_stop_words, "word", "left_anti")
        if not removed_stop_words.isEmpty():
            if messages is None:
                raise ValueError(
                    "words that left the stop list must be counted from an archive"
                )
            backfill_df = counts.word_counts(messages, new_stop_words).join(
                removed_stop_words, "word", "left_semi"
            )
            changes = changes.union(backfill_df.withColumn("is_deleted", F.lit(False)))
        changes = materialize(changes)
        self["word"].upsert(changes)
        return changes

    def _set(self, stacked_df: DataFrame, count_col: str) -> None:
        changes = stacked_df.select(
            "table_name",
            "count_key",
            F.col(count_col).alias("count"),
            (F.coalesce(count_col, F.lit(0)) <= 0).alias("is_deleted"),
        )
        self._for_each(
            lambda name: self[name].upsert(counts.unstack_counts(changes, name))
        )

    def _for_each(self, write_fn: Callable[[str], None]) -> None:
        run_concurrently(self.spark, (partial(write_fn, name) for name in self.names))


def upsert_totals(table: KeyedTable, increments: DataFrame) -> DataFrame:
    """Upsert the sum of the stored and incoming counts for each key in ``increments``.

    Returns the updated table with each key's ``previous_count`` and ``outcome``. A single full
    outer join produces both the totals and the outcomes.
    """
    outcomes = _compute_merge_outcomes(table, increments, "replaced")
    total = (F.col("incoming.count") + F.zeroifnull("stored.count")).alias("count")
    table.upsert(outcomes.dropna(subset="incoming").select(*table.keys, total))
    return _with_previous_values(table, outcomes)


def add_increments(table: KeyedTable, increments: DataFrame) -> DataFrame:
    """Increment a count table and return it with each key's ``previous_count`` and ``outcome``."""
    outcomes = _compute_merge_outcomes(table, increments, "added")
    table.add(outcomes.dropna(subset="incoming").select(*table.keys, "incoming.count"))
    return _with_previous_values(table, outcomes)


def _compute_merge_outcomes(
    table: KeyedTable, incoming_df: DataFrame, matched_outcome: str
) -> DataFrame:
    return materialize(
        merge_outcomes(table.read(), incoming_df, table.keys, F.lit(matched_outcome))
    )


def _with_previous_values(table: KeyedTable, outcomes: DataFrame) -> DataFrame:
    previous_df = outcomes.select(
        *table.keys, F.col("stored.count").alias("previous_count"), "outcome"
    )
    return null_safe_join(table.read(), previous_df, table.keys, "left")
