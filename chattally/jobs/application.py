"""End-to-end pipeline: publish exports to the log, update the counts and build the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chattally.functions.delimited import STANDARD, CsvDialect
from chattally.jobs import dashboard
from chattally.jobs.count_tables import CountTables
from chattally.jobs.publishing import publish_records, get_quarantine_table
from chattally.sources.log import MessageLog
from chattally.sources.store import Store
from chattally.streaming.counts import register_additive_strategy, start_additive_counts
from chattally.streaming.runner import StreamRunner, await_all


def run(
    records: DataFrame,
    stop_words: DataFrame,
    members: DataFrame,
    log: MessageLog,
    store: Store,
    runner: StreamRunner,
    dialect: CsvDialect = STANDARD,
    year: int | None = None,
) -> DataFrame:
    """Publish the export records, aggregate all available log entries and return the dashboard.

    Later runs against the same log, store and checkpoints add to the existing counts, unless the
    same export files have already been published.
    """
    counts = CountTables(store)
    register_additive_strategy(counts, runner)
    publish_records(records, log, get_quarantine_table(store), dialect)
    await_all(start_additive_counts(log, counts, runner, stop_words))
    return dashboard.refresh(counts, members, year)
