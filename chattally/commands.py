"""CLI command implementations. Each command's one-line docstring is used as its help text."""

from __future__ import annotations

import time
import uuid
from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chattally.functions.delimited import CsvDialect
from chattally.jobs import application
from chattally.jobs.archive import Archive
from chattally.jobs.count_tables import CountTables
from chattally.jobs.dashboard import refresh, register_views
from chattally.jobs.directory import upsert_members
from chattally.jobs.publishing import publish_records, get_quarantine_table
from chattally.operators import records, reports
from chattally.operators.members import departed_user_ids
from chattally.operators.payloads import decode, encode_messages
from chattally.operators.reconcile import export_delivery
from chattally.plans.catalog import all_queries
from chattally.sources.exports import read_export_files
from chattally.sources.files import Folder
from chattally.sources.log import MessageLog, open_log
from chattally.sources.lookups import read_member_files, read_stop_words
from chattally.sources.store import Store
from chattally.sources.tables import Batch
from chattally.streaming import counts as count_streams
from chattally.streaming.conversations import Conversations
from chattally.streaming.event_time import LateMessages, WindowedActivity
from chattally.streaming.ingest import (
    DeadLetterRouter,
    ExportPublisher,
    start_archiving,
)
from chattally.streaming.moderation import FloodAlerts, MentionAnswers
from chattally.streaming.reports import NewcomerActivity, SlidingTopWords
from chattally.streaming.runner import StreamRunner, await_all
from chattally.workspace import materialize

_MAX_DISPLAY_ROWS = 100


@dataclass
class Call:
    """Parsed arguments and lazily initialized resources for a command."""

    args: Namespace

    @cached_property
    def spark(self) -> SparkSession:
        builder = SparkSession.builder.appName("chattally")
        return builder.config("spark.ui.enabled", self.args.web_ui).getOrCreate()

    @cached_property
    def dialect(self) -> CsvDialect:
        line_end = "\r\n" if self.args.crlf else "\n"
        return CsvDialect(
            self.args.charset, self.args.escape, line_end, self.args.mixed_escapes
        )

    @cached_property
    def export_records(self) -> DataFrame:
        return read_export_files(self.spark, self.args.exports, self.dialect)

    @cached_property
    def stop_words(self) -> DataFrame:
        return read_stop_words(self.spark, self.args.stop_words)

    @property
    def members(self) -> DataFrame:
        return read_member_files(self.spark, self.args.members)

    @cached_property
    def log(self) -> MessageLog:
        return open_log(self.spark, self.args.log)

    @cached_property
    def runner(self) -> StreamRunner:
        return StreamRunner(Folder(self.spark, self.args.progress), self.args.interval)

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self.args.tables, self.args.table_format)

    @cached_property
    def counts(self) -> CountTables:
        return CountTables(self.store)

    @cached_property
    def existing_counts(self) -> CountTables:
        for name in self.counts.names:
            self.require(self.counts[name], f"{name} count table")
        return self.counts

    @cached_property
    def existing_archive(self) -> Archive:
        return self.require(Archive(self.store), "archive")

    def require[Table](self, table: Table, description: str) -> Table:
        """Return the table, or exit if it does not exist.

        A missing table reads as empty, which would hide a mistyped path.
        """
        if not table.exists():
            raise SystemExit(f"there is no {description} in {self.args.tables}")
        return table

    def report(self, df: DataFrame) -> None:
        """Write the result to ``--out`` as Parquet if set; otherwise show the first rows."""
        if self.args.out:
            df.write.parquet(self.args.out)
        else:
            df.show(_MAX_DISPLAY_ROWS, truncate=False)


# Maps each command to its argument names. The arguments are defined in ``cli``.
COMMANDS: dict[Callable[[Call], None], tuple[str, ...]] = {}

MONITORS = {
    "conversations": lambda call: Conversations(call.store),
    "floods": lambda call: FloodAlerts(call.store),
    "late-messages": lambda call: LateMessages(call.store),
    "mention-answers": lambda call: MentionAnswers(call.store),
    "newcomers": lambda call: NewcomerActivity(
        call.store, call.require(call.store.members(), "member directory").read()
    ),
    "weekly-words": lambda call: SlidingTopWords(
        call.store, call.require(call.store.stop_words(), "stop list").read()
    ),
    "windows": lambda call: WindowedActivity(call.store),
}

_DIALECT_ARGS = ("--charset", "--escape", "--crlf", "--mixed-escapes")
_EXPORT_ARGS = ("--exports", *_DIALECT_ARGS)
_TABLE_ARGS = ("--tables", "--table-format")
_STREAM_ARGS = ("--log", *_TABLE_ARGS, "--progress")
_LIVE_STREAM_ARGS = (*_STREAM_ARGS, "--interval")


def _register_command(*arg_names: str) -> Callable:
    def decorator(func: Callable[[Call], None]) -> Callable[[Call], None]:
        COMMANDS[func] = arg_names
        return func

    return decorator


@_register_command(
    *_EXPORT_ARGS, *_STREAM_ARGS, "--stop-words", "--members", "--year", "--out"
)
def run(call: Call) -> None:
    """Publish exports, update the counts and show the dashboard."""
    inputs = call.export_records, call.stop_words, call.members
    resources = call.log, call.store, call.runner
    call.report(application.run(*inputs, *resources, call.dialect, call.args.year))


@_register_command(*_EXPORT_ARGS, "--log", *_TABLE_ARGS, "--again")
def publish(call: Call) -> None:
    """Publish CSV exports to the log and quarantine invalid records."""
    quarantine = get_quarantine_table(call.store)
    batch = Batch(uuid.uuid4().hex, 0) if call.args.again else None
    print(
        publish_records(call.export_records, call.log, quarantine, call.dialect, batch)
    )


@_register_command(*_EXPORT_ARGS, *_LIVE_STREAM_ARGS)
def watch(call: Call) -> None:
    """Incrementally publish new CSV exports from a directory."""
    publisher = ExportPublisher(
        call.log, get_quarantine_table(call.store), call.dialect
    )
    await_all(publisher.watch_files(call.spark, call.args.exports, call.runner))


@_register_command(*_DIALECT_ARGS, *_TABLE_ARGS, "--out")
def recover(call: Call) -> None:
    """Propose repairs for quarantined records."""
    quarantine = call.require(get_quarantine_table(call.store), "quarantine")
    call.report(records.recover_rejected_records(quarantine.read(), call.dialect))


@_register_command(*_EXPORT_ARGS, "--log", "--out")
def audit(call: Call) -> None:
    """Check how much of each export file has reached the log."""
    exported_df = materialize(records.accepted(call.export_records, call.dialect))
    call.report(export_delivery(exported_df, call.log.read()))


@_register_command(*_LIVE_STREAM_ARGS, "--stop-words", "--independent")
def count(call: Call) -> None:
    """Incrementally update the word, month and user counts from the log."""
    stream_args = call.log, call.counts, call.runner, call.stop_words
    if call.args.independent:
        await_all(*count_streams.start_running_counts(*stream_args))
    else:
        await_all(count_streams.start_additive_counts(*stream_args))


@_register_command("rule", *_LIVE_STREAM_ARGS)
def count_users(call: Call) -> None:
    """Update only the user counts, using a different strategy from the count command."""
    table = call.counts["user"]
    if call.args.rule == "deduplicated":
        await_all(
            count_streams.start_deduplicated_user_counts(call.log, call.runner, table)
        )
    else:
        messages = decode(call.log.stream(), ["user_id"])
        await_all(count_streams.start_readded_user_counts(messages, call.runner, table))


@_register_command(*_LIVE_STREAM_ARGS, "--cutover", "--out")
def hand_over(call: Call) -> None:
    """Compute user counts from the archive before the cutover and from the log thereafter."""
    table = count_streams.handover_table(call.store)
    sources = call.existing_archive.read(), call.log
    await_all(
        count_streams.start_from_archive(
            *sources, call.args.cutover, call.runner, table
        )
    )
    call.report(table.read())


@_register_command(*_STREAM_ARGS, "--stop-words", "--max-entries", "--out")
def backfill(call: Call) -> None:
    """Backfill the counts from the log in size-limited batches, then stop."""
    size_table = count_streams.batch_size_table(call.store)
    limit = call.args.max_entries
    count_streams.backfill(
        call.log, call.counts, size_table, call.runner, limit, call.stop_words
    )
    call.report(size_table.read().orderBy("batch_no"))


@_register_command(*_TABLE_ARGS, "--members", "--year", "--every")
def dashboard(call: Call) -> None:
    """Show the top words, top users, monthly counts for one year and available years."""
    while True:
        call.report(refresh(call.existing_counts, call.members, call.args.year))
        call.report(reports.year_choices(call.existing_counts["month"].read()))
        if call.args.every is None:
            return
        time.sleep(call.args.every)


@_register_command("statement", *_TABLE_ARGS, "--members", "--out")
def sql(call: Call) -> None:
    """Query word_counts, month_counts, user_counts and member_directory."""
    register_views(call.existing_counts, call.members)
    call.report(call.spark.sql(call.args.statement))


@_register_command(*_LIVE_STREAM_ARGS)
def archive(call: Call) -> None:
    """Stream decoded messages from the log into the archive."""
    await_all(start_archiving(call.log, Archive(call.store), call.runner))


@_register_command(*_EXPORT_ARGS, *_TABLE_ARGS)
def merge_exports(call: Call) -> None:
    """Merge CSV exports into the archive, skipping messages that are already archived."""
    Archive(call.store).merge_exports(
        records.accepted(call.export_records, call.dialect)
    )


@_register_command(*_TABLE_ARGS, "--log")
def republish(call: Call) -> None:
    """Replay the archive into a new log so that a consumer can rebuild its tables."""
    call.log.publish(encode_messages(call.existing_archive.read()))


@_register_command(*_TABLE_ARGS)
def compact(call: Call) -> None:
    """Compact the archive's month partitions and list obsolete directories."""
    print(*call.existing_archive.compact(), sep="\n")


@_register_command(*_LIVE_STREAM_ARGS)
def dead_letters(call: Call) -> None:
    """Route log entries to a clean table or a dead-letter table."""
    router = DeadLetterRouter(call.store)
    await_all(router.start(call.log, call.runner))
    call.report(router.faulty.read().groupBy("reason").count())


@_register_command("monitor", *_LIVE_STREAM_ARGS, "--out")
def monitor(call: Call) -> None:
    """Incrementally update the selected monitoring table from the log."""
    job = MONITORS[call.args.monitor](call)
    await_all(job.start(decode(call.log.stream()), call.runner))
    call.report(job.read())


@_register_command(*_TABLE_ARGS, "--members")
def load_members(call: Call) -> None:
    """Upsert member files into the member directory table."""
    call.report(
        upsert_members(call.store.members(), call.members).groupBy("outcome").count()
    )


@_register_command(*_TABLE_ARGS, "--stop-words")
def load_stop_words(call: Call) -> None:
    """Store a stop word list and apply it to the word count table, if one exists."""
    stop_words_table = call.store.stop_words()
    archive_table = call.store.archive()
    if call.counts["word"].exists():
        messages = archive_table.read() if archive_table.exists() else None
        call.report(
            call.counts.change_stop_list(
                stop_words_table.read(), call.stop_words, messages
            )
        )
    stop_words_table.overwrite(call.stop_words)


@_register_command(*_TABLE_ARGS, "--stop-words", "--out")
def repair(call: Call) -> None:
    """Repair the count tables from the archive and report the mismatches."""
    call.report(call.counts.repair(call.existing_archive.read(), call.stop_words))


@_register_command(
    *_TABLE_ARGS, "--stop-words", "--former-members", "--members", "--out"
)
def erase(call: Call) -> None:
    """Erase departed members' messages from the archive and the counts."""
    user_ids = departed_user_ids(
        read_member_files(call.spark, call.args.former_members), call.members
    )
    call.report(
        call.existing_archive.erase(user_ids, call.existing_counts, call.stop_words)
    )


@_register_command("name", "--data", "--out")
def query(call: Call) -> None:
    """Run a predefined query."""
    call.report(all_queries()[call.args.name](call.spark, call.args.data))


@_register_command()
def queries(call: Call) -> None:
    """List the predefined queries and their descriptions."""
    for name, query_fn in sorted(all_queries().items()):
        print(f"{name:32} {query_fn.__doc__.splitlines()[0]}")
