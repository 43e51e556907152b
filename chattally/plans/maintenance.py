"""Table maintenance: upserts, archiving, rebuilds, compaction and data erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally.jobs.archive import Archive
from chattally.jobs.count_tables import CountTables, add_increments, upsert_totals
from chattally.operators import counts, members, records, stop_list
from chattally.operators.joins import null_safe_join
from chattally.plans.common import (
    ACCEPTED_RECORDS,
    DECODED_LOG,
    EXPORTED_MEMBERS,
    MESSAGE_WORDS,
    MONTH_EXPR,
    build_counts_sql,
    scratch_store,
)
from chattally.schemas import MESSAGE_COLUMNS
from chattally.sources.dataset import Dataset
from chattally.sources.lookups import members_from_lines
from chattally.workspace import run_concurrently

_MESSAGE_COLUMNS = ", ".join(MESSAGE_COLUMNS)


def rebuild_count_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three count tables from the archive and return their stored contents."""
    data = Dataset(spark, data_dir)
    return (
        CountTables(scratch_store(spark)).rebuild(data.messages, data.stop_words).read()
    )


ARCHIVE_COUNTS_SQL = f"SELECT * FROM {build_counts_sql('messages')}"


def upsert_replace_counts(
    spark: SparkSession, data_dir: str, first_new: int = 3
) -> DataFrame:
    """Store word counts for the initial batches, then upsert new totals for words in later ones.

    Returns the table with each word's ``previous_count`` and an outcome of ``replaced``,
    ``inserted`` or ``kept``. Upserting totals is idempotent.
    """
    data = Dataset(spark, data_dir)
    table = CountTables(scratch_store(spark))["word"]
    is_new = F.col("batch_no") >= first_new
    table.upsert(counts.word_counts(data.messages.filter(~is_new), data.stop_words))
    new_counts = counts.word_counts(data.messages.filter(is_new), data.stop_words)
    return upsert_totals(table, new_counts)


def _build_merged_counts_sql(key: str, source_sql: str, matched_outcome: str) -> str:
    return f"""
        SELECT {key}, count(*) AS count,
               nullif(count(*) FILTER (batch_no < 3), 0) AS previous_count,
               CASE WHEN min(batch_no) >= 3 THEN 'inserted' WHEN max(batch_no) < 3 THEN 'kept'
                    ELSE '{matched_outcome}' END AS outcome
        FROM {source_sql} GROUP BY {key}"""


REPLACED_WORD_COUNTS_SQL = _build_merged_counts_sql("word", MESSAGE_WORDS, "replaced")


def upsert_add_counts(
    spark: SparkSession, data_dir: str, first_new: int = 3
) -> DataFrame:
    """Store per-user message counts for the initial batches, then add counts from later ones.

    Returns the table with each user's ``previous_count`` and an outcome of ``added``,
    ``inserted`` or ``kept``. The merge is null-safe, so null ids stay in a single row.
    """
    messages = Dataset(spark, data_dir).messages
    table = CountTables(scratch_store(spark))["user"]
    is_new = F.col("batch_no") >= first_new
    table.add(counts.user_counts(messages.filter(~is_new)))
    return add_increments(table, counts.user_counts(messages.filter(is_new)))


ADDED_USER_COUNTS_SQL = _build_merged_counts_sql("user_id", "messages", "added")


def extend_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stop words with their normalized forms and return the updated word counts."""
    data = Dataset(spark, data_dir)
    tables = CountTables(scratch_store(spark), ["word"])
    stop_words = data.stop_words
    tables.rebuild(data.messages, stop_words)
    tables.change_stop_list(
        stop_words, stop_words.union(stop_list.normalize_stop_words(stop_words))
    )
    return tables["word"].read()


EXTENDED_STOP_LIST_COUNTS_SQL = rf"""
    SELECT word, count(*) AS count FROM {MESSAGE_WORDS}
    WHERE word NOT IN (SELECT lower(regexp_replace(word, '\W', '', 'g')) FROM stop_words)
    GROUP BY word
"""


def decode_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the log into an archive of typed messages, partitioned by month, and return it.

    Each entry produces one row, keyed by log partition and offset. An undecodable entry has all
    message fields null, while an invalid date sets only ``sent_at`` to null.
    """
    archive = Archive(scratch_store(spark))
    archive.append_entries(Dataset(spark, data_dir).log.read())
    return archive.read().drop("month", "batch_no")


DECODED_MESSAGES_SQL = (
    f"SELECT log_partition, log_offset, {_MESSAGE_COLUMNS} FROM {DECODED_LOG}"
)


def merge_exports_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the archive from the exports and count the rows added per month.

    Exports overlap, and messages have no id. A message is inserted until its count in the archive
    reaches its maximum count in any single file, which makes the merge idempotent.
    """
    data = Dataset(spark, data_dir)
    archive = Archive(scratch_store(spark))
    archive.append(data.messages)
    before_counts = (
        archive.read().groupBy("month").agg(F.count("*").alias("before_count"))
    )
    archive.merge_exports(records.accepted(data.export_records))
    added_count = F.col("count") - F.col("before_count")
    return (
        null_safe_join(
            archive.read().groupBy("month").count(), before_counts, ["month"], "left"
        )
        .fillna(0)
        .select("month", "before_count", added_count.alias("added_count"), "count")
    )


MERGED_ARCHIVE_SQL = f"""
    WITH copies AS (
        SELECT {_MESSAGE_COLUMNS}, count(*) AS held, count(*) AS due FROM messages GROUP BY ALL
        UNION ALL
        SELECT {_MESSAGE_COLUMNS}, 0, count(*) FROM {ACCEPTED_RECORDS}
        GROUP BY file_id, {_MESSAGE_COLUMNS})
    SELECT {MONTH_EXPR} AS month, sum(held)::BIGINT AS before_count,
           sum(due - held)::BIGINT AS added_count, sum(due)::BIGINT AS count
    FROM (SELECT {_MESSAGE_COLUMNS}, max(held) AS held, max(due) AS due FROM copies GROUP BY ALL)
    GROUP BY month
"""


def compact_archive(
    spark: SparkSession, data_dir: str, max_file_rows: int = 500_000
) -> DataFrame:
    """Archive each batch in order, then compact the small files left by late-arriving messages.

    Returns every message with its ``month`` and file name. A month partition of n rows ends up with
    at most 1 + 2n / ``max_file_rows`` files, and is not rewritten if already within that limit.
    """
    messages = Dataset(spark, data_dir).messages
    archive = Archive(scratch_store(spark), max_file_rows)
    for (batch_no,) in sorted(messages.select("batch_no").distinct().collect()):
        archive.append(messages.filter(F.col("batch_no") == batch_no))
    archive.compact()
    return archive.read().select(
        *messages.columns, "month", F.input_file_name().alias("file_name")
    )


def erase_departed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete messages by members missing from the newer directory and return the changed counts.

    The messages are removed from the archive and subtracted from the three count tables. Keys whose
    count reaches zero are deleted. Unaffected month partitions are not rewritten.
    """
    data = Dataset(spark, data_dir)
    store = scratch_store(spark)
    archive = Archive(store)
    tables = CountTables(store)
    messages = data.messages
    run_concurrently(
        spark,
        [
            lambda: archive.append(messages),
            lambda: tables.rebuild(messages, data.stop_words),
        ],
    )
    departed_ids = members.departed_user_ids(
        data.members, members_from_lines(data.member_lines)
    )
    return archive.erase(departed_ids, tables, data.stop_words)


_ERASED_MESSAGES = f"""(
    SELECT * FROM messages WHERE user_id IN (
        SELECT member_id FROM members WHERE member_id <> ''
        EXCEPT SELECT member_id FROM {EXPORTED_MEMBERS}))"""
ERASED_COUNTS_SQL = f"""
    SELECT erased.table_name, erased.count_key, erased.count AS removed_count,
           stored.count - erased.count AS remaining_count
    FROM {build_counts_sql(_ERASED_MESSAGES)} AS erased JOIN {build_counts_sql("messages")} AS stored
        ON erased.table_name = stored.table_name
        AND erased.count_key IS NOT DISTINCT FROM stored.count_key
"""
