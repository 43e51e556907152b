"""Message ingestion: from export files to the log, and from the log to typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally.functions.delimited import LEGACY, STANDARD, CsvDialect
from chattally.jobs import publishing
from chattally.jobs.archive import Archive
from chattally.operators import payloads, reconcile, records, timing
from chattally.plans.common import (
    ACCEPTED_RECORDS,
    DECODED_LOG,
    EXPORT_FIELDS,
    PARSED_RECORDS,
    UNQUOTED_FIELDS,
    scratch_log,
    scratch_runner,
    scratch_store,
)
from chattally.schemas import EXPORT_COLUMNS, LOG_POSITION_COLUMNS, WIRE_NAMES
from chattally.sources.dataset import Dataset
from chattally.sources.exports import split_files
from chattally.streaming.ingest import DeadLetterRouter, start_archiving
from chattally.streaming.runner import await_all


def publish_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid export records as JSON and return the seven fields of each log entry.

    Values are unquoted but otherwise unchanged: dates stay strings and empty fields stay empty.
    Records with the wrong field count or malformed quoting are quarantined.
    """
    return publish_and_read_back(Dataset(spark, data_dir).export_records, STANDARD)


PUBLISHED_EXPORTS_SQL = f"SELECT {', '.join(EXPORT_COLUMNS)} FROM {ACCEPTED_RECORDS}"


def publish_legacy_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``publish_exports``, for whole ISO-8859-1 files with backslash escapes."""
    export_records = split_files(Dataset(spark, data_dir).legacy_exports, LEGACY)
    return publish_and_read_back(export_records, LEGACY)


_LEGACY_FIELD_PATTERN = r'(?:"(?:[^"\\]|\\.)*"|[^",\r][^,\r]*|)'
PUBLISHED_LEGACY_EXPORTS_SQL = rf"""
    WITH files AS (
        SELECT array_to_string([chr(('0x' || byte)::INT)
                                FOR byte IN regexp_extract_all(hex(file_bytes), '..')], '') AS text
        FROM legacy_exports),
    records AS (
        SELECT unnest(regexp_extract_all(
            text, '(?s)((?:"(?:[^"\\]|\\.)*"?|[^"\r])*)(?:\r\n|$)', 1)[2:]) || ',' AS record
        FROM files)
    SELECT {EXPORT_FIELDS}
    FROM (SELECT [if(f LIKE '"%', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f)
                  FOR f IN regexp_extract_all(record, '(?s)({_LEGACY_FIELD_PATTERN}),', 1)] AS fields
          FROM records WHERE regexp_full_match(record, '(?s)({_LEGACY_FIELD_PATTERN},){{7}}'))
"""


def publish_and_read_back(export_records: DataFrame, dialect: CsvDialect) -> DataFrame:
    """Publish records to a scratch log, and return the seven fields of its entries."""
    spark = export_records.sparkSession
    log = scratch_log(spark)
    quarantine = publishing.get_quarantine_table(scratch_store(spark))
    publishing.publish_records(export_records, log, quarantine, dialect)
    return payloads.decode_fields(log.read()).select(*EXPORT_COLUMNS)


def encode_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each valid export record to its JSON payload without publishing it."""
    valid_records = records.accepted(Dataset(spark, data_dir).export_records)
    encoded = payloads.encode(valid_records, keep=["file_id", "record_no"])
    return encoded.withColumn("payload", F.col("payload").cast("string"))


def _build_json_payload_sql(source_sql: str) -> str:
    """Build the SQL that serializes each row to a JSON payload.

    DuckDB escapes control characters with lowercase hex digits, so the query uppercases them.
    """
    pairs = ", ".join(
        f"'{json_key}', coalesce({column}, '')"
        for column, json_key in WIRE_NAMES.items()
    )
    return rf"""(
        SELECT *, array_to_string(
            [if(starts_with(piece, '\u'), '\u' || upper(piece[3:]), piece)
             FOR piece IN regexp_extract_all(json_object({pairs}), '\\u....|\\.|[^\\]+')],
            '') AS payload
        FROM {source_sql})"""


ENCODED_EXPORT_RECORDS_SQL = f"SELECT file_id, record_no, payload FROM {_build_json_payload_sql(ACCEPTED_RECORDS)}"


def republish_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to a new log so that a consumer can rebuild its tables.

    Returns each entry's JSON payload. Nulls become empty strings, as in an export, and timestamps
    keep microsecond precision.
    """
    log = scratch_log(spark)
    log.publish(payloads.encode_messages(Dataset(spark, data_dir).messages))
    return log.read().select(F.col("payload").cast("string"))


_MESSAGES_WITH_DATE_TEXT = (
    "(SELECT *, strftime(sent_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS date_text FROM messages)"
)
REPUBLISHED_ARCHIVE_SQL = (
    f"SELECT payload FROM {_build_json_payload_sql(_MESSAGES_WITH_DATE_TEXT)}"
)


def record_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count header, accepted and rejected records per export file, as a publishing dry run."""
    export_records = Dataset(spark, data_dir).export_records
    return export_records.groupBy("file_id", records.verdict().alias("verdict")).count()


RECORD_VERDICTS_SQL = f"""
    SELECT file_id, CASE WHEN record_no = 0 THEN 'header' WHEN len(written) = 7 THEN 'accepted'
                         ELSE 'rejected' END AS verdict,
           count(*) AS count
    FROM export_records LEFT JOIN {PARSED_RECORDS} USING (file_id, record_no) GROUP BY ALL
"""


def quarantine_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid export records and return them with their rejection reason.

    The reason is ``bad_quoting``, ``too_few_fields`` or ``too_many_fields``. The raw text is
    preserved for repair, and the job fails if any record is unaccounted for.
    """
    quarantine = publishing.get_quarantine_table(scratch_store(spark))
    publishing.quarantine_records(Dataset(spark, data_dir).export_records, quarantine)
    return quarantine.read().withColumn("file_id", F.col("file_id").cast("bigint"))


QUARANTINED_RECORDS_SQL = f"""
    SELECT file_id, record_no,
           CASE WHEN written IS NULL THEN 'bad_quoting'
                WHEN len(written) < 7 THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason,
           len(written)::INT AS field_count, record_text
    FROM {PARSED_RECORDS} WHERE len(written) IS DISTINCT FROM 7
"""


def recover_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose seven-field repairs for quarantined records that are valid before ``message``."""
    return records.recover_rejected_records(quarantine_export_records(spark, data_dir))


RECOVERED_RECORDS_SQL = f"""
    SELECT file_id, record_no,
           CASE WHEN len(fields) = 6 THEN 'missing_attachments'
                WHEN last_piece > 6 THEN 'unquoted_commas' ELSE 'extra_fields' END AS repair,
           date_text, channel, server_id, server_name, user_id,
           array_to_string(fields[6:last_piece], ',') AS message,
           array_to_string([f FOR f IN fields[last_piece + 1:] IF regexp_matches(f, '^https?://')],
                           ',') AS attachments,
           array_to_string([f FOR f IN fields[last_piece + 1:]
                            IF NOT regexp_matches(f, '^(https?://|$)')], ',') AS unused_text
    FROM (SELECT *, {EXPORT_FIELDS},
                 [n FOR n IN range(6, len(fields) + 1)
                  IF regexp_matches(coalesce(fields[n + 1], ''), '^(https?://|$)')][1] AS last_piece
          FROM (SELECT *, {UNQUOTED_FIELDS} FROM {PARSED_RECORDS}))
    WHERE len(fields) >= 6 AND len(fields) <> 7
        AND regexp_full_match(server_id, '[0-9]+') AND regexp_full_match(user_id, '[0-9]+')
"""


def audit_export_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile export files with the log to find complete, partial and missing deliveries.

    A record is delivered if a log entry matches all seven fields exactly. Each file's first missing
    record shows where publishing stopped.
    """
    data = Dataset(spark, data_dir)
    return reconcile.export_delivery(
        records.accepted(data.export_records), data.log.read()
    )


EXPORT_DELIVERY_SQL = f"""
    SELECT file_id, count(*) AS accepted_count, count(is_logged) AS delivered_count,
           min(record_no) FILTER (is_logged IS NULL) AS first_missing_record_no
    FROM {ACCEPTED_RECORDS}
    LEFT JOIN (SELECT DISTINCT {", ".join(EXPORT_COLUMNS)}, true AS is_logged FROM {DECODED_LOG})
        USING ({", ".join(EXPORT_COLUMNS)})
    GROUP BY file_id
"""


def stream_log_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the archive and return the ingested offset range per partition."""
    archive = Archive(scratch_store(spark))
    await_all(
        start_archiving(Dataset(spark, data_dir).log, archive, scratch_runner(spark))
    )
    return archive.log_coverage()


LOG_COVERAGE_SQL = """
    SELECT log_partition, count(*) AS entry_count, min(log_offset) AS first_offset,
           max(log_offset) AS last_offset
    FROM message_log GROUP BY log_partition
"""


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route log entries to a clean table or a dead-letter table, and return the dead letters.

    An entry is dead-lettered if it cannot be decoded or lacks a date, user or message. The table
    keeps the raw payload so that it can be republished once the producer is fixed.
    """
    router = DeadLetterRouter(scratch_store(spark))
    await_all(router.start(Dataset(spark, data_dir).log, scratch_runner(spark)))
    payload_bytes = F.length("payload").alias("payload_bytes")
    return router.faulty.read().select(*LOG_POSITION_COLUMNS, "reason", payload_bytes)


DEAD_LETTERS_SQL = f"""
    SELECT log_partition, log_offset,
           CASE WHEN NOT is_readable THEN 'unreadable' WHEN sent_at IS NULL THEN 'no_date'
                WHEN coalesce(user_id, '') = '' THEN 'no_user'
                WHEN message IS NULL THEN 'no_message' END AS reason,
           octet_length(payload)::INT AS payload_bytes
    FROM {DECODED_LOG} WHERE reason IS NOT NULL
"""


def log_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion delay per log partition and arrival month, for tuning allowed lateness.

    Delays are in seconds, and an entry is late if its delay exceeds ten minutes. The median is
    exact.
    """
    return timing.log_delays(Dataset(spark, data_dir).log.read())


LOG_DELAYS_SQL = f"""
    SELECT log_partition, strftime(appended_at, '%Y-%m') AS month, count(*) AS entry_count,
           count(*) - count(delay) AS undated_count, count(*) FILTER (delay > 600) AS late_count,
           median(delay) AS median_delay, max(delay) AS max_delay
    FROM (SELECT *, (epoch_us(appended_at) - epoch_us(sent_at)) / 1e6 AS delay FROM {DECODED_LOG})
    GROUP BY ALL
"""


def lateness_by_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of late log entries for lateness thresholds from a minute to a month."""
    return timing.lateness_by_allowance(Dataset(spark, data_dir).log.read())


LATENESS_BY_ALLOWANCE_SQL = f"""
    SELECT allowance_seconds, count(*) FILTER (delay > allowance_seconds) AS late_count,
           late_count / count(*) AS late_share
    FROM (SELECT (epoch_us(appended_at) - epoch_us(sent_at)) / 1e6 AS delay,
                 unnest([60, 600, 3600, 86400, 604800, 2592000]) AS allowance_seconds
          FROM {DECODED_LOG} WHERE sent_at IS NOT NULL)
    GROUP BY allowance_seconds
"""
