"""Shared query helpers: scratch locations and DuckDB SQL fragments for common transformations.

The SQL expects the dataset's tables to be registered as views and the connection to use UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from chattally.schemas import EXPORT_COLUMNS, MEMBER_COLUMNS, WIRE_NAMES
from chattally.sources.log import FileLog
from chattally.sources.store import Store
from chattally.streaming.runner import StreamRunner
from chattally.workspace import scratch_folder


def scratch_store(spark: SparkSession) -> Store:
    return Store(spark, scratch_folder(spark).path)


def scratch_log(spark: SparkSession) -> FileLog:
    return FileLog(scratch_folder(spark))


def scratch_runner(spark: SparkSession) -> StreamRunner:
    return StreamRunner(scratch_folder(spark))


MONTH_EXPR = "strftime(sent_at, '%Y-%m')"

_TOKENS_EXPR = r"regexp_split_to_array(message, '['' \t-\r]')"


def build_tokens_sql(messages: str) -> str:
    """Build SQL that explodes ``messages`` into non-empty tokens, with ``word`` and position."""
    return rf"""(
        SELECT *, lower(regexp_replace(token, '\W', '', 'g')) AS word
        FROM (SELECT *, unnest({_TOKENS_EXPR}) AS token, generate_subscripts({_TOKENS_EXPR}, 1) AS token_no
              FROM {messages})
        WHERE token <> '')"""


def build_words_sql(messages: str) -> str:
    """Build SQL that explodes ``messages`` into words, excluding empty words and stop words."""
    return f"""(
        SELECT * FROM {build_tokens_sql(messages)}
        WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words))"""


def build_counts_sql(messages: str) -> str:
    """Build SQL for word, month and user counts as ``table_name``, ``count_key`` and ``count``."""
    return f"""(
        SELECT 'word' AS table_name, word AS count_key, count(*) AS count
        FROM {build_words_sql(messages)} GROUP BY word
        UNION ALL SELECT 'month', {MONTH_EXPR}, count(*) FROM {messages} GROUP BY 2
        UNION ALL SELECT 'user', user_id, count(*) FROM {messages} GROUP BY 2)"""


def build_member_names_sql(members: str) -> str:
    """Build SQL for one row per member, with ``user_id`` and ``listed_name`` (null if unnamed)."""
    return f"""(
        SELECT member_id AS user_id, true AS is_listed,
               coalesce(nullif(nickname, ''), nullif(member_name, '')) AS listed_name
        FROM {members} WHERE member_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY joined_at DESC NULLS LAST,
                                   nickname DESC NULLS LAST, member_name DESC NULLS LAST) = 1)"""


def build_dashboard_sql(messages: str, members: str) -> str:
    """Build SQL for the dashboard reports as ``report``, ``place``, ``label`` and ``count``."""
    return f"""(
        WITH ranked AS (
            SELECT *, row_number() OVER (PARTITION BY table_name
                                         ORDER BY count DESC, count_key NULLS LAST)::INT AS place
            FROM {build_counts_sql(messages)}),
        latest_year AS (
            SELECT left(max(count_key), 4) AS year, unnest(range(1, 13))::INT AS number
            FROM ranked WHERE table_name = 'month')
        SELECT 'top_words' AS report, place, count_key AS label, count
        FROM ranked WHERE table_name = 'word' AND place <= 10
        UNION ALL
        SELECT 'top_users', place, coalesce(listed_name, count_key), count
        FROM ranked LEFT JOIN {build_member_names_sql(members)} ON user_id = count_key
        WHERE table_name = 'user' AND place <= 3
        UNION ALL
        SELECT 'year_activity', number, printf('%s-%02d', year, number), coalesce(count, 0)
        FROM latest_year LEFT JOIN ranked
            ON table_name = 'month' AND count_key = printf('%s-%02d', year, number)
        WHERE year IS NOT NULL)"""


MESSAGE_WORDS = build_words_sql("messages")
MEMBER_NAMES = build_member_names_sql("members")

_SENT_AT_EXPR = r"""
    CASE WHEN regexp_full_match(
        date_text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?')
    THEN try_cast(date_text AS TIMESTAMPTZ) END AS sent_at"""

_JSON_FIELDS = ", ".join(
    f"body ->> '$.{wire_name}' AS {name}" for name, wire_name in WIRE_NAMES.items()
)

DECODED_LOG = f"""(
    SELECT *, {_SENT_AT_EXPR}
    FROM (SELECT *, body IS NOT NULL AS is_readable, {_JSON_FIELDS}
          FROM (SELECT *, CASE WHEN encode(text) = payload AND json_valid(text)
                                    AND regexp_matches(text, '^\\s*[{{]') THEN text END AS body
                FROM (SELECT *, decode(payload, 'ignore') AS text FROM message_log))))"""

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'

PARSED_RECORDS = f"""(
    SELECT *, CASE WHEN regexp_full_match(record_text || ',', '({_CSV_FIELD_PATTERN},)*')
                   THEN regexp_extract_all(record_text || ',', '{_CSV_FIELD_PATTERN},', 1) END AS written
    FROM export_records WHERE record_no <> 0)"""

EXPORT_FIELDS = ", ".join(
    f"fields[{i}] AS {name}" for i, name in enumerate(EXPORT_COLUMNS, 1)
)

UNQUOTED_FIELDS = (
    """[if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN written] AS fields"""
)

ACCEPTED_RECORDS = f"""(
    SELECT *, {_SENT_AT_EXPR}
    FROM (SELECT file_id, record_no, {EXPORT_FIELDS}
          FROM (SELECT *, {UNQUOTED_FIELDS} FROM {PARSED_RECORDS} WHERE len(written) = 7)))"""

_MEMBER_FIELDS = ", ".join(
    f"nullif(fields[{i}], '') AS {name}" for i, name in enumerate(MEMBER_COLUMNS, 1)
)

EXPORTED_MEMBERS = f"""(
    SELECT {_MEMBER_FIELDS}
    FROM (SELECT [if(f LIKE '"%"', f[2:-2], f)
                  FOR f IN regexp_extract_all(line_text || ';', '("[^"]*"|[^;]*);', 1)] AS fields
          FROM member_lines WHERE line_no <> 0 AND trim(line_text, ' ') <> ''))"""

JOIN_TIMES = r"""(
    SELECT member_id AS user_id, min(try_cast(joined_at AS TIMESTAMPTZ)) AS joined
    FROM members WHERE regexp_full_match(joined_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    GROUP BY member_id HAVING joined IS NOT NULL)"""

MENTIONS = r"""(
    SELECT * FROM (SELECT *, unnest(regexp_extract_all(message, '<@!?(\d+)>', 1)) AS mentioned_id
                   FROM messages WHERE user_id <> '')
    WHERE mentioned_id <> user_id)"""
