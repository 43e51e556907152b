"""Streaming reports and alerts over the message stream.

Jobs whose results depend on batch boundaries replay the archive one delivery at a time. The other
jobs read it in place in bounded micro-batches, which avoids copying it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally.functions.times import DAY, utc_day
from chattally.plans.common import (
    DECODED_LOG,
    JOIN_TIMES,
    MENTIONS,
    MESSAGE_WORDS,
    MONTH_EXPR,
    scratch_runner,
    scratch_store,
    build_words_sql,
)
from chattally.sources.dataset import Dataset
from chattally.streaming.conversations import Conversations
from chattally.streaming.event_time import LateMessages, WindowedActivity
from chattally.streaming.moderation import FloodAlerts, MentionAnswers
from chattally.streaming.replay import deliveries_of, replay, replay_runner
from chattally.streaming.reports import (
    DashboardHistory,
    NewcomerActivity,
    SlidingTopWords,
    YearChoices,
)
from chattally.streaming.runner import await_all

# Archive batches span years, so daily partitions would produce many small files.
_PARTITION_PERIOD = 64 * DAY


def dashboard_after_each_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the three dashboard reports after each batch.

    The snapshots show how the rankings change over time. Users are labelled by id because their
    names may change later.
    """
    dataset = Dataset(spark, data_dir)
    job = DashboardHistory(scratch_store(spark), dataset.stop_words)
    replay(dataset.messages.select(*job.COLUMNS), job.start)
    return job.read()


DASHBOARD_HISTORY_SQL = f"""
    WITH so_far AS (
        SELECT refresh.batch_no, sent_at, user_id, message
        FROM (SELECT DISTINCT batch_no FROM messages) AS refresh
        JOIN messages ON messages.batch_no <= refresh.batch_no),
    counts AS (
        SELECT batch_no, 'top_words' AS report, word AS label, count(*) AS count
        FROM {build_words_sql("so_far")} GROUP BY ALL
        UNION ALL SELECT batch_no, 'top_users', user_id, count(*) FROM so_far GROUP BY ALL),
    months AS (
        SELECT *, printf('%s-%02d', year, place) AS label
        FROM (SELECT batch_no, strftime(max(sent_at), '%Y') AS year,
                     unnest(range(1, 13))::INT AS place
              FROM so_far WHERE sent_at IS NOT NULL GROUP BY batch_no))
    SELECT batch_no, report,
           row_number() OVER (PARTITION BY batch_no, report
                              ORDER BY count DESC, label NULLS LAST)::INT AS place,
           label, count
    FROM counts QUALIFY place <= if(report = 'top_words', 10, 3)
    UNION ALL
    SELECT batch_no, 'year_activity', place, label, count(sent_at)
    FROM months LEFT JOIN (SELECT *, {MONTH_EXPR} AS label FROM so_far) USING (batch_no, label)
    GROUP BY ALL
"""


def live_year_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's year options as the log is replayed one year at a time.

    Each refresh reads only the monthly counts table. It lists the years with timestamped messages
    so far, with their counts, and marks the latest as the default.
    """
    entries = Dataset(spark, data_dir).log.read()
    job = YearChoices(scratch_store(spark))
    with deliveries_of(entries, F.year(utc_day("appended_at"))) as deliveries:
        deliveries.feed(job.start(deliveries.stream(), replay_runner(spark)))
    return job.read()


YEAR_CHOICES_SQL = f"""
    SELECT delivery_year, year, count(*) AS count,
           year = max(year) OVER (PARTITION BY delivery_year) AS is_default
    FROM (SELECT DISTINCT strftime(appended_at, '%Y') AS delivery_year FROM message_log)
    JOIN (SELECT appended_at, strftime(sent_at, '%Y') AS year FROM {DECODED_LOG})
        ON strftime(appended_at, '%Y') <= delivery_year
    WHERE year IS NOT NULL GROUP BY delivery_year, year
"""


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all messages per month, along with how many arrived over ten minutes late.

    Lateness is measured against the maximum event time of earlier batches, so ``late_count`` is
    the number of messages that a ten-minute watermark would drop.
    """
    job = LateMessages(scratch_store(spark))
    replay(Dataset(spark, data_dir).messages.select("sent_at", "batch_no"), job.start)
    return job.read()


def _build_prior_max_event_time_sql(relation: str) -> str:
    return f"""
        {relation} JOIN (
            SELECT batch_no, max(max(sent_at)) OVER (
                ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
            FROM {relation} GROUP BY batch_no) USING (batch_no)"""


LATE_MESSAGES_SQL = f"""
    SELECT {MONTH_EXPR} AS month, count(*) AS count,
           count(*) FILTER (sent_at < newest_before - INTERVAL 10 MINUTE) AS late_count
    FROM {_build_prior_max_event_time_sql("messages")} GROUP BY month
"""


def stream_windowed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per server in ten-minute tumbling windows with a ten-minute watermark.

    This is the only count that drops late messages. In exchange, its state stays small and the
    result for a closed window is final.
    """
    job = WindowedActivity(scratch_store(spark))
    replay(
        Dataset(spark, data_dir).messages.select("server_id", "sent_at", "batch_no"),
        job.start,
    )
    return job.read()


WINDOWED_ACTIVITY_SQL = f"""
    SELECT server_id, time_bucket(INTERVAL 10 MINUTE, sent_at) AS window_start, count(*) AS count
    FROM {_build_prior_max_event_time_sql("(FROM messages WHERE sent_at IS NOT NULL AND server_id <> '')")}
    WHERE newest_before IS NULL OR window_start + INTERVAL 20 MINUTE > newest_before
    GROUP BY ALL
"""


def stream_sliding_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words in each seven-day window, sliding by one day.

    Each window is identified by its ``last_day``. Late messages update the windows they fall in.
    """
    dataset = Dataset(spark, data_dir)
    job = SlidingTopWords(scratch_store(spark), dataset.stop_words)
    await_all(job.start(dataset.message_stream, scratch_runner(spark)))
    return job.read()


SLIDING_TOP_WORDS_SQL = f"""
    SELECT last_day,
           row_number() OVER (PARTITION BY last_day ORDER BY count(*) DESC, word)::INT AS place,
           word, count(*) AS count
    FROM (SELECT word, sent_at::DATE + unnest(range(7))::INT AS last_day
          FROM {MESSAGE_WORDS} WHERE sent_at IS NOT NULL)
    GROUP BY last_day, word QUALIFY place <= 10
"""


def stream_newcomer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly messages from newcomers, established members and unknown authors.

    Shows whether growth comes from new members. A user is a newcomer until seven days after their
    earliest valid join time, and unknown if they have none.
    """
    dataset = Dataset(spark, data_dir)
    job = NewcomerActivity(scratch_store(spark), dataset.members)
    await_all(job.start(dataset.message_stream, scratch_runner(spark)))
    return job.read()


NEWCOMER_ACTIVITY_SQL = f"""
    SELECT {MONTH_EXPR} AS month,
           CASE WHEN joined IS NULL THEN 'unknown'
                WHEN sent_at < joined + INTERVAL 7 DAY THEN 'newcomer'
                ELSE 'established' END AS standing,
           count(*) AS count
    FROM messages LEFT JOIN {JOIN_TIMES} USING (user_id) WHERE sent_at IS NOT NULL GROUP BY ALL
"""


def stream_flood_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for users who send ten or more messages to a server within a clock minute.

    ``distinct_texts`` distinguishes repeated text from fast typing. An alert is created or updated
    whenever more messages arrive for that minute, however late.
    """
    job = FloodAlerts(scratch_store(spark), folder_period=_PARTITION_PERIOD)
    await_all(job.start(Dataset(spark, data_dir).message_stream, scratch_runner(spark)))
    return job.read()


FLOOD_ALERTS_SQL = """
    SELECT server_id, user_id, date_trunc('minute', sent_at) AS minute_start,
           count(*) AS message_count, count(DISTINCT message) AS distinct_texts
    FROM messages WHERE sent_at IS NOT NULL AND server_id <> '' AND user_id <> ''
    GROUP BY ALL HAVING count(*) >= 10
"""


def stream_channel_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each channel's messages into conversations using a 30-minute inactivity gap.

    Returns one row per conversation, including open ones, with its time range, message count and
    participant count. A late message that bridges a gap merges two conversations.
    """
    job = Conversations(scratch_store(spark), folder_period=_PARTITION_PERIOD)
    await_all(job.start(Dataset(spark, data_dir).message_stream, scratch_runner(spark)))
    return job.read()


CONVERSATIONS_SQL = """
    WITH marked AS (
        SELECT *, sent_at > lag(sent_at) OVER (
            PARTITION BY server_id, channel ORDER BY sent_at) + INTERVAL 30 MINUTE AS opens
        FROM messages WHERE sent_at IS NOT NULL AND server_id <> '' AND channel <> '')
    SELECT server_id, channel, min(sent_at) AS started_at, max(sent_at) AS ended_at,
           count(*) AS message_count, count(DISTINCT nullif(user_id, '')) AS user_count
    FROM (SELECT *, count(*) FILTER (opens) OVER (
              PARTITION BY server_id, channel ORDER BY sent_at) AS conversation_no
          FROM marked)
    GROUP BY server_id, channel, conversation_no
"""


def stream_mention_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each mention to the mentioned user's first reply within ten minutes.

    Any later message from that user in the same channel counts as a reply. Unanswered mentions
    have a null ``answered_at``.
    """
    job = MentionAnswers(scratch_store(spark), folder_period=_PARTITION_PERIOD)
    await_all(job.start(Dataset(spark, data_dir).message_stream, scratch_runner(spark)))
    return job.read()


MENTION_ANSWERS_SQL = f"""
    SELECT asked.server_id, asked.channel, asked.user_id, mentioned_id, asked.sent_at,
           min(reply.sent_at) AS answered_at
    FROM {MENTIONS} AS asked LEFT JOIN messages AS reply
        ON reply.server_id = asked.server_id AND reply.channel = asked.channel
        AND reply.user_id = mentioned_id AND reply.sent_at > asked.sent_at
        AND reply.sent_at <= asked.sent_at + INTERVAL 10 MINUTE
    WHERE asked.sent_at IS NOT NULL AND asked.server_id <> '' AND asked.channel <> ''
    GROUP BY ALL
"""
