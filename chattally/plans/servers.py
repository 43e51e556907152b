"""Server and channel activity over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chattally.operators import activity, audience, forecasts, servers, timing
from chattally.plans.common import MONTH_EXPR, scratch_store
from chattally.sources.dataset import Dataset

_DATED_SERVER_MESSAGES = (
    "(SELECT * FROM messages WHERE sent_at IS NOT NULL AND server_id <> '')"
)
_SERVER_MONTHS = f"""(
    SELECT server_id, date_trunc('month', sent_at) AS start, count(*) AS sent
    FROM {_DATED_SERVER_MESSAGES} GROUP BY ALL)"""


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and distinct users by server, channel and month, with subtotals.

    ``grain`` is ``total``, ``server``, ``channel`` or ``month``, and distinguishes a subtotal from
    a group with a null key. Distinct user counts are exact at every grain.
    """
    return activity.activity_rollup(Dataset(spark, data_dir).messages)


ACTIVITY_ROLLUP_SQL = f"""
    SELECT CASE grouping(server_id, channel, month)
               WHEN 0 THEN 'month' WHEN 1 THEN 'channel' WHEN 3 THEN 'server' ELSE 'total'
           END AS grain,
           server_id, channel, month, count(*) AS message_count,
           count(DISTINCT nullif(user_id, '')) AS user_count
    FROM (SELECT *, {MONTH_EXPR} AS month FROM messages)
    GROUP BY ROLLUP (server_id, channel, month) HAVING count(*) > 0
"""


def weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each server's messages by weekday and UTC hour.

    Returns a dense 7-by-24 heat map per server, with each hour's share of messages. Monday is 1.
    """
    return activity.weekday_hour_activity(Dataset(spark, data_dir).messages)


WEEKDAY_HOUR_ACTIVITY_SQL = f"""
    SELECT server_id, (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS hour,
           count(sent_at) AS count,
           count(sent_at) / sum(count(sent_at)) OVER (PARTITION BY server_id) AS share
    FROM (SELECT server_id, unnest(range(168)) AS slot FROM {_DATED_SERVER_MESSAGES} GROUP BY server_id)
    LEFT JOIN (SELECT *, (isodow(sent_at) - 1) * 24 + hour(sent_at) AS slot FROM messages)
        USING (server_id, slot)
    GROUP BY server_id, slot
"""


def server_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly counts per server, with running totals and year-over-year change.

    Each series covers full calendar years, from the server's first active year to its last.
    ``yearly_change`` is null in the first year.
    """
    return activity.server_monthly_growth(Dataset(spark, data_dir).messages)


SERVER_MONTHLY_GROWTH_SQL = f"""
    SELECT server_id, strftime(start, '%Y') AS year, strftime(start, '%m') AS month,
           coalesce(sent, 0) AS count, sum(count) OVER in_order::BIGINT AS running_count,
           count - lag(count, 12) OVER in_order AS yearly_change
    FROM (SELECT server_id, unnest(range(date_trunc('year', min(sent_at)),
                                         date_trunc('year', max(sent_at)) + INTERVAL 1 YEAR,
                                         INTERVAL 1 MONTH)) AS start
          FROM {_DATED_SERVER_MESSAGES} GROUP BY server_id)
    LEFT JOIN {_SERVER_MONTHS} USING (server_id, start)
    WINDOW in_order AS (PARTITION BY server_id ORDER BY start)
"""


def forecast_monthly_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of message counts per server using a linear trend.

    The trend is fitted to complete months, including those with no messages. Servers with fewer
    than six complete months are excluded.
    """
    return forecasts.monthly_forecasts(Dataset(spark, data_dir).messages)


_HISTORY_CTE = f"""
    WITH months AS (SELECT *, max(start) OVER () AS current FROM {_SERVER_MONTHS}),
    history AS (
        SELECT server_id, current, datediff('month', current, start) AS x, coalesce(sent, 0) AS y
        FROM (SELECT server_id, current,
                     unnest(range(min(start), current, INTERVAL 1 MONTH)) AS start
              FROM months GROUP BY server_id, current)
        LEFT JOIN {_SERVER_MONTHS} USING (server_id, start))"""
MONTHLY_FORECAST_SQL = f"""{_HISTORY_CTE}
    SELECT server_id, strftime(current + to_months(ahead), '%Y-%m') AS month, history_months,
           greatest(intercept + slope * ahead, 0) AS forecast
    FROM (SELECT server_id, current, count(*)::INT AS history_months, regr_slope(y, x) AS slope,
                 regr_intercept(y, x) AS intercept, unnest([0, 1, 2]) AS ahead
          FROM history GROUP BY server_id, current HAVING count(*) >= 6)
"""


def backtest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's mean absolute error for the trend and a previous-month baseline."""
    return forecasts.forecast_errors(Dataset(spark, data_dir).messages)


FORECAST_ERRORS_SQL = f"""{_HISTORY_CTE}
    SELECT server_id, count(*) AS tested_months, avg(abs(greatest(trend, 0) - y)) AS trend_error,
           avg(abs(previous - y)) AS repeat_error
    FROM (SELECT this.server_id, this.y, arg_max(past.y, past.x) AS previous,
                 regr_intercept(past.y, past.x) + regr_slope(past.y, past.x) * this.x AS trend
          FROM history AS this JOIN history AS past
              ON past.server_id = this.server_id AND past.x < this.x
          GROUP BY this.server_id, this.x, this.y HAVING count(*) >= 6)
    GROUP BY server_id
"""


def daily_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each server's daily message volume against the preceding four weeks.

    A spike is at least 20 messages and over five times the daily mean, which often indicates a
    raid or an event. A server's first four weeks are not evaluated.
    """
    return activity.daily_volume_spikes(Dataset(spark, data_dir).messages)


DAILY_VOLUME_SPIKES_SQL = f"""
    WITH days AS (
        SELECT server_id, sent_at::DATE AS day, count(*) AS count FROM {_DATED_SERVER_MESSAGES} GROUP BY ALL)
    SELECT this.server_id, this.day, this.count,
           coalesce(sum(before.count) FILTER (before.day >= this.day - 28), 0) / 28 AS baseline
    FROM days AS this JOIN days AS before
        ON before.server_id = this.server_id AND before.day < this.day
    GROUP BY ALL
    HAVING min(before.day) <= this.day - 28 AND this.count >= 20 AND this.count > 5 * baseline
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, weekly and monthly active user counts for every day.

    Weekly and monthly counts use trailing 7- and 30-day windows. Inactive days are included.
    """
    return audience.rolling_active_users(Dataset(spark, data_dir).messages)


ROLLING_ACTIVE_USERS_SQL = """
    WITH active AS (
        SELECT DISTINCT user_id, sent_at::DATE AS written
        FROM messages WHERE sent_at IS NOT NULL AND user_id <> '')
    SELECT day, count(DISTINCT user_id) FILTER (written = day) AS users_1d,
           count(DISTINCT user_id) FILTER (written > day - 7) AS users_7d,
           count(DISTINCT user_id) AS users_30d
    FROM (SELECT unnest(generate_series(min(written), max(written), INTERVAL 1 DAY))::DATE AS day
          FROM active)
    LEFT JOIN active ON written BETWEEN day - 29 AND day
    GROUP BY day
"""


def monthly_user_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned users per server and month.

    Retained users were also active in the previous month, and returning users only before that.
    Churned users (``lost_users``) were active in the previous month but not the current one.
    """
    return audience.monthly_user_flow(Dataset(spark, data_dir).messages)


MONTHLY_USER_FLOW_SQL = f"""
    WITH active AS (
        SELECT *, start = min(start) OVER (PARTITION BY server_id, user_id) AS is_new
        FROM (SELECT DISTINCT server_id, user_id, date_trunc('month', sent_at) AS start
              FROM {_DATED_SERVER_MESSAGES} WHERE user_id <> '')),
    flow AS (
        SELECT * FROM active
        FULL JOIN (SELECT server_id, user_id, start + INTERVAL 1 MONTH AS start, true AS was_active
                   FROM active) USING (server_id, user_id, start))
    SELECT server_id, strftime(start, '%Y-%m') AS month, count(*) FILTER (is_new) AS new_users,
           count(*) FILTER (NOT is_new AND was_active) AS retained_users,
           count(*) FILTER (NOT is_new AND was_active IS NULL) AS returned_users,
           count(*) FILTER (is_new IS NULL AND was_active) AS lost_users
    FROM (SELECT server_id,
                 unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start
          FROM active GROUP BY server_id)
    LEFT JOIN flow USING (server_id, start)
    GROUP BY server_id, start
"""


def channel_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and exact median response time per channel, in seconds.

    A response is a message that follows another user's message within 30 minutes.
    """
    return timing.response_times(Dataset(spark, data_dir).messages)


RESPONSE_TIMES_SQL = f"""
    SELECT server_id, channel, count(*) AS response_count, avg(wait) AS mean_wait,
           median(wait) AS median_wait
    FROM (SELECT server_id, channel, user_id <> lag(user_id) OVER in_order AS is_other,
                 (epoch_us(sent_at) - epoch_us(lag(sent_at) OVER in_order)) / 1e6 AS wait
          FROM {_DATED_SERVER_MESSAGES} WHERE channel <> '' AND user_id <> ''
          WINDOW in_order AS (PARTITION BY server_id, channel ORDER BY sent_at, user_id))
    WHERE is_other AND wait <= 1800 GROUP BY server_id, channel
"""


def server_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of server names.

    Reports can use a point-in-time join to look up a server's name. Reverting to an earlier name
    creates a new version, and the current version has a null ``valid_to``.
    """
    table = scratch_store(spark).table("server_names", servers.NAME_HISTORY_SCHEMA)
    table.overwrite(servers.name_history(Dataset(spark, data_dir).messages))
    return table.read()


SERVER_NAME_HISTORY_SQL = f"""
    WITH marked AS (
        SELECT *, server_name IS DISTINCT FROM lag(server_name) OVER (
            PARTITION BY server_id ORDER BY sent_at, server_name) AS is_renamed
        FROM {_DATED_SERVER_MESSAGES} WHERE server_name <> '')
    SELECT server_id, version_no, server_name, min(sent_at) AS valid_from,
           lead(min(sent_at)) OVER (PARTITION BY server_id ORDER BY version_no) AS valid_to,
           count(*) AS message_count
    FROM (SELECT *, count(*) FILTER (is_renamed) OVER (
              PARTITION BY server_id ORDER BY sent_at, server_name)::INT AS version_no
          FROM marked)
    GROUP BY server_id, version_no, server_name
"""
