"""Queries for links, attachments, custom emoji and the mention graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chattally.operators import content, network
from chattally.plans.common import MENTIONS, MONTH_EXPR
from chattally.sources.dataset import Dataset

_NUMBERED_MESSAGES = "(SELECT *, row_number() OVER () AS message_no FROM messages)"


def shared_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links, distinct messages and distinct authors per linked host.

    Many links from few authors suggest advertising. Attachments are not counted as links.
    """
    return content.link_hosts(Dataset(spark, data_dir).messages)


LINK_HOSTS_SQL = rf"""
    SELECT regexp_replace(rtrim(lower(written), '.'), '^www\.', '') AS host, count(*) AS link_count,
           count(DISTINCT message_no) AS message_count,
           count(DISTINCT nullif(user_id, '')) AS user_count
    FROM (SELECT *, unnest(regexp_extract_all(
                        message, '[Hh][Tt][Tt][Pp][Ss]?://([A-Za-z0-9.-]*)', 1)) AS written
          FROM {_NUMBERED_MESSAGES})
    WHERE host <> '' GROUP BY host
"""


def attachment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attachments per month and file type.

    Shows which formats storage and previews must support. The type is the lowercase file
    extension, or an empty string if there is none. Undated messages are grouped under a null month.
    """
    return content.attachment_types(Dataset(spark, data_dir).messages)


ATTACHMENT_TYPES_SQL = rf"""
    SELECT {MONTH_EXPR} AS month,
           lower(regexp_extract(regexp_extract(url, '^[^?#]*'), '\.([^./]*)$', 1)) AS extension,
           count(*) AS file_count, count(DISTINCT message_no) AS message_count
    FROM (SELECT *, trim(unnest(split(attachments, ',')), ' ') AS url FROM {_NUMBERED_MESSAGES})
    WHERE url <> '' GROUP BY ALL
"""


def custom_emoji_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage counts and the last-used timestamp per server and custom emoji.

    Helps moderators decide which emoji to remove. Emoji are keyed by id; a renamed emoji is
    reported under its lexicographically smallest name.
    """
    return content.emoji_usage(Dataset(spark, data_dir).messages)


EMOJI_USAGE_SQL = r"""
    SELECT server_id, split_part(emoji, ':', 2) AS emoji_id,
           min(split_part(emoji, ':', 1)) AS emoji_name, count(*) AS use_count,
           count(DISTINCT nullif(user_id, '')) AS user_count, max(sent_at) AS last_sent_at
    FROM (SELECT *, unnest(regexp_extract_all(message, '<a?:(\w+:\d+)>', 1)) AS emoji
          FROM messages WHERE server_id <> '')
    GROUP BY ALL
"""


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directed edges of the mention graph, flagging mutual mentions.

    These edges are the input to the other graph queries. Role mentions, channel mentions and
    self-mentions are excluded. The mentioned user need not be an author.
    """
    return content.mention_edges(Dataset(spark, data_dir).messages)


MENTION_EDGES_SQL = f"""
    SELECT user_id, mentioned_id, count(*) AS mention_count, max(sent_at) AS last_sent_at,
           [mentioned_id, user_id] IN (SELECT [back.user_id, back.mentioned_id]
                                       FROM {MENTIONS} AS back) AS is_mutual
    FROM {MENTIONS} GROUP BY user_id, mentioned_id
"""


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score user influence with PageRank on the mention graph.

    Runs 20 iterations with edges weighted by mention count, so a user's own message volume does
    not raise their score. The scores sum to 1.
    """
    return network.mention_pagerank(Dataset(spark, data_dir).messages)


MENTION_INFLUENCE_SQL = f"""
    WITH RECURSIVE shares AS (
        SELECT user_id, mentioned_id, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
        FROM {MENTIONS} GROUP BY user_id, mentioned_id),
    users AS (
        SELECT user_id, count(*) OVER () AS n
        FROM (SELECT user_id FROM shares UNION SELECT mentioned_id FROM shares)),
    scores AS (
        SELECT 0 AS step, user_id, n, 1 / n AS score FROM users
        UNION ALL
        SELECT step + 1, user_id, n,
               0.15 / n + 0.85 * (coalesce(received, 0) + (
                   SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN shares USING (user_id)) / n)
        FROM scores
        LEFT JOIN (SELECT mentioned_id AS user_id, sum(score * share) AS received
                   FROM scores JOIN shares USING (user_id) GROUP BY mentioned_id) USING (user_id)
        WHERE step < 20)
    SELECT user_id, score FROM scores WHERE step = 20
"""


def mention_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mutual-mention graph.

    Returns one row per user with a mutual mention, with the component's size and smallest user id.
    Small components are groups isolated from the rest of the graph.
    """
    return network.mutual_mention_components(Dataset(spark, data_dir).messages)


MENTION_COMPONENTS_SQL = f"""
    WITH RECURSIVE links AS (SELECT * FROM ({MENTION_EDGES_SQL}) WHERE is_mutual),
    reached AS (
        SELECT user_id, user_id AS origin FROM links
        UNION
        SELECT mentioned_id, origin FROM reached JOIN links USING (user_id)
        WHERE origin < mentioned_id)
    SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY user_id
"""


def mention_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users who mostly mention each other.

    Returns one row per user in the mention graph, with the community's size and smallest user id.
    Unlike ``mention_components``, this can also split a connected graph.
    """
    return network.detect_mention_communities(Dataset(spark, data_dir).messages)
