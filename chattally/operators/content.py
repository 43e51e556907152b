"""Extract and aggregate mentions, links, attachments and custom emoji from messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattally.functions import markup
from chattally.functions.text import all_non_empty, null_if_empty
from chattally.functions.times import utc_month


def mentions(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the author's ``user_id`` and ``mentioned_id`` per mention, excluding self-mentions."""
    mentioned_id = F.explode(markup.extract_mentioned_ids("message")).alias(
        "mentioned_id"
    )
    return (
        messages.filter(all_non_empty("user_id") & F.col("message").contains("<@"))
        .select("user_id", mentioned_id, *keep)
        .filter(F.col("mentioned_id") != F.col("user_id"))
    )


def mention_edges(messages: DataFrame) -> DataFrame:
    """Build directed mention edges with their count, latest timestamp and ``is_mutual`` flag."""
    edge_keys = ("user_id", "mentioned_id")
    pair_window = Window.partitionBy(F.least(*edge_keys), F.greatest(*edge_keys))
    return (
        mentions(messages, keep=["sent_at"])
        .groupBy(*edge_keys)
        .agg(
            F.count("*").alias("mention_count"), F.max("sent_at").alias("last_sent_at")
        )
        .withColumn("is_mutual", F.count("*").over(pair_window) == 2)
    )


def link_hosts(messages: DataFrame) -> DataFrame:
    """Count links, messages and distinct authors per linked host."""
    with_links = messages.filter(F.col("message").contains("://"))
    return (
        _explode_occurrences(
            with_links, markup.extract_link_hosts("message"), "host", keep="user_id"
        )
        .groupBy("host")
        .agg(
            F.count("*").alias("link_count"),
            F.count_if("is_first_in_message").alias("message_count"),
            F.count_distinct(null_if_empty("user_id")).alias("user_count"),
        )
    )


def attachment_types(messages: DataFrame) -> DataFrame:
    """Count attachments and the messages containing them, per month and file extension."""
    with_files = messages.filter(all_non_empty("attachments")).withColumn(
        "month", utc_month("sent_at")
    )
    return (
        _explode_occurrences(
            with_files,
            markup.extract_file_extensions("attachments"),
            "extension",
            keep="month",
        )
        .groupBy("month", "extension")
        .agg(
            F.count("*").alias("file_count"),
            F.count_if("is_first_in_message").alias("message_count"),
        )
    )


def emoji_usage(messages: DataFrame) -> DataFrame:
    """Return each custom emoji's name, use count, distinct user count and last use per server."""
    return (
        messages.filter(all_non_empty("server_id") & F.col("message").contains("<"))
        .select(
            "server_id",
            "user_id",
            "sent_at",
            F.inline(markup.extract_custom_emoji("message")),
        )
        .groupBy(
            "server_id",
            "emoji_id",
            "emoji_name",
            null_if_empty("user_id").alias("user_id"),
        )
        .agg(F.count("*").alias("uses"), F.max("sent_at").alias("sent_at"))
        .groupBy("server_id", "emoji_id")
        .agg(
            F.min("emoji_name").alias("emoji_name"),
            F.sum("uses").alias("use_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )


def _explode_occurrences(
    messages: DataFrame, items: Column, col_name: str, keep: str
) -> DataFrame:
    """Explode ``items``, flagging the first occurrence of each value within a message.

    Messages have no id, so the flag is needed to count the messages that contain a value.
    """
    prev_item = F.get("items", F.col("position") - 1)
    return (
        messages.select(keep, F.sort_array(items).alias("items"))
        .select("*", F.posexplode_outer("items").alias("position", col_name))
        .filter(F.col(col_name).isNotNull())
        .select(
            keep,
            col_name,
            (~prev_item.eqNullSafe(F.col(col_name))).alias("is_first_in_message"),
        )
    )
