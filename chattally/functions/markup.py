"""Extract mentions, link hosts, custom emoji and attachment extensions from messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chattally.functions.text import split_comma_list

# Chat markup: <@id> and <@!id> mention a user; <:name:id> and <a:name:id> are custom emoji.
_MENTION_PATTERN = r"<@!?([0-9]+)>"
_EMOJI_PATTERN = r"<a?:([A-Za-z0-9_]+):([0-9]+)>"
_LINK_PATTERN = r"(?i)https?://([A-Za-z0-9.-]+)"


def extract_mentioned_ids(message: Column | str) -> Column:
    """Extract the user IDs mentioned in a message, including duplicates."""
    return F.regexp_extract_all(message, F.lit(_MENTION_PATTERN), 1)


def extract_custom_emoji(message: Column | str) -> Column:
    """Extract custom emoji as structs of ``emoji_name`` and ``emoji_id``."""
    return F.arrays_zip(
        F.regexp_extract_all(message, F.lit(_EMOJI_PATTERN), 1).alias("emoji_name"),
        F.regexp_extract_all(message, F.lit(_EMOJI_PATTERN), 2).alias("emoji_id"),
    )


def extract_link_hosts(message: Column | str) -> Column:
    """Extract lowercase hostnames from links, stripping a leading ``www.`` and trailing dots."""

    def normalize_host(host: Column) -> Column:
        return F.regexp_replace(F.rtrim(F.lower(host), F.lit(".")), r"\Awww\.", "")

    return F.array_remove(
        F.transform(
            F.regexp_extract_all(message, F.lit(_LINK_PATTERN), 1), normalize_host
        ),
        "",
    )


def extract_file_extensions(attachments: Column | str) -> Column:
    """Extract each attachment URL's lowercase file extension, or an empty string if it has none."""

    def extract_extension(url: Column) -> Column:
        path = F.substring_index(F.substring_index(url, "?", 1), "#", 1)
        name = F.substring_index(path, "/", -1)
        return F.when(
            name.contains("."), F.lower(F.substring_index(name, ".", -1))
        ).otherwise("")

    return F.transform(split_comma_list(attachments), extract_extension)
