"""Encoding and decoding of JSON log payloads for batch and streaming DataFrames."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattally.functions.times import parse_iso_timestamp
from chattally.schemas import EXPORT_COLUMNS, MESSAGE_COLUMNS, WIRE_NAMES

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL = f"seal{secrets.token_hex(8)}"
_UTC_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def encode(exported: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Encode the seven export columns as a UTF-8 JSON ``payload``, with nulls as empty strings."""
    fields = (
        F.coalesce(name, F.lit("")).alias(wire_name)
        for name, wire_name in WIRE_NAMES.items()
    )
    return exported.select(
        *keep, F.to_json(F.struct(*fields)).cast("binary").alias("payload")
    )


def encode_messages(messages: DataFrame) -> DataFrame:
    """Re-encode decoded messages as payloads, with UTC timestamps at microsecond precision."""
    # to_json is the only formatter that takes the time zone as an option, not from the session.
    timestamp_json = F.to_json(F.array("sent_at"), _UTC_TIMESTAMP_OPTIONS)
    return encode(
        messages.withColumn(
            "date_text", F.split_part(timestamp_json, F.lit('"'), F.lit(2))
        )
    )


def decode_fields(
    entries: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Add the requested ``payload`` fields as string columns, along with ``is_readable``.

    A payload is readable if it is exactly one UTF-8 JSON object. Malformed payloads yield null
    fields; no entries are dropped. Requesting fewer columns lets the parser skip the other fields.
    """
    fields = ", ".join(f"{WIRE_NAMES[name]} string" for name in columns)
    # from_json ignores anything after the first value. To detect trailing content, wrap the payload
    # in an array and append a random sentinel that senders cannot forge. The sentinel is the second
    # element only if the payload is exactly one value.
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['),
        F.try_validate_utf8(F.col("payload").cast("string")),
        F.lit(f',{{"{_SENTINEL}":true}}]}}'),
    )
    schema = f"{_SENTINEL} array<struct<{fields}, {_SENTINEL} boolean>>, corrupt string"
    # The generator blocks predicate pushdown, which could otherwise parse the JSON twice.
    parsed = entries.select(
        "*", F.inline(F.array(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)))
    )
    message = F.when(
        F.get(_SENTINEL, 1)[_SENTINEL] & F.col("corrupt").isNull(), F.get(_SENTINEL, 0)
    )
    return parsed.select(
        *entries.columns,
        message.isNotNull().alias("is_readable"),
        *(message[WIRE_NAMES[name]].alias(name) for name in columns),
    )


def decode(entries: DataFrame, columns: Sequence[str] = MESSAGE_COLUMNS) -> DataFrame:
    """Apply ``decode_fields`` and parse the date into a ``sent_at`` timestamp, null if invalid."""
    decoded = decode_fields(
        entries, ["date_text" if c == "sent_at" else c for c in columns]
    )
    if "sent_at" not in columns:
        return decoded
    return decoded.withColumn("sent_at", parse_iso_timestamp(F.col("date_text"))).drop(
        "date_text"
    )


def dead_letter_reason() -> Column:
    """Return a decoded entry's dead-letter reason, or null if it is valid for all three counts."""
    return (
        F.when(~F.col("is_readable"), "unreadable")
        .when(F.col("sent_at").isNull(), "no_date")
        .when(F.coalesce("user_id", F.lit("")) == "", "no_user")
        .when(F.col("message").isNull(), "no_message")
    )
