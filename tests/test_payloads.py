"""Tests for payload encoding and decoding. All payloads, including corrupt ones, are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chattally.operators import payloads
from chattally.schemas import MESSAGE_COLUMNS
from tests.support import (
    at,
    create_payloads_df,
    get_executed_plan,
    in_order,
    message,
    create_messages_df,
    payload,
)


def test_payload_other_than_single_json_object_decodes_to_nulls(spark):
    invalid_payloads = [
        None,
        b"",
        b"null",
        b"7",
        b"[" + payload() + b"]",
        payload()[:-3],
        payload() + b"}",
        payload() + b"," + payload(),
        payload() + b"]}",
        payload() + b'],"x":[1',
        payload() + b'],"whole":true} junk',
        b'],"objects":[' + payload(),
        payload() + b',{"seal":"0"}]',
        payload().replace(b'"', b"'"),
        payload().replace(b"hello", b"\xc3("),
        payload().replace(b"hello", b"raw\nbreak"),
    ]
    decoded_df = payloads.decode(
        create_payloads_df(spark, invalid_payloads), ["sent_at", "user_id", "message"]
    )
    actual = in_order(
        decoded_df.select(
            "is_readable", "sent_at", "user_id", payloads.dead_letter_reason()
        )
    )
    assert actual == [(False, None, None, "unreadable")] * len(invalid_payloads)


@settings(max_examples=4, deadline=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_decoding_fuzzed_payloads_matches_python_json(spark, rng):
    tokens = [
        *(bytes([byte]) for byte in b'{}[]",:\\ \n0-e.\xff\x00'),
        b"null",
        b'"x":',
        b"",
    ]
    expected = {}
    for _ in range(5000):
        content = bytearray(payload(Reply=[1, {"a": None}]))
        for _ in range(rng.randint(1, 3)):
            offset = rng.choice([0, len(content), rng.randrange(len(content))])
            content[offset : offset + rng.randint(0, 2)] = b"".join(
                rng.choices(tokens, k=2)
            )
        try:
            value = json.loads(content.decode())
        except ValueError:
            value = None
        is_object = isinstance(value, dict)
        expected[bytes(content)] = is_object, (
            value.get("Message") if is_object else None
        )
    decoded_df = payloads.decode(create_payloads_df(spark, expected), ["message"])
    assert {row[0]: row[1:] for row in in_order(decoded_df)} == expected


def test_fields_are_matched_by_exact_name_and_decoded_as_strings(spark):
    cases = {
        b"{}": None,
        b'{"userid": "1"}': None,
        b'{"UserID": 1234567890123456789}': "1234567890123456789",
        b'{"UserID": [1, true]}': "[1,true]",
        b'{"UserID": "1", "Reply": {"UserID": "2"}, "UserID": " 3"}': " 3",
        b'{"UserID": "\\u00e9", "corrupt": "x", "whole": false}': "é",
    }
    decoded_df = payloads.decode(create_payloads_df(spark, cases)).filter("is_readable")
    assert dict(in_order(decoded_df.select("payload", "user_id"))) == cases


def test_invalid_date_leaves_other_fields_intact(spark):
    decoded_df = payloads.decode(
        create_payloads_df(spark, [payload(Date="30/02/2024")])
    )
    actual = in_order(
        decoded_df.select("sent_at", "message", payloads.dead_letter_reason())
    )
    assert actual == [(None, "hello", "no_date")]


def test_messages_round_trip_with_microsecond_precision(spark):
    text = 'a "quote", a \\, a\ttab, \x00\x1f, é and 🙂 '
    original_df = create_messages_df(
        spark, [message(sent_at=at("2024-03-10 02:30:00.000001"), message=text)]
    )
    decoded_df = payloads.decode(payloads.encode_messages(original_df))
    assert in_order(decoded_df.select(*MESSAGE_COLUMNS)) == in_order(
        original_df.select(*MESSAGE_COLUMNS)
    )


def test_nulls_are_encoded_as_empty_strings(spark):
    encoded_df = payloads.encode_messages(
        create_messages_df(spark, [dict.fromkeys(message())])
    )
    assert encoded_df.first().payload == (
        b'{"Date":"","Channel":"","ServerID":"","ServerName":"","UserID":"","Message":"",'
        b'"Attachments":""}'
    )


def test_filter_does_not_reparse_payload(spark, log):
    log.publish(create_payloads_df(spark, [payload()]))
    filtered_df = payloads.decode(log.read()).filter(F.col("sent_at").isNotNull())
    assert get_executed_plan(filtered_df).count("from_json") == 1
