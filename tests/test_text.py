import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chattally.functions import text
from chattally.operators.counts import word_counts
from chattally.operators.words import count_words, message_words, word_sequences
from tests.support import (
    frame,
    message,
    create_messages_df,
    collect_sorted_rows,
    create_stop_words_df,
)

# Synthetic test cases: (message, expected ASCII words, expected Unicode words).
CASES = [
    ("L'équipe était là", "l quipe tait l", "l équipe était là"),
    ("c’est TRÈS bien", "cest trs bien", "c est très bien"),
    ("peut-être demain!", "peuttre demain", "peutêtre demain"),
    ("<@123> https://a.b/c_d", "123 httpsabc_d", "123 httpsabc_d"),
    ("a\u00a0b x\x0by", "ab x y", "a b x y"),
    ("go GO go", "go go go", "go go go"),
    ("\u212aelvin", "elvin", "kelvin"),
    ("e\u0301 é", "e", "e\u0301 é"),
    ("ΟΔΟΣ'ΑΣΑ", "", "οδος ασα"),
    ("🙂 ... '", "", ""),
    ("", "", ""),
]
ANY_CHARACTER = st.characters(codec="utf-8") | st.sampled_from("aAb_1 '\t\n\x0b-é")


@pytest.mark.parametrize(("alphabet", "column"), [(text.ASCII, 1), (text.UNICODE, 2)])
def test_words_match_normalized_tokens(spark, alphabet, column):
    texts_df = frame(spark, "text string", [case[:1] for case in CASES])
    normalized_tokens = F.transform(
        text.tokens("text", alphabet), lambda t: text.normalize_token(t, alphabet)
    )
    actual_rows = texts_df.select(
        text.words("text", alphabet), F.array_remove(normalized_tokens, "")
    ).collect()
    assert [tuple(row) for row in actual_rows] == [
        (case[column].split(),) * 2 for case in CASES
    ]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.text(ANY_CHARACTER), min_size=40, max_size=60))
def test_word_count_implementations_match_python_reference(spark, texts):
    tokens = (
        token
        for message_text in texts
        for token in re.split("[' \t-\r]", message_text or "")
    )
    expected = Counter(re.sub("[^A-Za-z0-9_]", "", token).lower() for token in tokens)
    del expected[""], expected["a"]
    messages_df = create_messages_df(
        spark, [message(message=message_text) for message_text in texts]
    )
    for count_fn in (word_counts, count_words):
        assert (
            dict(
                collect_sorted_rows(
                    count_fn(messages_df, create_stop_words_df(spark, "a"))
                )
            )
            == expected
        )


def test_stop_word_entries_are_not_normalized(spark):
    messages_df = create_messages_df(
        spark, [message(message="Le très GO go ok"), message(message=None)]
    )
    words_df = message_words(
        messages_df, create_stop_words_df(spark, "le", "le", "très", "Go", "ok ")
    )
    assert collect_sorted_rows(words_df) == [("go",), ("go",), ("ok",), ("trs",)]


@pytest.mark.parametrize("max_inlined", [0, 10])
def test_word_sequences_preserve_order_with_and_without_inlined_stop_words(
    spark, max_inlined
):
    messages_df = create_messages_df(
        spark, [message(message="z the y z the")] * 2 + [message(message=None)]
    )
    sequences_df = word_sequences(
        messages_df, create_stop_words_df(spark, "the", "it's"), max_inlined
    )
    assert collect_sorted_rows(sequences_df.dropna()) == [(["z", "y", "z"],)] * 2


def test_row_digest_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    pairs = [
        (None, ""),
        ("", None),
        ("", ""),
        ("ab", ""),
        ("a", "b"),
        ('a","b', ""),
        ("null", ""),
    ]
    digests_df = frame(spark, "a string, b string", pairs).select(
        text.row_digest("a", "b")
    )
    assert digests_df.distinct().count() == len(pairs)
