"""Edge-case tests for word and markup reports, using synthetic data and hand-computed results."""

import math

import pytest

from chattally.operators import content, vocabulary
from chattally.operators.stop_list import audit_stop_words, stop_word_candidates
from tests.support import (
    at,
    message,
    create_messages_df,
    collect_sorted_rows,
    create_stop_words_df,
)


@pytest.fixture
def the(spark):
    return create_stop_words_df(spark, "the")


def texts(spark, *message_texts):
    return create_messages_df(spark, [message(message=text) for text in message_texts])


def create_server_messages_df(spark, **text_by_server):
    return create_messages_df(
        spark,
        [message(server_id=s, message=text) for s, text in text_by_server.items()],
    )


def create_monthly_messages_df(spark, text_by_month):
    rows = [
        message(sent_at=at(f"2024-{m:02d}-01"), message=text)
        for m, text in text_by_month.items()
    ]
    return create_messages_df(spark, rows)


def test_top_words_break_ties_alphabetically(spark, the):
    messages_df = create_server_messages_df(spark, s="the the the z z b a", t="the")
    result_df = vocabulary.top_words_per_server(messages_df, the, k=2)
    assert collect_sorted_rows(result_df) == [("s", 1, "z", 2), ("s", 2, "a", 1)]


def test_signature_words_exclude_words_shared_by_all_nonempty_servers(spark, the):
    messages_df = create_server_messages_df(
        spark, s="all own two two", t="all two", u="all", wordless="the"
    )
    assert collect_sorted_rows(vocabulary.signature_words(messages_df, the)) == [
        ("s", 1, "own", 1, 1, pytest.approx(math.log(3))),
        ("s", 2, "two", 2, 2, pytest.approx(2 * math.log(1.5))),
        ("t", 1, "two", 1, 2, pytest.approx(math.log(1.5))),
    ]


def test_trending_words_use_zero_baseline_after_inactive_month(spark, the):
    messages_df = create_monthly_messages_df(spark, {1: "a b", 2: "a a b", 4: "a"})
    assert collect_sorted_rows(vocabulary.trending_words(messages_df, the)) == [
        ("2024-01", 1, "a", 1, 0, 1 / 10),
        ("2024-01", 2, "b", 1, 0, 1 / 10),
        ("2024-02", 1, "a", 2, 1, 2 / 11),
        ("2024-04", 1, "a", 1, 0, 1 / 10),
    ]


def test_vocabulary_growth_does_not_count_recurring_words_as_new(spark, the):
    messages_df = create_monthly_messages_df(spark, {1: "a a b", 2: "the", 4: "a c"})
    result_df = vocabulary.vocabulary_growth(messages_df, the)
    assert collect_sorted_rows(result_df) == [
        ("2024-01", 3, 2, 2, 2),
        ("2024-04", 2, 2, 1, 3),
    ]


def test_word_pairs_skip_stop_words_and_include_rare_pairs_in_lift(spark, the):
    messages_df = texts(spark, *["a the b"] * 5, *["a c"] * 4, "d b", "d e", "b")
    result_df = vocabulary.word_pairs(messages_df, the)
    assert collect_sorted_rows(result_df) == [
        ("a", "b", 5, pytest.approx(5 * 11 / (9 * 6)))
    ]


def test_readable_word_counts_use_most_frequent_spelling(spark, the):
    result_df = vocabulary.readable_word_counts(
        texts(spark, "Très très! trs été the", "ôté"), the
    )
    assert collect_sorted_rows(result_df) == [("t", "été", 2), ("trs", "très", 3)]


def test_audit_flags_unnormalized_stop_words_as_unmatchable(spark):
    stop_words_df = create_stop_words_df(spark, "le", "le", "Le", "très", "", "unused")
    assert collect_sorted_rows(
        audit_stop_words(texts(spark, "Le le très"), stop_words_df)
    ) == [
        ("", 1, False, 0),
        ("Le", 1, False, 0),
        ("le", 2, True, 2),
        ("très", 1, False, 0),
        ("unused", 1, True, 0),
    ]


def test_stop_word_candidates_include_words_in_exactly_one_percent_of_messages(spark):
    messages_df = texts(spark, "lol rare rare le", "lol très le", *[None] * 198)
    result_df = stop_word_candidates(
        messages_df, create_stop_words_df(spark, "le", "très")
    )
    assert collect_sorted_rows(result_df) == [
        ("lol", 2, 0.01, False),
        ("trs", 1, 0.005, True),
    ]


def test_mention_edges_include_only_mentions_of_other_users(spark):
    rows = [
        message(
            user_id="1", message="<@2> <@!2> <@3> <@1> <@&4> <#5> <@x>", sent_at=None
        ),
        message(user_id="2", message="<@1>"),
    ]
    assert collect_sorted_rows(
        content.mention_edges(create_messages_df(spark, rows))
    ) == [
        ("1", "2", 2, None, True),
        ("1", "3", 1, None, False),
        ("2", "1", 1, rows[1]["sent_at"], True),
    ]


def test_link_hosts_count_each_message_once_per_host(spark):
    rows = [
        message(
            message="https://A.test/1 http://b.test http://a.test:80/2 ftp://c.test"
        ),
        message(message="https://a.test", user_id=""),
    ]
    result_df = content.link_hosts(create_messages_df(spark, rows))
    assert collect_sorted_rows(result_df) == [("a.test", 3, 2, 1), ("b.test", 1, 1, 1)]


def test_attachment_type_is_lowercased_last_extension(spark):
    attachment_urls = (
        "https://f.test/a.PNG,https://f.test/b.png?v=1.2,https://f.test/c.tar.gz"
    )
    rows = [message(attachments=attachment_urls, sent_at=None), message(attachments="")]
    result_df = content.attachment_types(create_messages_df(spark, rows))
    assert collect_sorted_rows(result_df) == [(None, "gz", 1, 1), (None, "png", 2, 1)]


def test_emoji_usage_groups_renamed_emoji_by_id(spark):
    rows = [
        message(message="<:wave:7><a:hi:7> :plain: <:broken:>"),
        message(message="<:wave:7>", user_id=None, sent_at=None),
    ]
    result_df = content.emoji_usage(create_messages_df(spark, rows))
    assert collect_sorted_rows(result_df) == [
        ("900", "7", "hi", 3, 1, rows[0]["sent_at"])
    ]
