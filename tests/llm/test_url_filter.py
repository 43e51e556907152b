from random import Random

import pytest

from chattally.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from tests.llm.support import collect_by_key, with_conflicting_columns, words
from tests.support import get_executed_plan, frame, in_order

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(ALLOW, "tie.test", "/"),
    UrlRule(BLOCK, "tie.test", "/"),
]


def generate_urls(seed, count):
    """Generate labelled URLs; every third is blocked and has a spam word in its host or path."""
    rng, rows = Random(seed), []
    for i in range(count):
        parts = words(rng, 4)
        if i % 3 == 0:
            parts[rng.randrange(4)] += rng.choice(["casino", "pills", "warez"])
        rows.append(("https://{}-{}.example/{}/{}".format(*parts), i % 3 == 0))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, True),
        ("https://a.example/", None),
        ("", False),
        ("", False),
    ]
    return fit_url_model(
        frame(spark, LABELLED_URLS_SCHEMA, generate_urls(1, 600) + edge_case_rows)
    )


def test_classifies_held_out_urls_accurately_without_shuffle(spark, model):
    classified_df = classify_urls(
        frame(spark, LABELLED_URLS_SCHEMA, generate_urls(2, 600)), model
    )
    assert classified_df.filter("blocked != (verdict = 'block')").count() <= 6
    assert "Exchange" not in get_executed_plan(classified_df)


def test_parses_host_and_path_and_matches_rules(spark, model):
    long_path = "/" + "é" * 200_000
    cases = [
        (None, "", "", None),
        ("a.net/en/", "", "", None),
        ("HTTP://WWW.Éx.NET/A?b=/c#d", "www.Éx.net", "/A", "net/"),
        ("http://net/", "net", "/", "net/"),
        ("http://a.net", "a.net", "", None),
        ("http://a.net?to=http://b.net/", "a.net", "", None),
        ("http://planet/", "planet", "/", None),
        ("http://a.net:80/", "a.net:80", "/", None),
        ("://m.example.net/en/1#top", "m.example.net", "/en/1", "example.net/en/"),
        ("http://myexample.net/en/\n1", "myexample.net", "/en/\n1", "net/"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://tie.test" + long_path, "tie.test", long_path, "tie.test/"),
    ]
    pages_df = frame(
        spark, "page_id long, url string", enumerate(case[0] for case in cases)
    )
    actual = collect_by_key(classify_urls(pages_df, model, RULES), "page_id")
    for page_id, (_, host, path, rule) in enumerate(cases):
        verdict = BLOCK if rule in ("net/", "tie.test/") else ALLOW
        expected = {"host": host, "path": path, "rule": rule, "verdict": verdict}
        assert actual[page_id].items() >= expected.items()


def test_rule_overrides_model_and_other_columns_are_preserved(spark, model):
    pages_df = frame(
        spark, "url string", [("http://casino-pills.example.net/en/warez",)] * 2
    )
    pages_df = with_conflicting_columns(
        pages_df, "features", "grams", "prediction", "label", "verdict", "host"
    )
    classified_df = classify_urls(pages_df, model, RULES)
    result_df = classified_df.selectExpr(
        "verdict", "block_score > 0.5", "features", "grams", "prediction"
    )
    assert in_order(result_df) == [(ALLOW, True, "mine", "mine", "mine")] * 2


def test_handles_empty_input_and_single_class_training_data(spark, model):
    empty_df = frame(spark, LABELLED_URLS_SCHEMA, [])
    single_class_df = frame(spark, LABELLED_URLS_SCHEMA, [("http://a.example/", True)])
    assert classify_urls(empty_df, model, RULES).collect() == []
    assert (
        classify_urls(single_class_df, fit_url_model(empty_df)).first().verdict == ALLOW
    )
    assert (
        classify_urls(single_class_df, fit_url_model(single_class_df)).first().verdict
        == BLOCK
    )
