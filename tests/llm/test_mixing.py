from collections import Counter
from random import Random

import pytest

from chattally.llm import mixing
from chattally.workspace import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_key,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import frame

SCHEMA = "doc_id long, source string, lang string, topic long, n_tokens long"
TARGETS = {
    "source": {"web": 2, "books": 1, mixing.OTHERS: 1},
    "lang": {"en": 0.6, "fr": 0.4},
    "topic": {"0": 1, "1": 1, "2": 2},
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Correlate language and topic with source so one reweighting pass cannot meet the targets."""
    rng, rows = Random(1), []
    for doc_id in range(30_000):
        source = rng.choices(["web", "books", "code", None], [6, 2, 1, 1])[0]
        lang = "en" if rng.random() < (0.85 if source == "web" else 0.4) else "fr"
        topic = rng.choices([0, 1, 2], [5, 1, 1] if source == "books" else [1, 2, 2])[0]
        rows.append(
            (doc_id, source, lang, topic, rng.randint(1, 400 if topic else 900))
        )
    return frame(spark, SCHEMA, rows)


def compute_token_shares(rows, dimension, weight_col):
    token_counts = Counter()
    for row in rows:
        value = str(row[dimension])
        token_counts[value if value in TARGETS[dimension] else None] += (
            row["n_tokens"] * row[weight_col]
        )
    return {
        value: count / token_counts.total() for value, count in token_counts.items()
    }


def test_calibration_meets_all_target_marginals(corpus):
    mixture = mixing.calibrate(corpus, TARGETS, token_share=0.3)
    rows = collect_by_key(mixture.draw(corpus)).values()
    assert mixture.shortfall < 1e-6
    weighted_tokens = sum(row["n_tokens"] * row["probability"] for row in rows)
    assert weighted_tokens == pytest.approx(0.3 * sum(row["n_tokens"] for row in rows))
    for dimension, weights in TARGETS.items():
        expected = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert compute_token_shares(rows, dimension, "probability") == pytest.approx(
            expected, abs=1e-6
        )
        assert compute_token_shares(rows, dimension, "selected") == pytest.approx(
            expected, abs=0.02
        )


def test_raking_preserves_corpus_odds_ratio(spark):
    cells = [("a", "x", 400), ("a", "y", 100), ("b", "x", 100), ("b", "y", 100)]
    corpus = frame(
        spark, SCHEMA, [(n, *cell[:2], 0, cell[2]) for n, cell in enumerate(cells)]
    )
    uniform_targets = {"source": {"a": 1, "b": 1}, "lang": {"x": 1, "y": 1}}
    actual = collect_by_key(
        mixing.calibrate(corpus, uniform_targets, token_share=120 / 700).draw(corpus)
    )
    assert [actual[n]["probability"] for n in range(4)] == pytest.approx(
        [0.1, 0.2, 0.2, 0.4]
    )


def test_small_source_is_fully_sampled_and_unlisted_source_is_excluded(spark):
    sizes = [("a", 900), ("b", 50), ("c", 50), ("a", None), ("b", -5)]
    corpus = frame(
        spark, SCHEMA, [(n, s, None, None, size) for n, (s, size) in enumerate(sizes)]
    )
    mixture = mixing.calibrate(
        corpus, {"source": {"a": 1, "b": 1, "absent": 0}}, token_share=0.5
    )
    actual = collect_by_key(mixture.draw(corpus))
    assert [actual[n]["probability"] for n in range(5)] == pytest.approx(
        [0.5, 1, 0, 0.5, 1]
    )
    assert (actual[1]["selected"], actual[2]["selected"]) == (True, False)
    assert mixture.shortfall == pytest.approx(0.4)


def test_temperature_scaling_assigns_a_weight_per_value(spark):
    sizes = [("a", 900), ("c", 100), ("b", 100), (None, 300)]
    corpus = frame(
        spark, SCHEMA, [(None, source, None, None, size) for source, size in sizes]
    )
    weights = dict(mixing.tempered_shares(corpus, "source", 0.5).collect())
    assert weights == pytest.approx({"a": 30, "b": 10, "c": 10, None: 300**0.5})


@pytest.mark.parametrize("small_sources", [1000, 110_000])
def test_long_tail_sources_get_individual_targets(spark, small_sources):
    hot_source_tokens = 50 * small_sources
    rows = [
        (n, f"s{n}", None, None, 100 if n else hot_source_tokens)
        for n in range(small_sources + 1)
    ]
    corpus = frame(spark, SCHEMA, rows)
    mixture = mixing.build_tempered_mixture(corpus, {"source": 0.5})
    actual = collect_by_key(mixture.draw(corpus))
    tokens_per_weight = (
        1.5 * hot_source_tokens / (hot_source_tokens**0.5 + 10 * small_sources)
    )
    expected = [tokens_per_weight / hot_source_tokens**0.5] + [
        tokens_per_weight / 10
    ] * small_sources
    assert [actual[n]["probability"] for n in range(len(rows))] == pytest.approx(
        expected
    )
    assert mixture.shortfall < 1e-9


def test_distributed_raking_matches_in_memory_raking(spark, corpus, monkeypatch):
    edge_cases = [
        (-1, "tiny", "en", None, 9),
        (-2, "web", "de", 1, 500),
        (-3, "void", "fr", 0, None),
    ]
    corpus = with_conflicting_columns(
        corpus.union(frame(spark, SCHEMA, edge_cases)), "salt", "cell", "document"
    )
    tempered_targets = {
        name: mixing.tempered_shares(corpus, name, 0.5) for name in ("source", "topic")
    }
    targets = {**TARGETS, **tempered_targets}

    def calibrate_and_sample():
        mixture = mixing.calibrate(corpus, targets, token_share=0.6, max_sweeps=3)
        actual = collect_by_key(mixture.draw(corpus))
        assert actual[0]["salt"] == actual[0]["cell"] == actual[0]["document"] == "mine"
        return [
            mixture.shortfall,
            *(actual[n]["probability"] for n in range(-3, 30_000)),
        ]

    in_memory_result = calibrate_and_sample()
    monkeypatch.setattr(mixing, "_IN_MEMORY_ROWS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert calibrate_and_sample() == pytest.approx(in_memory_result, rel=1e-9)


def test_sampling_depends_only_on_id_and_seed(corpus):
    mixture = mixing.build_tempered_mixture(corpus)

    def count_selected_ids(df, seed):
        return Counter(
            mixture.draw(df, seed).filter("selected").toArrow()["doc_id"].to_pylist()
        )

    duplicated_df = with_conflicting_columns(
        corpus.union(corpus).repartition(7), "cell", "chance", "selected"
    )
    assert count_selected_ids(duplicated_df, 0) == count_selected_ids(
        corpus, 0
    ) + count_selected_ids(corpus, 0)
    assert count_selected_ids(corpus, 1) != count_selected_ids(corpus, 0)
    assert mixture.draw(duplicated_df).first()["cell"] == "mine"


def test_token_count_and_topic_use_full_text(spark):
    texts = [*EDGE_CASE_TEXTS, "harvest", "a " * 200_000 + "HARVEST harvest kitchen"]
    actual = collect_by_key(
        mixing.with_tokens_and_topic(
            with_conflicting_columns(create_documents_df(spark, texts), "topic")
        )
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id]["n_tokens"] == len(WORD_PATTERN.findall(text or ""))
    assert actual[0]["topic"] is None
    assert (
        actual[len(texts) - 1]["topic"] == actual[len(texts) - 2]["topic"] in range(8)
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = frame(spark, SCHEMA, [])
    assert mixing.build_tempered_mixture(empty_df).draw(empty_df).collect() == []
