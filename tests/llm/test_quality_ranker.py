from random import Random

import numpy as np
import pytest

from chattally.llm.quality_ranker import PASSING_SCORE, fit_ranker, train_classifier
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    create_documents_df,
    generate_text,
    create_documents_df_with_ids,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def corrupt_text(rng, text):
    """Apply one random corruption: symbol noise, uppercasing or repetition."""
    tokens = text.split()
    corruptions = [
        [word + "###" for word in tokens],
        [text.upper()],
        tokens[:4] * (len(tokens) // 4),
    ]
    return " ".join(rng.choice(corruptions))


@pytest.fixture(scope="module")
def documents(spark):
    rng = Random(1)
    texts = [generate_text(rng, rng.randint(20, 400)) for _ in range(1000)]
    texts[::5] = [corrupt_text(rng, text) for text in texts[::5]]
    return create_documents_df(spark, texts)


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(None, 1), (7, None), (10**9, 0), (1, 1)]
    return frame(
        spark, LABELS_SCHEMA, [(n, int(n % 5 > 0)) for n in range(300)] + edge_cases
    )


def test_classifies_held_out_documents(documents, labels):
    classifier, ranked_df = train_classifier(documents, labels, max_labelled=200)
    actual = collect_by_key(classifier.classify(documents))
    assert sum(actual[n]["predicted"] != (n % 5 > 0) for n in range(300, 1000)) <= 3
    assert all(
        row["predicted"] == (row["score"] >= PASSING_SCORE) for row in actual.values()
    )
    assert all(
        r.score == actual[r.doc_id]["score"]
        for r in classifier.judge(ranked_df).collect()
    )


@pytest.mark.parametrize("share", [0.0, 0.5, 1.0])
def test_threshold_is_quantile_of_full_corpus(documents, labels, share):
    classifier, ranked_df = train_classifier(documents, labels, reject_share=share)
    rejected_count = classifier.judge(ranked_df).filter("predicted = 0").count()
    assert rejected_count == pytest.approx(1000 * share, abs=10 if share == 0.5 else 0)


def test_ranker_recovers_quality_order_from_noisy_preferences(spark):
    rng = Random(2)
    noise_rates = [rng.random() for _ in range(400)]
    texts = [
        " ".join(
            word + "#" * (rng.random() < rate)
            for word in generate_text(rng, 200).split()
        )
        for rate in noise_rates
    ]
    pairs = [
        tuple(
            sorted(
                rng.sample(range(200), 2),
                key=lambda n: noise_rates[n] + rng.gauss(0, 0.1),
            )
        )
        for _ in range(3000)
    ]
    edge_cases = [(None, 1), (1, 999), (3, 3)]
    preferences = frame(spark, "winner_id long, loser_id long", pairs + edge_cases)
    documents = create_documents_df(spark, texts)
    strength = fit_ranker(documents, preferences).strength(spark)
    held_out_strengths = [
        row[1] for row in collect_sorted_rows(documents.select("doc_id", strength))
    ][200:]
    assert np.corrcoef(held_out_strengths, noise_rates[200:])[0, 1] < -0.95


def test_score_depends_only_on_text(spark, documents, labels):
    classifier, _ = train_classifier(documents, labels)
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(3), 200_000)]
    input_df = create_documents_df_with_ids(
        spark, [(doc_id, text) for text in texts for doc_id in (None, 1, 1)]
    )
    scored = classifier.classify(
        with_conflicting_columns(input_df, "score", "strength", "quality")
    ).collect()
    assert len(scored) == 3 * len(texts) and all(0 <= row.score <= 1 for row in scored)
    assert len({(row.text or "", row.score) for row in scored}) == len(texts) - 1


@pytest.mark.parametrize(
    "rows, predicted", [([], 1), ([(0, 1)], 1), ([(0, 0)], 0), ([(8, 0), (9, 1)], 1)]
)
def test_predicts_constant_class_when_labels_yield_no_pairs(spark, rows, predicted):
    documents = create_documents_df(spark, ["one text", None])
    classifier, _ = train_classifier(documents, frame(spark, LABELS_SCHEMA, rows))
    assert [row.predicted for row in classifier.classify(documents).collect()] == [
        predicted
    ] * 2


def test_empty_input_returns_no_rows(spark, labels):
    classifier, ranked_df = train_classifier(create_documents_df(spark, []), labels)
    assert classifier.judge(ranked_df).collect() == []
