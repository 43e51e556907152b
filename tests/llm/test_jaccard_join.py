from itertools import combinations
from random import Random

import pytest

from chattally.llm import jaccard_join
from chattally.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    perturb_text,
    ascii_lower,
    create_documents_df,
    compute_degrees_and_components,
    generate_text,
    create_documents_df_with_ids,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def brute_force_jaccard_join(texts, similarity):
    shingle_sets = []
    for text in texts:
        tokens = WORD_PATTERN.findall(ascii_lower(text or ""))
        starts = range(max(len(tokens) - similarity.words + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + similarity.words]) for start in starts}
        )
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= similarity.percent * (len(a) + len(b) - overlap)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component, n_links)
        for doc_id, (n_links, component) in enumerate(
            compute_degrees_and_components(len(texts), edges)
        )
    ]


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    boilerplate = generate_text(rng, 60)
    cluster_text = generate_text(rng, 120)
    long_text = generate_text(rng, 60_000)
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One Two",
        "one two",
        "one\ntwo ",
        "ONE TWO THREE",
        "É",
        "é",
    ]
    corpus += [cluster_text] * 40 + [
        perturb_text(rng, cluster_text, rng.randint(1, 6)) for _ in range(300)
    ]
    corpus += [
        f"{generate_text(rng, rng.randint(1, 40))} {boilerplate}" for _ in range(150)
    ]
    corpus += [
        long_text,
        perturb_text(rng, long_text, 500),
        perturb_text(rng, long_text, 4000),
    ]
    for _ in range(60):
        chain = [generate_text(rng, rng.randint(5, 300))]
        while rng.random() < 0.8:
            chain.append(perturb_text(rng, chain[-1] + " end", rng.randint(0, 5)))
        corpus += chain
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, 85),
        SimilarityConfig(5, 80, block_shingles=4000),
        SimilarityConfig(2, 50, 0),
    ],
)
def test_link_counts_and_components_match_brute_force(spark, texts, similarity):
    expected = brute_force_jaccard_join(texts, similarity)
    assert len({n_links for *_, n_links in expected}) > 10
    assert (
        collect_sorted_rows(
            jaccard_components(create_documents_df(spark, texts), similarity)
        )
        == expected
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(5, 80, 2, 4000), SimilarityConfig(3, 70, 1, 1500)]
)
def test_near_duplicate_groups_match_brute_force_components(spark, texts, similarity):
    expected = [row[:3] for row in brute_force_jaccard_join(texts, similarity)]
    assert (
        collect_sorted_rows(
            near_duplicate_groups(create_documents_df(spark, texts), similarity)
        )
        == expected
    )


def test_near_duplicate_cluster_has_bounded_tile_replication(spark, monkeypatch):
    rng = Random(4)
    compare = jaccard_join._compare
    row_counts = []

    def compare_spy(tiled_df, similarity):
        row_counts.append(tiled_df.count())
        return compare(tiled_df, similarity)

    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    original = generate_text(rng, 200)
    near_duplicates = [f"{perturb_text(rng, original, 1)} copy{n}" for n in range(3000)]
    sixty_block_config = SimilarityConfig(block_shingles=10_000)
    actual = collect_sorted_rows(
        near_duplicate_groups(
            create_documents_df(spark, near_duplicates), sixty_block_config
        )
    )
    assert [component for *_, component in actual] == [0] * len(near_duplicates)
    assert sum(row_counts) < 6 * len(near_duplicates)


def test_threshold_is_inclusive_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BROADCAST_IDS", 0)
    texts = [
        " ".join(f"{pair}-{word}" for word in range(size))
        for pair in range(200)
        for size in (100, 85 - pair % 2)
    ]
    actual = collect_sorted_rows(
        jaccard_components(create_documents_df(spark, texts), SimilarityConfig(1, 85))
    )
    assert [n_links for *_, n_links in actual] == [1, 1, 0, 0] * 100


def test_handles_null_and_duplicate_ids(spark):
    text = generate_text(Random(2), 100)
    rows = [
        (None, text),
        (4, text),
        (4, text),
        (7, text + " more"),
        (9, "first"),
        (9, "second"),
    ]
    assert collect_sorted_rows(
        jaccard_components(create_documents_df_with_ids(spark, rows))
    ) == [
        (None, 96, None, 0),
        (4, 96, 4, 1),
        (4, 96, 4, 1),
        (7, 97, 4, 1),
        (9, 1, 9, 0),
        (9, 1, 9, 0),
    ]


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(Random(3), 100)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (1, None),
        (2, None),
    ]
    documents = with_conflicting_columns(
        create_documents_df_with_ids(spark, rows),
        "item",
        "digest",
        "component_id",
        "set",
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert [(row[0], *row[2:]) for row in collect_sorted_rows(deduplicated_df)] == [
        (doc_id, *["mine"] * 5) for doc_id in (None, 1, 2, 3)
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(create_documents_df(spark, [])).count() == 0
