import numpy as np
import pytest

from chattally.llm import embedding_dedup
from chattally.llm.embedding_dedup import SpillForest, embedding_components
from tests.llm.support import compute_degrees_and_components, with_conflicting_columns
from tests.support import frame, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_with_cosines(rng, vectors, cosines):
    """Generate unit vectors with the given cosine similarities to ``vectors``."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = unit(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_dedup(vectors):
    edges = np.argwhere(np.triu(unit(vectors) @ unit(vectors).T >= 0.9, 1)).tolist()
    return [
        (vec_id, n_links, component, vec_id == component)
        for vec_id, (n_links, component) in enumerate(
            compute_degrees_and_components(len(vectors), edges)
        )
    ]


def test_link_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = unit(rng.normal(size=(600, 24)))
    neighbors = generate_vectors_with_cosines(
        rng, base[:300], rng.uniform(0.86, 0.96, (300, 1))
    )
    chained = generate_vectors_with_cosines(rng, neighbors[:100], 0.92)
    cluster = generate_vectors_with_cosines(
        rng, base[[0] * 500], rng.uniform(0.93, 1, (500, 1))
    )
    vectors = rng.permutation(
        np.vstack([base, 3 * neighbors, chained, cluster, base[[1] * 50]])
    )
    expected = brute_force_dedup(vectors)
    embeddings = frame(spark, SCHEMA, enumerate(vectors.tolist())).repartition(3)
    assert (
        collect_sorted_rows(
            embedding_components(embeddings, recall=0.99999, leaf_size=128)
        )
        == expected
    )


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    assign_tiles = embedding_dedup._deal_to_tiles
    row_counts = []

    def assign_tiles_spy(df):
        row_counts.append(assign_tiles(df).count())
        return assign_tiles(df)

    monkeypatch.setattr(embedding_dedup, "_deal_to_tiles", assign_tiles_spy)
    base = unit(rng.normal(size=(200, 24)))
    clusters = generate_vectors_with_cosines(
        rng, base[[0] * 1200 + [1] * 300], rng.uniform(0.99, 1, (1500, 1))
    )
    border_points = generate_vectors_with_cosines(
        rng, base[[0, 1] * 10], rng.uniform(0.88, 0.98, (20, 1))
    )
    vectors = rng.permutation(
        np.vstack([base, 5 * clusters, border_points, clusters[[0] * 30]])
    )
    embeddings = frame(spark, SCHEMA, enumerate(vectors.tolist())).repartition(3)
    result_df = embedding_components(embeddings, recall=0.9999, leaf_size=48)
    assert collect_sorted_rows(result_df) == brute_force_dedup(vectors)
    forest = SpillForest.plan(
        len(vectors), 0.9, recall=0.9999, leaf_size=48, spill=0.1, seed=0
    )
    assert sum(row_counts) < 3 * forest.leaves_per_vector * len(vectors)


@pytest.mark.parametrize("vectors", [10**3, 10**6, 10**9])
def test_planned_forest_maintains_recall_across_dataset_sizes(vectors):
    rng = np.random.default_rng(2)
    forest = SpillForest.plan(
        vectors, cosine=0.9, recall=0.99, leaf_size=1024, spill=0.1, seed=0
    )
    left = unit(rng.normal(size=(2000, 64)))
    leaf_assignments = [
        set(zip(*forest.descend(side)))
        for side in (left, generate_vectors_with_cosines(rng, left, 0.9))
    ]
    assert len(
        {row for row, _ in leaf_assignments[0] & leaf_assignments[1]}
    ) >= 0.98 * len(left)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1.1e300]),
        (22, [1e-310, 1e-310]),
    ]
    rows += [(23, [1.0, 1.0, 0.0]), (24, [-1.0, -1.0]), (None, [1.0, 1.0])]
    embeddings = with_conflicting_columns(
        frame(spark, SCHEMA, rows), "item", "leaf", "digest", "kept"
    )
    assert collect_sorted_rows(embedding_components(embeddings)) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 2, 20, True),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 0, 23, True),
        (24, 0, 24, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(frame(spark, SCHEMA, [])).count() == 0
