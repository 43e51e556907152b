import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from chattally.operators import graphs
from chattally.plans import content
from tests.support import frame, collect_sorted_rows, fetch_sql_rows, task_metrics

EDGES_SCHEMA = "source string, target string, weight bigint"


def group_nodes_by_label(labels_df):
    groups = defaultdict(set)
    for node, label in collect_sorted_rows(labels_df):
        groups[label].add(node)
    return sorted(map(sorted, groups.values()))


def test_page_rank_with_sharded_hub_matches_power_iteration(spark):
    edges = [(0, target, target) for target in range(1, 9)] + [
        (1, 0, 1),
        (2, 1, 3),
        (9, 2, 1),
    ]
    adjacency = np.zeros((10, 10))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    expected = np.full(10, 0.1)
    for _ in range(7):
        expected = 0.015 + 0.85 * expected @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    edges_df = frame(
        spark, EDGES_SCHEMA, [(str(a), str(b), weight) for a, b, weight in edges]
    )
    scores = collect_sorted_rows(
        graphs.page_rank(edges_df, iterations=7, shard_edges=3)
    )
    assert [score for _, score in scores] == pytest.approx(expected, rel=1e-12)


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [f"c{i:03d}" for i in range(200)]
    leaves = [f"s{i:02d}" for i in range(50)]
    edges = [
        *pairwise(chain),
        *(("hub", leaf) for leaf in leaves),
        ("x", "y"),
        ("y", "x"),
    ]
    labels_df = graphs.connected_components(
        frame(spark, EDGES_SCHEMA, [(a, b, 1) for a, b in edges])
    )
    assert group_nodes_by_label(labels_df) == [chain, ["hub", *leaves], ["x", "y"]]


def test_detects_planted_communities_despite_global_hub(spark):
    rng = random.Random(11)
    communities = [[f"{prefix}{i:02d}" for i in range(12)] for prefix in "abcd"]
    users = [user for community in communities for user in community]
    internal_edges = [
        pair
        for community in communities
        for pair in combinations(community, 2)
        if rng.random() < 0.7
    ]
    edges = [
        *((a, b, rng.randint(1, 3)) for a, b in internal_edges),
        *((*rng.sample(users, 2), 1) for _ in range(15)),
        *((user, "star", 1) for user in users),
    ]
    labels_df = graphs.detect_communities(frame(spark, EDGES_SCHEMA, edges))
    assert group_nodes_by_label(labels_df.filter("node <> 'star'")) == communities


def test_long_chain_is_coarsened_until_modularity_stops_improving(spark):
    """Each level roughly halves the chain, so three levels cannot reach the optimal community size of 64."""
    edges = [(f"{a:04d}", f"{b:04d}", 1) for a, b in pairwise(range(4096))]
    communities = group_nodes_by_label(
        graphs.detect_communities(frame(spark, EDGES_SCHEMA, edges))
    )
    assert 45 <= len(communities) <= 90


def test_community_detection_does_not_collect_nodes_to_driver(spark, tmp_path):
    """The node IDs alone total 1.3 MB, whereas a task's baseline result size is about 10 KB."""
    disjoint_edges_df = spark.range(10_000).selectExpr(
        "sha2(concat('a', id), 256) AS source",
        "sha2(concat('b', id), 256) AS target",
        "1L weight",
    )
    with task_metrics(spark, tmp_path / "log") as tasks:
        communities_df = graphs.canonicalize_labels(
            graphs.detect_communities(disjoint_edges_df)
        )
        assert collect_sorted_rows(communities_df.groupBy("size").count()) == [
            (2, 20_000)
        ]
    assert max(task["Result Size"] for task in tasks) < 100_000


def test_sample_communities_cover_all_nodes_with_high_modularity(spark, samples):
    data_dir = str(samples / "sf0.01")
    assignments = collect_sorted_rows(content.mention_communities(spark, data_dir))
    label_by_user = {user: label for user, label, _ in assignments}
    edges = [edge[:3] for edge in fetch_sql_rows(data_dir, content.MENTION_EDGES_SQL)]
    assert [user for user, *_ in assignments] == sorted(
        {node for a, b, _ in edges for node in (a, b)}
    )
    assert Counter(label_by_user.values()) == {
        label: size for _, label, size in assignments
    }

    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for a, b, weight in edges:
        volumes.update({label_by_user[a]: weight})
        volumes.update({label_by_user[b]: weight})
    internal_fraction = (
        sum(weight for a, b, weight in edges if label_by_user[a] == label_by_user[b])
        / total_weight
    )
    null_model_fraction = sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )
    assert internal_fraction - null_model_fraction > 0.5
