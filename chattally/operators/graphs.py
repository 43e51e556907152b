"""Iterative graph algorithms over edges ``(source, target, weight)`` without self-loops.

Nodes are non-empty strings. Each iteration uses a few joins and partial aggregations, so the
neighbours of a high-degree node are never collected in one task. Intermediate results are
checkpointed, so losing an executor costs at most a few iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.operators.joins import skew_join
from chattally.workspace import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
    single_row_df,
    temporary_folder,
)

_TELEPORT_NODE = ""
_CHECKPOINT_INTERVAL = 5
_POINTER_HOPS = 3


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    shard_edges: int = 1_000_000,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, redistributing dangling scores uniformly.

    Each source's edges are joined in shards of about ``shard_edges``. Several iterations share one
    query plan, in which Spark shuffles the edges once and then shuffles only the scores.
    """
    transitions, scores = _build_transitions(materialize(edges), damping, shard_edges)
    shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    incoming_score = F.sum(F.col("score") * F.col("share"))
    checkpointer = IterationCheckpointer(edges.sparkSession)
    for iteration in range(1, iterations + 1):
        scores = (
            transitions.join(scores.select("node", shard, "score"), ["node", "shard"])
            .groupBy("target", "target_shards")
            .agg(incoming_score)
            .toDF("node", "shards", "score")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < iterations:
            scores, _ = checkpointer.save(scores)
    return scores.filter(F.col("node") != _TELEPORT_NODE).select("node", "score")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``label`` that identifies its connected component.

    Uses Boruvka-style randomized contraction: each node points to its neighbour with the smallest
    hash, and nodes are merged along those pointers until no edges remain. A star graph takes one
    iteration, and even a path graph takes only O(log n).
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    edges, metrics = checkpointer.save(
        edges.select("source", "target"), edges=F.count("*")
    )
    mappings = []
    while metrics["edges"] or not mappings:
        mappings.append(materialize(_pick_representatives(edges, seed=len(mappings))))
        contracted = (
            _contract_edges(edges, mappings[-1]).select("source", "target").distinct()
        )
        edges, metrics = checkpointer.save(contracted, edges=F.count("*"))
    return _compose_label_mappings(mappings)


def detect_communities(edges: DataFrame, min_gain: float = 1e-4) -> DataFrame:
    """Assign each ``node`` a ``label`` that identifies its densely connected community.

    Uses the Louvain method (Blondel et al., 2008), treating edges as undirected: nodes move to the
    neighbouring community with the highest modularity gain, then communities become the nodes of
    the next level. Both phases repeat until modularity improves by less than ``min_gain``.
    """
    edges = materialize(edges)
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(F.sum("weight").alias("strength"))
    )
    mappings = []
    while True:
        assignments, gain = _run_louvain_level(edges, nodes, min_gain)
        mappings.append(assignments.select("node", "label"))
        if gain < min_gain:
            break
        nodes = _community_volumes(assignments).toDF("node", "strength")
        grouped_edges = _contract_edges(edges, mappings[-1]).groupBy("source", "target")
        edges = materialize(grouped_edges.agg(F.sum("weight").alias("weight")))
    return _compose_label_mappings(mappings)


def canonicalize_labels(labels: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``smallest`` node and the ``size`` of its label group."""
    labels = materialize(labels)
    groups = labels.groupBy("label").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return skew_join(labels, _with_shuffle_hint(groups), ["label"]).select(
        "node", "smallest", "size"
    )


def _build_transitions(
    edges: DataFrame, damping: float, shard_edges: int
) -> tuple[DataFrame, DataFrame]:
    """Return the transition weight (``share``) per ``node`` and ``target``, and the initial scores.

    A virtual teleport node supplies the uniform part of every score. Each contribution to a node
    also sends the teleport node the fraction that the recipient will not propagate along its edges.
    An iteration therefore needs only one join and one sum, with no global aggregate.
    """
    nodes, metrics = materialize_with_metrics(
        edges.select(F.col("source").alias("node"), "weight")
        .unionByName(
            edges.select(F.col("target").alias("node")), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(
            F.sum("weight").alias("total"),
            (F.floor(F.count("weight") / shard_edges) + 1).alias("shards"),
            F.when(F.count("weight") > 0, 1 - damping).otherwise(1.0).alias("pooled"),
        ),
        nodes=F.count("*"),
        pooled=F.sum("pooled"),
    )
    uniform_prob = 1 / max(metrics["nodes"], 1)
    teleport = F.lit(_TELEPORT_NODE)
    teleport_shards = F.lit(metrics["nodes"] // shard_edges + 1)
    edge_shares = edges.join(
        nodes.withColumnRenamed("node", "source"), "source"
    ).select("source", "shards", "target", damping * F.col("weight") / F.col("total"))
    to_nodes = (
        edge_shares.union(nodes.select(teleport, teleport_shards, "node", F.lit(1.0)))
        .toDF("node", "shards", "target", "share")
        .withColumn("shard", F.pmod(F.xxhash64("target"), F.col("shards")))
        .join(nodes.drop("total").toDF("target", "target_shards", "pooled"), "target")
    )
    to_teleport = to_nodes.groupBy("node", "shard").agg(
        teleport,
        teleport_shards,
        F.sum(F.col("share") * F.col("pooled")) * uniform_prob,
    )
    teleport_score = (metrics["pooled"] or 0.0) * uniform_prob * uniform_prob
    teleport_df = single_row_df(
        edges.sparkSession, node=teleport, shards=teleport_shards, score=teleport_score
    )
    transitions = to_nodes.select(
        "node", "shard", "target", "target_shards", "share"
    ).union(to_teleport)
    scores = nodes.select("node", "shards", F.lit(uniform_prob).alias("score")).union(
        teleport_df
    )
    return materialize(transitions), scores


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``label`` from its own component by following neighbour pointers.

    Every pointer chain ends in a two-node cycle, so the label is the smaller of the last two nodes.
    """
    priority = F.struct(F.xxhash64("pick", F.lit(str(seed))).alias("lot"), "pick")
    pointers = materialize(
        edges.union(edges.select("target", "source"))
        .toDF("node", "pick")
        .groupBy("node")
        .agg(F.min(priority)["pick"].alias("pick"))
    )
    paths = pointers
    for _ in range(_POINTER_HOPS):
        reached = paths.select("node", F.col("pick").alias("reached"))
        paths = reached.join(pointers.toDF("reached", "pick"), "reached")
    return paths.select("node", F.least("reached", "pick").alias("label"))


def _run_louvain_level(
    edges: DataFrame, nodes: DataFrame, min_gain: float
) -> tuple[DataFrame, float]:
    """Run one Louvain level from singleton communities; return assignments and modularity gain.

    Nodes move simultaneously, which can lower modularity, so the best sweep is returned.
    """
    with temporary_folder(edges.sparkSession) as folder:
        singletons = nodes.withColumn("label", F.col("node"))
        assignments, totals = materialize_with_metrics(
            singletons, folder, all=F.sum("strength")
        )
        strengths = _with_shuffle_hint(assignments.select("node", "strength"))
        adjacency = materialize(
            _symmetrize_edges(edges).join(strengths, "node"), folder
        )
        assignment_history, gains = [], []
        for sweep in count():
            scored, metrics = materialize_with_metrics(
                _find_best_communities(adjacency, assignments, totals["all"] or 1),
                folder,
                gain=F.sum("modularity"),
                unsettled=F.count_if(F.col("best") != F.col("label")),
            )
            assignment_history.append(scored.select("node", "strength", "label"))
            gains.append(metrics["gain"] or 0.0)
            if (
                not metrics["unsettled"]
                or sweep >= 2
                and max(gains) < max(gains[:-2]) + min_gain
            ):
                return materialize(assignment_history[gains.index(max(gains))]), max(
                    gains
                )
            # Allow moves in only one direction of a hash order, reversed or reseeded after every
            # sweep, so that two nodes cannot keep swapping communities.
            seed, is_reversed = F.lit(sweep // 2), sweep % 2
            has_lower_hash = F.xxhash64("best", seed) < F.xxhash64("label", seed)
            new_label = F.when(
                ~has_lower_hash if is_reversed else has_lower_hash, F.col("best")
            )
            assignments = scored.select(
                "node", "strength", F.coalesce(new_label, "label").alias("label")
            )


def _find_best_communities(
    adjacency: DataFrame, assignments: DataFrame, total_strength: int
) -> DataFrame:
    """Find each node's ``best`` community among its own and its neighbours'; ties favour its own.

    ``modularity`` is a node's contribution in its current community. It sums to the graph's
    modularity, up to a per-level constant. ``adjacency`` includes each node's strength and neighbour
    rows include their community's volume, so ``adjacency`` is joined only once.
    """
    volumes = _with_shuffle_hint(
        _community_volumes(assignments).toDF("label", "volume")
    )
    candidates = skew_join(assignments, volumes, ["label"]).withColumnRenamed(
        "label", "option"
    )
    neighbours = candidates.select(F.col("node").alias("neighbour"), "option", "volume")
    community_weights = (
        adjacency.join(_with_shuffle_hint(neighbours), "neighbour")
        .select(
            "node",
            "strength",
            "option",
            "volume",
            "weight",
            F.lit(False).alias("is_own"),
        )
        .union(
            candidates.select(
                "node", "strength", "option", "volume", F.lit(0), F.lit(True)
            )
        )
        .groupBy("node", "strength", "option", "volume")
        .agg(F.sum("weight").alias("weight"), F.max("is_own").alias("is_own"))
    )
    is_own = F.col("is_own")
    volume_without_node = F.col("volume") - F.when(is_own, F.col("strength")).otherwise(
        0
    )
    gain = F.col("weight") - F.col("strength") / total_strength * volume_without_node
    return community_weights.groupBy("node", "strength").agg(
        F.max(F.when(is_own, F.col("option"))).alias("label"),
        F.max(F.struct(gain.alias("gain"), "is_own", "option"))["option"].alias("best"),
        F.max(F.when(is_own, gain / total_strength)).alias("modularity"),
    )


def _with_shuffle_hint(nodes: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since broadcasting ``nodes`` collects them on the driver each iteration.

    Spark decides based on compressed size, so it would otherwise broadcast even for large graphs.
    """
    return nodes.hint("merge")


def _community_volumes(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("label").sum("strength")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.select("source", "target", "weight")
        .union(edges.select("target", "source", "weight"))
        .toDF("node", "neighbour", "weight")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace endpoints with their labels, drop self-loops and make the smaller label the source."""
    label_cols = ("source_label", "target_label")
    return (
        edges.join(_with_shuffle_hint(labels.toDF("source", "source_label")), "source")
        .join(_with_shuffle_hint(labels.toDF("target", "target_label")), "target")
        .filter(F.col("source_label") != F.col("target_label"))
        .withColumns(
            {"source": F.least(*label_cols), "target": F.greatest(*label_cols)}
        )
    )


def _compose_label_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Compose successive ``(node, label)`` mappings into final labels, joining the smallest first."""
    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = mapping.join(
            _with_shuffle_hint(labels.toDF("label", "final")), "label", "left"
        )
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    return labels
