"""Find near-duplicate embeddings with a forest of random-projection spill trees.

Each tree node splits its vectors on its own random hyperplane, and vectors close to the plane go
to both children. Vectors that share a leaf are compared exactly. The planes pass through the
origin, so the probability that two vectors share a leaf depends only on their angle. The number of
trees is derived from that probability, making recall independent of data distribution and size.

Hyperplanes cannot split a dense cluster of near-duplicates. However, vectors within half the
threshold angle of a common axis are all linked to each other, so the links inside such a *cone*
are counted without pairwise comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattally.llm import linking
from chattally.llm.batches import (
    make_arrow_udf,
    unflatten_lists,
    flatten_lists,
    lengths_to_offsets,
    permute_hashes,
)
from chattally.llm.groups import salted_join, with_group_totals, working_folder
from chattally.sources.files import Folder
from chattally.workspace import materialize, materialize_with_metrics

# Nodes share a fixed pool of hyperplanes, so one matrix product computes all projections.
_NUM_HYPERPLANES = 1024
_MIN_TREE_DEPTH = 3
_ROWS_PER_CHUNK = 2048
# Leaves are compared in multiple passes to keep only about this many copies of the vectors on disk.
_COPIES_PER_CHUNK = 3
# A leaf is overfull at _OVERFULL times its target size. A cluster id is a hash of up to
# _NAMING_LEAVES overfull leaves.
_OVERFULL, _NAMING_LEAVES = 2, 4
# Safety margin added to a cone's cosine threshold; far larger than any rounding error.
_CONE_MARGIN = 1e-9


@dataclass(frozen=True)
class SpillForest:
    """A forest of random-projection spill trees.

    A vector within ``spill`` standard deviations of a node's hyperplane goes to both children.
    """

    trees: int
    depth: int
    spill: float
    seed: int

    @classmethod
    def plan(
        cls,
        vectors: int,
        cosine: float,
        recall: float,
        leaf_size: int,
        spill: float,
        seed: int,
    ) -> SpillForest:
        """Return the smallest forest that achieves ``recall`` for pairs at similarity ``cosine``."""
        child_fraction = NormalDist().cdf(spill)
        depth = max(
            _MIN_TREE_DEPTH,
            math.ceil(math.log(leaf_size / max(vectors, 1), child_fraction)),
        )
        tree_miss_prob = 1 - (1 - _separation_probability(cosine, spill)) ** depth
        num_trees = math.ceil(
            math.log(1 - recall) / math.log(max(tree_miss_prob, 1e-12))
        )
        return cls(num_trees, depth, spill, seed)

    @property
    def leaves_per_vector(self) -> float:
        return self.trees * (2 * NormalDist().cdf(self.spill)) ** self.depth

    def descend(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Route unit vectors to their leaves; return parallel arrays of row indices and leaf ids.

        Vectors and planes are rounded to binary fractions whose dot products are exact, so a
        vector reaches the same leaves in any batch and on any machine.
        """
        dimension = unit_vectors.shape[1]
        projections = (
            np.round(unit_vectors * 2**16)
            / 2**16
            @ _generate_hyperplanes(dimension, self.seed)
        )
        roots = permute_hashes(
            np.arange(self.trees, dtype=np.uint64) + (dimension << 32), self.seed
        )
        rows = np.repeat(np.arange(len(unit_vectors)), self.trees)
        nodes = np.tile(roots, len(unit_vectors))
        for _ in range(self.depth):
            projection = projections[rows, nodes % _NUM_HYPERPLANES]
            below = projection < self.spill
            above = projection >= -self.spill
            rows = np.concatenate((rows[below], rows[above]))
            nodes = np.concatenate(
                (permute_hashes(nodes[below], 0), permute_hashes(nodes[above], 1))
            )
        return rows, nodes.view(np.int64)


def embedding_components(
    embeddings: DataFrame,
    cosine: float = 0.9,
    recall: float = 0.999,
    leaf_size: int = 1024,
    spill: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two vectors are linked if their double-precision cosine similarity is at least ``cosine``.
    There are no false positives. Pairs exactly at the threshold are found with probability
    ``recall``, and more similar pairs with higher probability. ``n_links`` is the number of other
    vectors directly linked to this one. ``component_id`` is the smallest id in the component,
    including the vector's own, and ``kept`` is true for the vector with that id.

    Exact duplicates are collapsed before tree traversal. A leaf with more than ``leaf_size``
    vectors is split into blocks, and each pair of blocks is compared in a separate tile. Blocks of
    the leaf's largest cone do not need to be compared with each other.

    Null, empty and zero vectors have no links, nor do vectors with a null or non-finite element.
    Vectors of different dimensions are never linked. A row with a null id has no links and a null
    component, and is kept. Rows that share an id are treated as one vector and get the same result;
    if their embeddings differ, one is chosen deterministically. No other columns are read, and
    empty input produces an empty result.
    """
    if not (0 < cosine < 1 and 0 < recall < 1 and 0 <= spill < 1):
        raise ValueError("cosine, recall and spill must lie between 0 and 1")
    spark = embeddings.sparkSession
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("item"), "embedding")
    hash_udf = make_arrow_udf(spark, _hash_embeddings, "binary")
    with working_folder(spark) as work_dir:
        items = materialize(
            vectors.select("item", hash_udf("embedding").alias("digest")), work_dir
        )
        exact_groups = linking.group_exact_duplicates(items, work_dir)
        representatives = exact_groups.filter("item = representative").drop(
            "representative"
        )
        distinct, metrics = materialize_with_metrics(
            vectors.withColumn("digest", hash_udf("embedding"))
            .join(representatives, ["item", "digest"])
            .dropDuplicates(["item", "digest"])
            .drop("digest"),
            work_dir,
            vectors=F.count("*"),
        )
        forest = SpillForest.plan(
            metrics["vectors"], cosine, recall, leaf_size, spill, seed
        )
        assigned, cone_links = _assign_to_leaves(
            distinct, forest, cosine, leaf_size, work_dir
        )
        num_passes = math.ceil(forest.leaves_per_vector / _COPIES_PER_CHUNK)

        def compute_pass_links(pass_idx: int) -> DataFrame:
            pass_leaves = F.filter(
                "leaves", lambda x: F.pmod(x["leaf"], F.lit(num_passes)) == pass_idx
            )
            tiles = _deal_to_tiles(assigned.withColumn("leaves", pass_leaves))
            return tiles.groupBy("leaf", "first_block", "second_block").applyInArrow(
                lambda tile: _compute_tile_links(forest, cosine, tile),
                linking.TILE_LINKS_SCHEMA,
            )

        tile_links = [
            materialize(compute_pass_links(i), work_dir) for i in range(num_passes)
        ]
        links = reduce(DataFrame.union, tile_links + cone_links)
        components = linking.with_components(
            items, linking.compute_components(exact_groups, links, work_dir)
        )
        is_kept = F.col("item").eqNullSafe(F.col("component_id")).alias("kept")
        vec_id = F.col("item").alias("vec_id")
        return materialize(
            components.select(vec_id, "n_links", "component_id", is_kept)
        )


def _assign_to_leaves(
    vectors: DataFrame,
    forest: SpillForest,
    cosine: float,
    leaf_size: int,
    work_dir: Folder,
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign vectors to leaves and blocks; also return intra-cone links if any leaf is overfull."""
    leaves_udf = make_arrow_udf(
        vectors.sparkSession, partial(_find_leaves, forest), "array<long>"
    )
    item_leaves = materialize(
        vectors.select("item", leaves_udf("embedding").alias("leaves")), work_dir
    )
    labeled = item_leaves.withColumn("cone", F.lit(None).cast("long"))
    cone_links = []
    sizes, max_size = _compute_leaf_sizes(labeled, leaf_size, work_dir)
    if max_size >= _OVERFULL * leaf_size:
        overfull = sizes.filter(F.col("group_size") >= _OVERFULL * leaf_size)
        cones = _find_dense_cones(
            vectors,
            item_leaves,
            overfull.select("leaf", "group_size"),
            cosine,
            work_dir,
        )
        labeled = item_leaves.join(cones.select("item", "cone"), "item", "left")
        sizes, _ = _compute_leaf_sizes(labeled, leaf_size, work_dir)
        cone_links.append(_compute_cone_links(cones, work_dir))
    return (
        materialize(
            vectors.join(_assign_leaf_blocks(labeled, sizes), "item"), work_dir
        ),
        cone_links,
    )


def _find_dense_cones(
    vectors: DataFrame,
    item_leaves: DataFrame,
    overfull: DataFrame,
    cosine: float,
    work_dir: Folder,
) -> DataFrame:
    """Return ``item``, ``copies`` and ``cone`` for each vector that lies inside a cone.

    A vector belongs to a dense cluster if at least a third of its leaves are overfull. In each of
    those leaves it votes for a cluster id hashed from its largest leaves, then adopts the id that
    won most often. A cluster therefore agrees on one id even if it shares a leaf with another
    cluster. The cluster's mean direction is the cone's axis.
    """
    memberships = item_leaves.select("item", F.size("leaves"), F.explode("leaves"))
    leaves_by_size = F.sort_array(
        F.collect_list(F.struct("group_size", "leaf")), asc=False
    )
    dense_items = materialize(
        salted_join(
            memberships.toDF("item", "all", "leaf"), overfull, "leaf", "item", overfull
        )
        .groupBy("item", "all")
        .agg(leaves_by_size["leaf"].alias("overfull"))
        .filter(3 * F.size("overfull") >= F.col("all")),
        work_dir,
    )
    candidate_id = F.xxhash64(F.slice("overfull", 1, _NAMING_LEAVES)).alias("cone")
    votes = dense_items.select(
        "item", candidate_id, F.explode("overfull").alias("leaf")
    )
    leaf_labels = materialize(
        votes.groupBy("leaf", "cone")
        .count()
        .groupBy("leaf")
        .agg(F.max(F.struct("count", "cone"))["cone"], F.sum("count"))
        .toDF("leaf", "cone", "group_size"),
        work_dir,
    )
    candidates = salted_join(
        votes.drop("cone"), leaf_labels, "leaf", "item", leaf_labels
    )
    item_labels = candidates.groupBy("item").agg(
        F.mode("cone", deterministic=True).alias("cone")
    )
    unit_vector = make_arrow_udf(
        vectors.sparkSession, _normalize_embeddings, "array<double>"
    )("embedding").alias("unit")
    clusters = materialize(
        vectors.join(item_labels, "item").select("item", "copies", "cone", unit_vector),
        work_dir,
    )
    axes = materialize(
        clusters.select("cone", F.posexplode("unit").alias("place", "value"))
        .groupBy("cone", "place")
        .agg(F.sum("value").alias("total"), F.count("*").alias("group_size"))
        .groupBy("cone")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "total")))["total"].alias(
                "axis"
            ),
            F.max("group_size").alias("group_size"),
        ),
        work_dir,
    )
    cos_half_angle = math.sqrt((1 + cosine) / 2) + _CONE_MARGIN
    is_in_cone = _dot("unit", "axis") > cos_half_angle * F.sqrt(_dot("axis", "axis"))
    cone_members = salted_join(clusters, axes, "cone", "item", axes).filter(is_in_cone)
    return materialize(cone_members.select("item", "copies", "cone"), work_dir)


def _dot(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _compute_cone_links(cones: DataFrame, work_dir: Folder) -> DataFrame:
    """Aggregate the links within each cone into the same schema as tile links."""
    totals = with_group_totals(
        cones, "cone", "item", work_dir, all=F.sum("copies"), root=F.min("item")
    )
    n_links = (F.col("all") - F.col("copies")).alias("n_links")
    return totals.select("item", n_links, "root").filter("n_links > 0")


def _compute_leaf_sizes(
    labeled: DataFrame, leaf_size: int, work_dir: Folder
) -> tuple[DataFrame, int]:
    """Return per-leaf statistics and the maximum leaf size.

    The statistics include each leaf's size and block counts inside and outside its largest cone.
    """
    largest_cone = F.max(F.when(F.col("cone").isNotNull(), F.struct("count", "cone")))
    cone_size = F.zeroifnull(largest_cone["count"])
    sizes, metrics = materialize_with_metrics(
        labeled.select("cone", F.explode("leaves").alias("leaf"))
        .groupBy("leaf", "cone")
        .count()
        .groupBy("leaf")
        .agg(
            F.sum("count").alias("group_size"),
            largest_cone["cone"].alias("largest_cone"),
            F.ceil(cone_size / leaf_size).alias("inner_blocks"),
            F.ceil((F.sum("count") - cone_size) / leaf_size).alias("outer_blocks"),
        ),
        work_dir,
        fullest=F.max("group_size"),
    )
    return sizes, metrics["fullest"] or 0


def _assign_leaf_blocks(labeled: DataFrame, sizes: DataFrame) -> DataFrame:
    """Assign each item to a ``block`` in each of its ``leaves``.

    ``meets`` is the number of blocks the item is compared against. A leaf's largest cone occupies
    the last blocks, which are compared only with the preceding blocks outside that cone.
    """

    def build_assignment(block: Column, num_blocks: Column) -> Column:
        return F.struct(
            "leaf",
            block.cast("int").alias("block"),
            num_blocks.cast("int").alias("meets"),
        )

    inner_blocks = F.col("inner_blocks")
    outer_blocks = F.col("outer_blocks")
    in_cone = build_assignment(
        outer_blocks + F.pmod(F.xxhash64("item"), inner_blocks), outer_blocks
    )
    outside_cone = build_assignment(
        F.pmod(F.xxhash64("item"), outer_blocks), outer_blocks + inner_blocks
    )
    assignment = F.when(F.col("cone") == F.col("largest_cone"), in_cone).otherwise(
        outside_cone
    )
    memberships = labeled.select("item", "cone", F.explode("leaves").alias("leaf"))
    return (
        salted_join(memberships, sizes.filter(outer_blocks > 0), "leaf", "item", sizes)
        .groupBy("item")
        .agg(F.max("cone").alias("cone"), F.collect_list(assignment).alias("leaves"))
    )


def _deal_to_tiles(placed: DataFrame) -> DataFrame:
    """Replicate each vector into tiles, one row per leaf and block it is compared against."""
    passthrough_cols = ["item", "copies", "cone", "embedding"]
    return (
        placed.select(*passthrough_cols, F.inline("leaves"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1)))
        .select("leaf", *linking.tile_assignment_columns(), *passthrough_cols)
    )


def _separation_probability(cosine: float, spill: float) -> float:
    """Return the probability that a random hyperplane separates a pair at similarity ``cosine``.

    A pair is separated when its vectors fall on opposite sides, both beyond the spill margin.
    Their projections are standard normal with correlation ``cosine``.
    """
    normal = NormalDist()
    step = 0.001
    cond_std = math.sqrt(1 - cosine**2)
    projections = np.arange(spill + step / 2, 6, step)
    densities = (
        normal.pdf(x) * normal.cdf((-spill - cosine * x) / cond_std)
        for x in projections
    )
    return 2 * step * sum(densities)


@lru_cache(maxsize=4)
def _generate_hyperplanes(dimension: int, seed: int) -> np.ndarray:
    normals = np.random.default_rng([seed, dimension]).standard_normal(
        (dimension, _NUM_HYPERPLANES)
    )
    return np.round(normals * 2**10) / 2**10


def _iter_valid_vectors(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row indices, matrix, norms) for chunks of finite, nonzero vectors of equal dimension.

    Each vector is scaled by a power of two, which preserves cosine similarity and prevents its
    norm from overflowing.
    """
    values, offsets = flatten_lists(embeddings)
    lengths = np.diff(offsets)
    for length in np.unique(lengths[lengths > 0]):
        indices = np.flatnonzero(lengths == length)
        for rows in np.split(
            indices, range(_ROWS_PER_CHUNK, len(indices), _ROWS_PER_CHUNK)
        ):
            matrix = values[offsets[rows, None] + np.arange(length)].astype(np.float64)
            max_abs = np.abs(matrix).max(axis=1)
            is_valid = np.isfinite(max_abs) & (max_abs > 0)
            matrix = np.ldexp(matrix[is_valid], -np.frexp(max_abs[is_valid, None])[1])
            yield rows[is_valid], matrix, np.sqrt(np.cumsum(matrix**2, axis=1)[:, -1:])


def _hash_embeddings(embeddings: pa.Array) -> pa.Array:
    digests = np.full(len(embeddings), None)
    for rows, matrix, _ in _iter_valid_vectors(embeddings):
        for row, vector in zip(rows, matrix):
            digests[row] = xxhash.xxh3_128_digest(vector)
    return pa.array(digests, pa.binary())


def _normalize_embeddings(embeddings: pa.Array) -> pa.Array:
    values, offsets = flatten_lists(embeddings)
    normalized = np.zeros(len(values))
    for rows, matrix, norms in _iter_valid_vectors(embeddings):
        normalized[offsets[rows, None] + np.arange(matrix.shape[1])] = matrix / norms
    return unflatten_lists(normalized, offsets)


def _find_leaves(forest: SpillForest, embeddings: pa.Array) -> pa.Array:
    parent_indices, leaves = [], []
    for rows, matrix, norms in _iter_valid_vectors(embeddings):
        chunk_rows, chunk_leaves = forest.descend(matrix / norms)
        parent_indices.append(rows[chunk_rows])
        leaves.append(chunk_leaves)
    parent_indices = np.concatenate(parent_indices)
    leaves = np.concatenate(leaves)
    offsets = lengths_to_offsets(np.bincount(parent_indices, minlength=len(embeddings)))
    return unflatten_lists(leaves[np.argsort(parent_indices, kind="stable")], offsets)


def _compute_tile_links(forest: SpillForest, cosine: float, tile: pa.Table) -> pa.Table:
    rows, columns, linked = linking.get_candidate_pairs(tile["side"].to_numpy())
    _, vectors, norms = map(
        np.concatenate, zip(*_iter_valid_vectors(tile["embedding"].combine_chunks()))
    )
    linked &= (
        vectors[rows] @ vectors[columns].T / (norms[rows] * norms[columns].T) >= cosine
    )
    if tile["cone"].null_count < len(tile):
        cones = tile["cone"].fill_null(0).to_numpy()
        no_cone = tile["cone"].is_null().to_numpy()
        linked &= (
            no_cone[rows, None]
            | no_cone[columns]
            | (cones[rows, None] != cones[columns])
        )

    # A pair can share many leaves. Deduplicate by counting it only in the one with the smallest id.
    row_mask = linked.any(axis=1)
    column_mask = linked.any(axis=0)
    rows = rows[row_mask]
    columns = columns[column_mask]
    linked = linked[row_mask][:, column_mask]
    endpoints = np.concatenate((rows, columns))
    parent_indices, leaves = forest.descend(vectors[endpoints] / norms[endpoints])
    is_earlier = leaves < tile["leaf"][0].as_py()
    earlier_leaves, leaf_indices = np.unique(leaves[is_earlier], return_inverse=True)
    membership = np.zeros((len(endpoints), len(earlier_leaves)), np.float32)
    membership[parent_indices[is_earlier], leaf_indices] = 1
    linked &= membership[: len(rows)] @ membership[len(rows) :].T == 0

    link_rows, link_columns = np.nonzero(linked)
    return linking.aggregate_links(tile, rows[link_rows], columns[link_columns])
