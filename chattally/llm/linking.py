"""Aggregate per-tile similarity links into link counts and connected components.

The similarity joins never return pairs, because the number of pairs in a near-duplicate group is
quadratic. Instead, they compare one bounded *tile* of items at a time and aggregate its links into
one row per item: its link count and the smallest item connected to it within that tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattally.llm.groups import salted_join, with_group_totals
from chattally.operators.graphs import connected_components, canonicalize_labels
from chattally.sources.files import Folder
from chattally.workspace import materialize

TILE_LINKS_SCHEMA = "item long, n_links long, root long"


def group_exact_duplicates(items: DataFrame, work_dir: Folder) -> DataFrame:
    """Return each ``item`` with its ``digest`` and the digest's ``representative`` and ``copies``.

    Rows are deduplicated by item id, keeping the maximum digest.
    """
    deduplicated = (
        items.dropna(subset=["item", "digest"])
        .groupBy("item")
        .agg(F.max("digest").alias("digest"))
    )
    groups = with_group_totals(
        materialize(deduplicated, work_dir),
        "digest",
        "item",
        work_dir,
        representative=F.min("item"),
    )
    return materialize(groups.withColumnRenamed("group_size", "copies"), work_dir)


def tile_assignment_columns() -> list[Column]:
    """Return the tile key for a (``block``, ``other``) pair and the item's ``side`` in the tile."""
    return [
        F.least("block", "other").alias("first_block"),
        F.greatest("block", "other").alias("second_block"),
        F.expr("int(block > other) - int(block < other)").alias("side"),
    ]


def get_candidate_pairs(sides: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's row indices, column indices and a boolean mask of the pairs to compare.

    Items on side -1 are compared with those on side 1. When a block is paired with itself, all
    items are on side 0.
    """
    rows = np.flatnonzero(sides <= 0)
    columns = np.flatnonzero(sides >= 0)
    if sides.any():
        return rows, columns, np.ones((len(rows), len(columns)), bool)
    return rows, columns, rows[:, None] < columns


def aggregate_links(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return one ``TILE_LINKS_SCHEMA`` row for each tile row with at least one link."""
    items = tile["item"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.bincount(left, copies[right], len(items))
    n_links = n_links + np.bincount(right, copies[left], len(items))
    sort_order = np.argsort(items)
    rank = np.argsort(sort_order)
    roots = items[sort_order][_union_find(len(items), rank[left], rank[right])[rank]]
    links = pa.table(
        {"item": items, "n_links": n_links.astype(np.int64), "root": roots}
    )
    return links.filter(n_links > 0)


def labels(tile_links: DataFrame) -> DataFrame:
    """Return the connected component ``label`` of each linked ``item``."""
    edges = (
        tile_links.filter("item != root")
        .select("root", "item")
        .toDF("source", "target")
    )
    return connected_components(edges.distinct()).toDF("item", "label")


def compute_components(
    groups: DataFrame, tile_links: DataFrame, work_dir: Folder
) -> DataFrame:
    """Return ``n_links`` (including duplicates) and ``component_id`` per ``item`` in ``groups``."""
    tile_links = materialize(tile_links, work_dir)
    component_ids = canonicalize_labels(
        labels(tile_links).toDF("node", "label")
    ).select("node", "smallest")
    linked = (
        tile_links.groupBy(F.col("item").alias("representative"))
        .agg(F.sum("n_links").alias("n_links"))
        .join(component_ids.toDF("representative", "smallest"), "representative")
    )
    group_sizes = groups.filter("item = representative").withColumnRenamed(
        "copies", "group_size"
    )
    linked = materialize(linked, work_dir)
    return salted_join(
        groups, linked, "representative", "item", group_sizes, "left"
    ).select(
        "item",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("smallest", "representative").alias("component_id"),
    )


def with_components(items: DataFrame, components: DataFrame) -> DataFrame:
    """Add link counts and component ids to ``items``. Unmatched items become singletons."""
    return items.join(components, "item", "left").withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", "item"),
        }
    )


def _union_find(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: attach higher roots to lower ones, then compress the paths."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots
