"""Exact self-join of documents on the Jaccard similarity of their word shingles.

The join uses prefix filtering: two similar sets sorted in the same order must share one of their
first few elements. This holds for any ordering, so each ordering adds a filter (Rong et al., 2013):

1. *Hash order* needs no statistics. A document is kept only if enough of its prefix shingles occur
   in other prefixes. This prunes most of a corpus after shuffling a quarter of its shingles.
2. *Frequency order* puts the rarest shingles first. Shared prefix shingles determine which blocks
   of documents are compared. Boilerplate sorts last, so it generates no candidates.
3. Within a pair of blocks, two documents are candidates only if their prefixes overlap in frequency
   order and under each of several *hash permutations*. Only candidates are fully intersected.

Documents with identical sets share one representative. Shingles are compared by 64-bit hashes.

Near duplicates produce quadratically many links, but a few are enough to connect them. When only
connected components are needed, each such *dense group* (the ``crowd`` column) is connected first
and then compared only with documents outside the group.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chattally.llm import linking
from chattally.llm.batches import (
    make_arrow_udf,
    split_by_offsets,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    permute_hashes,
)
from chattally.llm.groups import salted_join, with_group_totals, working_folder
from chattally.llm.words import Words
from chattally.sources.files import Folder
from chattally.workspace import materialize, materialize_with_metrics

# Maximum number of ids to broadcast when looking up texts. Above this, the texts are shuffled.
BROADCAST_IDS = 2_000_000
# Approximate maximum number of documents per block, however short they are.
DOCUMENTS_PER_BLOCK = 1024
# With at least this many blocks, partitioning a group twice is cheaper than comparing all of its
# block pairs.
_DENSE_GROUP_BLOCKS = 3
# The hash-order prefix is extended by one shingle for every this many shingles in the set.
_PREFIX_EXTENSION = 12
_MATRIX_COLUMNS = 2048
_SHINGLES_TYPE = pa.list_(pa.int64())


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Documents are linked if their shingle sets have a Jaccard similarity of at least ``percent``
    percent. ``words`` is the number of words per shingle.

    ``scrambled_orders`` (the number of hash permutations) and ``block_shingles`` affect only the
    cost of the join, never its result.
    """

    words: int = 5
    percent: int = 80
    scrambled_orders: int = 2
    block_shingles: int = 2**19

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def least_overlap(self, size):
        """Return the minimum number of shingles a set of ``size`` shares with any linked set."""
        return (size * self.percent + 99) // 100

    def prefix_length(self, size):
        return size - self.least_overlap(size) + 1


def jaccard_components(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
    forms a single shingle. ``n_links`` counts the other documents that are directly linked, and
    ``component_id`` is the smallest id in the connected component, including the document's own.

    Null or blank texts have no shingles and no links. Rows with a null id have no links and a null
    component. Rows that share an id are treated as one document and get the same links; if their
    texts differ, one is chosen deterministically. Only ``doc_id`` and ``text`` are read, and empty
    input produces empty output.
    """
    return _similarity_join(documents, similarity, every_link=True)


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the same result as ``jaccard_components``, without ``n_links``.

    Comparisons within an already connected dense group are skipped, so the cost of a large group
    of near duplicates is linear rather than quadratic in its size.
    """
    return _similarity_join(documents, similarity, every_link=False).drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``documents``, keeping the smallest id in each component and all columns.

    Rows that share an id are reduced to one. Rows with a null id or no words are all kept.
    """
    representatives = near_duplicate_groups(documents, similarity).filter(
        "doc_id = component_id"
    )
    deduplicated = documents.join(
        representatives.select("doc_id"), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return documents.filter(F.col("doc_id").isNull()).unionByName(deduplicated)


def _similarity_join(
    documents: DataFrame, similarity: SimilarityConfig, every_link: bool
) -> DataFrame:
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("item"), "text")
    sketch_udf = make_arrow_udf(
        spark,
        partial(_compute_sketches, similarity),
        "n_shingles long, digest binary, prefix array<long>, may_miss long",
    )
    with working_folder(spark) as work_dir:
        sketches = texts.select("item", sketch_udf("text").alias("sketch")).select(
            "item", "sketch.*"
        )
        sketches = materialize(sketches, work_dir)
        duplicate_groups = linking.group_exact_duplicates(sketches, work_dir)
        shingle_sets = _build_full_shingle_sets(
            texts,
            _filter_by_hash_prefix(sketches, duplicate_groups),
            similarity,
            work_dir,
        )
        blocking_keys = _assign_blocking_keys(
            _build_frequency_prefixes(shingle_sets, work_dir), similarity, work_dir
        )
        assignments, max_blocks = _assign_blocks(blocking_keys, similarity, work_dir)
        if every_link or max_blocks < _DENSE_GROUP_BLOCKS:
            links = _find_all_links(shingle_sets, assignments, similarity, work_dir)
        else:
            links = _find_spanning_links(
                shingle_sets, blocking_keys, similarity, work_dir
            )
        components = linking.with_components(
            sketches, linking.compute_components(duplicate_groups, links, work_dir)
        )
        doc_id = F.col("item").alias("doc_id")
        return materialize(
            components.select(doc_id, "n_shingles", "component_id", "n_links")
        )


def _find_all_links(
    shingle_sets: DataFrame,
    assignments: DataFrame,
    similarity: SimilarityConfig,
    work_dir: Folder,
) -> DataFrame:
    """Compare each item against every block that contains one of its prefix shingles."""
    postings = assignments.select("item", "block", F.explode("prefix").alias("key"))
    candidate_blocks = _join_inverted_index(
        postings, postings.select("key", "block"), work_dir
    )
    return _compare(
        _replicate_to_blocks(shingle_sets, assignments, candidate_blocks), similarity
    )


def _find_spanning_links(
    shingle_sets: DataFrame,
    blocking_keys: DataFrame,
    similarity: SimilarityConfig,
    work_dir: Folder,
) -> DataFrame:
    """Find enough links to connect each dense group, plus all links not internal to one.

    Each item first looks up the groups that contain its shingles and only then their blocks, so the
    blocks of its own group are never enumerated. Items outside dense groups have a null ``crowd``.
    """
    dense_links = materialize(
        _find_dense_group_links(shingle_sets, blocking_keys, similarity, work_dir),
        work_dir,
    )
    components = materialize(
        blocking_keys.select("item", "load").join(linking.labels(dense_links), "item"),
        work_dir,
    )
    dense_groups = (
        with_group_totals(components, "label", "item", work_dir, total=F.sum("load"))
        .filter(F.col("total") > similarity.block_shingles)
        .select("item", F.col("label").alias("crowd"))
    )
    blocking_keys = blocking_keys.join(dense_groups, "item", "left").withColumn(
        "home", F.coalesce("crowd", "home")
    )
    assignments, _ = _assign_blocks(
        materialize(blocking_keys, work_dir), similarity, work_dir
    )
    postings = assignments.select(
        "item", "crowd", "block", F.explode("prefix").alias("key")
    )
    probes = (
        _join_inverted_index(postings, postings.select("key", "crowd"), work_dir)
        .filter("(crowd = other) IS NOT TRUE")
        .select("item", F.xxhash64("key", "other").alias("key"))
    )
    block_index = postings.select(F.xxhash64("key", "crowd"), "block")
    candidate_blocks = _join_inverted_index(
        materialize(probes, work_dir), block_index, work_dir
    )
    return dense_links.union(
        _compare(
            _replicate_to_blocks(shingle_sets, assignments, candidate_blocks),
            similarity,
        )
    )


def _find_dense_group_links(
    shingle_sets: DataFrame,
    blocking_keys: DataFrame,
    similarity: SimilarityConfig,
    work_dir: Folder,
) -> DataFrame:
    """Partition the items twice, and compare within each block of groups that span several blocks.

    Items are grouped once by blocking key and once by minimum shingle hash. Near duplicates usually
    agree on both, and the overlap between the two partitionings connects all their blocks.
    """
    exploded_keys = (
        blocking_keys.join(
            shingle_sets.select("item", F.array_min("shingles").alias("first")), "item"
        )
        .withColumn("home", F.explode(F.array("home", F.xxhash64("first"))))
        .drop("first")
    )
    assignments, _ = _assign_blocks(
        materialize(exploded_keys, work_dir), similarity, work_dir
    )
    dense_assignments = assignments.filter(F.col("blocks") >= _DENSE_GROUP_BLOCKS)
    return _compare(
        shingle_sets.join(dense_assignments, "item").withColumn(
            "other", F.col("block")
        ),
        similarity,
    )


def _filter_by_hash_prefix(
    sketches: DataFrame, duplicate_groups: DataFrame
) -> DataFrame:
    """Return representatives, pruning those with over ``may_miss`` unshared prefix shingles."""
    unshared_counts = (
        sketches.select("item", F.explode("prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("item").alias("item"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("item")
        .agg(F.count("*").alias("unshared"))
    )
    unshared_limits = sketches.groupBy("item").agg(
        F.when(F.count("*") == 1, F.max("may_miss")).alias("may_miss")
    )
    pruned_items = unshared_counts.join(unshared_limits, "item").filter(
        "unshared > may_miss"
    )
    representatives = duplicate_groups.filter("item = representative").select(
        "item", "digest", "copies"
    )
    return representatives.join(pruned_items, "item", "left_anti")


def _build_full_shingle_sets(
    texts: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    work_dir: Folder,
) -> DataFrame:
    """Return each candidate item with its ``copies``, ``shingles`` and ``prefix_length``."""
    candidates, candidate_metrics = materialize_with_metrics(
        candidates, work_dir, items=F.count("*")
    )
    if candidate_metrics["items"] <= BROADCAST_IDS:
        candidates = F.broadcast(candidates)
    shingle_udf = make_arrow_udf(
        texts.sparkSession,
        partial(_build_shingle_structs, similarity),
        "digest binary, shingles array<long>, prefix_length long",
    )
    shingle_sets = (
        texts.join(candidates, "item")
        .withColumn("set", shingle_udf("text"))
        .filter("set.digest = digest")
        .select("item", "copies", "set.shingles", "set.prefix_length")
    )
    shingle_sets, set_metrics = materialize_with_metrics(
        shingle_sets, work_dir, size=F.count("*")
    )
    has_duplicate_rows = set_metrics["size"] > candidate_metrics["items"]
    return (
        materialize(shingle_sets.dropDuplicates(["item"]), work_dir)
        if has_duplicate_rows
        else shingle_sets
    )


def _build_frequency_prefixes(shingle_sets: DataFrame, work_dir: Folder) -> DataFrame:
    """Return one row per ``shingle`` in each item's frequency-order prefix, except unique ones."""
    postings = shingle_sets.select("item", F.explode("shingles").alias("shingle"))
    shared_postings = with_group_totals(postings, "shingle", "item", work_dir, least=2)
    sizes = shingle_sets.select(
        "item", F.size("shingles").alias("size"), "prefix_length"
    )
    # Unique shingles have been filtered out, so rank starting from the most frequent.
    frequency_window = Window.partitionBy("item").orderBy(
        F.desc("group_size"), "shingle"
    )
    prefixes = (
        shared_postings.withColumn("from_end", F.row_number().over(frequency_window))
        .join(sizes, "item")
        .filter("from_end > size - prefix_length")
    )
    return materialize(prefixes.select("item", "size", "shingle"), work_dir)


def _assign_blocking_keys(
    prefixes: DataFrame, similarity: SimilarityConfig, work_dir: Folder
) -> DataFrame:
    """Return each item's blocking key (``home``), ``load`` and shared ``prefix`` shingles.

    The blocking key is the item's most common prefix shingle, so near duplicates tend to share it.
    """
    min_load = max(1, similarity.block_shingles // DOCUMENTS_PER_BLOCK)
    blocking_keys = (
        with_group_totals(prefixes, "shingle", "item", work_dir, least=2)
        .groupBy("item")
        .agg(
            F.greatest(F.max("size"), F.lit(min_load)).alias("load"),
            F.collect_list("shingle").alias("prefix"),
            F.max(F.struct("group_size", "shingle"))["shingle"].alias("home"),
        )
    )
    return materialize(blocking_keys, work_dir)


def _assign_blocks(
    blocking_keys: DataFrame, similarity: SimilarityConfig, work_dir: Folder
) -> tuple[DataFrame, int]:
    """Assign each row a ``block``, splitting each blocking key into ``blocks`` by its total load.

    Return the assignments and the maximum number of blocks for any key.
    """
    n_blocks = F.ceil(F.sum("load") / similarity.block_shingles)
    blocking_keys = with_group_totals(
        blocking_keys, "home", "item", work_dir, blocks=n_blocks
    )
    block_id = F.xxhash64("home", F.pmod(F.xxhash64("home", "item"), F.col("blocks")))
    assignments = blocking_keys.withColumn("block", block_id).drop(
        "home", "load", "group_size"
    )
    assignments, metrics = materialize_with_metrics(
        assignments, work_dir, most=F.max("blocks")
    )
    return assignments, metrics["most"] or 0


def _join_inverted_index(
    probes: DataFrame, index: DataFrame, work_dir: Folder
) -> DataFrame:
    """Join ``probes`` to the distinct (key, value) pairs in ``index``, with values as ``other``."""
    key_counts = probes.groupBy("key").agg(F.count("*").alias("group_size"))
    distinct_index = materialize(index.toDF("key", "other").distinct(), work_dir)
    return salted_join(probes, distinct_index, "key", "item", key_counts)


def _replicate_to_blocks(
    shingle_sets: DataFrame, assignments: DataFrame, candidate_blocks: DataFrame
) -> DataFrame:
    """Replicate each assigned shingle set once per candidate block (``other``)."""
    return shingle_sets.join(assignments, "item").join(
        candidate_blocks.select("item", "other").distinct(), "item"
    )


def _compare(dealt: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Shuffle each set to its (``block``, ``other``) tile and aggregate the links in each tile."""
    return (
        dealt.select(
            *linking.tile_assignment_columns(), "item", "copies", "prefix", "shingles"
        )
        .groupBy("first_block", "second_block")
        .applyInArrow(
            lambda tile: _compute_tile_links(similarity, tile),
            linking.TILE_LINKS_SCHEMA,
        )
    )


def _extract_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words(pc.ascii_lower(texts))
    shingle_sets = []
    for window_hashes in split_by_offsets(
        words.window_hashes(width).view(np.int64), words.offsets
    ):
        shingles = np.sort(window_hashes[: max(1, len(window_hashes) - width + 1)])
        shingle_sets.append(
            np.concatenate((shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]))
        )
    return shingle_sets


def _hash_shingle_sets(shingle_sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(s) if len(s) else None for s in shingle_sets],
        pa.binary(),
    )


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Compute each set's size, digest, extended prefix and limit on unshared prefix shingles.

    Prefixes of similar sets that are extended by ``k`` or more shingles share at least ``k + 1``.
    No matching set is smaller than the minimum overlap, which gives a lower bound on its extension.
    """
    shingle_sets = _extract_shingle_sets(texts, similarity.words)
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    prefix_lengths = np.minimum(
        sizes, similarity.prefix_length(sizes) + sizes // _PREFIX_EXTENSION
    )
    min_prefix_overlap = similarity.least_overlap(sizes) // _PREFIX_EXTENSION + 1
    prefixes = pa.array(
        [shingles[:length] for shingles, length in zip(shingle_sets, prefix_lengths)],
        _SHINGLES_TYPE,
    )
    return pa.StructArray.from_arrays(
        [
            sizes,
            _hash_shingle_sets(shingle_sets),
            prefixes,
            prefix_lengths - min_prefix_overlap,
        ],
        ["n_shingles", "digest", "prefix", "may_miss"],
    )


def _build_shingle_structs(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingle_sets = _extract_shingle_sets(texts, similarity.words)
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    return pa.StructArray.from_arrays(
        [
            _hash_shingle_sets(shingle_sets),
            pa.array(shingle_sets, _SHINGLES_TYPE),
            similarity.prefix_length(sizes),
        ],
        ["digest", "shingles", "prefix_length"],
    )


def _compute_tile_links(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    rows, columns, candidate_mask = linking.get_candidate_pairs(tile["side"].to_numpy())
    shingle_sets = split_by_offsets(*flatten_lists(tile["shingles"].combine_chunks()))
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    min_overlap = similarity.least_overlap(sizes)
    candidate_mask &= (sizes[rows, None] >= min_overlap[columns]) & (
        sizes[columns] >= min_overlap[rows, None]
    )
    row_indices, column_indices = np.nonzero(candidate_mask)
    left = rows[row_indices]
    right = columns[column_indices]

    prefixes_by_order = [
        split_by_offsets(*flatten_lists(tile["prefix"].combine_chunks()))
    ]
    for seed in range(similarity.scrambled_orders):
        permuted_sets = (
            np.sort(permute_hashes(shingles.view(np.uint64), seed))
            for shingles in shingle_sets
        )
        prefixes_by_order.append(
            [s[: similarity.prefix_length(len(s))] for s in permuted_sets]
        )
    for prefixes in prefixes_by_order:
        has_overlap = _compute_intersection_sizes(prefixes, left, right) > 0
        left = left[has_overlap]
        right = right[has_overlap]

    overlap = _compute_intersection_sizes(shingle_sets, left, right)
    is_linked = 100 * overlap >= similarity.percent * (
        sizes[left] + sizes[right] - overlap
    )
    return linking.aggregate_links(tile, left[is_linked], right[is_linked])


def _compute_intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of ``sets[left[k]]`` and ``sets[right[k]]`` for each ``k``.

    Computed as the product of two binary incidence matrices over elements present on both sides.
    """
    if not len(left):
        return np.zeros(0, np.int64)
    ids_by_side = [np.flatnonzero(np.bincount(side)) for side in (left, right)]
    stacked_sets = [sets[set_id] for side in ids_by_side for set_id in side]
    row_indices = offsets_to_parent_indices(
        lengths_to_offsets([len(elements) for elements in stacked_sets])
    )
    unique_elements, codes = np.unique(
        np.concatenate(stacked_sets), return_inverse=True
    )
    n_left = len(ids_by_side[0])
    on_side = np.zeros((2, len(unique_elements)), bool)
    on_side[(row_indices >= n_left).astype(int), codes] = True
    is_shared = on_side.all(axis=0)
    row_indices = row_indices[is_shared[codes]]
    column_indices = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]

    counts = np.zeros((n_left, len(ids_by_side[1])), np.int64)
    n_columns = is_shared.sum()
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        width = min(_MATRIX_COLUMNS, n_columns - start)
        in_chunk = (column_indices >= start) & (column_indices < start + width)
        incidence = np.zeros((len(stacked_sets), width), np.float32)
        incidence[row_indices[in_chunk], column_indices[in_chunk] - start] = 1
        counts += (incidence[:n_left] @ incidence[n_left:].T).astype(np.int64)
    return counts[
        np.searchsorted(ids_by_side[0], left), np.searchsorted(ids_by_side[1], right)
    ]
