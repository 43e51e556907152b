"""Graph analysis of mentions between users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.operators import graphs
from chattally.operators.content import mention_edges


def mention_pagerank(messages: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over mentions, so mentions from high-scoring users carry more weight."""
    return graphs.page_rank(
        _to_weighted_edges(mention_edges(messages)), iterations
    ).toDF("user_id", "score")


def mutual_mention_components(messages: DataFrame) -> DataFrame:
    """Find connected components of mutual mentions, each identified by its smallest user id."""
    mutual_edges = mention_edges(messages).filter(
        F.col("is_mutual") & (F.col("user_id") < F.col("mentioned_id"))
    )
    components = graphs.canonicalize_labels(
        graphs.connected_components(_to_weighted_edges(mutual_edges))
    )
    return components.toDF("user_id", "group_id", "group_size")


def detect_mention_communities(messages: DataFrame) -> DataFrame:
    """Detect communities in the mention graph, each identified by its smallest user id."""
    communities = graphs.canonicalize_labels(
        graphs.detect_communities(_to_weighted_edges(mention_edges(messages)))
    )
    return communities.toDF("user_id", "community_id", "community_size")


def _to_weighted_edges(edges: DataFrame) -> DataFrame:
    weighted = edges.select("user_id", "mentioned_id", "mention_count")
    return weighted.toDF("source", "target", "weight")
