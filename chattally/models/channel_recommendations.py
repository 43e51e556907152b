"""Recommend channels a user has not posted in, based on peer activity.

A user's home channel is the one they post in most on a server, and their peers are the users with
the same home channel. A channel's score is the fraction of peers who post in it, smoothed towards
the server-wide fraction to reduce noise from small peer groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chattally.functions.text import all_non_empty
from chattally.models.evaluation import report_metrics, split_latest_batch
from chattally.operators.joins import skew_join
from chattally.operators.ranking import desc_with_tie_breaker, top_per_group
from chattally.sources.store import Store
from chattally.workspace import materialize

MODEL = "channel_recommendations"
_RECOMMENDATION_SCHEMA = (
    "server_id string, user_id string, place int, channel string, score double"
)
_USER_KEYS = ["server_id", "user_id"]
_HOME_CHANNEL_KEYS = ["server_id", "home"]


def recommend(
    interactions: DataFrame, k: int = 2, smoothing: float = 20.0
) -> DataFrame:
    """Return the top ``k`` new channels for each user.

    ``interactions`` must hold materialized message counts per server, user and channel.

    Users are not scored against every channel. For a user who has posted in n channels, the best
    new ones are within the top n + k of the home channel or server ranking. Limiting candidates to
    those gives exact results at a cost linear in the number of interactions.
    """
    users = materialize(
        interactions.groupBy(*_USER_KEYS).agg(
            F.min(F.struct(-F.col("count"), "channel"))["channel"].alias("home"),
            F.count("*").alias("visited"),
        )
    )
    server_sizes = users.groupBy("server_id").agg(F.count("*").alias("users"))
    peer_counts = users.groupBy(*_HOME_CHANNEL_KEYS).agg(F.count("*").alias("peers"))
    pseudo_count = smoothing * F.col("writers") / F.col("users")
    server_popularity = (
        interactions.groupBy("server_id", "channel")
        .agg(F.count("*").alias("writers"))
        .transform(skew_join, server_sizes, ["server_id"])
        .select("server_id", "channel", pseudo_count.alias("votes"))
    )
    peer_popularity = (
        interactions.join(users, _USER_KEYS)
        .groupBy(*_HOME_CHANNEL_KEYS, "channel")
        .agg(F.count("*").alias("writers"))
        .transform(skew_join, server_popularity, ["server_id", "channel"])
        .select(
            *_HOME_CHANNEL_KEYS,
            "channel",
            (F.col("votes") + F.col("writers")).alias("votes"),
        )
    )
    ranks = F.explode(F.sequence(F.lit(1), F.col("visited") + k))
    lookups = skew_join(users, peer_counts, _HOME_CHANNEL_KEYS).withColumn(
        "rank", ranks
    )

    def get_candidates(popularity: DataFrame, keys: list[str]) -> DataFrame:
        rank_window = Window.partitionBy(*keys).orderBy(
            *desc_with_tie_breaker("votes", "channel")
        )
        ranked = popularity.withColumn("rank", F.row_number().over(rank_window))
        return lookups.join(ranked, [*keys, "rank"]).select(
            *_USER_KEYS, "channel", "votes", "peers"
        )

    candidates = (
        get_candidates(peer_popularity, _HOME_CHANNEL_KEYS)
        .union(get_candidates(server_popularity, ["server_id"]))
        .groupBy(*_USER_KEYS, "channel")
        .agg(F.max(F.col("votes") / (F.col("peers") + smoothing)).alias("score"))
        .join(interactions, [*_USER_KEYS, "channel"], "left_anti")
    )
    top_k = top_per_group(
        candidates, _USER_KEYS, desc_with_tie_breaker("score", "channel"), k
    )
    return top_k.select(*_USER_KEYS, "place", "channel", "score")


def recommend_channels(messages: DataFrame, store: Store, k: int = 2) -> DataFrame:
    """Train on earlier batches, save the recommendations and evaluate on the latest batch."""
    train_df, test_df = split_latest_batch(
        messages.filter(all_non_empty(*_USER_KEYS, "channel"))
    )
    interactions = materialize(train_df.groupBy(*_USER_KEYS, "channel").count())
    table = store.table(MODEL, _RECOMMENDATION_SCHEMA)
    table.overwrite(recommend(interactions, k))
    report_metrics(
        store, MODEL, _compute_hit_metrics(table.read(), interactions, test_df, k)
    )
    return table.read()


def _compute_hit_metrics(
    recommendations: DataFrame, interactions: DataFrame, test_df: DataFrame, k: int
) -> dict:
    """Count recommendation hits in the test set and the expected hits of a random baseline."""
    interaction_keys = [*_USER_KEYS, "channel"]
    channels = interactions.select("server_id", "channel").distinct()
    new_interactions = (
        test_df.select(*interaction_keys)
        .distinct()
        .join(interactions, interaction_keys, "left_anti")
        .transform(skew_join, channels, ["server_id", "channel"], "left_semi")
        .join(
            interactions.groupBy(*_USER_KEYS).agg(F.count("*").alias("visited")),
            _USER_KEYS,
        )
        .transform(skew_join, channels.groupBy("server_id").count(), ["server_id"])
    )
    random_hit_probability = F.least(
        F.lit(1.0), k / (F.col("count") - F.col("visited"))
    )
    metrics = new_interactions.join(recommendations, interaction_keys, "left").agg(
        F.count("place").alias("hits"),
        F.sum(random_hit_probability).alias("random_hits"),
    )
    return metrics.first().asDict()
