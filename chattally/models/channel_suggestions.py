"""Suggest a channel for each message using one naive Bayes classifier per server.

There are too many servers to fit a separate estimator for each, so all classifiers share a single
weights table that is trained by aggregation and applied with a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chattally.functions.text import all_non_empty, words
from chattally.models.evaluation import report_metrics, split_latest_batch
from chattally.operators.ranking import desc_with_tie_breaker, top_per_group
from chattally.operators.words import drop_stop_words
from chattally.sources.store import Store
from chattally.workspace import materialize

MODEL = "channel_classifier"
_WEIGHTS_SCHEMA = (
    "server_id string, word string, channel string, log_prior double, weight double"
)
# Sentinel token added to every text so the server's most active channel is always a candidate.
_PRIOR_TOKEN = ""


def train(
    messages: DataFrame, stop_words: DataFrame, smoothing: float = 2.0
) -> DataFrame:
    """Compute word weights: the log ratio of a channel's probability given the word to its prior.

    The conditional probability is smoothed towards the prior with ``smoothing`` pseudo-counts.
    A word only gets a weight for channels where that probability exceeds the prior.
    """
    channel_sizes = messages.groupBy("server_id", "channel").count()
    prior = F.col("count") / F.sum("count").over(Window.partitionBy("server_id"))
    priors = materialize(
        channel_sizes.select("server_id", "channel", prior.alias("prior"))
    )
    server_word_count = F.sum("count").over(Window.partitionBy("server_id", "word"))
    posterior = (F.col("count") + smoothing * F.col("prior")) / (
        F.col("uses") + smoothing
    )
    word_weights = (
        messages.withColumn("word", F.explode(F.array_distinct(words("message"))))
        .transform(drop_stop_words, stop_words)
        .groupBy("server_id", "word", "channel")
        .count()
        .withColumn("uses", server_word_count)
        .join(priors, ["server_id", "channel"])
        .filter(posterior > F.col("prior"))
        .select(
            "server_id",
            "word",
            "channel",
            F.log("prior"),
            F.log(posterior / F.col("prior")),
        )
    )
    top_channels = top_per_group(
        priors, ["server_id"], desc_with_tie_breaker("prior", "channel"), 1
    )
    fallback = top_channels.select(
        "server_id", F.lit(_PRIOR_TOKEN), "channel", F.log("prior"), F.lit(0.0)
    )
    return word_weights.union(fallback).toDF(
        "server_id", "word", "channel", "log_prior", "weight"
    )


def predict(weights: DataFrame, messages: DataFrame) -> DataFrame:
    """Add ``suggested_channel`` to messages from known servers, scoring duplicate texts once."""
    text_keys = ["server_id", "message"]
    distinct_texts = messages.select(*text_keys).distinct()
    texts = materialize(
        distinct_texts.withColumn("text_no", F.monotonically_increasing_id())
    )
    features = F.array_append(F.array_distinct(words("message")), _PRIOR_TOKEN)
    scores = (
        texts.select("text_no", "server_id", F.explode(features).alias("word"))
        .join(weights, ["server_id", "word"])
        .groupBy("text_no", F.col("channel").alias("suggested_channel"))
        .agg(F.round(F.max("log_prior") + F.sum("weight"), 9).alias("score"))
    )
    predictions = top_per_group(
        scores, ["text_no"], desc_with_tie_breaker("score", "suggested_channel"), 1
    )
    return messages.join(texts.join(predictions, "text_no"), text_keys).select(
        *messages.columns, "suggested_channel"
    )


def suggest_channels(
    messages: DataFrame, stop_words: DataFrame, store: Store
) -> DataFrame:
    """Train on earlier batches, save the model and reload it to classify the latest batch.

    Accuracy is reported alongside a baseline that always predicts the server's most active channel.
    """
    labelled = messages.filter(all_non_empty("server_id", "channel", "message"))
    train_df, test_df = split_latest_batch(labelled)
    weights_table = store.table(MODEL, _WEIGHTS_SCHEMA)
    weights_table.overwrite(train(train_df, stop_words))
    weights = weights_table.read()
    suggestions = materialize(
        predict(weights, test_df.select("server_id", "channel", "sent_at", "message"))
    )
    top_channels = weights.filter(F.col("word") == _PRIOR_TOKEN).select(
        "server_id", "channel"
    )
    metrics = suggestions.join(
        top_channels.toDF("server_id", "busiest"), "server_id"
    ).agg(
        F.avg((F.col("channel") == F.col("suggested_channel")).cast("int")).alias(
            "accuracy"
        ),
        F.avg((F.col("channel") == F.col("busiest")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    report_metrics(store, MODEL, metrics.first().asDict())
    return suggestions
