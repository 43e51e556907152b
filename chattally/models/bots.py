"""Bot detection: score authors by behavioural similarity to accounts with the bot role."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattally.functions.text import all_non_empty
from chattally.functions.times import utc_hour
from chattally.models.evaluation import report_metrics
from chattally.operators.members import member_roles
from chattally.sources.store import Store
from chattally.workspace import materialize

MODEL_NAME = "bot_classifier"
_BOT_ROLE = "bot"
_HELD_OUT_LAST_DIGITS = ("0", "1", "2")
# Matches the variable parts of templated bot messages: markup, links and numbers.
_TEMPLATE_SLOT_PATTERN = r"<[^<>]*>|https?://\S*|[0-9]+"
_FEATURE_COLUMNS = (
    "volume",
    "variety",
    "mean_length",
    "length_spread",
    "daily_rhythm",
    "mention_share",
    "link_share",
    "attachment_share",
)


def build_author_features(messages: DataFrame, min_messages: int = 10) -> DataFrame:
    """Compute behavioural features in a single pass, using constant memory per author.

    ``variety`` is the ratio of distinct texts to messages after stripping template variables.
    ``daily_rhythm`` is 1 if an author always posts at the same hour and 0 if their messages are
    spread evenly over the day.
    """

    def fraction_where(condition: Column) -> Column:
        return F.avg(F.when(condition, 1).otherwise(0))

    message = F.col("message")
    message_count = F.count("*")
    template = F.trim(F.regexp_replace(message, _TEMPLATE_SLOT_PATTERN, ""))
    log_length = F.log1p(F.length(message))
    hour_angle = utc_hour("sent_at") * (2 * math.pi / 24)
    return (
        messages.filter(all_non_empty("user_id"))
        .groupBy("user_id")
        .agg(
            message_count.alias("message_count"),
            F.log(message_count).alias("volume"),
            (F.approx_count_distinct(template) / message_count).alias("variety"),
            F.avg(log_length).alias("mean_length"),
            F.stddev_pop(log_length).alias("length_spread"),
            F.hypot(F.avg(F.cos(hour_angle)), F.avg(F.sin(hour_angle))).alias(
                "daily_rhythm"
            ),
            fraction_where(message.contains("<@")).alias("mention_share"),
            fraction_where(message.contains("://")).alias("link_share"),
            fraction_where(all_non_empty("attachments")).alias("attachment_share"),
        )
        .filter(F.col("message_count") >= min_messages)
        .fillna(0.0, list(_FEATURE_COLUMNS))
    )


def score_accounts(messages: DataFrame, members: DataFrame, store: Store) -> DataFrame:
    """Train and save a logistic regression, then assign each regular author a ``bot_score``.

    Authors found in ``members`` are the labelled examples. They are split by the last digit of
    their id into a training set and a holdout set, on which ROC AUC is reported. If the training
    set lacks either class, no model is trained and every author scores 0.5.
    """
    labels = (
        member_roles(members)
        .groupBy("user_id")
        .agg(F.bool_or(F.col("role_name").eqNullSafe(_BOT_ROLE)).alias("has_bot_role"))
    )
    authors = materialize(
        build_author_features(messages)
        .join(labels, "user_id", "left")
        .withColumn(
            "held_out", F.substring("user_id", -1, 1).isin(*_HELD_OUT_LAST_DIGITS)
        )
        .withColumn("label", F.col("has_bot_role").cast("double"))
    )
    is_labelled = F.col("label").isNotNull()
    num_classes = dict(
        authors.groupBy("held_out").agg(F.count_distinct("label")).collect()
    )

    if num_classes.get(False) == 2:
        path = store.new_model_path(MODEL_NAME)
        examples = authors.withColumn(
            "features", array_to_vector(F.array(*_FEATURE_COLUMNS))
        )
        train_df = examples.filter(is_labelled & ~F.col("held_out"))
        LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df).save(path)
        predictions = LogisticRegressionModel.load(path).transform(examples)
        scored = predictions.withColumn("bot_score", vector_to_array("probability")[1])
    else:
        scored = authors.withColumn("bot_score", F.lit(0.5))

    auc = None
    if num_classes.get(True) == 2:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="bot_score")
        auc = evaluator.evaluate(scored.filter(is_labelled & F.col("held_out")))
    report_metrics(store, MODEL_NAME, {"held_out_area_under_roc": auc})
    return scored.select(
        "user_id", "message_count", "has_bot_role", "held_out", "bot_score"
    )


def exclude_bots(
    users: DataFrame, scored: DataFrame, max_score: float = 0.5
) -> DataFrame:
    """Drop rows whose ``user_id`` has the bot role or a ``bot_score`` above ``max_score``."""
    bots = scored.filter(F.col("has_bot_role") | (F.col("bot_score") > max_score))
    return users.join(bots, "user_id", "left_anti")
