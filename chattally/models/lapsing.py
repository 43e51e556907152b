"""Churn prediction for recently active authors.

Training examples come from historical cutoffs, where the churn outcome is already known. A logistic
regression is fitted on activity before those cutoffs and then scores the currently active authors.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattally.functions.text import all_non_empty
from chattally.functions.times import DAY, to_micros, micros_between
from chattally.models.evaluation import report_metrics
from chattally.sources.store import Store
from chattally.workspace import materialize

MODEL = "lapse_predictor"
_WINDOW_DAYS = (7, 30, 90, 180, 365)
_NUM_TRAINING_CUTOFFS = 6
_DAYS_BETWEEN_CUTOFFS = 30


def predict_churn(
    messages: DataFrame, cutoff: datetime, store: Store, horizon: timedelta = 90 * DAY
) -> DataFrame:
    """Predict churn for every author who posted within ``horizon`` before the cutoff.

    ``recent_count`` is their message count in that period. ``lapsed`` is true if they posted
    nothing in the horizon starting at the cutoff. ``lapse_risk`` predicts this from pre-cutoff
    messages only, and is 0.5 if the training data lacks either class. ROC AUC is reported
    alongside a baseline that ranks by ``recent_count`` alone.
    """
    authors = materialize(_build_cutoff_features(messages, cutoff, horizon.days))
    is_current = F.col("cutoff_day") == 0
    num_classes = dict(
        authors.groupBy(is_current).agg(F.count_distinct("lapsed")).collect()
    )
    risk = (
        _fit(authors.filter(~is_current)) if num_classes.get(False) == 2 else F.lit(0.5)
    )
    scored = authors.filter(is_current).withColumn("lapse_risk", risk)

    def compute_auc(score: Column) -> float | None:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
        has_both_classes = num_classes.get(True) == 2
        return (
            evaluator.evaluate(scored.withColumn("score", score))
            if has_both_classes
            else None
        )

    scores = {
        "area_under_roc": F.col("lapse_risk"),
        "baseline_area": 1 / F.col("recent_count"),
    }
    report_metrics(
        store, MODEL, {name: compute_auc(score) for name, score in scores.items()}
    )
    return scored.select("user_id", "recent_count", "lapsed", "lapse_risk")


def _build_cutoff_features(
    messages: DataFrame, cutoff: datetime, horizon_days: int
) -> DataFrame:
    """Build features and labels per recently active author and ``cutoff_day``, which is 0 for
    ``cutoff`` itself and negative for training cutoffs, whose horizons end before it.
    """
    train_cutoffs = [
        -horizon_days - n * _DAYS_BETWEEN_CUTOFFS for n in range(_NUM_TRAINING_CUTOFFS)
    ]
    day = F.floor(micros_between(F.lit(cutoff), "sent_at") / to_micros(DAY)).alias(
        "day"
    )
    age_days = F.col("cutoff_day") - F.col("day")

    def count_recent_messages(days: int) -> Column:
        return F.sum(F.when(age_days.between(1, days), F.col("count")).otherwise(0))

    features = [
        F.min(F.when(age_days > 0, age_days)),
        F.max(age_days),
        *(count_recent_messages(days) for days in _WINDOW_DAYS),
        *(F.count_if(age_days.between(1, days)) for days in _WINDOW_DAYS),
    ]
    return (
        messages.filter(all_non_empty("user_id") & F.col("sent_at").isNotNull())
        .groupBy("user_id", day)
        .count()
        .withColumn("cutoff_day", F.explode(F.lit([0, *train_cutoffs])))
        .groupBy("user_id", "cutoff_day")
        .agg(
            count_recent_messages(horizon_days).alias("recent_count"),
            (F.count_if(age_days.between(1 - horizon_days, 0)) == 0).alias("lapsed"),
            F.array(*map(F.log1p, features)).alias("habits"),
        )
        .filter(F.col("recent_count") > 0)
        .withColumn("label", F.col("lapsed").cast("double"))
    )


def _fit(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return the churn probability as a column expression.

    Coefficients are rounded to mask floating-point differences caused by task aggregation order.
    """
    estimator = LogisticRegression(regParam=0.01, tol=1e-5)
    model = estimator.fit(train_df.withColumn("features", array_to_vector("habits")))
    terms = (
        round(weight, 4) * F.col("habits")[i]
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 4)))))
