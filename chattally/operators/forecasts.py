"""Linear forecasts of monthly message counts per server, and their backtest errors.

The current month is the latest month in the archive. It is incomplete, so it is excluded from the
fit. Forecasts are clamped to a minimum of 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattally.functions.times import format_month, month_number
from chattally.operators.activity import server_counts
from chattally.operators.series import fill_gaps
from chattally.workspace import materialize_with_metrics


def monthly_forecasts(
    messages: DataFrame, horizon: int = 3, min_history: int = 6
) -> DataFrame:
    """Extrapolate each server's least-squares trend, starting at the current month."""
    history, current_month = _history(messages)
    return (
        history.groupBy("server_id")
        .agg(
            F.count("*").cast("int").alias("history_months"),
            F.regr_slope("count", "ahead").alias("slope"),
            F.regr_intercept("count", "ahead").alias("intercept"),
        )
        .filter(F.col("history_months") >= min_history)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
        .select(
            "server_id",
            format_month(current_month + F.col("ahead")).alias("month"),
            "history_months",
            _linear_forecast().alias("forecast"),
        )
    )


def forecast_errors(messages: DataFrame, min_history: int = 6) -> DataFrame:
    """Backtest one-month-ahead forecasts and return the mean absolute error per server.

    ``repeat_error`` is the baseline to beat: a naive forecast that repeats the previous month.
    """
    history, _ = _history(messages)
    server_window = Window.partitionBy("server_id").orderBy("ahead")
    training_window = server_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        history.select(
            "*",
            F.count("*").over(training_window).alias("history_months"),
            F.regr_slope("count", "ahead").over(training_window).alias("slope"),
            F.regr_intercept("count", "ahead").over(training_window).alias("intercept"),
            F.lag("count").over(server_window).alias("previous"),
        )
        .filter(F.col("history_months") >= min_history)
        .groupBy("server_id")
        .agg(
            F.count("*").alias("tested_months"),
            F.avg(F.abs(_linear_forecast() - F.col("count"))).alias("trend_error"),
            F.avg(F.abs(F.col("previous") - F.col("count"))).alias("repeat_error"),
        )
    )


def _history(messages: DataFrame) -> tuple[DataFrame, Column]:
    """Return each server's gap-filled counts for past months, and the current month.

    ``ahead`` is the offset in months from the current month.
    """
    counts, metrics = materialize_with_metrics(
        server_counts(messages, month_number("sent_at").alias("month")),
        month=F.max("month"),
    )
    current_month = F.lit(metrics["month"]).cast("int")
    months = counts.select(
        "server_id", (F.col("month") - current_month).alias("ahead"), "count"
    )
    past_months = months.filter(F.col("ahead") < 0)
    return (
        fill_gaps(past_months, ["server_id"], "ahead", end=lambda _: F.lit(-1)),
        current_month,
    )


def _linear_forecast() -> Column:
    return F.greatest(F.col("intercept") + F.col("slope") * F.col("ahead"), F.lit(0.0))
