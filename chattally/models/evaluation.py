"""Train/test splitting and storage of model evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.sources.store import Store
from chattally.sources.tables import AppendTable
from chattally.workspace import single_row_df

logger = logging.getLogger(__name__)


def split_latest_batch(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages by ``batch_no`` into (earlier batches, latest batch)."""
    (max_batch,) = messages.agg(F.max("batch_no")).first()
    batch_no = F.col("batch_no")
    return messages.filter(batch_no < F.lit(max_batch)), messages.filter(
        batch_no == F.lit(max_batch)
    )


def report_metrics(
    store: Store, model_name: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's metrics and overwrite its metrics table. Undefined metrics are null."""
    logger.info("quality of %s: %s", model_name, dict(metrics))
    values = {name: F.lit(value).cast("double") for name, value in metrics.items()}
    report = single_row_df(store.spark, **values).unpivot([], None, "measure", "value")
    _get_metrics_table(store, model_name).overwrite(report)


def read_metrics(store: Store, model_name: str) -> dict[str, float | None]:
    """Return the most recently reported metrics for a model."""
    return dict(_get_metrics_table(store, model_name).read().collect())


def _get_metrics_table(store: Store, model_name: str) -> AppendTable:
    return store.table(f"{model_name}_quality", "measure string, value double")
