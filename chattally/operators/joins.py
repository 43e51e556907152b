"""Equi-joins that handle null keys and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but treat null keys as equal."""
    aliases = {key: f"right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def fits_broadcast(rows: DataFrame) -> bool:
    """Check the planner's size estimate against the broadcast threshold, without reading data."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def skew_join(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``summary`` aggregated by the join keys.

    Adaptive query execution splits a skewed partition only if both join inputs come directly from a
    shuffle. An aggregate on the join keys needs no further shuffle, so a rebalance hint adds one.
    Neither side is broadcast unless Spark finds it small enough.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)
