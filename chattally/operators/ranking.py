"""Top-k selection that never sorts a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_with_tie_breaker(measure: Column | str, tie_breaker: str) -> list[Column]:
    """Return a deterministic order: ``measure`` descending, ``tie_breaker`` ascending, nulls last."""
    return [F.desc(measure), F.asc_nulls_last(tie_breaker)]


def top_rows(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based rank in ``place``. Each task emits at most ``k``."""
    top_k = df.orderBy(*order).limit(k)
    return top_k.select(F.row_number().over(Window.orderBy(*order)).alias("place"), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based rank in ``place``.

    Spark also applies the ``row_number`` limit before the shuffle (for ``k`` up to 1,000 by
    default), so even the largest group receives only ``k`` rows from each task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= k)
