"""Upserts by key. Matching is null-safe, so null keys do not accumulate duplicate rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.operators.joins import fits_broadcast, null_safe_join

# Aggregates for combining an increment with the stored value. All three ignore nulls.
MERGE_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


def upsert_rows(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into ``stored`` by key, deleting the keys marked ``is_deleted``.

    When the changes are small, the stored rows pass through without a shuffle.
    """
    unchanged = null_safe_join(stored, changes.select(*keys), keys, "left_anti")
    return unchanged.unionByName(
        changes.filter(~F.col("is_deleted")).select(*stored.columns)
    )


def upsert_increments(
    stored: DataFrame,
    increments: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Apply increments to matching keys, insert new keys and leave other rows unchanged.

    Values are summed unless ``aggregates`` specifies ``min`` or ``max`` for their column. When the
    increments are small, unmatched stored rows pass through without a shuffle. Otherwise, finding
    those rows would shuffle them anyway, so both sides are aggregated in one pass.
    Keys must be unique in ``stored``.
    """
    value_cols = [name for name in stored.columns if name not in keys]

    def apply_increments(df: DataFrame) -> DataFrame:
        return (
            df.unionByName(increments.select(*stored.columns))
            .groupBy(*keys)
            .agg(
                *(
                    MERGE_AGGREGATES[aggregates.get(name, "sum")](name).alias(name)
                    for name in value_cols
                )
            )
        )

    increment_keys = increments.select(*keys)
    if not fits_broadcast(increment_keys):
        return apply_increments(stored)
    unchanged, matched = (
        null_safe_join(stored, increment_keys, keys, how) for how in ("anti", "semi")
    )
    return unchanged.unionByName(apply_increments(matched))
