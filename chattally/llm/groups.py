"""Join group aggregates back to their rows when the keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally.sources.files import Folder
from chattally.workspace import materialize, session_settings, temporary_folder

ROWS_PER_SALT = 256
MAX_SALTS = 4096
# Only the largest groups are salted. Any group past this limit holds under 0.01% of the rows.
MAX_SALTED_GROUPS = 10_000


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a shared temporary folder for a job's intermediate results, deleting it on exit.

    Steps inside the block materialize their results as tables, so each step's shuffle files are
    cleaned up as soon as it finishes.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with temporary_folder(spark) as folder, session_settings(spark, cleanup_conf):
        yield folder


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: str,
    work_dir: Folder,
    least: int = 1,
    **aggregations: Column,
) -> DataFrame:
    """Add ``group_size`` and ``aggregations`` per ``key``, dropping groups smaller than ``least``.

    Equivalent to a window partitioned by the key, but avoids collecting a hot key in one task.
    Each task computes partial aggregates first, and the largest groups are salted on ``salt_by``
    for the join back. ``df`` is scanned twice. Rows with a null key are dropped.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    groups = df.groupBy(key).agg(F.count("*").alias("group_size"), *agg_exprs)
    groups = materialize(groups.filter(F.col("group_size") >= least), work_dir)
    return salted_join(df, groups, key, salt_by, sizes=groups)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    sizes: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join on ``key``, salting hot keys with a hash of ``salt_by`` to spread them across tasks.

    ``sizes`` provides the ``group_size`` of each key in ``df``.
    """
    hot_keys = (
        sizes.filter(F.col("group_size") > ROWS_PER_SALT)
        .orderBy(F.desc("group_size"), key)
        .limit(MAX_SALTED_GROUPS)
        .select(key, F.ceil(F.col("group_size") / ROWS_PER_SALT).alias("salt"))
    )
    num_salts = F.least(F.coalesce("salt", F.lit(1)), F.lit(MAX_SALTS))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(F.broadcast(hot_keys), key, "left").withColumn("salt", salt)

    salted_df = add_salt(df, F.pmod(F.xxhash64(salt_by), num_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_lookup, [key, "salt"], how).drop("salt")
