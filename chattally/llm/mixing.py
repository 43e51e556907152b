"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Weighting each dimension independently misses the targets because the dimensions are correlated.
Iterative proportional fitting, or raking (Deming and Stephan, 1940), rescales the token total of
each combination of values (a *cell*) to one dimension's targets at a time until convergence. Each
document is then sampled with its cell's probability. Small cell tables are fitted in memory and
broadcast to avoid shuffling the documents. Large ones are fitted as DataFrames using the same
algorithm and joined to the documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattally.llm.batches import make_arrow_udf
from chattally.llm.columns import unique_column_name, expand_struct
from chattally.llm.groups import salted_join, working_folder
from chattally.llm.words import Words
from chattally.operators.joins import skew_join
from chattally.sources.files import Folder
from chattally.workspace import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

# Catch-all key for values not listed in a dimension's targets, including null.
OTHERS = None
Shares = Mapping[str | None, float]

DEFAULT_TEMPERING_EXPONENTS = {"source": 0.5, "lang": 0.7, "topic": 0.7}
_TOPIC_WORD_BYTES = 6
# Maximum number of cells or targets to fit in memory. Does not affect the result.
_IN_MEMORY_ROWS = 100_000
_LEAST_TOKENS = 1e-9
_GREATEST_RATE = 1e12
_SETTLED = 1e-10


@dataclass(frozen=True)
class Mixture:
    """Per-cell document sampling probabilities.

    A document's ``cell`` is the array of its dimension values. The corpus has ``n_cells`` cells.
    ``probabilities`` has the columns ``cell``, ``group_size`` (document count) and ``chance``.

    ``shortfall`` is the maximum absolute difference between an expected share and its target. It
    is close to zero unless the corpus cannot meet the targets without repeating documents.
    """

    cell: Column
    probabilities: DataFrame
    n_cells: int
    shortfall: float

    def draw(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Add the sampling ``probability`` and a ``selected`` flag to ``documents``.

        Sampling uses a hash of ``doc_id`` and the seed, so a retried task selects the same rows.
        Rows with the same id, including null, get the same random value. Cells not seen during
        calibration have probability 0. Existing columns with the same names are overwritten.
        """
        temp_col = unique_column_name(documents, "chance")
        cell_probs = self.probabilities.drop("group_size")
        rows = documents.select(
            F.struct("*").alias("document"), "doc_id", self.cell.alias("cell")
        )
        if self.n_cells <= _IN_MEMORY_ROWS:
            rows = rows.join(F.broadcast(cell_probs), "cell", "left")
        else:
            rows = salted_join(
                rows, cell_probs, "cell", "doc_id", self.probabilities, "left"
            )
        random_value = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2**53
        )
        return (
            rows.select("document.*", F.col("chance").alias(temp_col))
            .withColumn("probability", F.coalesce(temp_col, F.lit(0.0)))
            .withColumn("selected", random_value < F.col("probability"))
            .drop(temp_col)
        )


def with_tokens_and_topic(documents: DataFrame, topics: int = 8) -> DataFrame:
    """Add ``n_tokens`` and ``topic`` columns to a corpus that lacks them.

    Tokens are the words of the full ``text``. Words are hashed into ``topics`` buckets, and a
    text's topic is the most frequent bucket among its long words, with ties going to the lowest.
    Texts dominated by the same words therefore get the same topic. The topic is null if the text
    is null or has no long words. Existing columns with the same names are overwritten.
    """
    compute_stats = partial(_compute_tokens_and_topics, topics)
    stats_udf = make_arrow_udf(
        documents.sparkSession, compute_stats, "n_tokens long, topic long"
    )
    return expand_struct(documents, stats_udf("text"))


def build_tempered_mixture(
    documents: DataFrame,
    exponents: Mapping[str, float] = DEFAULT_TEMPERING_EXPONENTS,
    token_share: float = 0.5,
) -> Mixture:
    """Build a mixture that upweights rare values in each dimension; see ``tempered_shares``."""
    targets = {
        name: tempered_shares(documents, name, power)
        for name, power in exponents.items()
    }
    return calibrate(documents, targets, token_share)


def tempered_shares(documents: DataFrame, dimension: str, exponent: float) -> DataFrame:
    """Compute ``weight`` as ``sum(n_tokens) ** exponent`` for each ``value`` that has tokens.

    An exponent of 1 preserves the distribution and 0 makes it uniform. Null is a regular value.
    """
    value = F.col(dimension).cast("string").alias("value")
    totals = documents.groupBy(value).agg(_sum_tokens()).filter("tokens > 0")
    return totals.select("value", F.pow("tokens", F.lit(exponent)).alias("weight"))


def calibrate(
    documents: DataFrame,
    targets: Mapping[str, Shares | DataFrame],
    token_share: float,
    max_sweeps: int = 1000,
) -> Mixture:
    """Fit probabilities that sample ``token_share`` of all ``n_tokens`` in the target proportions.

    ``targets`` maps each dimension column to the weights of its values, compared as strings.
    Weights need not sum to 1. In a mapping, unlisted values share the ``OTHERS`` weight if present
    and are otherwise excluded. In a DataFrame of ``value`` and ``weight``, which can be any size,
    unlisted values are always excluded.

    Sampling is without replacement. A value with too few tokens is included in full, and its
    deficit is redistributed proportionally across the other values. Null and negative token counts
    are treated as 0, duplicate rows all count, and empty input produces a mixture with no cells.
    """
    if not 0 < token_share <= 1:
        raise ValueError("the token share must be above 0 and at most 1")
    spark = documents.sparkSession
    cell = _cell_key(targets)
    count = F.count("*")
    with working_folder(spark) as work_dir:
        weights, weight_metrics = materialize_with_metrics(
            _build_target_weights(spark, targets),
            work_dir,
            size=count,
            negative=F.count_if(F.col("weight") < 0),
        )
        if weight_metrics["negative"]:
            raise ValueError("no weight may be negative")
        cells = documents.groupBy(cell.alias("cell")).agg(
            count.alias("group_size"), _sum_tokens()
        )
        cells, cell_metrics = materialize_with_metrics(
            cells, work_dir, size=count, tokens=F.sum("tokens")
        )
        budget = token_share * (cell_metrics["tokens"] or 0)
        if max(cell_metrics["size"], weight_metrics["size"]) <= _IN_MEMORY_ROWS:
            fitted, shortfall = _fit_in_memory(
                cells, weights, len(targets), budget, max_sweeps
            )
        else:
            fitted, shortfall = _fit_distributed(
                cells, weights, len(targets), budget, max_sweeps, work_dir
            )
        return Mixture(cell, materialize(fitted), cell_metrics["size"], shortfall)


def _fit_in_memory(
    cells: DataFrame, weights: DataFrame, n_dims: int, budget: float, max_sweeps: int
) -> tuple[DataFrame, float]:
    """Fit on the driver. Return the cells with a ``chance`` column, and the shortfall."""
    table = cells.toArrow()
    table = table.take(
        pc.sort_indices(pa.array(map(repr, table["cell"].to_pylist()), pa.string()))
    )
    keys = table["cell"].to_pylist()
    tokens = table["tokens"].to_numpy()
    weight_rows = sorted(weights.toArrow().to_pylist(), key=repr)
    value_codes = []
    target_weights = []
    for dim in range(n_dims):
        dim_weights = {
            row["value"][0]: row["weight"]
            for row in weight_rows
            if row["dimension"] == dim
        }
        value_to_code = {value: code for code, value in enumerate(dim_weights, 1)}
        value_codes.append(
            np.array([value_to_code.get(key[dim], 0) for key in keys], np.int64)
        )
        target_weights.append(np.array([0, *dim_weights.values()], float))
    probabilities = _rake(tokens, value_codes, target_weights, budget, max_sweeps)

    expected_tokens = probabilities * tokens
    errors = [
        np.abs(
            _normalize(np.bincount(codes, expected_tokens, len(dim_weights)))
            - _normalize(dim_weights)
        ).max()
        for codes, dim_weights in zip(value_codes, target_weights)
    ]
    fitted = table.drop_columns("tokens").append_column(
        "chance", pa.array(probabilities)
    )
    return cells.sparkSession.createDataFrame(fitted), float(max(errors))


def _fit_distributed(
    cells: DataFrame,
    weights: DataFrame,
    n_dims: int,
    budget: float,
    max_sweeps: int,
    work_dir: Folder,
) -> tuple[DataFrame, float]:
    """Fit like ``_fit_in_memory``, but collect only global aggregates to the driver."""
    values = [F.slice("cell", dim + 1, 1).alias("value") for dim in range(n_dims)]
    target_weights = [
        weights.filter(F.col("dimension") == dim).drop("dimension")
        for dim in range(n_dims)
    ]
    eligible = cells
    for value, dim_weights in zip(values, target_weights):
        matched = eligible.select("*", value).join(
            dim_weights.filter("weight > 0"), "value", "left_semi"
        )
        eligible = materialize(matched.drop("value"), work_dir)
    target_totals = []
    for value, dim_weights in zip(values, target_weights):
        available = eligible.groupBy(value).agg(F.sum("tokens").alias("available"))
        target_totals.append(
            _allocate_budget_distributed(
                materialize(available.join(dim_weights, "value"), work_dir), budget
            )
        )
    initial_cells = eligible.withColumn(
        "rate", F.lit(budget / (_total(cells, "tokens") or 1))
    )
    fitted = _rake_distributed(initial_cells, values, target_totals, max_sweeps)

    expected_tokens = F.col("chance") * F.col("tokens")
    total_expected = _total(fitted, expected_tokens) or 1
    errors = []
    for value, dim_weights in zip(values, target_weights):
        negated_targets = dim_weights.select(
            "value", -F.col("weight") / (_total(dim_weights, "weight") or 1)
        )
        shares = fitted.select(
            value, (expected_tokens / total_expected).alias("share")
        ).union(negated_targets)
        share_errors = shares.groupBy("value").agg(F.abs(F.sum("share")).alias("gap"))
        errors.append(share_errors.agg(F.max("gap")).first()[0] or 0.0)
    return fitted.select("cell", "group_size", "chance"), max(errors)


def _rake_distributed(
    cells: DataFrame,
    values: Sequence[Column],
    target_totals: Sequence[DataFrame],
    max_sweeps: int,
) -> DataFrame:
    """Run the ``_rake`` iterations in Spark to compute ``chance`` from each initial ``rate``."""
    checkpointer = IterationCheckpointer(cells.sparkSession)
    probability = F.least("rate", F.lit(1.0))
    expected = F.col("expected")
    max_delta = F.max(F.abs(probability - F.col("before")))
    factor = F.when(expected > _LEAST_TOKENS, F.col("goal") / expected).otherwise(1.0)
    rate = F.least(F.col("rate") * factor, F.lit(_GREATEST_RATE))
    for _ in range(max_sweeps):
        cells = cells.withColumn("before", probability)
        for value, target in zip(values, target_totals):
            totals = cells.groupBy(value).agg(
                F.sum(probability * F.col("tokens")).alias("expected")
            )
            joined = skew_join(
                cells.select("*", value), totals.join(target, "value"), ["value"]
            )
            scaled = joined.withColumn("rate", rate).select(cells.columns)
            cells, metrics = checkpointer.save(scaled, moved=max_delta)
        if (metrics["moved"] or 0) <= _SETTLED:
            break
    return cells.withColumn("chance", probability)


def _allocate_budget_distributed(values: DataFrame, budget: float) -> DataFrame:
    """Compute each value's ``goal`` from ``weight`` and ``available``; see ``_allocate_budget``."""
    weight = F.col("weight")
    available = F.col("available")
    tokens_per_weight, prev_n_exhausted = 0.0, -1
    while True:
        is_exhausted = available <= weight * tokens_per_weight
        n_exhausted, allocated, remaining_weight = values.agg(
            F.count_if(is_exhausted),
            F.sum(F.when(is_exhausted, available)),
            F.sum(F.when(~is_exhausted, weight)),
        ).first()
        if n_exhausted <= prev_n_exhausted or not remaining_weight:
            return values.select(
                "value", F.least(available, weight * tokens_per_weight).alias("goal")
            )
        tokens_per_weight = (budget - (allocated or 0)) / remaining_weight
        prev_n_exhausted = n_exhausted


def _rake(
    tokens: np.ndarray, value_codes: list, weights: list, budget: float, max_sweeps: int
) -> np.ndarray:
    """Fit each cell's probability as a product of one factor per dimension, capped at 1."""
    rates = np.all(
        [dim_weights[codes] > 0 for codes, dim_weights in zip(value_codes, weights)],
        axis=0,
    ).astype(float)
    target_totals = [
        _allocate_budget(
            dim_weights, np.bincount(codes, tokens * rates, len(dim_weights)), budget
        )
        for codes, dim_weights in zip(value_codes, weights)
    ]
    rates *= budget / max(tokens.sum(), 1)
    for _ in range(max_sweeps):
        prev_probabilities = np.minimum(rates, 1)
        for codes, target in zip(value_codes, target_totals):
            expected = np.bincount(codes, np.minimum(rates, 1) * tokens, len(target))
            has_tokens = expected > _LEAST_TOKENS
            factors = np.divide(
                target, expected, out=np.ones(len(target)), where=has_tokens
            )
            rates = np.minimum(rates * factors[codes], _GREATEST_RATE)
        if np.allclose(np.minimum(rates, 1), prev_probabilities, rtol=0, atol=_SETTLED):
            break
    return np.minimum(rates, 1)


def _allocate_budget(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate ``budget`` in proportion to ``weights``, capping each value at ``available``."""
    is_exhausted = available == 0
    while True:
        remaining = budget - available[is_exhausted].sum()
        allocation = np.where(
            is_exhausted, available, remaining * _normalize(weights * ~is_exhausted)
        )
        if (allocation <= available).all():
            return allocation
        is_exhausted |= allocation > available


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / (values.sum() or 1)


def _total(rows: DataFrame, column: Column | str) -> float:
    return rows.agg(F.sum(column)).first()[0] or 0


def _build_target_weights(
    spark: SparkSession, targets: Mapping[str, Shares | DataFrame]
) -> DataFrame:
    """Combine all target weights into one DataFrame keyed by ``dimension`` index and ``value``.

    Each ``value`` is wrapped in a single-element array to make joins null-safe.
    """
    weight_dfs = []
    for dimension, shares in enumerate(targets.values()):
        if isinstance(shares, Mapping):
            names = pa.array(
                [name if name is OTHERS else str(name) for name in shares], "string"
            )
            table = pa.table(
                {"value": names, "weight": pa.array(shares.values(), pa.float64())}
            )
            shares = spark.createDataFrame(table)
        value = F.array(F.col("value").cast("string").cast("binary")).alias("value")
        weight_dfs.append(
            shares.select(F.lit(dimension).alias("dimension"), value, "weight")
        )
    weight = F.zeroifnull(F.sum("weight")).cast("double").alias("weight")
    return reduce(DataFrame.union, weight_dfs).groupBy("dimension", "value").agg(weight)


def _cell_key(targets: Mapping[str, Shares | DataFrame]) -> Column:
    """Build an array of dimension values, using ``OTHERS`` for values missing from a mapping.

    Values are stored as binary because they may not be valid UTF-8.
    """
    values = []
    for dimension, shares in targets.items():
        value = F.col(dimension).cast("string")
        if isinstance(shares, Mapping):
            value = F.when(
                value.isin([str(name) for name in shares if name is not OTHERS]), value
            )
        values.append(value.cast("binary"))
    return F.array(*values)


def _sum_tokens() -> Column:
    return F.sum(F.greatest(F.col("n_tokens").cast("long"), F.lit(0))).alias("tokens")


def _compute_tokens_and_topics(topics: int, texts: pa.Array) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    is_long = words.ends - words.starts >= _TOPIC_WORD_BYTES
    flat_indices = words.texts[is_long] * topics + (
        words.hashes[is_long] % topics
    ).astype(np.int64)
    topic_counts = np.bincount(flat_indices, minlength=len(texts) * topics).reshape(
        -1, topics
    )
    topic_ids = pa.array(topic_counts.argmax(axis=1), mask=~topic_counts.any(axis=1))
    return pa.StructArray.from_arrays(
        [np.diff(words.offsets), topic_ids], ["n_tokens", "topic"]
    )
