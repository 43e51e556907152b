"""A quality classifier trained on pairwise document preferences.

In the Bradley-Terry model, each document has a *strength*, and the log-odds that one is preferred
to another equal the difference in their strengths. Here, strength is a linear function of text
features, fitted with logistic loss on pairwise feature differences. Strengths only define a
ranking, so documents are rejected if they fall below a corpus-wide strength quantile.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally.llm.batches import (
    make_arrow_udf,
    unflatten_lists,
    split_by_offsets,
    flatten_lists,
)
from chattally.llm.words import Words
from chattally.workspace import materialize

# Score of a document whose strength equals the threshold.
PASSING_SCORE = 0.3

# Byte classes whose relative frequencies are features. All other bytes form one extra class.
_BYTE_CLASSES = [string.ascii_uppercase, string.digits, " ", "\n", *string.punctuation]
_BYTE_TO_CLASS = np.array(
    [
        next((k for k, chars in enumerate(_BYTE_CLASSES, 1) if chr(b) in chars), 0)
        for b in range(256)
    ],
    np.uint8,
)
_WORD_LENGTH_BINS = 12
_WORD_BUCKETS = 256
# The strength histogram uses bins of this width and clips values to [-limit, limit].
_BIN_WIDTH, _STRENGTH_LIMIT = 1 / 256, 128


@dataclass(frozen=True)
class Ranker:
    """A fitted linear ranking model. A document's strength depends only on its text."""

    centre: np.ndarray | float = 0.0
    weights: np.ndarray | float = 0.0

    def strength(self, spark: SparkSession) -> Column:
        """Return the strength of the full ``text``. Null is treated as an empty string."""

        def compute_strengths(texts: pa.Array) -> pa.Array:
            return pa.array(
                ((extract_text_features(texts) - self.centre) * self.weights).sum(
                    axis=1
                )
            )

        return make_arrow_udf(spark, compute_strengths, "double")("text")


@dataclass(frozen=True)
class QualityClassifier:
    """A ranker and the minimum strength a document needs to pass."""

    ranker: Ranker
    threshold: float

    def classify(self, documents: DataFrame) -> DataFrame:
        """Add ``strength``, ``score`` and ``predicted`` to ``documents`` in a single pass."""
        strength = self.ranker.strength(documents.sparkSession)
        return self.judge(documents.withColumn("strength", strength))

    def judge(self, ranked: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 for a pass) based on the ``strength`` column.

        The score is the probability of being preferred to a fixed baseline, chosen so that a
        document at the threshold scores ``PASSING_SCORE``. Identical texts get identical scores.
        The row count is preserved, and existing columns with the same names are overwritten.
        """
        baseline = self.threshold + math.log(1 / PASSING_SCORE - 1)
        scored = ranked.withColumn(
            "score", 1 / (1 + F.exp(baseline - F.col("strength")))
        )
        return scored.withColumn(
            "predicted", (F.col("score") >= PASSING_SCORE).cast("int")
        )


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_labelled: int = 8000,
) -> tuple[QualityClassifier, DataFrame]:
    """Train a classifier and return it with the ``strength`` of each ``doc_id``.

    ``labels`` has the columns ``doc_id`` and ``quality`` (0 or 1). The ranker is trained on at most
    ``max_labelled`` documents. The threshold is the ``reject_share`` quantile over all documents,
    defaulting to the quantile with the fewest misclassifications. Null labels and labels with no
    matching document are ignored. If there are no labels, every document passes.
    """
    spark = documents.sparkSession
    labels = labels.select("doc_id", "quality").dropna().distinct()
    ranker = fit_ranker(documents, build_preference_pairs(labels, max_labelled))
    ranked = materialize(
        documents.select("doc_id", ranker.strength(spark).alias("strength"))
    )
    histogram = StrengthHistogram(ranked, labels)
    share = histogram.best_reject_share() if reject_share is None else reject_share
    return QualityClassifier(ranker, histogram.quantile(share)), ranked


def build_preference_pairs(
    labels: DataFrame, max_labelled: int, pairs_per_doc: int = 8
) -> DataFrame:
    """Build pairs of a ``winner_id`` with ``quality`` 1 and a ``loser_id`` with ``quality`` 0.

    Up to half of ``max_labelled`` documents are sampled from each class by hash. Each document in
    the larger class is paired with up to ``pairs_per_doc`` documents from the other.
    """
    positives, negatives = (
        labels.filter(F.col("quality") == quality)
        .select(F.col("doc_id").cast("long"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labelled // 2)
        .toArrow()["doc_id"]
        .to_numpy()
        for quality in (1, 0)
    )
    n_shifts = min(pairs_per_doc, len(positives), len(negatives))
    indices, shifts = np.indices(
        (max(len(positives), len(negatives)), n_shifts)
    ).reshape(2, -1)
    winners = positives.take(indices, mode="wrap")
    losers = negatives.take(indices + shifts, mode="wrap")
    return labels.sparkSession.createDataFrame(
        pa.table({"winner_id": winners, "loser_id": losers})
    )


def fit_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 32_000,
    l2_penalty: float = 1e-4,
) -> Ranker:
    """Fit a ranker on up to ``max_pairs`` (``winner_id``, ``loser_id``) rows, sampled by hash.

    Duplicate pairs all count, and contradictory pairs are allowed. Pairs with a null or unknown id
    are ignored. If documents share an id, the lexicographically greatest text is used. If there
    are no pairs, all strengths are 0.
    """
    id_cols = [F.col(name).cast("long") for name in ("winner_id", "loser_id")]
    sample = (
        preferences.select(*id_cols)
        .dropna()
        .orderBy(F.xxhash64(*id_cols))
        .limit(max_pairs)
    )
    pairs = np.array(sample.collect(), np.int64).reshape(-1, 2)
    ids, features = _collect_features(documents, np.unique(pairs))
    winners, losers = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)]).T
    if not len(winners):
        return Ranker()

    # Leave the small word bucket features unscaled so that they are regularized most strongly.
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.02)
    scale[-_WORD_BUCKETS:] = 1
    standardized = (features - mean) / scale
    return Ranker(
        mean, _minimize_pairwise_loss(standardized, winners, losers, l2_penalty) / scale
    )


class StrengthHistogram:
    """A histogram of all document strengths, with labels aggregated per bin."""

    def __init__(self, ranked: DataFrame, labels: DataFrame):
        signed_labels = labels.groupBy("doc_id").agg(
            F.sum(2 * F.col("quality") - 1).alias("vote")
        )
        clipped = F.greatest(
            F.least("strength", F.lit(_STRENGTH_LIMIT)), F.lit(-_STRENGTH_LIMIT)
        )
        histogram = (
            ranked.join(signed_labels, "doc_id", "left")
            .groupBy(F.floor(clipped / _BIN_WIDTH))
            .agg(F.count("*"), F.coalesce(F.sum("vote"), F.lit(0)))
        )
        bins, counts, label_sums = (
            np.array(sorted(histogram.collect())).reshape(-1, 3).T
        )
        lows = bins * _BIN_WIDTH
        highs = (bins + 1) * _BIN_WIDTH
        self._cuts = np.concatenate(
            (lows[:1] - 1, (highs[:-1] + lows[1:]) / 2, highs[-1:] + 1)
        )
        self._cuts[self._cuts < -_STRENGTH_LIMIT] = -np.inf
        self._cuts[self._cuts > _STRENGTH_LIMIT] = np.inf
        self._gaps = np.concatenate(([0], np.diff(bins), [0]))
        self._shares = np.cumsum([0, *counts]) / max(counts.sum(), 1)
        self._errors = np.cumsum([0, *label_sums])

    def quantile(self, share: float) -> float:
        """Return the threshold closest to the ``share`` quantile, without splitting ties."""
        return (
            float(self._cuts[np.abs(self._shares - share).argmin()])
            if len(self._cuts)
            else -1.0
        )

    def best_reject_share(self) -> float:
        """Return the reject share with the fewest misclassifications; the widest gap wins ties."""
        best = np.flatnonzero(self._errors == self._errors.min())
        return float(self._shares[best[self._gaps[best].argmax()]])


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: log word count, repetition ratios, and square roots of the
    relative frequencies of each byte class, word length and word hash bucket."""
    words, n_texts = Words(texts), len(texts)
    n_words = np.diff(words.offsets)

    def compute_sqrt_frequencies(
        bins: np.ndarray, offsets: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.array(
            [
                np.bincount(text_bins, minlength=n_bins)
                for text_bins in split_by_offsets(bins, offsets)
            ]
        )
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    def compute_repetition_ratio(keys: np.ndarray) -> np.ndarray:
        is_repeat = (keys[1:] == keys[:-1]) & (words.remaining[:-1] > 1)
        return np.bincount(words.texts[1:][is_repeat], minlength=n_texts) / np.maximum(
            n_words, 1
        )

    def sort_within_texts(hashes: np.ndarray) -> np.ndarray:
        return np.sort(words.texts.astype(np.uint64) << 40 | hashes >> 24)

    length_bins = np.minimum(words.ends - words.starts, _WORD_LENGTH_BINS) - 1
    buckets = (words.hashes % _WORD_BUCKETS).astype(np.int64)
    return np.column_stack(
        [
            np.log1p(n_words),
            compute_repetition_ratio(words.hashes),
            compute_repetition_ratio(sort_within_texts(words.hashes)),
            compute_repetition_ratio(sort_within_texts(words.window_hashes(3))),
            compute_sqrt_frequencies(
                _BYTE_TO_CLASS[words.data], words.byte_offsets, len(_BYTE_CLASSES) + 1
            ),
            compute_sqrt_frequencies(length_bins, words.offsets, _WORD_LENGTH_BINS),
            compute_sqrt_frequencies(buckets, words.offsets, _WORD_BUCKETS),
        ]
    )


def _collect_features(
    documents: DataFrame, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ``ids`` found in ``documents`` and their features, in ascending id order."""

    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts).astype(np.float32)
        return unflatten_lists(
            features.ravel(), features.shape[1] * np.arange(len(texts) + 1)
        )

    spark = documents.sparkSession
    ids_df = F.broadcast(spark.createDataFrame(pa.table({"doc_id": ids})))
    table = (
        documents.join(ids_df, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
        .select(
            "doc_id",
            make_arrow_udf(spark, extract_feature_lists, "array<float>")("text"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    values, _ = flatten_lists(table[1].combine_chunks())
    return table["doc_id"].to_numpy(), values.astype(float).reshape(
        max(len(table), 1), -1
    )


def _minimize_pairwise_loss(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Minimize the mean pairwise logistic loss with L2 regularization using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        gradient = l2_penalty * weights
        hessian = l2_penalty * np.eye(len(weights))
        for batch in np.array_split(np.arange(len(winners)), len(winners) // 4096 + 1):
            differences = features[winners[batch]] - features[losers[batch]]
            error_probs = (1 - np.tanh(differences @ weights / 2)) / 2
            gradient -= error_probs @ differences / len(winners)
            differences *= np.sqrt(error_probs * (1 - error_probs) / len(winners))[
                :, None
            ]
            hessian += differences.T @ differences
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if step @ gradient < 1e-8:
            break
    return weights
