"""URL filtering with explicit allow/block rules, falling back to a model when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path. It is trained
on a small labelled table and generalizes to unwanted hosts that are not on any blocklist.
Classification is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattally.llm.batches import (
    make_arrow_udf,
    flatten_strings,
    offsets_to_parent_indices,
    sanitize_utf8,
    permute_hashes,
)
from chattally.llm.columns import ascii_lower, expand_struct

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)
_NUM_BUCKETS = 2**18


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs with the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_suffix = ascii_lower(F.lit(f".{self.host}"))
        return F.concat(F.lit("."), host).endswith(host_suffix) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per n-gram bucket, followed by the intercept."""

    weights: np.ndarray

    def scores(self, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        """Return the probability that each URL should be blocked."""
        rows, buckets = _extract_ngram_features(hosts, paths)
        return pa.array(_sigmoid(np.bincount(rows, self.weights[buckets], len(hosts))))


def fit_url_model(
    labelled_urls: DataFrame,
    max_rows: int = 50_000,
    l2_penalty: float = 2e-4,
    n_steps: int = 200,
) -> UrlModel:
    """Train on ``url`` and the boolean label ``blocked``, sampling up to ``max_rows`` by hash.

    Rows with nulls are dropped and the rest deduplicated. A URL with both labels is an example of
    each class. With no training rows, every score is 0.5.
    """
    examples = (
        labelled_urls.select("url", F.col("blocked").cast("boolean"))
        .dropna()
        .distinct()
    )
    sample = examples.orderBy(F.xxhash64("url"), "blocked").limit(max_rows)
    sample = _with_host_and_path(sample).toArrow()
    rows, buckets = _extract_ngram_features(
        sample["host"].combine_chunks(), sample["path"].combine_chunks()
    )
    active_buckets, columns = np.unique(buckets, return_inverse=True)
    labels = sample["blocked"].to_numpy(zero_copy_only=False)

    # AdaGrad adapts the step size to both rare and frequent n-grams. The intercept is unpenalized.
    weights = np.zeros(len(active_buckets))
    grad_sq_sum = np.full(len(active_buckets), 1e-4)
    for _ in range(n_steps):
        errors = _sigmoid(np.bincount(rows, weights[columns], len(sample))) - labels
        gradient = np.bincount(columns, errors[rows], len(active_buckets)) / max(
            len(sample), 1
        )
        gradient += l2_penalty * weights * (active_buckets < _NUM_BUCKETS)
        grad_sq_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(grad_sq_sum)
    return UrlModel(
        np.bincount(active_buckets, weights, _NUM_BUCKETS + 1).astype(np.float32)
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path runs from there to the next ``?`` or ``#``. A URL that is null or has no ``://`` is
    classified with an empty host and path. The longest matching rule takes precedence, with ties
    broken by the longer host, then by block over allow. If no rule matches, a page is blocked when
    its score exceeds ``threshold``.

    Returns one row per input row, overwriting columns with those names. URLs are not truncated.
    """
    score_udf = make_arrow_udf(pages.sparkSession, model.scores, "double")
    scored = _with_host_and_path(pages).withColumn(
        "block_score", score_udf("host", "path")
    )
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)

    def build_result(rule: str | None, verdict: str | Column) -> Column:
        return F.struct(
            F.lit(rule).cast("string").alias("rule"), F.lit(verdict).alias("verdict")
        )

    sorted_rules = sorted(
        rules, key=lambda r: (len(str(r)), len(r.host), r.verdict), reverse=True
    )
    host, path = F.col("host"), F.col("path")
    rule_results = [
        F.when(rule.fits(host, path), build_result(str(rule), rule.verdict))
        for rule in sorted_rules
    ]
    return expand_struct(
        scored, F.coalesce(*rule_results, build_result(None, model_verdict))
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    url = sanitize_utf8("url")
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return df.withColumns({"host": ascii_lower(host), "path": path})


def _extract_ngram_features(
    hosts: pa.Array, paths: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and bucket indices of each row's UTF-8 byte n-grams and its intercept.

    Separators are normalized to a space, so a word yields the same features in any position. Host
    and path are hashed with different seeds.
    """
    rows = [np.arange(len(hosts))]
    buckets = [np.full(len(hosts), _NUM_BUCKETS)]
    for seed, part in enumerate((hosts, paths)):
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(part).cast(pa.string()), "", " "
        )
        data, offsets = flatten_strings(
            pc.replace_substring_regex(padded, "[-_./ ]+", " ")
        )
        parent_indices = offsets_to_parent_indices(offsets)
        ngrams = np.ones(len(data), np.uint64)
        for length in range(1, max(_NGRAM_LENGTHS) + 1):
            ngrams = ngrams << 8 | np.roll(data, 1 - length)
            if length in _NGRAM_LENGTHS:
                in_bounds = np.arange(len(data)) + length <= offsets[parent_indices + 1]
                rows.append(parent_indices[in_bounds])
                buckets.append(
                    (permute_hashes(ngrams[in_bounds], seed) % _NUM_BUCKETS).astype(
                        np.int64
                    )
                )
    return np.concatenate(rows), np.concatenate(buckets)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
