"""Topic modelling with probabilistic latent semantic analysis (Hofmann, 1999).

Individual messages are too short to model, so a document is one month of one channel. All words
are hashed into a fixed number of buckets (feature hashing), which bounds document and model size
regardless of vocabulary size. Each training iteration scans every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.functions.text import all_non_empty
from chattally.functions.times import utc_month
from chattally.operators.joins import skew_join
from chattally.operators.words import count_words
from chattally.sources.store import Store
from chattally.workspace import materialize, materialize_with_metrics, ship_library

MODEL_NAME = "topic_model"
_DOCUMENT_KEYS = ["server_id", "channel", "month"]
_TOPIC_SHARES_SCHEMA = (
    "server_id string, channel string, month string, topic_id int, share double"
)
_NUM_TOP_WORDS = 8
# Iterations used to fit a document's mixture with topics held fixed, and the minimum topic share.
_MIX_STEPS, _LEAST_SHARE = 12, 1e-6
_ENTRIES_PER_CHUNK = 20_000


def discover_topics(
    messages: DataFrame,
    stop_words: DataFrame,
    store: Store,
    k: int = 20,
    num_iterations: int = 10,
    num_buckets: int = 2**18,
) -> DataFrame:
    """Fit ``k`` topics and return their ``share`` and ``top_words`` per non-empty document.

    The model (one weight per topic and bucket) is saved to the store. The model is collected and
    broadcast, while the corpus stays distributed.
    """
    spark = store.spark
    valid_df = messages.filter(
        all_non_empty("server_id", "channel") & F.col("sent_at").isNotNull()
    )
    valid_df = valid_df.withColumn("month", utc_month("sent_at"))
    bucket = F.pmod(F.xxhash64("word"), F.lit(num_buckets)).cast("int")
    counts, metrics = materialize_with_metrics(
        count_words(valid_df, stop_words, per=_DOCUMENT_KEYS).withColumn(
            "bucket", bucket
        ),
        entries=F.count("*"),
    )
    if not metrics["entries"]:
        return spark.createDataFrame([], f"{_TOPIC_SHARES_SCHEMA}, top_words string")

    ship_library(spark)
    documents = materialize(
        _build_tfidf_vectors(counts).repartition(spark.sparkContext.defaultParallelism)
    )
    topics = _initialize_topics(documents, k, num_buckets)
    for _ in range(num_iterations):
        topics = _run_em_step(topics, documents)
    _save_model(topics, store)

    topics_bc = spark.sparkContext.broadcast(topics)
    shares = documents.mapInArrow(
        lambda batches: _shares(topics_bc.value, batches), _TOPIC_SHARES_SCHEMA
    )
    shares_with_words = shares.join(
        F.broadcast(_get_top_words(topics, counts)), "topic_id"
    )
    return shares_with_words.select(*_DOCUMENT_KEYS, "topic_id", "share", "top_words")


def _build_tfidf_vectors(counts: DataFrame) -> DataFrame:
    """Build a sparse TF-IDF vector per document, as parallel ``buckets`` and ``weights`` arrays.

    IDF weighting keeps common words from dominating every topic. All weights are non-zero.
    """
    term_freqs = counts.groupBy(*_DOCUMENT_KEYS, "bucket").agg(
        F.sum("count").alias("uses")
    )
    doc_freqs = term_freqs.groupBy("bucket").agg(F.count("*").alias("spread"))
    num_documents = counts.select(*_DOCUMENT_KEYS).distinct().count()
    tfidf = (F.col("uses") * F.log((num_documents + 1) / F.col("spread"))).cast("float")
    entries = F.sort_array(F.collect_list(F.struct("bucket", tfidf.alias("weight"))))
    by_document = skew_join(term_freqs, doc_freqs, ["bucket"]).groupBy(*_DOCUMENT_KEYS)
    return by_document.agg(
        entries["bucket"].alias("buckets"), entries["weight"].alias("weights")
    )


def _initialize_topics(documents: DataFrame, k: int, num_buckets: int) -> np.ndarray:
    """Initialize each topic from random noise plus the top-weighted buckets of a seed document.

    Each seed is a large document chosen for low overlap with the previous topics. Purely random
    initialization duplicates large topics and misses small ones.
    """
    top_entries = F.slice(
        F.sort_array(F.arrays_zip("weights", "buckets"), asc=False), 1, 256
    )
    largest_docs = documents.orderBy(F.size("buckets").desc(), *_DOCUMENT_KEYS).limit(
        20 * k
    )
    candidates = largest_docs.select(
        top_entries["buckets"], top_entries["weights"]
    ).collect()
    topics = np.random.default_rng(0).uniform(0.5, 1.5, (num_buckets, k)) / num_buckets
    coverage = np.zeros(num_buckets)
    for topic in range(k):
        buckets, weights = min(
            candidates, key=lambda row: np.average(coverage[row[0]], weights=row[1])
        )
        topics[buckets, topic] += np.divide(weights, sum(weights))
        coverage += np.sqrt(topics[:, topic])
    return topics.astype(np.float32)


def _run_em_step(topics: np.ndarray, documents: DataFrame) -> np.ndarray:
    """Run one expectation-maximization step, pre-aggregating per partition before the shuffle."""
    topics_bc = documents.sparkSession.sparkContext.broadcast(topics)
    topic_cols = [f"topic_{topic}" for topic in range(topics.shape[1])]

    def sum_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(topics_bc.value.shape[::-1])
        for _, _, buckets, expected_counts in _fit_topic_mixtures(
            topics_bc.value, batches
        ):
            for topic_totals, topic_counts in zip(
                totals, expected_counts.T.astype(float)
            ):
                np.add.at(topic_totals, buckets, topic_counts)
        nonzero_buckets = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [nonzero_buckets, *totals[:, nonzero_buckets]], ["bucket", *topic_cols]
        )

    schema = ", ".join(["bucket long", *(f"{name} double" for name in topic_cols)])
    sums = (
        documents.mapInArrow(sum_expected_counts, schema)
        .groupBy("bucket")
        .sum(*topic_cols)
        .toArrow()
    )
    topics_bc.destroy()
    updated_topics = np.zeros_like(topics)
    updated_topics[sums["bucket"].to_numpy()] = np.column_stack(sums.columns[1:]) + 0.01
    return updated_topics / updated_topics.sum(axis=0)


def _fit_topic_mixtures(
    topics: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Fit document topic mixtures in chunks. For each chunk, yield the document rows, their
    mixtures, and the bucket and expected per-topic counts of each sparse vector entry.
    """
    for batch in batches:
        sizes = batch["buckets"].value_lengths().to_numpy()
        chunk_starts = np.flatnonzero(
            np.diff(np.cumsum(sizes) // _ENTRIES_PER_CHUNK, prepend=-1)
        )
        for chunk_start, lengths in zip(
            chunk_starts, np.split(sizes, chunk_starts[1:])
        ):
            rows, offsets = (
                batch.slice(chunk_start, len(lengths)),
                np.cumsum(lengths) - lengths,
            )
            buckets, weights = (
                rows[name].flatten().to_numpy() for name in ("buckets", "weights")
            )
            likelihoods = topics[buckets]
            mixtures = np.ones((len(rows), topics.shape[1]), np.float32)
            for _ in range(_MIX_STEPS):
                expected_counts = likelihoods * np.repeat(mixtures, lengths, axis=0)
                expected_counts *= (weights / expected_counts.sum(axis=1))[:, None]
                mixtures = np.add.reduceat(expected_counts, offsets)
                mixtures = mixtures / mixtures.sum(axis=1, keepdims=True) + _LEAST_SHARE
            yield rows, mixtures.astype(float), buckets, expected_counts


def _shares(
    topics: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, mixtures, _, _ in _fit_topic_mixtures(topics, batches):
        row_indices, topic_ids = np.indices(mixtures.shape, np.int32).reshape(2, -1)
        shares = (mixtures / mixtures.sum(axis=1, keepdims=True)).ravel()
        columns = [
            *rows.select(_DOCUMENT_KEYS).take(row_indices).columns,
            topic_ids,
            shares,
        ]
        yield pa.record_batch(columns, [*_DOCUMENT_KEYS, "topic_id", "share"])


def _save_model(topics: np.ndarray, store: Store) -> None:
    nonzero_buckets = np.flatnonzero(topics.any(axis=1))
    weights = {
        f"topic_{topic}": values
        for topic, values in enumerate(topics[nonzero_buckets].T)
    }
    model = store.spark.createDataFrame(
        pa.table({"bucket": nonzero_buckets, **weights})
    )
    model.write.parquet(store.new_model_path(MODEL_NAME))


def _get_top_words(topics: np.ndarray, counts: DataFrame) -> DataFrame:
    """Return each topic's top words: the most frequent word in each of its top buckets.

    Buckets are ranked by both their probability in the topic and their exclusivity to it.
    """
    relevance = topics * (topics / (topics.sum(axis=1, keepdims=True) + 1e-30))
    top_buckets = np.argsort(-relevance, axis=0)[:_NUM_TOP_WORDS]
    ranks, topic_ids = np.indices(top_buckets.shape, np.int32).reshape(2, -1)
    bucket_lookup = pa.table(
        {"topic_id": topic_ids, "place": ranks, "bucket": top_buckets.ravel()}
    )
    return (
        counts.join(
            F.broadcast(counts.sparkSession.createDataFrame(bucket_lookup)), "bucket"
        )
        .groupBy("topic_id", "place", "word")
        .agg(F.sum("count").alias("uses"))
        .groupBy("topic_id", "place")
        .agg(F.max(F.struct("uses", "word"))["word"].alias("word"))
        .groupBy("topic_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
                "words"
            )
        )
        .select("topic_id", F.array_join("words", " ").alias("top_words"))
    )
