"""Convert raw documents to token ids: filter, deduplicate documents and passages, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder, and processes the
full output of the previous stage. All but the last return the columns of ``documents``, so extra
columns in ``docs`` are dropped. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally.llm import mixing
from chattally.llm.bpe import BytePairCodec, read_ranks
from chattally.llm.corpus import read_table, get_tokenizer_path, read_training_labels
from chattally.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from chattally.llm.quality_ranker import train_classifier
from chattally.llm.substring_dedup import remove_repeated_spans
from chattally.workspace import IterationCheckpointer, materialize, temporary_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null text is treated as empty."""
    classifier, _ = train_classifier(docs, read_training_labels(spark, sf_dir))
    return classifier.classify(docs).filter("predicted = 1").select(COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group.

    Rows with no id or no words are always kept.
    """
    return drop_near_duplicates(
        docs.select(COLUMNS), SimilarityConfig(words=5, percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages, and drop documents that become empty as a result."""
    deduplicated_df = remove_repeated_spans(docs.select(COLUMNS))
    is_modified = F.col("n_removed_sentences") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    filtered_df = deduplicated_df.filter(~is_modified | (F.col("text") != ""))
    return filtered_df.withColumn("n_chars", n_chars).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to half of the tokens, rebalancing across source, language and topic.

    Null is treated as a category of its own.
    """
    annotated_df = mixing.with_tokens_and_topic(docs.select(COLUMNS))
    with temporary_folder(spark) as folder:
        mixture = mixing.build_tempered_mixture(
            materialize(annotated_df.drop("text"), folder)
        )
    return mixture.draw(annotated_df).filter("selected").select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token ids. Null or empty text produces no tokens."""
    codec = BytePairCodec(
        spark, read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return codec.encode(docs).select("doc_id", "lang", "source", n_tokens, "token_ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is checkpointed to the shared folder,
    so losing an executor never causes an earlier stage to be recomputed."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        docs, _ = checkpointer.save(stage(spark, docs, sf_dir))
    return docs
