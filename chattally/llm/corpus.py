"""Read a corpus: a folder of Parquet tables for documents, labels, pages and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema.

    The embeddings schema is inferred instead, to preserve the stored precision.
    """
    reader = spark.read if name == "embeddings" else spark.read.schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are for evaluation only."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
