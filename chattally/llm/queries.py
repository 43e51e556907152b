"""Predefined queries that each apply one operator to a full table in a corpus directory.

The DuckDB queries expect the directory's tables to be registered as views.
"""

from __future__ import annotations

import zlib
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally.llm import mixing, quality_rules
from chattally.llm.batches import make_arrow_udf, split_by_offsets, flatten_lists
from chattally.llm.bpe import BytePairCodec, read_ranks
from chattally.llm.corpus import (
    is_held_out,
    read_table,
    get_tokenizer_path,
    read_training_labels,
)
from chattally.llm.embedding_dedup import embedding_components
from chattally.llm.html_extraction import train_labeller
from chattally.llm.jaccard_join import SimilarityConfig, jaccard_components
from chattally.llm.quality_ranker import train_classifier
from chattally.llm.substring_dedup import remove_repeated_spans
from chattally.llm.token_files import TokenStore
from chattally.workspace import materialize, scratch_folder

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity 0.9, connected component and keep flag."""
    return embedding_components(read_table(spark, data_dir, "embeddings"), cosine=0.9)


def balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a rebalanced half of the corpus; return each document's probability and outcome."""
    annotated = mixing.with_tokens_and_topic(read_table(spark, data_dir, "documents"))
    annotated = materialize(
        annotated.select("doc_id", "source", "lang", "topic", "n_tokens")
    )
    return mixing.build_tempered_mixture(annotated).draw(annotated)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec(
        spark, read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    )
    encoded = codec.encode(read_table(spark, data_dir, "documents"), packed=True)
    return codec.decode(encoded).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality and whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    classifier, ranked = train_classifier(
        documents, read_training_labels(spark, data_dir)
    )
    held_out = is_held_out().alias("held_out")
    return classifier.judge(ranked).select(
        "doc_id", held_out, "score", "predicted", "strength"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ledger metrics and its result under the standard policy."""
    path = (scratch_folder(spark) / "ledger").path
    ledger = quality_rules.write_ledger(read_table(spark, data_dir, "documents"), path)
    return quality_rules.apply_policy(ledger, quality_rules.STANDARD_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality_rules.BASE_POLICY.rejects().alias("base_failed"),
        "kept",
        "failures",
        "failed_rules",
        "policy_version",
    )


_FAILURE_MASK_SQL = " + ".join(
    f"if({rule.fails_when}, {rule.mask}, 0)" for rule in quality_rules.RULES
)
_FAILED_RULES_SQL = ", ".join(
    f"if({rule.fails_when}, '{rule.name}', NULL)" for rule in quality_rules.RULES
)
RULE_VERDICTS_SQL = rf"""
    WITH split AS (
        SELECT doc_id, whole, regexp_extract_all(whole, '{_WORD_PATTERN}') AS words,
               [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '{_WORD_PATTERN}')]
                   AS lines
        FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)),
    repeated AS (
        SELECT doc_id, place
        FROM (SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
                     unnest([words[n:n + 2] FOR n IN range(1, len(words) - 1)]) AS three
              FROM split)
        QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT word_place) AS n_covered
        FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word_place FROM repeated)
        GROUP BY doc_id),
    measured AS (
        SELECT doc_id, len(words) AS n_words,
               length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
               len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
               len(regexp_extract_all(whole, '[A-Z]')) AS n_capitals,
               len(regexp_extract_all(whole, '[0-9]')) AS n_digits,
               len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
               coalesce(n_covered, 0) AS n_repeat_words
        FROM split LEFT JOIN covered USING (doc_id))
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           {_FAILURE_MASK_SQL} = 0 AS kept, ({_FAILURE_MASK_SQL})::BIGINT AS failures,
           concat_ws(',', {_FAILED_RULES_SQL}) AS failed_rules, 2 AS policy_version
    FROM measured
"""


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, then read back each document's offset and checksum."""
    store = TokenStore(spark, (scratch_folder(spark) / "tokens").path)
    store.write(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path("byte_bpe_50k.json"),
        0,
    )
    checksum = make_arrow_udf(spark, _compute_checksums, "long")("token_ids").alias(
        "ids_crc32"
    )
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's links and component at 85% Jaccard similarity on 4-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), SimilarityConfig(4, 85)
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, list_distinct([array_to_string(words[n:n + 3], ' ')
                                      FOR n IN range(1, len(words) + 1)
                                      IF n = 1 OR n + 3 <= len(words)]) AS shingles
        FROM (SELECT doc_id, regexp_extract_all(
                  translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
                  '{_WORD_PATTERN}') AS words
              FROM documents)),
    postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
        WHERE a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM sets
        UNION SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other)
    SELECT doc_id, len(shingles) AS n_shingles,
           (SELECT min(origin) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
           (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
    FROM sets
"""


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, plus removal counts."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    removed_bytes = F.expr(
        "aggregate(removed, 0L, (sum, cut) -> sum + cut.end - cut.start)"
    )
    return cleaned.select(
        "doc_id",
        "text",
        "n_sentences",
        "n_removed_sentences",
        removed_bytes.alias("n_removed_bytes"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page, dropping boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    n_chars = F.length("text").cast("long").alias("n_chars")
    extracted = train_labeller(pages).extract(pages)
    return extracted.select("page_id", "url", "text", n_chars, "n_blocks", "n_kept")


def _compute_checksums(token_ids: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(token_ids)
    return pa.array(
        map(zlib.crc32, split_by_offsets(ids.astype("<u4"), offsets)), pa.int64()
    )
