"""Test the corpus pipeline on synthetic documents, with one case targeting each stage."""

from random import Random

import pytest

import corpus_pipeline
from chattally.llm.bpe import BytePairCodec, read_ranks
from chattally.llm.corpus import SCHEMAS, read_table, get_tokenizer_path
from chattally.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    perturb_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

RANDOM = Random(1)
CLEAN_DOCS = {
    doc_id: generate_text(RANDOM, RANDOM.randint(60, 400)) for doc_id in range(600)
}
# Deliberately corrupted text.
LOW_QUALITY_DOCS = {
    doc_id: "### ".join(generate_text(RANDOM, 90).split())
    for doc_id in range(1000, 1100)
}
DUPLICATE_DOCS = {2000: CLEAN_DOCS[1], 2001: perturb_text(RANDOM, CLEAN_DOCS[2], 1)}
UNIQUE_TEXT = generate_text(RANDOM, 300)
OVERLAPPING_DOCS = {
    3000: f"{UNIQUE_TEXT}\n{CLEAN_DOCS[3]}",
    3001: f"{CLEAN_DOCS[4]} {CLEAN_DOCS[5]} {CLEAN_DOCS[6]}",
}


def create_corpus_df(spark, texts):
    rows = [
        (n, text, "en", "web" if n % 4 else "books", len(text))
        for n, text in texts.items()
    ]
    return frame(spark, SCHEMAS["documents"], rows)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    create_corpus_df(
        spark, CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | OVERLAPPING_DOCS
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
        if doc_id % 2
    ]
    frame(spark, SCHEMAS["labels"], labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus):
    results = [read_table(spark, corpus, "documents")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        results.append(materialize(stage(spark, results[-1], corpus)))
        assert results[-1].dtypes == results[0].dtypes
        assert results[-1].filter("n_chars != length(text)").isEmpty()
    _, filtered, deduplicated, trimmed, mixed = (
        dict(collect_sorted_rows(df.select("doc_id", "text"))) for df in results
    )
    assert filtered == CLEAN_DOCS | DUPLICATE_DOCS | OVERLAPPING_DOCS
    assert deduplicated == CLEAN_DOCS | OVERLAPPING_DOCS
    assert trimmed == CLEAN_DOCS | {3000: UNIQUE_TEXT}
    assert mixed.items() < trimmed.items() and len(mixed) == pytest.approx(300, abs=40)
    assert sum(doc_id % 4 == 0 for doc_id in mixed) / len(mixed) == pytest.approx(
        0.37, abs=0.06
    )

    codec = BytePairCodec(
        spark, read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    )
    decoded_df = codec.decode(corpus_pipeline.run(spark, corpus))
    assert (
        dict(collect_sorted_rows(decoded_df.selectExpr("doc_id", "string(decoded)")))
        == mixed
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, corpus, name, stage
):
    edge_cases = [
        (-1 - n, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(Random(2), 100_000)])
    ]
    edge_cases += [
        (None, CLEAN_DOCS[7]),
        (None,),
        (8, CLEAN_DOCS[8], "en", "books", len(CLEAN_DOCS[8])),
    ]
    docs = create_corpus_df(spark, CLEAN_DOCS | LOW_QUALITY_DOCS).union(
        frame(spark, SCHEMAS["documents"], edge_cases)
    )
    conflicting_df = with_conflicting_columns(
        docs, "predicted", "removed", "topic", "selected", "token_ids", "item"
    )
    result_df = stage(spark, conflicting_df, corpus)
    empty_result_df = stage(spark, docs.limit(0), corpus)
    assert (
        empty_result_df.collect() == [] and result_df.dtypes == empty_result_df.dtypes
    )
    output_ids = {row.doc_id for row in result_df.select("doc_id").collect()}
    assert output_ids >= CLEAN_DOCS.keys() if name != "source_mixing" else output_ids
