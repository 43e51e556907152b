"""Tests for the built-in corpus queries, using sample data plus edge-case rows."""

import hashlib
import html
import re
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from chattally.llm import queries
from chattally.llm.__main__ import QUERIES, main
from chattally.llm.corpus import SCHEMAS, get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_key
from tests.support import assert_matches_sql, collect_sorted_rows

EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": -1 - n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ],
    "labels": [{"doc_id": -1}, {"doc_id": 10**9, "quality": 0}],
    "pages": [{"page_id": -1}, {"page_id": -2, "url": "", "html": ""}],
    "embeddings": [{"vec_id": -1}, {"vec_id": -2, "embedding": [None]}],
}


@pytest.fixture(scope="module")
def corpus(samples, tmp_path_factory):
    """Write the sample tables with edge-case rows and a column that conflicts with an output."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in SCHEMAS:
        table = pq.read_table(samples / "sf0.01" / f"{name}.parquet")
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(EDGE_CASE_ROWS[name], table.schema)]
        )
        table_with_conflict = table.append_column("kept", pa.repeat("mine", len(table)))
        pq.write_table(table_with_conflict, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def column(corpus, table_name, column_name):
    table = pq.read_table(f"{corpus}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column_name].to_pylist())))


@pytest.fixture(scope="module")
def packed_ids(corpus):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = column(corpus, "documents", "text")
    encoded = {
        doc_id: tokenizer.encode(text or "").ids for doc_id, text in texts.items()
    }
    return {
        doc_id: struct.pack(f"<{len(ids)}I", *ids) for doc_id, ids in encoded.items()
    }


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.rule_verdicts, queries.RULE_VERDICTS_SQL),
        (queries.near_duplicate_documents, queries.NEAR_DUPLICATE_DOCUMENTS_SQL),
    ],
    ids=["rules", "near duplicates"],
)
def test_query_matches_reference_sql(spark, corpus, query, statement):
    assert_matches_sql(query(spark, corpus), corpus, statement)


def test_bpe_round_trip_digests_match_reference(spark, corpus, packed_ids):
    texts = column(corpus, "documents", "text")
    assert collect_sorted_rows(queries.byte_pair_round_trip(spark, corpus)) == [
        (
            doc_id,
            len(ids) // 4,
            *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
        )
        for doc_id, ids in packed_ids.items()
        for text in [texts[doc_id] or ""]
    ]


def test_stored_token_checksums_match_reference(spark, corpus, packed_ids):
    terminated_ids = [ids + bytes(4) for ids in packed_ids.values()]
    token_counts = [len(ids) // 4 for ids in terminated_ids]
    expected = zip(
        packed_ids,
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, terminated_ids),
    )
    assert collect_sorted_rows(queries.stored_tokens(spark, corpus)) == list(expected)


def test_held_out_labels_are_predicted_and_excluded_from_training(
    spark, corpus, tmp_path
):
    scores = collect_by_key(queries.quality_scores(spark, corpus))
    labels = column(corpus, "labels", "quality")
    held_out_ids = {
        doc_id for doc_id in scores if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert held_out_ids == {doc_id for doc_id, row in scores.items() if row["held_out"]}
    is_correct = [
        scores[doc_id]["predicted"] == labels[doc_id]
        for doc_id in held_out_ids
        if labels.get(doc_id) is not None
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 50

    train_labels = pq.read_table(
        f"{corpus}/labels.parquet", filters=[("doc_id", "not in", held_out_ids)]
    )
    pq.write_table(train_labels, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus}/documents.parquet")
    assert collect_by_key(queries.quality_scores(spark, str(tmp_path))) == scores


def test_extracts_exact_article_text_from_every_page(spark, corpus):
    actual = collect_by_key(queries.main_texts(spark, corpus), "page_id")
    for page_id, page in column(corpus, "pages", "html").items():
        article = (page or "").partition("<article>")[2].partition("</article>")[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (actual[page_id]["text"], actual[page_id]["n_chars"]) == (
            text,
            len(text),
        )


def test_balanced_mix_samples_half_of_tokens_in_expectation(spark, corpus):
    rows = collect_by_key(queries.balanced_mix(spark, corpus)).values()
    expected_sampled_tokens = sum(row["n_tokens"] * row["probability"] for row in rows)
    assert expected_sampled_tokens == pytest.approx(
        sum(row["n_tokens"] for row in rows) / 2, rel=1e-3
    )


@pytest.mark.parametrize(
    "name, table",
    [
        ("near_duplicate_embeddings", "embeddings"),
        ("without_repeated_passages", "documents"),
    ],
)
def test_cli_output_preserves_row_count(spark, corpus, tmp_path, name, table):
    main([name, f"--data={corpus}", f"--out={tmp_path / 'out'}"])
    assert len(pq.read_table(tmp_path / "out")) == len(
        pq.read_table(f"{corpus}/{table}.parquet")
    )


def test_cli_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert len(QUERIES) == 9 and all(name in help_text for name in QUERIES)
