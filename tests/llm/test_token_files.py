from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from chattally.llm.corpus import get_tokenizer_path
from chattally.llm.token_files import Encoder, ShardLayout, TokenStore
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    create_documents_df_with_ids,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(Random(n), n % 90 + 1) for n in range(3000)),
    generate_text(Random(0), 50_000),
]
BOUNDARY_CHARACTERS = " \n\t\u00a0\u2003\u3000\x85\x1c's1é字"
SMALL_WRITE_OPTIONS = {"row_group_bytes": 50_000, "page_rows": 16, "shards": 3}


@pytest.fixture(scope="module")
def tokenizer():
    return get_tokenizer_path("byte_bpe_50k.json")


def load_reference_tokenizer(path):
    reference = Tokenizer.from_file(path)
    reference.encode_special_tokens = True
    return lambda texts: [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def expected(tokenizer):
    return [[*ids, 0] for ids in load_reference_tokenizer(tokenizer)(TEXTS)]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, spark, tokenizer, tmp_path_factory):
    store = TokenStore(spark, str(tmp_path_factory.mktemp("tokens") / request.param))
    documents_df = with_conflicting_columns(
        create_documents_df(spark, TEXTS), "shard", "token_ids", "start"
    )
    return store.write(
        documents_df, tokenizer, 0, ShardLayout(request.param, **SMALL_WRITE_OPTIONS)
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def rivals(request):
    path = get_tokenizer_path(request.param)
    return Encoder(Path(path).read_text("utf-8")), load_reference_tokenizer(path)


def get_max_rows_scanned(df):
    """Run the query and return the maximum number of rows decoded by any Parquet scan."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return max(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def test_stored_token_ids_match_reference_tokenizer(written, expected):
    offsets = accumulate(map(len, expected), initial=0)
    assert collect_sorted_rows(written.documents()) == [
        (doc_id, start, len(ids), ids)
        for (doc_id, ids), start in zip(enumerate(expected), offsets)
    ]


def test_parquet_files_match_shard_layout(written):
    files = sorted(Path(written.path, "shards").glob("*.parquet"))
    doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) == 3 and doc_ids == list(range(len(TEXTS)))
    footers = [pq.read_metadata(file) for file in files]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    assert len(row_groups) > len(files)
    encoding = (
        "RLE_DICTIONARY"
        if written.path.endswith("dictionary")
        else "DELTA_BINARY_PACKED"
    )
    for row_group in row_groups:
        assert encoding in row_group.column(4).encodings
        assert (
            row_group.column(0).has_column_index
            and row_group.column(4).has_offset_index
        )


def test_range_read_returns_exact_token_slice(written, expected):
    all_tokens = [token for ids in expected for token in ids]
    shard_boundary = written.index().filter("shard = 1").first().shard_start
    ranges = [
        (0, 1),
        (shard_boundary - 300, shard_boundary + 300),
        (shard_boundary, 10**9),
        (10**8, 10**9),
        (5, 5),
    ]
    for start, end in ranges:
        chunks = collect_sorted_rows(
            written.between(start, end).select("start", "token_ids")
        )
        assert [token for _, ids in chunks for token in ids] == all_tokens[start:end]


def test_selective_reads_skip_pages_and_prune_columns(spark, written):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert get_max_rows_scanned(written.documents().filter("doc_id = 1500")) <= 32
        assert get_max_rows_scanned(written.between(50_000, 50_500)) <= 64
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "token_ids" not in get_executed_plan(
        written.documents().select("doc_id", "start")
    )


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(st.text(BOUNDARY_CHARACTERS) | st.text(), min_size=1, max_size=4))
def test_encoder_matches_reference_tokenizer_on_arbitrary_text(rivals, texts):
    encoder, reference_encode = rivals
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_encode(texts)


def test_stores_rows_with_null_and_duplicate_ids(spark, tokenizer, tmp_path):
    documents_df = create_documents_df_with_ids(
        spark, [(5, "b"), (None, "c"), (5, "a"), (5, "a"), (-1, None)]
    )
    store = TokenStore(spark, str(tmp_path)).write(documents_df, tokenizer)
    assert collect_sorted_rows(store.documents()) == [
        (None, 0, 1, [66]),
        (-1, 1, 0, []),
        (5, 1, 1, [64]),
        (5, 2, 1, [64]),
        (5, 3, 1, [65]),
    ]


def test_empty_store_is_readable_and_rejects_overwrite(spark, tokenizer, tmp_path):
    store = TokenStore(spark, str(tmp_path)).write(
        create_documents_df(spark, []), tokenizer
    )
    assert store.documents().collect() == store.between(0, 10).collect() == []
    with pytest.raises(AnalysisException):
        store.write(create_documents_df(spark, ["a"]), tokenizer)
