import struct
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chattally.llm.bpe import SPLIT_PATTERN, BytePairCodec, Vocabulary, read_ranks
from chattally.llm.corpus import get_tokenizer_path
from chattally.llm.perfect_hash import PerfectHash
from chattally.llm.piece_cache import TOKEN_IDS_TYPE, PieceCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    create_documents_df,
    generate_text,
    create_documents_df_with_ids,
    with_conflicting_columns,
)
from tests.support import frame, in_order, collect_sorted_rows

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def create_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def codec(spark, ranks):
    return BytePairCodec(spark, ranks)


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def rivals(request):
    ranks = read_ranks(get_tokenizer_path(f"{request.param}.tiktoken"))
    return Vocabulary(ranks), create_tiktoken_encoding(ranks)


@pytest.mark.parametrize("packed", [False, True])
def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, codec, packed):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(1), 100_000)]
    documents = with_conflicting_columns(
        create_documents_df(spark, texts), "token_ids", "decoded"
    )
    actual = collect_by_key(codec.decode(codec.encode(documents, packed)))
    reference = create_tiktoken_encoding(ranks)
    for doc_id, text in enumerate(texts):
        ids = reference.encode_ordinary(text or "")
        assert actual[doc_id]["token_ids"] == (
            struct.pack(f"<{len(ids)}I", *ids) if packed else ids
        )
        assert actual[doc_id]["decoded"] == (text or "").encode()


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(st.text(" \n\t'sa1é.-") | st.text(), min_size=1, max_size=4))
def test_encoding_matches_tiktoken_for_arbitrary_text(rivals, texts):
    vocabulary, reference = rivals
    assert vocabulary.encode(
        pa.array(texts)
    ).to_pylist() == reference.encode_ordinary_batch(texts)


def test_pretokenization_matches_tiktoken_across_code_points(rivals):
    vocabulary, reference = rivals
    characters = [chr(code) for code in range(0x34000) if not 0xD800 <= code <= 0xDFFF]
    texts = [f"{character}'s" for character in characters]
    actual = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids in zip(texts, actual)
        if ids != reference.encode_ordinary(text)
    ] == []


def test_exact_token_match_is_used_even_if_unreachable_by_merges():
    vocabulary = Vocabulary(SINGLE_BYTE_RANKS | {b"aa": 256, b"xyz": 900})
    actual = vocabulary.encode(pa.array(["xyz", "xyzz", "aaaaa"])).to_pylist()
    assert actual == [[900], [*b"xyzz"], [256, 256, ord("a")]]


def test_invalid_token_ids_decode_to_null(spark, codec):
    array_df = frame(
        spark, "token_ids array<long>", zip([[64], None, [64, None], [10**6], [-1]])
    )
    assert in_order(codec.decode(array_df).select("decoded")) == [
        (b"a",),
        *[(None,)] * 4,
    ]
    packed_df = frame(spark, "token_ids binary", [(b"@\0\0",), (None,), (b"@\0\0\0",)])
    assert in_order(codec.decode(packed_df).select("decoded")) == [
        (None,),
        (None,),
        (b"a",),
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, codec):
    encoded_df = codec.encode(
        create_documents_df_with_ids(spark, [(None, "a"), (1, "a"), (1, "a")])
    )
    assert collect_sorted_rows(encoded_df) == [
        (None, "a", [64]),
        (1, "a", [64]),
        (1, "a", [64]),
    ]
    assert codec.decode(codec.encode(create_documents_df(spark, []))).collect() == []


@pytest.mark.parametrize("size", [0, 1, 2, 65, 50_000])
def test_perfect_hash_assigns_contiguous_indices(size):
    keys = np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
    assert sorted(PerfectHash(keys).numbers(keys)) == list(range(size))


def test_piece_cache_returns_correct_ids_after_eviction():
    rng = Random(2)
    cache = PieceCache(
        lambda pieces: pa.array(map(list, pieces.to_pylist()), TOKEN_IDS_TYPE), 300
    )
    for _ in range(30):
        pieces = [word.encode() for word in generate_text(rng, 40).split()]
        actual = cache.encode_texts(pa.array(pieces), np.array([0, 0, 40]))
        assert actual.to_pylist() == [[], list(b"".join(pieces))]
