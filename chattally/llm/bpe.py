"""Byte-level byte-pair encoding (BPE) and decoding using a table of merge ranks.

A regex splits the text into pre-tokens. On the fast path, a minimal perfect hash resolves
pre-tokens that are already in the vocabulary. The rest start as a linked list of bytes, and a heap
selects adjacent pairs to merge, lowest rank first. Encoding and decoding each take a single pass
with no shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType
from tokenizers import Regex, pre_tokenizers

from chattally.llm.batches import (
    make_arrow_udf,
    unflatten_strings,
    unflatten_lists,
    flatten_strings,
    flatten_lists,
    lengths_to_offsets,
    sanitize_utf8,
    hash_strings,
)
from chattally.llm.perfect_hash import PerfectHash
from chattally.llm.piece_cache import TOKEN_IDS_TYPE, PieceCache

# Pre-tokenization pattern for the 50k byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BytePairCodec:
    """BPE encoder and decoder for DataFrame columns.

    A token's id is its rank, and there are no special tokens. Each input row produces one output
    row. The output column replaces any column of the same name; other columns are preserved.
    """

    def __init__(
        self, spark: SparkSession, ranks: Mapping[bytes, int], pattern=SPLIT_PATTERN
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(ranks, pattern))

    def encode(self, documents: DataFrame, packed: bool = False) -> DataFrame:
        """Encode ``text`` into ``token_ids`` without truncation. Null or empty text has no tokens.

        The ids are an array or, if ``packed``, a binary value of little-endian uint32s. Ties in
        merge rank are broken leftmost first.
        """
        broadcast_vocab = self._vocabulary

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = broadcast_vocab.value.encode(texts)
            return pack_ids(ids) if packed else ids

        return_type = "binary" if packed else "array<int>"
        encode_udf = make_arrow_udf(documents.sparkSession, encode_batch, return_type)
        return documents.withColumn("token_ids", encode_udf(sanitize_utf8("text")))

    def decode(self, documents: DataFrame) -> DataFrame:
        """Decode packed or unpacked ``token_ids`` into a binary ``decoded`` column.

        The result is null if the ids are null, are truncated, or contain a null or unknown id.
        """
        broadcast_vocab = self._vocabulary
        packed = documents.select("token_ids").schema[0].dataType == BinaryType()

        def decode_batch(ids: pa.Array) -> pa.Array:
            return broadcast_vocab.value.decode(unpack_ids(ids) if packed else ids)

        decode_udf = make_arrow_udf(documents.sparkSession, decode_batch, "binary")
        return documents.withColumn("decoded", decode_udf("token_ids"))


class Vocabulary:
    """Encodes and decodes individual Arrow batches. Each worker builds its lookup tables lazily."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)

    def encode(self, texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(self._split(text), pa.binary()) for text in texts.to_pylist()
        ]
        pre_tokens = pa.chunked_array(chunks, pa.binary()).combine_chunks()
        return self._cache.encode_texts(
            pre_tokens, lengths_to_offsets([len(c) for c in chunks])
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        _, tokens, ranks = self._whole_tokens
        indices = pc.index_in(ids.flatten().cast(pa.int64()), pa.array(ranks))
        decoded = pc.binary_join(
            unflatten_lists(tokens.take(indices), flatten_lists(ids)[1]), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def _split(self, text: str) -> list[str]:
        """Split ``text`` into pre-tokens.

        The ``regex`` module is faster, but recognizes newer Unicode letters than tokenizer
        libraries do. Text with a character unknown to Python falls back to ``tokenizers`` so that
        its Unicode tables apply.
        """
        if text.replace("\n", " ").isprintable():
            return self._pattern.findall(text)
        return [piece for piece, _ in self._careful_splitter.pre_tokenize_str(text)]

    @cached_property
    def _careful_splitter(self) -> pre_tokenizers.Split:
        return pre_tokenizers.Split(
            Regex(self._pattern.pattern), "removed", invert=True
        )

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encode_pre_tokens)

    @cached_property
    def _whole_tokens(self) -> tuple[PerfectHash, pa.Array, np.ndarray]:
        """The vocabulary's perfect hash, with the tokens and ranks ordered by hash slot."""
        tokens = pa.array(self._ranks.keys(), pa.binary())
        keys = hash_strings(tokens)
        perfect_hash = PerfectHash(keys)
        order = np.argsort(perfect_hash.numbers(keys))
        return (
            perfect_hash,
            tokens.take(order),
            np.fromiter(self._ranks.values(), np.int64)[order],
        )

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        perfect_hash, tokens, ranks = self._whole_tokens
        slots = perfect_hash.numbers(hash_strings(pre_tokens))
        is_miss = pc.not_equal(tokens.take(slots), pre_tokens).to_numpy(
            zero_copy_only=False
        )
        hit_ids = ranks[slots[~is_miss]].astype(np.int32)
        misses = pre_tokens.filter(is_miss).to_numpy(zero_copy_only=False)
        id_arrays = [
            unflatten_lists(hit_ids, np.arange(len(hit_ids) + 1)),
            pa.array([self._merge(piece) for piece in misses], TOKEN_IDS_TYPE),
        ]
        indices = (
            np.where(is_miss, len(hit_ids) + np.cumsum(is_miss), np.cumsum(~is_miss))
            - 1
        )
        return pa.concat_arrays(id_arrays).take(indices)

    def _merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to ``piece`` in O(n log n) and return its token ids.

        Each segment is identified by its start offset and ends where the next one begins. A heap
        entry is stale once its pair of segments no longer ends at the recorded offset.
        """
        get_rank, size = self._ranks.get, len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_start[start]
            if next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, size, start
            left_start = prev_start[start]
            right_end = next_start[end]
            if start and (rank := get_rank(piece[left_start:end])) is not None:
                heappush(heap, (rank, left_start, end))
            if end < size and (rank := get_rank(piece[start:right_end])) is not None:
                heappush(heap, (rank, start, right_end))
        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : (start := next_start[start])]))
        return ids


def pack_ids(ids: pa.Array) -> pa.Array:
    """Pack each list of token ids into a binary value of little-endian uint32s."""
    values, offsets = flatten_lists(ids)
    return unflatten_strings(values.astype("<u4").view(np.uint8), 4 * offsets)


def unpack_ids(packed: pa.Array) -> pa.Array:
    has_valid_length = pc.equal(pc.bit_wise_and(pc.binary_length(packed), 3), 0)
    packed = pc.if_else(has_valid_length, packed, None)
    data, offsets = flatten_strings(packed)
    offsets = pa.array(offsets // 4, pa.int32())
    return pa.ListArray.from_arrays(offsets, data.view("<u4"), mask=packed.is_null())
