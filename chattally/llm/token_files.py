"""Token ids stored as Parquet list columns, laid out for selective reads.

A token store is a directory with two tables. ``shards`` has one sorted file per ``doc_id`` range,
with one row per document. ``index`` has one row per shard with its offset in the global token
stream. The index is written last, so its presence marks the store as complete.

Row groups and pages are small and carry min/max statistics. A read filtered by ``doc_id`` or by
stream offset therefore decodes only a few pages, and column pruning skips the token ids when only
other columns are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from chattally.llm.batches import (
    unflatten_strings,
    unflatten_lists,
    flatten_strings,
    flatten_lists,
    lengths_to_offsets,
    prepare_workers,
    sanitize_utf8,
)
from chattally.llm.piece_cache import TOKEN_IDS_TYPE, PieceCache
from chattally.llm.words import is_space

_SHARD_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, token_ids array<int>"
)
_INDEX_SCHEMA = "shard int, n_documents long, n_tokens long, shard_start long"
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class ShardLayout:
    """Parquet layout. ``encoding`` is ``dictionary`` (smaller for most vocabularies) or ``delta``.

    ``shards`` is the number of files and defaults to the shuffle partition count Spark chooses.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    compression: str = "zstd"
    shards: int | None = None

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.compression.codec.zstd.level": 1,
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.dictionary.page.size": 4 * 2**20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes the token files under ``path``."""

    spark: SparkSession
    path: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        eos_token_id: int | None = None,
        layout: ShardLayout = ShardLayout(),
    ) -> TokenStore:
        """Encode each full ``text`` with a ``tokenizers`` file and store the ids by ``doc_id``.

        ``eos_token_id``, if set, is appended to every document. No other special token is added,
        and special token strings in the input are encoded as plain text. Null text is treated as
        empty. Null ids sort first, and rows sharing an id are all stored, ordered by text. No other
        column is read. Empty input produces an empty store. An existing store is not overwritten.
        """
        prepare_workers(self.spark)
        tokenizer_json = Path(tokenizer_path).read_text("utf-8")
        encoder = self.spark.sparkContext.broadcast(Encoder(tokenizer_json))
        partition_args = [layout.shards, "doc_id"] if layout.shards else ["doc_id"]
        (
            documents.select(
                F.col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
            )
            .repartitionByRange(*partition_args)
            .sortWithinPartitions("doc_id", "text")
            .withColumn("shard", F.spark_partition_id())
            .mapInArrow(
                lambda batches: _encode_shard(encoder.value, eos_token_id, batches),
                _SHARD_SCHEMA,
            )
            .write.options(**layout.writer_options())
            .parquet(f"{self.path}/shards")
        )
        # This unpartitioned window is the only single-task step, and it has just one row per file.
        running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
        (
            self._shards()
            .groupBy("shard")
            .agg(F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
            .withColumn("shard_start", running_total - F.col("n_tokens"))
            .write.parquet(f"{self.path}/index")
        )
        return self

    def index(self) -> DataFrame:
        """Return each ``shard`` with its ``n_documents``, ``n_tokens`` and ``shard_start``."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its stream offset ``start``, ``n_tokens`` and ``token_ids``."""
        return self._placed(self._shards())

    def between(self, start: int, end: int) -> DataFrame:
        """Return the documents overlapping the token range ``[start, end)``, sliced to that range.

        The first and last shards are filtered on ``shard_offset``, which the page indexes cover.
        """
        overlaps = (F.col("shard_start") < end) & (
            F.col("shard_start") + F.col("n_tokens") > start
        )
        shard_info = F.struct("shard", "shard_start")
        first, last = (
            self.index()
            .filter(overlaps)
            .agg(F.min(shard_info), F.max(shard_info))
            .first()
        )
        if first is None:
            return self.documents().filter(F.lit(False))
        shard = F.col("shard")
        offset = F.col("shard_offset")
        at_or_before_start = (shard == first.shard) & (
            offset <= start - first.shard_start
        )
        min_offset = (
            self._shards().filter(at_or_before_start).agg(F.max(offset)).first()[0] or 0
        )
        candidates = self._shards().filter(
            ((shard > first.shard) | (shard == first.shard) & (offset >= min_offset))
            & (
                (shard < last.shard)
                | (shard == last.shard) & (offset < end - last.shard_start)
            )
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
        ids = F.slice(
            "token_ids",
            (slice_start - F.col("start") + 1).cast("int"),
            length.cast("int"),
        )
        sliced_cols = {"start": slice_start, "n_tokens": length, "token_ids": ids}
        return self._placed(candidates).filter(length > 0).withColumns(sliced_cols)

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _placed(self, df: DataFrame) -> DataFrame:
        start = (F.col("shard_start") + F.col("shard_offset")).alias("start")
        shard_starts = F.broadcast(self.index().select("shard", "shard_start"))
        return df.join(shard_starts, "shard").select(
            "doc_id", start, "n_tokens", "token_ids"
        )


class Encoder:
    """Encodes batches of texts with the ``tokenizers`` library.

    A plain byte-level tokenizer never merges a word with its trailing whitespace. In that case,
    texts are split at word ends and each distinct word is encoded once, producing identical ids.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._encodes_words_alone:
            return self._by_library(texts)
        data, offsets = flatten_strings(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[_find_word_ends(data)] = is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return self._cache.encode_texts(
            unflatten_strings(data, bounds), np.searchsorted(bounds, offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _encodes_words_alone(self) -> bool:
        tokenizer = self._tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
            and all(
                tokenizer.token_to_id(byte) is not None
                for byte in pre_tokenizer.alphabet()
            )
        )

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encode_words)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The bytes of text behind each id. A byte-level token has one character for each."""
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def _by_library(self, texts: pa.Array) -> pa.Array:
        """Encode one text per call, so the tokenizer uses only the task's single core."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        strings = texts.cast(pa.string()).to_pylist()
        return pa.array([encode([text])[0].ids for text in strings], TOKEN_IDS_TYPE)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in chunks to amortize per-call overhead. Words are concatenated wherever
        that preserves the word boundary, and the ids are split per word by token byte length.
        """
        data, offsets = flatten_strings(words)
        is_boundary = ~np.isin(offsets, _find_word_ends(data))
        is_boundary[::_WORDS_PER_CALL] = True
        ids, _ = flatten_lists(
            self._by_library(unflatten_strings(data, offsets[is_boundary]))
        )
        return unflatten_lists(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the positions of ASCII whitespace that follows a known non-whitespace character.

    In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    """
    positions = np.flatnonzero(is_space(data[1:]) & (data[:-1] > 0x20)) + 1
    two_back, three_back = (data.take(positions - lag, mode="clip") for lag in (2, 3))
    return positions[(two_back != 0xC2) & ((three_back < 0xE1) | (three_back > 0xE3))]


def _encode_shard(
    encoder: Encoder, eos_token_id: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in batches:
        ids, offsets = flatten_lists(encoder.encode(batch["text"]))
        if eos_token_id is not None:
            ids = np.insert(ids, offsets[1:], eos_token_id)
            offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "shard_offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": unflatten_lists(ids, offsets),
            }
        )
        tokens_written += offsets[-1]
