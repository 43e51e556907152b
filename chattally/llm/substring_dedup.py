"""Sentence-level deduplication of repeated passages across a corpus.

A *span* is a sequence of consecutive sentences; every sentence starts one span and ends one. Spans
are hashed and joined across the corpus. The first occurrence of each is kept, and all sentences in
later occurrences are removed. Detection shuffles only hashes; text is shuffled once, for removal.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.llm.batches import (
    make_arrow_udf,
    split_by_offsets,
    flatten_lists,
    sanitize_utf8,
)
from chattally.llm.columns import unique_column_name, expand_struct
from chattally.llm.groups import with_group_totals, working_folder
from chattally.llm.words import Words
from chattally.workspace import materialize

# Matches a sentence-final word: terminal punctuation, then any closing quotes or brackets.
_SENTENCE_END_PATTERN = r"""[.!?…。！？]["')\]”’»]*$"""
_HASH_BASE = 0x9E3779B97F4A7C15
_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_CLEANED_SCHEMA = (
    "text string, n_sentences long, n_removed_sentences long, "
    "removed array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class SpanRule:
    """Configuration for span length and sentence splitting.

    A span has ``sentences`` sentences. Short spans recur by chance, so a span is extended until it
    has ``least_words`` words. Long spans do not, so it ends early on reaching ``enough_words``.

    Sentences end at terminal punctuation or a newline. Those longer than ``run_on_words`` are also
    split at least every ``run_on_pace`` words, at hash-selected words, so that copies split alike.

    If ``run_on_words`` is at least twice ``run_on_pace``, copies of a passage can split differently
    only within ``run_on_words`` of either end. They therefore always share a span if they have
    ``enough_words`` between those margins: by default, any passage of 50 words or more.
    """

    sentences: int = 3
    least_words: int = 20
    enough_words: int = 22
    run_on_words: int = 14
    run_on_pace: int = 6


def remove_repeated_spans(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove the sentences of duplicate spans from ``text``, keeping each first occurrence.

    Occurrences are ordered by ``doc_id``, then by position in the text. Spans are compared word by
    word, ignoring whitespace. Adds the columns ``n_sentences``, ``n_removed_sentences`` and
    ``removed`` (UTF-8 byte ranges in the original text), overwriting existing columns with those
    names. All rows and other columns are preserved.

    Text with nothing to remove is unchanged, including null text and text too short for a span.
    Fully duplicated text becomes empty. Rows sharing an id are not deduplicated against each other.
    A row with a null id is deduplicated only against itself. Empty input returns no rows.
    """
    spark = documents.sparkSession
    duplicates_col = unique_column_name(documents, "repeats")
    dedup_udf = make_arrow_udf(
        spark, partial(_deduplicate_batch, rule), _CLEANED_SCHEMA
    )
    joined = documents.join(
        _find_duplicate_spans(documents, rule).toDF("doc_id", duplicates_col),
        "doc_id",
        "left",
    )
    cleaned = dedup_udf(
        F.when(F.col("text").isNotNull(), sanitize_utf8("text")), duplicates_col
    )
    return expand_struct(joined, cleaned).drop(duplicates_col)


def _find_duplicate_spans(documents: DataFrame, rule: SpanRule) -> DataFrame:
    """Return, per ``doc_id``, the span hashes that also occur in a document with a smaller id."""
    spark = documents.sparkSession
    hash_udf = make_arrow_udf(
        spark, partial(_distinct_span_hashes, rule), "array<long>"
    )
    with working_folder(spark) as work_dir:
        spans = documents.dropna(subset=["doc_id"]).select(
            "doc_id", hash_udf(sanitize_utf8("text"))
        )
        spans = materialize(spans.toDF("doc_id", "spans"), work_dir)
        postings = spans.select("doc_id", F.explode("spans").alias("span"))
        shared_spans = with_group_totals(
            postings, "span", "doc_id", work_dir, least=2, first=F.min("doc_id")
        )
        duplicates_by_doc = shared_spans.filter("doc_id > first").groupBy("doc_id")
        return materialize(duplicates_by_doc.agg(F.collect_set("span").alias("spans")))


class _Spans:
    """Sentence and span boundaries for a batch of texts.

    Sentence ``s`` covers the word range ``[bounds[s], bounds[s + 1])``. Span ``k`` covers the
    sentence range ``[firsts[k], ends[k])``.
    """

    def __init__(self, texts: pa.Array, rule: SpanRule):
        self.words = Words(texts)
        self.bounds = _find_sentence_boundaries(self.words, rule)
        self.sentence_offsets = np.searchsorted(self.bounds, self.words.offsets)
        starts, ends = _find_span_boundaries(self.bounds, rule)
        text_indices = self.words.texts[self.bounds[:-1]]
        in_same_text = text_indices[starts] == text_indices[ends - 1]
        self.firsts = starts[in_same_text]
        self.ends = ends[in_same_text]
        self.offsets = np.searchsorted(self.firsts, self.sentence_offsets)
        self.hashes = _hash_spans(
            self.words, self.bounds[self.firsts], self.bounds[self.ends]
        )

    def covered_sentences(self, span_mask: np.ndarray) -> np.ndarray:
        start_counts = np.bincount(self.firsts[span_mask], minlength=len(self.bounds))
        end_counts = np.bincount(self.ends[span_mask], minlength=len(self.bounds))
        return np.cumsum(start_counts - end_counts)[:-1] > 0

    def byte_ranges(
        self, text_idx: int, sentence_mask: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the byte range within the text of each run of sentences in ``sentence_mask``."""
        edges = np.flatnonzero(np.diff(sentence_mask, prepend=False, append=False))
        edges = self.bounds[self.sentence_offsets[text_idx] + edges]
        base_offset = self.words.byte_offsets[text_idx]
        starts = self.words.starts[edges[::2]]
        ends = self.words.ends[edges[1::2] - 1]
        return list(zip((starts - base_offset).tolist(), (ends - base_offset).tolist()))


def _find_sentence_boundaries(words: Words, rule: SpanRule) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    is_terminal = pc.match_substring_regex(
        words.spellings.dictionary.view(pa.string()), _SENTENCE_END_PATTERN
    )
    is_start = np.zeros(len(words) + 1, bool)
    is_start[1:] = is_terminal.to_numpy(zero_copy_only=False)[
        words.spellings.indices.to_numpy()
    ]
    is_start[np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))] = (
        True
    )
    is_start[words.offsets] = True
    lengths = np.diff(np.flatnonzero(is_start))
    in_run_on = np.repeat(lengths > rule.run_on_words, lengths)
    is_start[1:] |= in_run_on & _is_window_minimum(words, rule.run_on_pace)
    return np.flatnonzero(is_start)


def _is_window_minimum(words: Words, width: int) -> np.ndarray:
    """Flag the minimum-hash word in each window of a text (winnowing; Schleimer et al., 2003)."""
    minima = reduce(np.minimum, (np.roll(words.hashes, -step) for step in range(width)))
    minima = np.where(words.remaining >= width, minima, 0)
    return words.hashes == reduce(
        np.maximum, (np.roll(minima, step) for step in range(width))
    )


def _find_span_boundaries(
    bounds: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shortest forward and backward span from each sentence, sorted by start.

    Without backward spans, a short sentence at the end of a passage would not be covered.
    """

    def find_forward_spans(bounds: np.ndarray) -> np.ndarray:
        starts = np.arange(len(bounds) - 1)
        early_ends = np.searchsorted(bounds, bounds[:-1] + rule.enough_words)
        min_ends = np.searchsorted(bounds, bounds[:-1] + rule.least_words)
        ends = np.maximum(np.minimum(starts + rule.sentences, early_ends), min_ends)
        return np.stack((starts, ends))[:, ends < len(bounds)]

    backward_spans = len(bounds) - 1 - find_forward_spans(-bounds[::-1])[::-1]
    starts, ends = np.hstack((find_forward_spans(bounds), backward_spans))
    span_keys = np.sort(starts * len(bounds) + ends)
    return np.divmod(span_keys[np.diff(span_keys, prepend=-1) > 0], len(bounds))


def _hash_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each word range as the difference of two prefix sums."""

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(words), base, np.uint64))

    prefix_sums = np.concatenate(
        (np.zeros(1, np.uint64), np.cumsum(words.hashes * compute_powers(_HASH_BASE)))
    )
    hashes = (prefix_sums[ends] - prefix_sums[starts]) * compute_powers(
        pow(_HASH_BASE, -1, 2**64)
    )[starts]
    return hashes.view(np.int64)


def _distinct_span_hashes(rule: SpanRule, texts: pa.Array) -> pa.Array:
    spans = _Spans(texts, rule)
    distinct = [
        list(set(hashes.tolist()))
        for hashes in split_by_offsets(spans.hashes, spans.offsets)
    ]
    return pa.array(distinct, pa.list_(pa.int64()))


def _deduplicate_batch(
    rule: SpanRule, texts: pa.Array, seen_earlier: pa.Array
) -> pa.Array:
    spans = _Spans(texts, rule)
    is_duplicate = np.ones(len(spans.hashes), bool)
    hashes_by_text = split_by_offsets(spans.hashes, spans.offsets)
    flags_by_text = split_by_offsets(is_duplicate, spans.offsets)
    for seen, hashes, flags in zip(
        split_by_offsets(*flatten_lists(seen_earlier)), hashes_by_text, flags_by_text
    ):
        first_indices = np.unique(np.concatenate((seen, hashes)), return_index=True)[
            1
        ] - len(seen)
        flags[first_indices[first_indices >= 0]] = False

    sentence_masks = split_by_offsets(
        spans.covered_sentences(is_duplicate), spans.sentence_offsets
    )
    n_removed = np.array([np.count_nonzero(mask) for mask in sentence_masks], np.int64)
    cleaned = texts.cast(pa.binary()).to_pylist()
    removed_ranges = [[] for _ in cleaned]
    for text_idx in np.flatnonzero(n_removed):
        removed_ranges[text_idx] = spans.byte_ranges(text_idx, sentence_masks[text_idx])
        cleaned[text_idx] = _remove_ranges(cleaned[text_idx], removed_ranges[text_idx])
    return pa.StructArray.from_arrays(
        [
            pa.array(cleaned, pa.string()),
            np.diff(spans.sentence_offsets),
            n_removed,
            pa.array(removed_ranges, _RANGES_TYPE),
        ],
        ["text", "n_sentences", "n_removed_sentences", "removed"],
    )


def _remove_ranges(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    """Remove each byte range, keeping the whitespace from whichever side has more newlines."""
    edges = [0, *(edge for byte_range in ranges for edge in byte_range), len(text)]
    parts, trailing = [], b""
    for segment in (text[start:end] for start, end in zip(edges[::2], edges[1::2])):
        if content := segment.strip():
            leading = segment[: len(segment) - len(segment.lstrip())]
            parts += [
                max(trailing, leading, key=lambda space: space.count(b"\n")),
                content,
            ]
            trailing = segment[len(leading) + len(content) :]
    return b"".join(parts[1:])
