"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of leaf blocks, each represented by a tag path embedding, a hashed word
embedding and a few numeric features. A bidirectional LSTM classifies each block using the whole
page as context (Leonhardt et al., 2020). The model is fitted on a bounded sample, broadcast, and
applied in one pass without a shuffle.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.llm import lstm
from chattally.llm.batches import (
    make_arrow_udf,
    unflatten_lists,
    flatten_lists,
    lengths_to_offsets,
    sanitize_utf8,
)
from chattally.llm.columns import expand_struct
from chattally.llm.html_blocks import (
    FRAME_PREFIX,
    Block,
    find_block_container,
    extract_text_blocks,
)
from chattally.llm.html_examples import (
    Example,
    is_boilerplate,
    label_from_markup,
    generate_synthetic_pages,
)
from chattally.llm.words import Words

# (embedding dimension, number of hash buckets) for each embedding table.
_EMBEDDING_TABLES = {"path": (12, 2**15), "words": (4, 2**14)}
_NUM_NUMERIC_FEATURES = 12
_ARTICLE_MARKERS = ("article", FRAME_PREFIX + "article")
_HIDDEN_SIZE = 24
_PAGES_PER_STEP = 24
_BLOCKS_PER_BATCH = 20_000


@dataclass(frozen=True)
class BlockLabeller:
    weights: lstm.Weights

    def extract(self, pages: DataFrame) -> DataFrame:
        """Extract main content from full-page ``html`` into ``text``, ``n_blocks`` and ``n_kept``.

        Main-content blocks are joined by single spaces in page order, with entities decoded and
        whitespace collapsed. Null or empty pages, and pages with no main content, produce an empty
        string. Malformed HTML is parsed on a best-effort basis. Each input row produces one output
        row. The new columns overwrite any with the same name; all other columns are preserved.
        """
        spark = pages.sparkSession
        broadcast_model = spark.sparkContext.broadcast(self)
        return_schema = "text string, n_blocks long, n_kept long"
        extract_udf = make_arrow_udf(
            spark, lambda html: broadcast_model.value.main_texts(html), return_schema
        )
        return expand_struct(pages, extract_udf(sanitize_utf8("html")))

    def main_texts(self, html: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [self._label(pages) for pages in _parse_in_batches(html)]
        )

    def _label(self, pages: list[list[Block]]) -> pa.Array:
        features = _extract_block_features(pages)
        offsets = lengths_to_offsets([len(page) for page in pages])
        is_main = lstm.forward(self.weights, _build_sequences(features, offsets))[0] > 0
        main_offsets = lengths_to_offsets(is_main)[offsets]
        texts = pc.binary_join(
            unflatten_lists(features["text"].filter(is_main), main_offsets), " "
        )
        return pa.StructArray.from_arrays(
            [texts, np.diff(offsets), np.diff(main_offsets)],
            ["text", "n_blocks", "n_kept"],
        )


def train_labeller(
    pages: DataFrame,
    max_pages: int = 300,
    max_page_bytes: int = 200_000,
    layouts: int = 4000,
    steps: int = 900,
    seed: int = 0,
) -> BlockLabeller:
    """Train a labeller on a sample of ``pages`` plus ``layouts`` synthetic pages.

    Up to ``max_pages`` distinct pages of at most ``max_page_bytes`` are sampled by hash. Those with
    semantic markup become training examples, and all of them supply words for the synthetic pages.
    If the sample is empty, only synthetic pages are used.
    """
    eligible_pages = pages.filter(F.octet_length("html") <= max_page_bytes).select(
        "html"
    )
    sampled_hashes = (
        eligible_pages.select(F.xxhash64("html").alias("lot"))
        .distinct()
        .orderBy("lot")
        .limit(max_pages)
    )
    sampled_pages = eligible_pages.join(
        F.broadcast(sampled_hashes), F.xxhash64("html") == F.col("lot"), "left_semi"
    )
    sampled_html = sorted(
        html
        for (html,) in sampled_pages.distinct().select(sanitize_utf8("html")).collect()
    )
    parsed_pages = [extract_text_blocks(html) for html in sampled_html]
    words = [
        word
        for blocks in parsed_pages
        for block in blocks
        for word in block.text.split()
    ]
    markup_examples = [
        example for blocks in parsed_pages if (example := label_from_markup(blocks))
    ]
    return fit_labeller(
        markup_examples + generate_synthetic_pages(words, layouts, seed), steps, seed
    )


def fit_labeller(
    examples: Sequence[Example], steps: int = 900, seed: int = 0
) -> BlockLabeller:
    """Fit a labeller on pages with manually or automatically labelled blocks."""
    pages = [page for page, _ in examples]
    features = pa.concat_batches(
        [_extract_block_features(batch) for batch in batched(pages, 100)]
    )
    offsets = lengths_to_offsets([len(page) for page in pages])
    labels = np.concatenate([page_labels for _, page_labels in examples])
    rng = np.random.default_rng(seed)

    def sample_batches() -> Iterator[tuple[lstm.Sequences, np.ndarray]]:
        while True:
            page_indices = rng.integers(len(examples), size=_PAGES_PER_STEP)
            rows = np.concatenate(
                [np.arange(offsets[i], offsets[i + 1]) for i in page_indices]
            )
            yield _build_sequences(
                features.take(rows), lengths_to_offsets(np.diff(offsets)[page_indices])
            ), labels[rows]

    initial_weights = lstm.init_weights(
        _NUM_NUMERIC_FEATURES, _EMBEDDING_TABLES, _HIDDEN_SIZE, seed
    )
    return BlockLabeller(
        lstm.train(initial_weights, sample_batches(), steps, rate=0.03)
    )


def _parse_in_batches(html: pa.Array) -> Iterator[list[list[Block]]]:
    """Yield batches of whole parsed pages, sized so the blocks and LSTM states fit in memory."""
    batch, n_blocks = [], 0
    for page in html:
        if n_blocks >= _BLOCKS_PER_BATCH:
            yield batch
            batch, n_blocks = [], 0
        batch.append(extract_text_blocks(page.as_py()))
        n_blocks += len(batch[-1])
    yield batch


def _extract_block_features(pages: Sequence[list[Block]]) -> pa.RecordBatch:
    """Return a record batch with one row of features per block."""
    blocks = [block for page in pages for block in page]
    texts = pa.array([block.text for block in blocks], pa.string())
    words = Words(pc.ascii_lower(texts))
    word_buckets = (words.hashes % _EMBEDDING_TABLES["words"][1]).astype(np.int32)
    numeric_features = [
        row for page in pages for row in _extract_numeric_features(page)
    ]
    columns = {
        "text": texts,
        "path": pa.array(
            [_path_buckets(b.element.path) for b in blocks], pa.list_(pa.int32())
        ),
        "words": unflatten_lists(word_buckets, words.offsets),
        "measures": pa.array(numeric_features, pa.list_(pa.float32())),
    }
    return pa.record_batch(columns)


def _build_sequences(features: pa.RecordBatch, offsets: np.ndarray) -> lstm.Sequences:
    """Build LSTM inputs, with sum pooling for path markers and mean pooling for words."""
    words, word_offsets = flatten_lists(features["words"])
    bags = {
        "path": lstm.EmbeddingBags(
            *flatten_lists(features["path"]), np.ones(len(features))
        ),
        "words": lstm.EmbeddingBags(
            words, word_offsets, 1 / (np.diff(word_offsets) + 1)
        ),
    }
    return lstm.Sequences(
        offsets,
        flatten_lists(features["measures"])[0].reshape(-1, _NUM_NUMERIC_FEATURES),
        bags,
    )


@lru_cache(maxsize=4096)
def _path_buckets(path: frozenset[str]) -> list[int]:
    """Hash a path's markers into embedding buckets.

    All boilerplate paths share one extra marker, so rare names benefit from frequent ones.
    """
    markers = path | {tag for tag in ("article", "main") if FRAME_PREFIX + tag in path}
    if is_boilerplate(path):
        markers |= {"furniture"}
    return sorted(
        zlib.crc32(marker.encode()) % _EMBEDDING_TABLES["path"][1] for marker in markers
    )


def _extract_numeric_features(page: list[Block]) -> Iterator[tuple]:
    """Yield length, link density, position and DOM structure features for each block."""
    total_unlinked_chars = 1 + sum(
        len(block.text) * (1 - block.link_share) for block in page
    )
    in_article = [not block.element.path.isdisjoint(_ARTICLE_MARKERS) for block in page]
    has_article, previous_depth = any(in_article), 0
    for position, block in enumerate(page):
        container = find_block_container(block.element)
        parent = container.parent or container
        yield (
            min(math.log(len(block.text)), 7) / 3 - 1,
            block.link_share,
            float(block.text[-1] in ".!?"),
            position / len(page),
            2.0 * (has_article and not in_article[position]),
            container.unlinked_chars / total_unlinked_chars,
            parent.unlinked_chars / total_unlinked_chars,
            (parent.parent or parent).unlinked_chars / total_unlinked_chars,
            min(container.below_headline, 4) / 2,
            min(container.below_bulk, 4) / 2,
            min(previous_depth - block.shared_depth, 4) / 2,
            min(container.depth - block.shared_depth, 4) / 2,
        )
        previous_depth = container.depth
