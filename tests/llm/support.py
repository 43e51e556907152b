"""Synthetic text generators and DataFrame helpers for testing the corpus operators."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi wo zu an er in ol um é ñ".split()
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic tokenizer edge cases: unusual whitespace, non-Latin scripts, combining marks,
# contractions and a special-token literal.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\n",
    "  two  spaces   and a tail  ",
    "it's we'll THEY'RE 'd ''s",
    "no\u00a0break\u00a0 thin\u2009 wide\u3000 \u0085 next\u2028 line\x1c \x1f unit",
    "日本語のテキスト。 русский текст العربية e\u0301 🙂👩\u200d👩\u200d👧",
    "nul\x00byte \x00 tab\tvertical\x0bfeed\x0creturn\r\n",
    "<|endoftext|> a<|endoftext|>b",
    "12345678901234567890 3.14 ½ ①",
    "a" * 5000,
]


def words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: Random, num_words: int) -> str:
    """Generate random sentences of about ten words, each ending in a period."""
    punctuated = [word + "." * (rng.random() < 0.1) for word in words(rng, num_words)]
    return " ".join(punctuated).rstrip(".") + "."


def perturb_text(rng: Random, text: str, num_edits: int) -> str:
    """Randomly replace, delete or insert up to ``num_edits`` words."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER_CASE)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_documents_df_with_ids(spark, enumerate(texts))


def create_documents_df_with_ids(
    spark: SparkSession, rows: Iterable[tuple]
) -> DataFrame:
    return frame(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns and one with a dot in its name, all set to ``"mine"``."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "a.b")})


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def compute_degrees_and_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Return (degree, smallest node ID in its component) for each node, numbered from 0."""
    degrees = [0] * num_nodes
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        degrees[left] += 1
        degrees[right] += 1
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [(degree, min(component)) for degree, component in zip(degrees, components)]
