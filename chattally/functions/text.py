"""Column expressions for tokenizing, normalizing and hashing strings."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Alphabet:
    """Word and separator characters, given as the contents of regex character classes.

    Any other character is removed without splitting the surrounding word.
    """

    letters: str
    spaces: str
    apostrophes: str


# Java matches an enumerated character class more than twice as fast as one that uses ranges.
ASCII = Alphabet(string.ascii_letters + string.digits + "_", r" \t\n\x0B\f\r", "'")
UNICODE = Alphabet(r"\p{L}\p{M}\p{N}_", r"\t\n\x0B\f\r\p{Z}", "'\u2019")


def tokens(text: Column | str, alphabet: Alphabet = ASCII) -> Column:
    """Split text into raw tokens on the alphabet's separators."""
    return F.regexp_extract_all(
        text, F.lit(f"[^{alphabet.spaces}{alphabet.apostrophes}]+"), 0
    )


def normalize_token(token: Column | str, alphabet: Alphabet = ASCII) -> Column:
    """Remove characters outside ``alphabet.letters`` before lowercasing the token."""
    return F.lower(F.regexp_replace(token, f"[^{alphabet.letters}]+", ""))


def words(text: Column | str, alphabet: Alphabet = ASCII) -> Column:
    """Return the non-empty normalized tokens in their original order.

    The whole string is normalized at once, which takes two regex passes rather than one per token.
    Apostrophes are replaced with spaces first because lowercasing ignores them when deciding
    whether a Greek sigma is word-final.
    """
    for apostrophe in alphabet.apostrophes:
        text = F.replace(text, F.lit(apostrophe), F.lit(" "))
    cleaned = F.regexp_replace(text, f"[^{alphabet.letters}{alphabet.spaces}]+", "")
    return F.regexp_extract_all(F.lower(cleaned), F.lit(f"[{alphabet.letters}]+"), 0)


def is_word(text: str) -> Column:
    """Check whether the named column holds a normalized token that ``words`` could produce."""
    return (F.col(text) != "") & (F.col(text) == normalize_token(text))


def split_comma_list(text: Column | str) -> Column:
    """Split a comma-separated list, trimming spaces and dropping empty items."""
    return F.array_remove(
        F.transform(F.split(text, ","), lambda item: F.trim(item)), ""
    )


def all_non_empty(*col_names: str) -> Column:
    """Build a predicate requiring all named columns to be non-null and non-empty."""
    return reduce(and_, (F.col(col_name) != "" for col_name in col_names))


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def digest(value: Column | str) -> Column:
    """Compute a binary SHA-256 hash to replace the full value in shuffles and streaming state."""
    return F.unhex(F.sha2(value, 256))


def row_digest(*cols: Column | str) -> Column:
    """Hash several string columns, keeping field boundaries and distinguishing null from empty."""
    return digest(F.to_json(F.array(*cols)))
