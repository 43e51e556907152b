"""Vectorized whitespace tokenization of text batches into flat arrays."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from chattally.llm.batches import (
    unflatten_strings,
    flatten_strings,
    lengths_to_offsets,
    offsets_to_parent_indices,
    permute_hashes,
    hash_strings,
)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """A batch of texts split into words on ASCII whitespace. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` covers the word range
    ``[offsets[t], offsets[t + 1])``, and ``byte_offsets`` gives its byte range in the same way.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = flatten_strings(texts)
        self._in_word = ~is_space(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[:-1] & self._in_word[1:]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_parent_indices(self.offsets)

    @cached_property
    def spellings(self) -> pa.DictionaryArray:
        """The words, dictionary-encoded so that each distinct word is processed once per batch."""
        words = unflatten_strings(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        )
        return words.dictionary_encode()

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_strings(self.spellings.dictionary)[
            self.spellings.indices.to_numpy()
        ]

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return self.offsets[self.texts + 1] - np.arange(len(self))

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the ``width``-word window starting at each word, truncated at the end of its text."""
        hashes = self.hashes
        for step in range(1, width):
            hashes = permute_hashes(hashes) + np.roll(self.hashes, -step) * (
                self.remaining > step
            )
        return permute_hashes(hashes)
