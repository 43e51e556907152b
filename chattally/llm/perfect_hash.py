"""A minimal perfect hash that maps a fixed set of n keys to indices 0..n-1 without collisions."""

from __future__ import annotations

import numpy as np

from chattally.llm.batches import permute_hashes


class PerfectHash:
    """Multi-level bit arrays over distinct 64-bit keys (BBHash; Limasset et al., 2017).

    Each key is assigned to the first level where it has no collision. Its index is the rank of its
    bit (the number of set bits before it), so the keys themselves are not stored.
    """

    def __init__(self, keys: np.ndarray):
        if len(np.unique(keys)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        n_assigned = 0
        while len(keys):
            n_bits = 64 * (len(keys) // 32 + 1)
            positions = self._places(keys, len(self._levels), n_bits)
            has_single_key = np.bincount(positions, minlength=n_bits) == 1
            words = np.packbits(has_single_key, bitorder="little").view("<u8")
            popcounts = np.bitwise_count(words).astype(np.int64)
            self._levels.append((words, n_assigned + np.cumsum(popcounts) - popcounts))
            n_assigned += popcounts.sum()
            keys = keys[~has_single_key[positions]]

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index. Unknown keys also get a valid index, so callers must verify."""
        indices = np.zeros(len(keys), np.int64)
        pending_rows = np.arange(len(keys))
        for level, (words, rank_offsets) in enumerate(self._levels):
            word_idx, bit_idx = np.divmod(
                self._places(keys[pending_rows], level, 64 * len(words)), 64
            )
            bit_mask = np.uint64(1) << bit_idx.astype(np.uint64)
            is_set = words[word_idx] & bit_mask > 0
            ranks = rank_offsets[word_idx] + np.bitwise_count(
                words[word_idx] & (bit_mask - 1)
            )
            indices[pending_rows[is_set]] = ranks[is_set]
            pending_rows = pending_rows[~is_set]
        return indices

    @staticmethod
    def _places(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
        return (permute_hashes(keys, level) % n_bits).astype(np.int64)
