"""Cache token ids per worker to avoid re-encoding repeated pieces of text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chattally.llm.batches import unflatten_lists

TOKEN_IDS_TYPE = pa.list_(pa.int32())


class PieceCache:
    """A cache of ``encode`` results for byte strings, limited to roughly ``capacity_bytes``.

    When full, it evicts the newer half. Frequent pieces tend to appear early, so they stay cached.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], capacity_bytes: int = 32 * 2**20
    ):
        self._encode = encode
        self._capacity_bytes = capacity_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode_texts(self, pieces: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Return token ids per text, where ``offsets`` marks the text boundaries in ``pieces``."""
        dict_encoded = pieces.dictionary_encode()
        token_ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return unflatten_lists(token_ids.values, token_ids.offsets.to_numpy()[offsets])

    def _look_up(self, unique_pieces: pa.Array) -> pa.Array:
        """Look up token ids, building the hash table on the batch, not the much larger cache."""
        batch_indices = pc.index_in(self._pieces, unique_pieces)
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[batch_indices.drop_null()] = pc.indices_nonzero(
            batch_indices.is_valid()
        )
        misses = unique_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, self._encode(misses)])
        self._pieces = pa.concat_arrays([self._pieces, misses])
        token_ids = self._ids.take(cache_indices)
        while self._pieces.nbytes + self._ids.nbytes > self._capacity_bytes and len(
            self._pieces
        ):
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        return token_ids
