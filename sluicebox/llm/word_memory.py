"""A fixed-size cache from words to their token ids."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from sluicebox.llm.batches import from_binary_array

_SLOT_BITS = 20
_KEY_BYTES = 24
_IDS_PER_SLOT = 11
# Odd multipliers, one for each eight bytes of a key.
_HASH_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


class WordTokenCache:
    """Direct-mapped cache for short words. Each slot stores a full word and its token ids; collisions evict it."""

    def __init__(self, vocabulary_size: int):
        self.keys = np.zeros((2**_SLOT_BITS, len(_HASH_FACTORS)), np.uint64)
        self.ids = np.zeros(
            (2**_SLOT_BITS, _IDS_PER_SLOT), np.min_scalar_type(vocabulary_size)
        )
        self.counts = np.zeros(2**_SLOT_BITS, np.int8)

    def encode(
        self, words: pa.BinaryArray, encode_misses: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of each non-empty word, calling ``encode_misses`` for cache misses."""
        data, offsets = from_binary_array(words)
        key_bytes = _to_padded_rows(data, offsets, _KEY_BYTES)
        key_bytes[:, -1] = np.minimum(np.diff(offsets), _KEY_BYTES)
        keys = key_bytes.view(np.uint64)
        slots = ((keys ^ keys >> 29) @ _HASH_FACTORS >> 64 - _SLOT_BITS).astype(np.intp)
        is_hit = (self.keys.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        new_ids = encode_misses(words.take(misses))
        cached_ids = self._recall(slots[hits]).cast(new_ids.type)
        is_cacheable = (key_bytes[misses, -1] < _KEY_BYTES) & (
            new_ids.value_lengths().to_numpy() <= _IDS_PER_SLOT
        )
        self._remember(
            slots[misses[is_cacheable]],
            keys[misses[is_cacheable]],
            new_ids.filter(is_cacheable),
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.append(hits, misses), kind="stable")
        )

    def _recall(self, slots: np.ndarray) -> pa.ListArray:
        counts = self.counts[slots]
        ids = self.ids.take(slots, axis=0)[np.arange(_IDS_PER_SLOT) < counts[:, None]]
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)), ids)

    def _remember(self, slots: np.ndarray, keys: np.ndarray, ids: pa.ListArray) -> None:
        slots, first_indices = np.unique(slots, return_index=True)
        ids = ids.take(first_indices)
        self.keys[slots], self.counts[slots] = keys[first_indices], ids.value_lengths()
        self.ids[slots] = _to_padded_rows(
            ids.values.to_numpy(), ids.offsets.to_numpy(), _IDS_PER_SLOT
        )


def _to_padded_rows(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Split ``values`` at ``offsets`` into rows, each truncated or zero-padded to ``width``."""
    rows = sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]]
    return rows * (np.arange(width) < np.diff(offsets)[:, None])
