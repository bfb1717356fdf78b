"""Compact hash tables that map pre-tokens to values, with vectorized batch lookups.

An entry uses about a third of the memory of a dict entry, so a worker can cache a million pre-tokens.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from ticketlake.llm.workers import as_bytes, to_offsets_and_bytes

KEY_BYTES = 24
CACHE_ENTRIES = 1 << 20

_EMPTY_SLOT = -1

# Odd multipliers for multiply-shift hashing, one for each 8 bytes of a key.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)

# Row n is a mask that pads a key with 0xFF after its first n bytes. 0xFF never occurs in valid UTF-8.
_PADDING = np.triu(np.full((KEY_BYTES + 1, KEY_BYTES), 0xFF, np.uint8)).view(np.uint64)

Lookup = Callable[[pa.LargeBinaryArray], pa.Array]


class PreTokenTable:
    """Open-addressing hash table with a maximum load factor of 0.5.

    Keys are stored in full, so hash collisions cannot cause false hits.
    """

    def __init__(self, entries: int, value_type: pa.DataType):
        self._bits = max(1, 2 * entries - 1).bit_length()
        self._entry_in_slot = np.full(1 << self._bits, _EMPTY_SLOT, np.int32)
        self._keys = np.zeros((entries, len(_HASH_MULTIPLIERS)), np.uint64)
        self._values = pa.array([], value_type)

    def __len__(self) -> int:
        return len(self._values)

    def put(self, pre_tokens: pa.LargeBinaryArray, values: pa.Array) -> None:
        """Insert distinct new pre-tokens up to the table's capacity, skipping any longer than `KEY_BYTES` bytes."""
        keys, slots, eligible_indices = self._address(pre_tokens)
        insert_indices = eligible_indices[: len(self._keys) - len(self)]
        if not len(insert_indices):
            return
        entries = len(self) + np.arange(len(insert_indices))
        slots = slots[insert_indices]
        self._keys[entries] = keys[insert_indices]
        self._values = pa.concat_arrays([self._values, values.take(insert_indices)])
        while len(entries):
            is_free = self._entry_in_slot[slots] == _EMPTY_SLOT
            self._entry_in_slot[slots[is_free]] = entries[is_free]
            has_collision = self._entry_in_slot[slots] != entries
            entries = entries[has_collision]
            slots = self._next(slots[has_collision])

    def get(self, pre_tokens: pa.LargeBinaryArray, otherwise: Lookup) -> pa.Array:
        """Return the value of each pre-token, resolving all misses with a single call to `otherwise`."""
        entries = self._find(pre_tokens)
        hits = np.flatnonzero(entries != _EMPTY_SLOT)
        misses = np.flatnonzero(entries == _EMPTY_SLOT)
        values = pa.concat_arrays(
            [self._values.take(entries[hits]), otherwise(pre_tokens.take(misses))]
        )
        value_indices = np.empty(len(values), np.int64)
        value_indices[np.concatenate([hits, misses])] = np.arange(len(values))
        return values.take(value_indices)

    def _find(self, pre_tokens: pa.LargeBinaryArray) -> np.ndarray:
        matched_entries = np.full(len(pre_tokens), _EMPTY_SLOT)
        keys, slots, pending = self._address(pre_tokens)
        while len(pending):
            entries = self._entry_in_slot[slots[pending]]
            pending = pending[entries != _EMPTY_SLOT]
            entries = entries[entries != _EMPTY_SLOT]
            is_match = (
                self._keys.take(entries, axis=0) == keys.take(pending, axis=0)
            ).all(axis=1)
            matched_entries[pending[is_match]] = entries[is_match]
            pending = pending[~is_match]
            slots[pending] = self._next(slots[pending])
        return matched_entries

    def _address(
        self, pre_tokens: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the padded keys, their initial slots, and the indices of the pre-tokens that fit in a key."""
        offsets, data = to_offsets_and_bytes(pre_tokens)
        sizes = np.diff(offsets)
        prefixes = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, KEY_BYTES)), KEY_BYTES
        )[offsets[:-1]]
        keys = prefixes.view(np.uint64) | _PADDING.take(sizes, axis=0, mode="clip")
        slots = (keys ^ keys >> 29) @ _HASH_MULTIPLIERS >> (64 - self._bits)
        return keys, slots.astype(np.int64), np.flatnonzero(sizes <= KEY_BYTES)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) % len(self._entry_in_slot)


class PreTokenCache:
    """Per-worker cache of `compute(pre_token)` for at most `entries` pre-tokens.

    Frequent pre-tokens tend to appear early, so a full cache does not evict entries. It resets once the miss count
    exceeds a few times its capacity, in case the input distribution has changed.
    """

    def __init__(
        self,
        compute: Callable[[str], object],
        value_type: pa.DataType,
        entries: int = CACHE_ENTRIES,
    ):
        self._compute = compute
        self._value_type = value_type
        self._entries = entries
        self._table = PreTokenTable(entries, value_type)
        self._misses = 0

    def get(self, pre_tokens: pa.LargeBinaryArray) -> pa.Array:
        """Return the value of each pre-token, computing it on a cache miss. The pre-tokens must be distinct."""
        if self._misses > 4 * self._entries:
            self._table, self._misses = (
                PreTokenTable(self._entries, self._value_type),
                0,
            )
        return self._table.get(pre_tokens, self._learn)

    def _learn(self, pre_tokens: pa.LargeBinaryArray) -> pa.Array:
        values = pa.array(
            [self._compute(pre_token.decode()) for pre_token in as_bytes(pre_tokens)],
            self._value_type,
        )
        self._table.put(pre_tokens, values)
        self._misses += len(values)
        return values
