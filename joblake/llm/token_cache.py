"""Cache token ids so each distinct piece of text is tokenized once per Python worker, not once per occurrence."""

from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from joblake.llm.arrays import byte_view

Encoder = Callable[[list[bytes]], Iterable[list[int]]]

# These limits cap the cache at about 50 MB. Frequent pieces appear early, so a full cache needs no eviction.
MAX_CACHED_PIECES = 1_000_000
MAX_CACHED_BYTES = 24
# Release the cache after this idle timeout, because Spark reuses the worker for other tasks that need the memory.
IDLE_SECONDS = 20.0

_SLOTS_PER_PIECE = 3

_expiry: Timer | None = None


class TokenCache:
    """A direct-mapped cache from pieces of text, such as words, to their token ids.

    Pieces and ids are stored in two contiguous arrays; Python objects would use several times the memory. Each piece
    hashes to a slot, which points to an entry or, if empty, to the null sentinel at index 0. A piece that collides
    with an occupied slot is re-encoded each time.
    """

    def __init__(self, encoder: Encoder):
        self._encoder = encoder
        self._entry_of = np.zeros(_SLOTS_PER_PIECE * MAX_CACHED_PIECES, np.int32)
        self._pieces = self._ids = pa.nulls(1, pa.binary())

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and each piece's offsets into them."""
        dict_array = pieces.dictionary_encode()
        distinct = dict_array.dictionary.cast(pa.binary())
        keys = distinct.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, keys), np.int64, len(keys)) % len(self._entry_of)
        entries = self._entry_of[slots]
        is_miss = pc.not_equal(self._pieces.take(entries), distinct).fill_null(True)
        misses = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        new_ids = pa.array(
            [array("i", ids).tobytes() for ids in self._encoder(keys[misses].tolist())],
            pa.binary(),
        )
        packed_ids = pc.replace_with_mask(self._ids.take(entries), is_miss, new_ids)
        self._remember(slots[misses], distinct.take(misses), new_ids)
        data, offsets = byte_view(
            packed_ids.cast(pa.large_binary()).take(dict_array.indices)
        )
        return data.view(np.int32), offsets // 4

    def _remember(self, slots: np.ndarray, pieces: pa.Array, ids: pa.Array) -> None:
        remaining_capacity = MAX_CACHED_PIECES + 1 - len(self._pieces)
        is_short = pc.binary_length(pieces).to_numpy() <= MAX_CACHED_BYTES
        cacheable = np.flatnonzero(is_short & (self._entry_of[slots] == 0))[
            :remaining_capacity
        ]
        if len(cacheable):
            new_slots, first_idx = np.unique(slots[cacheable], return_index=True)
            entries = len(self._pieces) + np.arange(len(new_slots))
            # Unlike the default pool, the system pool can release pages that another thread allocated.
            pool = pa.system_memory_pool()
            self._pieces, self._ids = (
                pa.concat_arrays(
                    [self._pieces, pieces.take(cacheable[first_idx])], pool
                ),
                pa.concat_arrays([self._ids, ids.take(cacheable[first_idx])], pool),
            )
            self._entry_of[new_slots] = entries
            pool.release_unused()


def worker_cache(
    make_encoder: Callable[[bytes], Encoder], vocabulary: bytes
) -> TokenCache:
    """Return this worker's cache for the given vocabulary file contents. Call for every batch to reset the idle timer.

    The cache persists across tasks until a different one is requested or it has been idle for `IDLE_SECONDS`.
    """
    global _expiry
    if _expiry:
        _expiry.cancel()
    cache = _get_singleton_cache(make_encoder, vocabulary)
    _expiry = Timer(IDLE_SECONDS, _release_cache)
    _expiry.daemon = True
    _expiry.start()
    return cache


@lru_cache(maxsize=1)
def _get_singleton_cache(
    make_encoder: Callable[[bytes], Encoder], vocabulary: bytes
) -> TokenCache:
    return TokenCache(make_encoder(vocabulary))


def _release_cache() -> None:
    """Drop the cache and its encoder, and release unused memory to the operating system."""
    _get_singleton_cache.cache_clear()
    pa.system_memory_pool().release_unused()
