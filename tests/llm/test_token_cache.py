import gc
import random
import threading
import tracemalloc
import weakref
from itertools import accumulate

import pyarrow as pa

from joblake.llm import token_cache
from joblake.llm.token_cache import TokenCache, worker_cache


def byte_encoder(vocabulary=b""):
    return lambda pieces: map(list, pieces)


def test_encodes_correctly_with_hash_collisions_oversized_pieces_and_full_cache(
    monkeypatch,
):
    monkeypatch.setattr(token_cache, "MAX_CACHED_PIECES", 20)
    rng = random.Random(1)
    cache = TokenCache(byte_encoder())
    words = [
        b"",
        b"\0",
        b"\0\0",
        *(rng.randbytes(rng.randrange(40)) for _ in range(100)),
    ]
    for batch_size in (0, 5, 5, 300, 300, 0, 1):
        pieces = rng.choices(words, k=batch_size)
        ids, offsets = cache.encode(pa.array(pieces, pa.binary()))
        assert ids.tolist() == list(b"".join(pieces))
        assert offsets.tolist() == [0, *accumulate(map(len, pieces))]


def test_cache_hit_skips_encoder():
    encoder_inputs = []

    def recording_encoder(pieces):
        encoder_inputs.extend(pieces)
        return map(list, pieces)

    cache = TokenCache(recording_encoder)
    for _ in range(3):
        cache.encode(pa.array([b"word", b"word"]))
    assert encoder_inputs == [b"word"]


def test_full_cache_has_low_memory_overhead(monkeypatch):
    capacity = 50_000
    monkeypatch.setattr(token_cache, "MAX_CACHED_PIECES", capacity)
    pieces = pa.array([b"%05d" % i for i in range(capacity)])
    TokenCache(byte_encoder()).encode(pieces[:10])
    gc.collect()
    baseline_bytes = (
        pa.total_allocated_bytes() + pa.system_memory_pool().bytes_allocated()
    )
    tracemalloc.start()
    try:
        cache = TokenCache(byte_encoder())
        cache.encode(pieces)
        retained_bytes = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    retained_bytes += (
        pa.total_allocated_bytes()
        + pa.system_memory_pool().bytes_allocated()
        - baseline_bytes
    )
    assert retained_bytes < 60 * capacity


def test_worker_cache_is_reused_while_active_and_evicted_when_idle(monkeypatch):
    evicted = threading.Event()
    weakref.finalize(worker_cache(byte_encoder, b""), evicted.set)
    assert (
        worker_cache(byte_encoder, b"") is worker_cache(byte_encoder, b"")
        and not evicted.is_set()
    )
    monkeypatch.setattr(token_cache, "IDLE_SECONDS", 0.05, raising=False)
    worker_cache(byte_encoder, b"")
    assert evicted.wait(5)
