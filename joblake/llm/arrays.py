"""NumPy views over Arrow batches, and vectorized array helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# Intermediate arrays use tens of bytes per input byte, so batches are processed in slices of about this size.
SLICE_BYTES = 1 << 20

# Lookup table from byte value to kind: 0 for ASCII whitespace (word delimiters), 1 for everything else.
WORD_BYTES = np.array([not bytes([value]).isspace() for value in range(256)], np.uint8)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Symbols(NamedTuple):
    """A batch of texts flattened into one sequence of symbols, such as words or bytes."""

    data: np.ndarray  # Concatenated bytes of all texts.
    values: np.ndarray  # 64-bit value per symbol; equal symbols have equal values.
    starts: np.ndarray  # Start offset of each symbol in `data`.
    ends: np.ndarray
    first: (
        np.ndarray
    )  # Index of each text's first symbol, followed by the total symbol count.


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_segment_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def find_runs(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of equal non-zero values, splitting runs at `offsets`."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_run = values[boundaries[:-1]] != 0
    return boundaries[:-1][is_run], boundaries[1:][is_run]


def bounded_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Group consecutive segments into slices of about `size`. Any excess is smaller than the slice's last segment."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*starts.tolist(), len(offsets) - 1])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `size` bytes of a text column. Individual texts are never split."""
    for batch in batches:
        for row_slice in bounded_slices(byte_view(batch[column])[1], size):
            yield batch[row_slice]


def map_slices(
    func: Callable[..., pa.Array], texts: pa.Array, *extra_columns: pa.Array
) -> pa.Array:
    """Apply `func` to aligned slices of `texts` and any extra columns, and concatenate the results."""
    slices = list(bounded_slices(byte_view(texts)[1], SLICE_BYTES)) or [slice(0, 0)]
    return pa.concat_arrays(
        [
            func(*(column[row_slice] for column in (texts, *extra_columns)))
            for row_slice in slices
        ]
    )


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the hashes of two sequences into an order-dependent 64-bit hash."""
    mixed = left + _GOLDEN_RATIO
    for _ in range(2):
        mixed *= _GOLDEN_RATIO
        mixed ^= mixed >> np.uint64(32)
    mixed += right
    mixed *= _GOLDEN_RATIO
    return mixed


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every sliding window of `width` values by doubling. `combine` must tolerate overlapping inputs."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with each text's offset into them."""
    data, offsets = byte_view(texts)
    words, starts, _ = _split_by_byte_kind(data, offsets, WORD_BYTES)
    return words, np.searchsorted(starts, offsets)


def word_symbols(texts: pa.Array, byte_kinds: np.ndarray = WORD_BYTES) -> Symbols:
    """Tokenize texts into hashed words. A word is a run of bytes of the same non-zero kind."""
    data, offsets = byte_view(texts)
    words, starts, ends = _split_by_byte_kind(data, offsets, byte_kinds)
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return Symbols(
        data,
        hashes[encoded.indices.to_numpy()],
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def byte_symbols(texts: pa.Array) -> Symbols:
    """Convert texts to one symbol per UTF-8 byte."""
    data, offsets = byte_view(texts)
    boundaries = np.arange(len(data) + 1, dtype=np.int32)
    return Symbols(
        data, data.astype(np.uint64), boundaries[:-1], boundaries[1:], offsets
    )


def _split_by_byte_kind(
    data: np.ndarray, offsets: np.ndarray, byte_kinds: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    kinds = byte_kinds[data]
    starts, ends = find_runs(kinds, offsets)
    return (
        binary_array(data[kinds != 0], lengths_to_offsets(ends - starts)),
        starts,
        ends,
    )
