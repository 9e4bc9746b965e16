"""Bit-sliced Hamming distance search: each machine word holds the same bit of 64 fingerprints."""

from collections.abc import Iterator

import numpy as np

from joblake.llm.arrays import bounded_slices, lengths_to_offsets, concat_ranges

LANES = 64

_ALL_LANES = np.uint64(2**LANES - 1)
_COMPARISONS_PER_STEP = 1 << 14


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of fingerprints within Hamming distance `radius`, in batches of bounded size.

    Fingerprint i is compared with the blocks containing indices i + 1 to `ends[i] - 1`. Any other matches in those
    blocks, including self-matches, are also returned.
    """
    planes = bit_planes(fingerprints)
    probes = np.flatnonzero(np.arange(len(ends)) + 1 < ends)
    first_blocks = (probes + 1) // LANES
    block_counts = (ends[probes] - 1) // LANES - first_blocks + 1
    for batch in bounded_slices(
        lengths_to_offsets(block_counts), _COMPARISONS_PER_STEP
    ):
        probe_idx = np.repeat(probes[batch], block_counts[batch])
        block_idx = concat_ranges(first_blocks[batch], block_counts[batch])
        active_idx, match_masks = _find_close_lanes(
            planes, fingerprints[probe_idx], block_idx, radius
        )
        match_idx, lane = np.nonzero(_unpack_bits(match_masks))
        left = probe_idx[active_idx[match_idx]]
        right = block_idx[active_idx[match_idx]] * LANES + lane
        in_bounds = right < len(fingerprints)
        yield left[in_bounds], right[in_bounds]


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Lane j of word [bit, block] holds that bit of fingerprint `64 * block + j`. Unused lanes are zero-padded.
    """
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def _find_close_lanes(
    planes: np.ndarray, probes: np.ndarray, blocks: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    """Return the indices of (probe, block) pairs with a lane within `radius`, and bitmasks of the matching lanes.

    Each lane has a distance counter, bit-sliced like the fingerprints. The counter is biased to overflow at
    `radius + 1` differing bits, and a block is pruned once all its lanes have overflowed.
    """
    width = max(2, radius.bit_length())
    bias = 2**width - 1 - radius
    counter = np.zeros((width, len(probes)), np.uint64)
    counter[[digit for digit in range(width) if bias >> digit & 1]] = _ALL_LANES
    overflow = np.zeros(len(probes), np.uint64)
    active_idx = np.arange(len(probes))
    for bit in range(0, 64, 4):
        a, b, c, d = (
            planes[plane, blocks] ^ (-(probes >> plane & 1)).view(np.uint64)
            for plane in range(bit, bit + 4)
        )
        counter[0], first_carry = _carry_save_add(counter[0], a, b)
        counter[0], second_carry = _carry_save_add(counter[0], c, d)
        counter[1], carry = _carry_save_add(counter[1], first_carry, second_carry)
        for digit in range(2, width):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        overflow |= carry
        is_active = overflow != _ALL_LANES
        if not is_active.all():
            active_idx, probes, blocks, overflow = (
                active_idx[is_active],
                probes[is_active],
                blocks[is_active],
                overflow[is_active],
            )
            counter = counter[:, is_active]
    return active_idx, ~overflow


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in every lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, a & b | partial_sum & c


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)
