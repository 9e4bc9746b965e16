"""A run-length Burrows-Wheeler transform (BWT) index over a few texts, based on Gagie, Navarro and Prezza (2018).

Each BWT row pairs a suffix, in sorted order, with its preceding byte. In repetitive text those bytes form long runs.
The index stores a few integers per run and samples the suffix array only at the first and last row of each run.
"""

from typing import NamedTuple

import numpy as np

from joblake.llm.arrays import lengths_to_offsets


class RunIndex(NamedTuple):
    """An index over concatenated texts. Each text ends in a unique sentinel so matches cannot cross text boundaries."""

    symbols: (
        np.ndarray
    )  # Text j ends in sentinel j; byte values are shifted above the sentinel range.
    marks: np.ndarray  # Sentinel positions.
    heads: np.ndarray  # Symbol of each run.
    run_starts: np.ndarray  # First row of each run, followed by the total row count.
    top_samples: np.ndarray  # Suffix array sample at the first row of each run.
    bottom_samples: np.ndarray  # Suffix array sample at the last row of each run.

    @classmethod
    def build(cls, data: np.ndarray, offsets: np.ndarray) -> "RunIndex":
        text_ids = np.arange(len(offsets) - 1)
        symbols = np.insert(
            data.astype(np.int32) + len(text_ids), offsets[1:], text_ids
        )
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        bounds = np.flatnonzero(np.diff(bwt, prepend=-1, append=-1))
        starts = bounds[:-1]
        return cls(
            symbols,
            offsets[1:] + text_ids,
            bwt[starts],
            bounds,
            suffixes[starts],
            suffixes[bounds[1:] - 1],
        )

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's suffix position and its longest common prefix (LCP) length with the previous row.

        All texts are traversed in lockstep, backwards from their sentinels, with one LF-mapping step per byte.
        Within a run the previous row has the same preceding byte, so the LCP grows by one. At the start of a run the
        LCP is recomputed against the last sample of that byte's previous run.
        """
        run_order = np.argsort(self.heads, kind="stable")
        shifts = np.empty(len(run_order), np.int64)
        shifts[run_order] = (
            lengths_to_offsets(np.diff(self.run_starts)[run_order])[:-1]
            - self.run_starts[run_order]
        )
        start_lcps = np.zeros(len(run_order), np.int64)
        prev_runs, runs = run_order[:-1], run_order[1:]
        start_lcps[runs] = self._common_lengths(
            self.bottom_samples[prev_runs] - 1, self.top_samples[runs] - 1
        )

        text_lengths = np.diff(self.marks, prepend=-1) - 1
        row = np.argsort(
            -text_lengths
        )  # Sentinel j is in row j. Longest texts go first, as they stay active longest.
        active_counts = np.searchsorted(
            -text_lengths[row], -np.arange(text_lengths.max())
        )
        position = self.marks[row]
        lcp = np.zeros(len(row), np.int64)
        positions, lcps = np.zeros((2, len(self.symbols)), np.int64)
        positions[row] = position
        for num_active in active_counts.tolist():
            row = row[:num_active]
            position = position[:num_active] - 1
            lcp = lcp[:num_active]
            run = self.run_starts.searchsorted(row, "right") - 1
            lcp = np.where(row == self.run_starts[run], start_lcps[run], lcp + 1)
            row = row + shifts[run]
            positions[row], lcps[row] = position, lcp
        return positions, lcps

    def starts_earlier(self, window: int) -> np.ndarray:
        """Return a mask of the byte positions whose `window`-byte substring also occurs at an earlier position."""
        positions, lcps = self.matching_statistics()
        group_starts = np.flatnonzero(lcps < window)
        first_occurrences = np.minimum.reduceat(positions, group_starts)
        is_repeat = np.ones(len(positions), bool)
        is_repeat[first_occurrences] = False
        return np.delete(is_repeat, self.marks)

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        while len(active):
            is_match = self.symbols[left] == self.symbols[right]
            active = active[is_match]
            left = left[is_match] + 1
            right = right[is_match] + 1
            lengths[active] += 1
        return lengths


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique."""
    size = len(symbols)
    bits = max(size, int(symbols.max())).bit_length()
    ranks = symbols.astype(np.int64)
    positions = np.arange(size)
    prefix_length = 1
    while True:
        keys = ranks << bits
        keys[:-prefix_length] |= ranks[prefix_length:]
        if (
            3 * bits < 64
        ):  # Pack positions into the keys when they fit: sort is several times faster than argsort.
            keys = np.sort(keys << bits | positions)
            order, keys = keys & (1 << bits) - 1, keys >> bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        is_new_rank = keys[1:] != keys[:-1]
        if is_new_rank.all():
            return order
        ranks[order] = lengths_to_offsets(is_new_rank)
        prefix_length *= 2
