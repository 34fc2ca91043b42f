"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) with vectorized queries."""

import numpy as np

_WORD_BITS = 64


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = popcounts.cumsum() - popcounts
        self.n_zeros = len(bits) - int(popcounts.sum())

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_index, bit_offset = np.divmod(positions, _WORD_BITS)
        mask = (np.uint64(1) << bit_offset.astype(np.uint64)) - np.uint64(1)
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & mask
        )


class WaveletMatrix:
    """A sequence of ``n_bits``-bit symbols, stored as one bit vector per bit, most significant first.

    Each level stably partitions the symbols by its bit, zeros before ones. A range of positions
    therefore maps to two ranges in the next level, and two rank queries find both.
    """

    def __init__(self, symbols: np.ndarray, n_bits: int):
        self._levels = {}
        for bit in (1 << power for power in reversed(range(n_bits))):
            is_set = symbols & bit != 0
            self._levels[bit] = BitVector(is_set)
            if bit > 1:
                symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def count(
        self, min_symbol: int, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count the symbols greater than or equal to ``min_symbol`` in each half-open range."""
        n_higher = 0
        for bit, level in self._levels.items():
            start_ranks = level.rank(starts)
            end_ranks = level.rank(ends)
            if min_symbol & bit:
                starts = level.n_zeros + start_ranks
                ends = level.n_zeros + end_ranks
            else:
                n_higher += end_ranks - start_ranks
                starts = starts - start_ranks
                ends = ends - end_ranks
        return n_higher + ends - starts

    def select(
        self,
        min_symbol: int,
        starts: np.ndarray,
        ends: np.ndarray,
        target_counts: np.ndarray,
    ) -> np.ndarray:
        """Binary search each range for the position where :meth:`count` reaches ``target_counts``.

        Returns the end of the range if the target is never reached.
        """
        low, high = starts, ends
        while (low < high).any():
            middle = (low + high) // 2
            is_reached = (self.count(min_symbol, starts, middle) >= target_counts) | (
                low == high
            )
            low = np.where(is_reached, low, middle + 1)
            high = np.where(is_reached, middle, high)
        return low
