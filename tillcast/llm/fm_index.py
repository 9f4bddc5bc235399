"""An FM-index (Ferragina and Manzini) over integer symbols, with vectorized batch search."""

import numpy as np

from tillcast.llm.arrays import lengths_to_offsets


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def probe(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of ones before it."""
        word_indices = positions >> 6
        shifted = self._words[word_indices] >> (positions & 63).astype(np.uint64)
        return (shifted & 1).astype(bool), self._ones_before[
            word_indices + 1
        ] - np.bitwise_count(shifted)


class WaveletTree:
    """A wavelet tree for symbol rank queries, stored as one bit vector per level.

    Levels split on the least significant bit first, so the leaves end up in symbol order. A descent
    therefore returns the number of smaller symbols plus the symbol's rank, which is the LF mapping
    of an FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for depth in range(int(symbols.max()).bit_length()):
            bits = (symbols & 1 << depth).astype(bool)
            left = symbols.compress(~bits)
            right = symbols.compress(bits)
            self._levels.append((RankBitVector(bits), len(left)))
            symbols = np.concatenate([left, right])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map ``positions`` to the leaf level along ``symbols`` (default: the symbols stored there)."""
        for depth, (level, n_left) in enumerate(self._levels):
            stored_bits, ranks = level.probe(positions)
            goes_right = stored_bits if symbols is None else symbols & 1 << depth
            positions = np.where(goes_right, n_left + ranks, positions - ranks)
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of a sequence, plus one in ``sample_rate`` suffix positions.

    Neither the original sequence nor its full suffix array is stored.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        terminated = np.append(symbols + 1, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % sample_rate == 0
        self._size = len(terminated)
        self._n_symbols = int(terminated.max())
        self._transform = WaveletTree(terminated[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        """Return the rank of the first matching suffix and the match count for each pattern.

        Patterns are slices of ``symbols`` and are matched by backward search. A symbol that is not
        in the indexed sequence, such as a negative one, matches nothing.
        """
        is_known = (symbols >= 0) & (symbols < self._n_symbols)
        ranges = np.tile([[0], [self._size]], len(starts))
        active = np.arange(len(starts))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (ranges[0, active] < ranges[1, active])
            ]
            positions = starts[active] + lengths[active] - 1 - n_matched
            next_ranges = self._transform.descend(
                ranges[:, active], symbols[positions] + 1
            )
            ranges[:, active] = next_ranges * is_known[positions]
        return ranges[0], ranges[1] - ranges[0]

    def locate(self, suffix_ranks: np.ndarray) -> np.ndarray:
        """Return each suffix's start position by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(suffix_ranks), np.int64)
        pending, steps = np.arange(len(suffix_ranks)), 0
        while len(pending):
            is_sampled, sample_indices = self._sampled.probe(suffix_ranks)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            suffix_ranks = self._transform.descend(suffix_ranks[~is_sampled])
            steps += 1
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the unique minimum.

    Each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    ranks = symbols.astype(np.int64)
    radix = max(size, int(symbols.max()) + 1)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] * radix + ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        is_group_start = np.diff(keys[sort_order], prepend=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        tied = tied[~is_singleton]
        prefix_length = 2 * prefix_length
    return suffix_array
