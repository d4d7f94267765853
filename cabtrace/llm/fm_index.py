"""An FM-index over integer sequences, based on Ferragina and Manzini, "Indexing Compressed Text" (2005).

The index stores the Burrows-Wheeler transform in a wavelet tree, along with a sampled suffix array.
All operations are vectorized over arrays of queries.
"""

import numpy as np

from cabtrace.llm.arrays import lengths_to_offsets, gather, run_offsets

# Terminates each sequence. It never matches in a pattern, so matches cannot cross sequence boundaries.
SENTINEL = 0

_ONE = np.uint64(1)


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._earlier = lengths_to_offsets(np.bitwise_count(self._words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & _ONE
            == _ONE
        )

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        mask = (_ONE << (positions & 63).view(np.uint64)) - _ONE
        return self._earlier[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree that answers rank queries in one step per symbol bit.

    The tree branches on the least significant bit first. The nodes of a level share one bit vector, with
    all left children before all right children. This layout needs no pointers and sorts the symbols.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels: list[tuple[RankBitVector, int]] = []
        for depth in range(int(symbols.max(initial=0)).bit_length()):
            bits = symbols & (1 << depth) != 0
            left = np.flatnonzero(~bits)
            self._levels.append((RankBitVector(bits), len(left)))
            symbols = np.concatenate(
                [gather(symbols, left), gather(symbols, np.flatnonzero(bits))]
            )

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the total count of smaller symbols plus the count of equal symbols before each position.

        ``symbols`` defaults to the symbol stored at each position.
        """
        for depth, (bits, left_size) in enumerate(self._levels):
            goes_right = bits.at(positions) if symbols is None else symbols >> depth & 1
            ones = bits.ones_before(positions)
            positions = np.where(goes_right, left_size + ones, positions - ones)
        return positions


class FmIndex:
    """An FM-index over the sequences concatenated in ``symbols``, each terminated by `SENTINEL`.

    A *row* is an index into the suffix array. Suffix positions are sampled every ``sample_step`` symbols
    and at the start of each sequence.
    """

    def __init__(self, symbols: np.ndarray, sample_step: int = 16) -> None:
        suffixes = sort_suffixes(symbols)
        bwt = gather(symbols, suffixes - 1)
        is_sampled = (suffixes % sample_step == 0) | (bwt == SENTINEL)
        self._tree = WaveletTree(bwt)
        self._sampled = RankBitVector(is_sampled)
        self._positions = suffixes[is_sampled]
        self._size = len(symbols)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the half-open row range of the suffixes starting with each pattern ``symbols[start:end]``.

        Uses backward search. Pattern symbols must occur in the index or be `SENTINEL`, which never matches.
        """
        rows = np.tile([[0], [self._size]], len(starts))
        active, step = np.flatnonzero(starts < ends), 1
        while len(active):
            query_symbols = symbols[ends[active] - step]
            rows[:, active] = narrowed = self._tree.rank(
                rows[:, active], query_symbols
            ) * (query_symbols != SENTINEL)
            active = active[
                (narrowed[0] < narrowed[1]) & (starts[active] < ends[active] - step)
            ]
            step += 1
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix position by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._positions[self._sampled.ones_before(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._tree.rank(rows[~is_sampled])
            steps = steps + 1
        return positions


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    Each `SENTINEL` sorts before the next, so even ties between duplicate sequences resolve at their ends.
    """
    sentinel_positions = np.flatnonzero(symbols == SENTINEL)
    keys = symbols.astype(np.int64) + len(sentinel_positions)
    keys[sentinel_positions] = np.arange(len(sentinel_positions))
    keys = keys << 32 | np.roll(keys, -1)
    suffixes = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int64)
    tied, prefix_length = suffixes.copy(), 2
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = ordered = gather(gather(suffixes, tied), order)
        group_offsets = run_offsets(gather(keys, order))
        group_sizes = np.diff(group_offsets)
        rank[ordered] = np.repeat(tied[group_offsets[:-1]], group_sizes)
        still_tied = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        tied = tied[still_tied]
        ordered = ordered[still_tied]
        keys = rank[ordered] << 32 | rank[ordered + prefix_length]
        prefix_length = 2 * prefix_length
    return suffixes
