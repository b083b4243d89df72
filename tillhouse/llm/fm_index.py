"""An FM-index over one shard's passages, with matching statistics computed by backward search.

The Burrows-Wheeler transform is stored in a wavelet tree, using slightly more than log2(vocabulary)
bits per word. Neither the text nor the suffix array is kept. The search follows Ohlebusch, Gog and
Kügel, "Computing Matching Statistics and Maximal Exact Matches on Compressed Full-Text Indexes"
(2010), vectorised across all query passages.
"""

import numpy as np


class BitVector:
    """A packed bit vector with constant-time rank queries (number of ones before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._blocks = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._blocks)
        self._before = np.cumsum(popcounts, dtype=np.int32) - popcounts

    def rank(self, positions: np.ndarray) -> np.ndarray:
        blocks = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before.take(blocks) + np.bitwise_count(
            self._blocks.take(blocks) & low_mask
        )


class WaveletTree:
    """A balanced, pointerless wavelet tree with one bit vector per level; zero bits branch left."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self._levels = []
        for shift in reversed(range(max(alphabet - 1, 1).bit_length())):
            bits = symbols & (1 << shift) != 0
            self._levels.append(
                (1 << shift, BitVector(bits), len(bits) - np.count_nonzero(bits))
            )
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))
        self._leaf_starts = self._descend(
            np.arange(alphabet), np.zeros(alphabet, np.int32)
        )

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, vector, num_zeros in self._levels:
            ranks = vector.rank(positions)
            positions = np.where(
                symbols & bit != 0, num_zeros + ranks, positions - ranks
            )
        return positions

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts.take(symbols)


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array by prefix doubling.

    Zeros are passage terminators, and each is treated as a distinct symbol.
    """
    size = len(text)
    suffixes = np.arange(size)
    keys = np.where(text == 0, suffixes, size + text.astype(np.int64))
    ranks_by_level = []
    while True:
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes.take(order)
        sorted_ranks = np.cumsum(np.diff(keys.take(order), prepend=-1) != 0)
        if sorted_ranks[-1] == size:
            break
        ranks = np.empty(size, np.int32)
        ranks[suffixes] = sorted_ranks
        keys = sorted_ranks << 32 | ranks.take(
            suffixes + (1 << len(ranks_by_level)), mode="clip"
        )
        ranks_by_level.append(ranks)

    lcp = np.zeros(size - 1, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp += (
            ranks.take(suffixes[:-1] + lcp) == ranks.take(suffixes[1:] + lcp)
        ) << level
    return suffixes, lcp


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each interior element.

    The first value must be the minimum.
    """
    previous = np.arange(-1, len(values) - 1, dtype=np.int32)
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous


class FmIndex:
    """An FM-index over passages, where passage ``p`` is ``symbols[offsets[p]:offsets[p + 1]]``.

    Symbols must be in ``[1, alphabet)``. For each distinct sequence of ``window`` symbols, the index
    stores the minimum ``owners`` value among the passages that contain it. At least one passage is
    required.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        owners: np.ndarray,
        alphabet: int,
        window: int,
    ):
        text = np.insert(symbols, offsets[1:], 0)
        suffixes, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffixes - 1], alphabet)
        self._counts = np.bincount(text, minlength=alphabet)
        self._first_rows = np.cumsum(self._counts) - self._counts

        lcp_dtype = np.min_scalar_type(-1 - lcp.max(initial=0))
        self._common = np.pad(lcp, 1, constant_values=-1).astype(lcp_dtype)
        self._widened_low = _previous_smaller_indices(self._common)
        self._widened_high = (
            self._size - _previous_smaller_indices(self._common[::-1])[::-1]
        )

        is_new_window = self._common[:-1] < window
        self._window_starts = BitVector(is_new_window)
        row_owners = np.repeat(owners, np.diff(offsets) + 1)[suffixes]
        self._least_owners = np.minimum.reduceat(
            row_owners, np.flatnonzero(is_new_window)
        )

    def least_owner(self, rows: np.ndarray) -> np.ndarray:
        """Return the minimum owner of the window at the start of each row's suffix."""
        return self._least_owners[self._window_starts.rank(rows + 1) - 1]

    def _extended(self, symbols: np.ndarray, matches: np.ndarray) -> np.ndarray:
        """Prepend a symbol to each (length, start row, end row) match: one backward search step."""
        rows = self._first_rows[symbols] + self._preceding.rank(symbols, matches[1:])
        return np.vstack((matches[0] + 1, rows))

    def _shortened(self, matches: np.ndarray) -> np.ndarray:
        """Return parent LCP intervals: trim each match on the right until it covers more rows."""
        _, low, high = matches
        boundary = np.where(self._common[low] >= self._common[high], low, high)
        return np.stack(
            (
                self._common[boundary],
                self._widened_low[boundary],
                self._widened_high[boundary],
            )
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest indexed match starting at each query position, and the
        row of one suffix that begins with that match.

        Query passages must be non-empty. A match that cannot be extended by the next symbol is
        shortened until it can. A symbol that is not in the index resets the match.
        """
        lengths, rows = np.zeros((2, len(symbols)), np.int32)
        starts, cursors = offsets[:-1], offsets[1:] - 1
        empty_match = np.array([[0], [0], [self._size]])
        matches = np.repeat(empty_match, len(cursors), axis=1)
        while len(cursors):
            extended = self._extended(symbols[cursors], matches)
            is_match = extended[1] < extended[2]
            is_unknown = self._counts[symbols[cursors]] == 0
            matches = np.where(
                is_match,
                extended,
                np.where(is_unknown, empty_match, self._shortened(matches)),
            )
            lengths[cursors], rows[cursors], _ = matches

            cursors = cursors - (is_match | is_unknown)
            active = cursors >= starts
            starts = starts[active]
            cursors = cursors[active]
            matches = matches.compress(active, 1)
        return lengths, rows
