"""Re-Pair grammar compression of a sequence of ids (Larsson and Moffat, 1999).

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Each pass applies every
replacement that does not overlap a more frequent pair, so compression takes a few dozen vectorised
passes instead of one pass per replacement.
"""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.words import GOLDEN_GAMMA, sizes_to_offsets, factorize

# A rule is stored as three numbers, so it only saves space if it is used at least four times.
MIN_PAIR_FREQUENCY = 4


class Grammar(NamedTuple):
    """A Re-Pair grammar and its compressed sequence.

    Symbols below ``terminals`` are ids. Nonterminal ``terminals + r`` produces ``lefts[r]``
    followed by ``rights[r]``, and expands to ``lengths[r]`` ids.
    """

    terminals: int
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the ids in ``[start, stop)``, expanding only the symbols that cover that range."""
        symbol_lengths = np.concatenate(
            (np.ones(self.terminals, np.int32), self.lengths)
        )
        offsets = sizes_to_offsets(symbol_lengths.take(self.sequence))
        start, stop, _ = slice(start, stop).indices(offsets[-1])
        first = np.searchsorted(offsets, start, "right") - 1
        end = np.searchsorted(offsets, stop)

        positions = offsets[first:end] - offsets[first]
        ids = np.empty(max(offsets[end] - offsets[first], 0), np.int32)
        ids[positions] = symbols = self.sequence[first:end]
        while len(nonterminal_indices := np.flatnonzero(symbols >= self.terminals)):
            rules = symbols.take(nonterminal_indices) - self.terminals
            positions = positions.take(nonterminal_indices)
            lefts = self.lefts.take(rules)
            positions = np.concatenate(
                (positions, positions + symbol_lengths.take(lefts))
            )
            ids[positions] = symbols = np.concatenate((lefts, self.rights.take(rules)))
        return ids[start - offsets[first] : max(start, stop) - offsets[first]]


def _select_alternate_positions(positions: np.ndarray) -> np.ndarray:
    """Return the first, third, etc. of each run of consecutive ``positions``, which must be > 0."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-1) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _count_non_overlapping_pairs(
    positions: np.ndarray, pair_ids: np.ndarray, num_pairs: int
) -> np.ndarray:
    """Count non-overlapping occurrences of each pair (every other one in a single-symbol run)."""
    repeats = np.flatnonzero(pair_ids[1:] == pair_ids[:-1]) + 1
    overlapping = _select_alternate_positions(
        repeats[positions.take(repeats) - positions.take(repeats - 1) == 1]
    )
    counts = np.bincount(pair_ids, minlength=num_pairs)
    np.subtract.at(counts, pair_ids.take(overlapping), 1)
    return counts


def _frequent_candidate_mask(sequence: np.ndarray, num_symbols: int) -> np.ndarray:
    """Return a mask of the positions whose pair occurs at least ``MIN_PAIR_FREQUENCY`` times.

    The mask may include false positives.
    """
    pairs = np.sort(np.ndarray(len(sequence) - 1, "<u8", sequence, strides=(4,)))
    shifted = pairs[MIN_PAIR_FREQUENCY - 1 :]
    lefts, rights = (
        shifted[shifted == pairs[: len(shifted)]].view("<i4").reshape(-1, 2).T
    )
    is_left, is_right = np.zeros((2, num_symbols), bool)
    is_left[lefts] = is_right[rights] = True
    return np.append(is_left.take(sequence[:-1]) & is_right.take(sequence[1:]), False)


def _resolve_overlapping_pairs(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return indices of the pairs that outrank those they overlap, keeping every other tied pair."""
    is_disjoint = np.diff(positions) > 1
    is_selected = ranks > 0
    is_selected[1:] &= is_disjoint | (ranks[1:] >= ranks[:-1])
    is_selected[:-1] &= is_disjoint | (ranks[:-1] >= ranks[1:])
    tied = np.flatnonzero(is_selected[1:] & is_selected[:-1] & ~is_disjoint) + 1
    is_selected[_select_alternate_positions(tied)] = False
    return np.flatnonzero(is_selected)


def compress(ids: np.ndarray, terminals: int) -> Grammar:
    """Compress ``ids``, which must all be less than ``terminals``, into a grammar.

    In the resulting sequence, every pair has fewer than ``MIN_PAIR_FREQUENCY`` non-overlapping
    occurrences.
    """
    sequence = ids.astype("<i4")
    rules = np.empty(0, "<u8")
    symbol_lengths = np.ones(terminals, np.int32)
    # Rare pairs seldom become frequent, so they are only recounted once no candidates remain.
    is_candidate = np.arange(len(sequence)) < len(sequence) - 1
    length_at_full_count = len(sequence)

    while len(positions := np.flatnonzero(is_candidate)):
        adjacent_pairs = np.ndarray(len(sequence) - 1, "<u8", sequence, strides=(4,))
        # Put existing rules first so that their pair ids stay stable.
        pair_ids, pairs = factorize(np.concatenate((rules, adjacent_pairs[positions])))
        pair_ids = pair_ids[len(rules) :]
        has_rule = np.arange(len(pairs)) < len(rules)
        counts = _count_non_overlapping_pairs(positions, pair_ids, len(pairs))
        # Ranks are unique per pair, so the top-ranked pair is always replaced.
        tie_breaks = np.arange(len(pairs), dtype=np.uint32) * np.uint32(
            GOLDEN_GAMMA >> 32 | 1
        )
        ranks = np.where(
            has_rule | (counts >= MIN_PAIR_FREQUENCY), counts << 32 | tie_breaks, 0
        ).take(pair_ids)
        is_candidate[positions] = ranks > 0

        selected = _resolve_overlapping_pairs(positions, ranks)
        positions = positions.take(selected)
        pair_ids = pair_ids.take(selected)
        has_rule |= np.bincount(pair_ids, minlength=len(pairs)) >= MIN_PAIR_FREQUENCY
        new_rules = pairs[has_rule][len(rules) :].view("<i4").reshape(-1, 2)
        symbol_lengths = np.concatenate(
            (symbol_lengths, symbol_lengths[new_rules].sum(1, dtype=np.int32))
        )
        rules = pairs[has_rule]

        to_replace = np.flatnonzero(has_rule.take(pair_ids))
        positions = positions.take(to_replace)
        pair_ids = pair_ids.take(to_replace)
        sequence[positions] = (
            terminals - 1 + np.cumsum(has_rule, dtype=np.int32)
        ).take(pair_ids)
        is_candidate[positions] = is_candidate.take(positions + 1)
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence[keep_mask]
        is_candidate = is_candidate[keep_mask]
        if len(sequence) < length_at_full_count and not is_candidate.any():
            is_candidate = _frequent_candidate_mask(sequence, len(symbol_lengths))
            length_at_full_count = len(sequence)

    lefts, rights = rules.view("<i4").reshape(-1, 2).T.copy()
    return Grammar(terminals, lefts, rights, symbol_lengths[terminals:], sequence)
