"""Fast similarity sketches of sets (Dahlgaard, Knudsen and Thorup, 2017), with LSH banding.

The probability that two sketches agree in a coordinate is the Jaccard similarity of their sets, and
the number of agreements obeys Chernoff bounds, as with MinHash. But a set of n elements fills t
coordinates with about n + t log t hashes instead of n t.
"""

import math

import numpy as np

from tillhouse.llm.words import GOLDEN_GAMMA, mix64

BAND_ROWS = 5

EMPTY_BIN = np.iinfo(np.uint64).max


def bands_needed(similarity: float, miss_probability: float) -> int:
    """Return the fewest bands that meet the false negative rate target at this similarity."""
    mismatch_probability = 1 - similarity**BAND_ROWS
    return (
        math.ceil(math.log(miss_probability, mismatch_probability))
        if mismatch_probability
        else 1
    )


def sketch_sets(
    elements: np.ndarray, set_ids: np.ndarray, n_sets: int, size: int
) -> np.ndarray:
    """Compute a sketch of ``size`` coordinates per set; ``set_ids`` maps each element to its set.

    Each round hashes every element to a bin and a value, and each bin keeps its minimum. Later
    rounds always produce higher values, so a set is done once all its bins are filled. From round
    ``size`` on, each round assigns all elements to the next bin, which guarantees that every bin of
    a nonempty set is filled.
    """
    sketches = np.full((n_sets, size), EMPTY_BIN)
    unfinished = np.bincount(set_ids, minlength=n_sets) > 0
    round_bits = (2 * size).bit_length()
    for round_index in range(2 * size):
        if not len(elements):
            break
        hashes = mix64(elements + np.uint64((round_index + 1) * GOLDEN_GAMMA % 2**64))
        bins = (
            ((hashes >> 32) * size >> 32).astype(np.int64)
            if round_index < size
            else round_index - size
        )
        values = mix64(hashes) >> round_bits | np.uint64(
            round_index << (64 - round_bits)
        )
        np.minimum.at(sketches.reshape(-1), set_ids * size + bins, values)
        unfinished[unfinished] = sketches[unfinished].max(axis=1) == EMPTY_BIN
        elements = elements[unfinished[set_ids]]
        set_ids = set_ids[unfinished[set_ids]]
    return sketches


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """Hash each band of ``BAND_ROWS`` coordinates to a key; different bands get different keys."""
    salted_hashes = mix64(sketches + np.arange(sketches.shape[1], dtype=np.uint64))
    return (
        salted_hashes.reshape(len(sketches), -1, BAND_ROWS).sum(axis=2).view(np.int64)
    )
