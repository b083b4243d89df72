"""Conversion and removal of word spans: zero-based, half-open word ranges within a text."""

import numpy as np
import pyarrow as pa

from tillhouse.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    ranges,
    records,
    from_utf8_buffers,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"


def spans_to_mask(words: TokenizedTexts, spans: pa.ListArray) -> np.ndarray:
    """Convert per-text spans to a word mask. Spans may overlap; a null list is treated as empty."""
    start, end = (field.to_numpy() for field in spans.flatten().flatten())
    counts = spans.value_lengths().fill_null(0).to_numpy()
    return words.covered(np.repeat(words.bounds[:-1], counts) + start, end - start)


def _find_marked_runs(
    words: TokenizedTexts, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last word index of each maximal run of masked words within a text."""
    continues_run = np.zeros(len(words) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[words.bounds] = False
    return np.flatnonzero(mask & ~continues_run[:-1]), np.flatnonzero(
        mask & ~continues_run[1:]
    )


def mask_to_spans(words: TokenizedTexts, mask: np.ndarray) -> pa.ListArray:
    """Convert a word mask to a minimal, sorted list of spans for each text."""
    first_words, last_words = _find_marked_runs(words, mask)
    bounds = np.searchsorted(first_words, words.bounds)
    text_offsets = np.repeat(words.bounds[:-1], np.diff(bounds))
    return records(
        bounds, start=first_words - text_offsets, end=last_words + 1 - text_offsets
    )


def without(words: TokenizedTexts, mask: np.ndarray) -> pa.Array:
    """Return the texts with each run of masked words removed, preserving the surrounding bytes."""
    first_words, last_words = _find_marked_runs(words, mask)
    sizes = words.ends[last_words] - words.starts[first_words]
    cumulative_removed = sizes_to_offsets(sizes)[
        np.searchsorted(first_words, words.bounds)
    ]
    remaining_bytes = np.delete(words.data, ranges(words.starts[first_words], sizes))
    return from_utf8_buffers(remaining_bytes, words.text_bounds - cumulative_removed)
