"""Vectorised word tokenization of text batches into UTF-8 byte offsets, and word n-gram hashing."""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def make_byte_mask(members: bytes) -> np.ndarray:
    """Build a lookup table indicating whether each byte value is in ``members``."""
    return np.isin(np.arange(256), list(members))


NON_ASCII = np.arange(256) >= 0x80
NON_WHITESPACE = ~make_byte_mask(b" \t\n\v\f\r")
DIGITS = make_byte_mask(b"0123456789")
UPPERCASE = make_byte_mask(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = UPPERCASE | make_byte_mask(b"abcdefghijklmnopqrstuvwxyz") | NON_ASCII
ALPHANUMERIC = LETTERS | DIGITS


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's integer code, and the unique values in order of first appearance."""
    return pd.factorize(values, size_hint=len(values) // 8 + 1)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def from_utf8_buffers(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of :func:`to_utf8_buffers`."""
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.StringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(data))


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def records(bounds: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list-of-structs array from list offsets and flat field arrays."""
    return to_list_array(
        bounds, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


class TokenizedTexts:
    """A batch of texts split into words (maximal runs of ``word_bytes``), indexed across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NON_WHITESPACE):
        self.data, self.text_bounds = to_utf8_buffers(texts)
        self._inside = word_bytes.take(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[:-1] & self._inside[1:]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def spellings(self) -> pa.Array:
        return from_utf8_buffers(
            self.data[self._inside], sizes_to_offsets(self.ends - self.starts)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.byte_hashes(self.starts, self.ends - self.starts)

    def byte_hashes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute 64-bit hashes of nonempty byte ranges, reading eight bytes at a time."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        n_chunks = (sizes + 7) // 8
        chunk_offsets = 8 * ranges(0, n_chunks)
        remaining = (np.repeat(sizes, n_chunks) - chunk_offsets).astype(np.uint64)
        chunks = uint64_view[np.repeat(starts, n_chunks) + chunk_offsets] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        prefix_sums = np.cumsum(mix64(chunks + remaining * np.uint64(GOLDEN_GAMMA)))
        return np.diff(prefix_sums[np.cumsum(n_chunks) - 1], prepend=np.uint64(0))

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverses = (
            np.cumprod(np.full(len(self), base, np.uint64))
            for base in (GOLDEN_GAMMA, pow(GOLDEN_GAMMA, -1, 1 << 64))
        )
        return np.cumulative_sum(self.hashes * powers, include_initial=True), inverses

    def run_hashes(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Compute 64-bit rolling hashes of word spans, in constant time per span."""
        prefix_sums, inverses = self._polynomial
        return mix64(
            (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverses[starts]
        )

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that fits within one text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def joined(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return each word span as a string joined by single spaces."""
        words = self.spellings.take(ranges(starts, sizes))
        return pc.binary_join(to_list_array(sizes_to_offsets(sizes), words), " ")

    def covered(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Return a mask of the words covered by at least one of the spans."""
        start_counts = np.bincount(starts, minlength=len(self) + 1)
        end_counts = np.bincount(starts + sizes, minlength=len(self) + 1)
        return np.cumsum(start_counts - end_counts)[:-1] > 0

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def count_bytes(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes matching the lookup table ``byte_mask`` in each text."""
        return np.diff(
            np.searchsorted(np.flatnonzero(byte_mask.take(self.data)), self.text_bounds)
        )
