"""A ``tokenizers`` wrapper that encodes text in cached chunks when that gives identical ids."""

import codecs
import json
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.chunks import Chunks, ChunkCache, to_id_list_array, scatter_id_lists
from tillhouse.llm.words import (
    LETTERS,
    NON_ASCII,
    NON_WHITESPACE,
    make_byte_mask,
    from_utf8_buffers,
    to_utf8_buffers,
)

_PUNCTUATION = ".,;:!?"
_DELIMITERS = ~NON_WHITESPACE | make_byte_mask(_PUNCTUATION.encode())
_ASCII_LETTERS = LETTERS & ~NON_ASCII

# Byte-level models map visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)

# Matches words that the byte-level pre-tokenizer never splits, regardless of Unicode version.
_SINGLE_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏ]+\z"


class ByteBpe:
    """A tokenizer whose definition file is read on the driver and serialised with each task.

    As in ``tokenizers``, special tokens in a text get their own ids, unless ``specials_as_text``
    is set.
    """

    def __init__(self, path: str | Path, specials_as_text: bool = False):
        self._definition = Path(path).read_text("utf-8")
        self._specials_as_text = specials_as_text
        self._chunked = self._is_plain_byte_level(json.loads(self._definition))

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(ByteBpe, name)
        }

    @staticmethod
    def _is_plain_byte_level(definition: dict) -> bool:
        """Return whether standard byte-level pre-tokenization is the only preprocessing."""
        pre_tokenizer = definition["pre_tokenizer"] or {}
        return (
            (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            == ("ByteLevel", False)
            and pre_tokenizer.get("use_regex", True)
            and not (definition["normalizer"] or definition["model"].get("dropout"))
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or _DELIMITERS[list(token["content"].encode())].any()
                for token in definition["added_tokens"]
            )
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer

    @cached_property
    def _table(self) -> ChunkCache:
        return ChunkCache(self._segment)

    def _chunks(self, texts: pa.Array) -> Chunks:
        """Split texts at guaranteed byte-level pre-tokenizer boundaries.

        These are at the start of whitespace, between a Latin-1 letter and punctuation, and after a
        single newline. Texts are left whole if the tokenizer is not plain byte-level.
        """
        data, offsets = to_utf8_buffers(texts)
        delimiter_positions = np.flatnonzero(_DELIMITERS.take(data) & self._chunked)

        def get_bytes_at(distance: int) -> np.ndarray:
            return data.take(delimiter_positions + distance, mode="clip")

        prev3, prev2, prev1, current, following = map(get_bytes_at, range(-3, 2))
        # Non-ASCII whitespace is two bytes starting with C2, or three starting with E1-E3.
        after_word = (
            (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
        )
        # All characters with lead byte C3 are letters, except for × and ÷.
        after_accent = (prev2 == 0xC3) & (prev1 != 0x97) & (prev1 != 0xB7)
        splits = delimiter_positions[
            np.where(
                current > ord(" "), _ASCII_LETTERS[prev1] | after_accent, after_word
            )
        ]
        before_word = _ASCII_LETTERS[following] | (following == 0xC3)
        is_single_newline = after_word & (current == ord("\n")) & before_word
        splits = np.sort(
            np.concatenate((splits, delimiter_positions[is_single_newline] + 1)),
            kind="stable",
        )
        splits_before = np.searchsorted(splits, offsets)
        chunk_offsets = np.insert(splits, splits_before, offsets)
        return Chunks(
            from_utf8_buffers(data, chunk_offsets),
            splits_before + np.arange(len(offsets)),
        )

    def _segment(self, chunks: pa.Array) -> pa.ListArray:
        """Tokenize chunks. Single words skip pre-tokenization, which costs more than the merges."""
        tokenize = self._library.model.tokenize
        encode = self._library.encode
        is_single_word = (
            np.asarray(pc.match_substring_regex(chunks, _SINGLE_WORD_PATTERN))
            & self._chunked
        )
        data, offsets = to_utf8_buffers(chunks.filter(is_single_word))
        mapped_text, _ = codecs.charmap_decode(data, "strict", _BYTE_TO_UNICODE)
        ids = [
            [token.id for token in tokenize(mapped_text[start:end])]
            for start, end in pairwise(offsets.tolist())
        ]
        other_chunks = chunks.filter(~is_single_word).to_pylist()
        ids += [encode(text, add_special_tokens=False).ids for text in other_chunks]
        return scatter_id_lists(
            [to_id_list_array(ids)], np.argsort(~is_single_word, kind="stable")
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, as ``tokenizers`` does with ``add_special_tokens=False``."""
        return self._table.encode(self._chunks(texts))
