import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.batches import slice_by_bytes
from tillhouse.llm.spans import spans_to_mask, mask_to_spans, without
from tillhouse.llm.words import TokenizedTexts

TEXTS = st.lists(st.text("ab\0 \n\té😀\u00a0", max_size=40), max_size=6)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_tokenization_matches_whitespace_split_without_hash_collisions(texts):
    tokenized = TokenizedTexts(pa.array(["before the slice", *texts], pa.string())[1:])
    expected = [[word.decode() for word in text.encode().split()] for text in texts]
    tokens = tokenized.spellings.to_pylist()
    assert tokens == sum(expected, [])
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(tokens, tokenized.hashes)))
        == len(set(tokens))
        == len(set(tokenized.hashes))
    )


@given(TEXTS, st.integers(1, 3))
@settings(database=None, deadline=None)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    starts = tokenized.windows(ngram_size)
    ngrams = tokenized.joined(starts, np.full(len(starts), ngram_size)).to_pylist()
    hashes = tokenized.run_hashes(starts, ngram_size)
    assert len(ngrams) == sum(
        max(len(text.encode().split()) - ngram_size + 1, 0) for text in texts
    )
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_spans_merge_within_a_text_but_not_across_texts():
    tokenized = TokenizedTexts(pa.array(["a b\tc d", "é f  g", "", "h"]))
    spans = [
        [{"start": 1, "end": 3}, {"start": 2, "end": 4}],
        [{"start": 0, "end": 1}],
        [],
        None,
    ]
    mask = spans_to_mask(
        tokenized, pa.array(spans, pa.list_(pa.struct({"start": "i4", "end": "i4"})))
    )
    merged_spans = [[{"start": 1, "end": 4}], [{"start": 0, "end": 1}], [], []]
    assert mask_to_spans(tokenized, mask).to_pylist() == merged_spans
    assert without(tokenized, mask).to_pylist() == ["a ", " f  g", "", "h"]


def test_slice_by_bytes_covers_all_texts_without_splitting_any():
    texts = pa.array(["x" * size for size in (10, 5000, 10, 10, 0, 700)])
    assert list(slice_by_bytes(texts, 1000)) == [slice(0, 2), slice(2, 4), slice(4, 6)]
    assert list(slice_by_bytes(texts[:0], 1000)) == []
