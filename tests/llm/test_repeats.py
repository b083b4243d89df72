import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    split_words,
)
from tillhouse.llm import queries
from tillhouse.llm.fm_index import FmIndex, WaveletTree
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.words import sizes_to_offsets


def brute_force_repeats(rows, window=50):
    """Return the word count, removed word count and remaining words for each document."""
    seen_ngrams, results = set(), {}
    for doc_id, text in sorted(rows):
        tokens = split_words(text)
        ngrams = [
            b" ".join(tokens[i : i + window]) for i in range(len(tokens) - window + 1)
        ]
        removed_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for j in range(window)
        }
        results[doc_id] = (
            len(tokens),
            len(removed_positions),
            [t for i, t in enumerate(tokens) if i not in removed_positions],
        )
        seen_ngrams.update(ngrams)
    return results


def cleaned(spark, rows, **options):
    result_df = remove_repeats(documents(spark, rows), **options)
    results = by_id(result_df, "n_words", "n_removed", "kept_text")
    return {
        i: (n_words, n_removed, split_words(kept_text))
        for i, (n_words, n_removed, kept_text) in results.items()
    }


def flatten_passages(passages):
    return np.frombuffer(b"".join(passages), np.uint8).astype(int), sizes_to_offsets(
        list(map(len, passages))
    )


def passages_strategy(alphabet_size):
    passage = st.lists(st.integers(1, alphabet_size), min_size=1, max_size=30).map(
        bytes
    )
    return st.lists(passage, min_size=1, max_size=5)


def test_wavelet_tree_rank_matches_prefix_counts():
    symbols = np.random.default_rng(0).integers(11, size=256)
    tree = WaveletTree(symbols, 12)
    positions = np.arange(257)
    for symbol in range(12):
        assert (
            tree.rank(np.full(257, symbol), positions)
            == sizes_to_offsets(symbols == symbol)
        ).all()


@given(passages_strategy(3), passages_strategy(4))
@settings(database=None, deadline=None, max_examples=300)
def test_matching_statistics_agree_with_brute_force(indexed_passages, query_passages):
    index = FmIndex(
        *flatten_passages(indexed_passages),
        np.arange(len(indexed_passages)),
        alphabet=5,
        window=3,
    )
    lengths, rows = index.matching_statistics(*flatten_passages(query_passages))
    suffixes = [passage[i:] for passage in query_passages for i in range(len(passage))]
    for suffix, length, owner_id in zip(
        suffixes, lengths, index.least_owner(rows), strict=True
    ):
        assert length == max(
            n
            for n in range(len(suffix) + 1)
            if any(suffix[:n] in p for p in indexed_passages)
        )
        if length >= 3:
            assert owner_id == min(
                i for i, passage in enumerate(indexed_passages) if suffix[:3] in passage
            )


def test_duplicates_window_boundaries_and_edge_cases_match_brute_force(spark):
    shared_passage = generate_text(1, 120)
    long_text = generate_text(2, 40_000)
    texts = [
        f"start {shared_passage} end",
        f"a {generate_text(1, 49)} b",
        f"c {generate_text(1, 50)} d",
        shared_passage.upper(),
    ]
    texts += [
        shared_passage.replace(" ", "\n\t"),
        f"{generate_text(3, 60)} {generate_text(3, 60)}",
        long_text,
        long_text[5000:],
    ]
    texts += [
        f"{generate_text(seed, 30)} {shared_passage} {generate_text(seed // 2, 70)}"
        for seed in range(10, 50)
    ]
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS * 2, "echo " * 50, "echo " * 49], -3)
    )
    assert cleaned(spark, rows) == brute_force_repeats(rows)


@pytest.mark.parametrize("shaping", [{}, {"shard_words": 2000, "crowded_passages": 4}])
def test_dense_overlaps_match_brute_force_regardless_of_sharding(spark, shaping):
    rng = random.Random(0)
    rows = [(i, " ".join(rng.choices("abc", k=rng.randrange(70)))) for i in range(150)]
    assert cleaned(spark, rows, window=9, **shaping) == brute_force_repeats(
        rows, window=9
    )


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (1, "x a b c"),
        (2, "y\na b c  z"),
        (2, "q r s"),
    ]
    actual = remove_repeats(documents(spark, [*rows, rows[4]]), window=3).collect()
    changed_rows = [
        (row.doc_id, row.kept_text, row.removed_spans)
        for row in actual
        if row.n_removed
    ]
    assert len(actual) == 7 and changed_rows == [(2, "y\n  z", [(1, 4)])] * 2


def test_sample_corpus_matches_brute_force(spark):
    expected = brute_force_repeats(read_sample_rows("documents", "doc_id", "text"))
    result_df = queries.repeated_passages(spark, get_sample_dir())
    assert by_id(result_df, "n_words", "n_removed", "kept_sha256") == {
        i: (n_words, n_removed, sha256(b" ".join(kept_words)).hexdigest())
        for i, (n_words, n_removed, kept_words) in expected.items()
    }
