import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.byte_bpe import ByteBpe
from tillhouse.llm.grammar import MIN_PAIR_FREQUENCY, compress
from tillhouse.llm.tables import BYTE_BPE_FILE, get_tokenizer_path
from tillhouse.llm.token_shards import read_documents, read_range, write_token_shards

FRAGMENTS = [
    *"abZé9 \n\t.,!'|ªµ漢😀\x1c\x85\u00a0\u2003\u3000",
    "'s",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe(get_tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def library_ids():
    reference_tokenizer = Tokenizer.from_file(str(get_tokenizer_path(BYTE_BPE_FILE)))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5)
)
@settings(database=None, deadline=None, max_examples=1000)
def test_chunked_encoding_matches_reference_tokenizer(tokenizer, library_ids, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(library_ids, texts))


def test_other_tokenizer_types_fall_back_to_unchunked_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    assert ByteBpe(path).encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


@given(
    st.lists(st.tuples(st.lists(st.integers(0, 3)), st.integers(1, 30)), max_size=8),
    st.data(),
)
@settings(database=None, deadline=None, max_examples=300)
def test_grammar_compression_round_trips_any_range(runs, data):
    ids = [symbol for phrase, n_repeats in runs for symbol in phrase * n_repeats]
    grammar = compress(np.array(ids, int), 4)
    start, stop = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


def test_compression_replaces_most_frequent_pair_first_and_nests_rules():
    grammar = compress(
        np.array([1, 2, 3, 4, 1, 2, 3, 5, 1, 2, 3, 6, 1, 2, 3, 7, 1, 2]), 10
    )
    assert list(zip(grammar.lefts, grammar.rights, grammar.lengths)) == [
        (1, 2, 2),
        (10, 3, 3),
    ]
    assert grammar.sequence.tolist() == [11, 4, 11, 5, 11, 6, 11, 7, 10]
    assert len(compress(np.zeros(100_000, int), 1).sequence) < 30


def test_repeated_passage_compresses_to_one_symbol_in_mostly_unique_input():
    passage = np.arange(64)
    unique_ids = np.arange(64, 100_064)
    ids = np.concatenate(
        [
            np.append(part, passage)
            for part in np.array_split(unique_ids, MIN_PAIR_FREQUENCY)
        ]
    )
    grammar = compress(ids, int(ids.max()) + 1)
    assert len(grammar.sequence) == len(unique_ids) + MIN_PAIR_FREQUENCY
    assert np.array_equal(grammar.expand(), ids)


@given(st.lists(st.tuples(st.lists(st.integers(0, 3)), st.integers(1, 30)), max_size=8))
@settings(database=None, deadline=None, max_examples=300)
def test_compression_leaves_only_pairs_below_min_frequency(runs):
    ids = [symbol for phrase, n_repeats in runs for symbol in phrase * n_repeats]
    compressed = "".join(map(chr, compress(np.array(ids, int), 4).sequence))
    assert all(
        compressed.count(a + b) < MIN_PAIR_FREQUENCY for a, b in pairwise(compressed)
    )


def test_shards_store_all_rows_in_order_and_support_random_access(
    spark, tmp_path, tokenizer, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        *(generate_text(seed, 200) for seed in range(60)),
    ]
    rows = [
        (None, "no id"),
        (-7, "twice"),
        (-7, "twice"),
        *((3 * i, t) for i, t in enumerate(texts)),
    ]
    docs_df = documents(spark, reversed(rows))
    output_dir = str(tmp_path / "tokens")
    write_token_shards(docs_df, tokenizer, output_dir, end_id=2, shard_text_bytes=5000)

    expected = [[*library_ids(text), 2] for _, text in rows]
    stored_rows = sorted(
        read_documents(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == expected
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, expected))
    )

    token_stream = sum(expected, [])
    for start, stop in [
        (0, 1),
        (5000, 5017),
        (len(token_stream) - 9000, len(token_stream) + 5),
        (9, 9),
    ]:
        range_rows = sorted(read_range(spark, output_dir, start, stop).collect())
        assert (
            np.frombuffer(b"".join(row.ids for row in range_rows), "<u4").tolist()
            == token_stream[start:stop]
        )

    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_shards(docs_df, tokenizer, output_dir, end_id=2)


def test_sample_corpus_matches_reference_tokenizer(spark, library_ids):
    expected, offset = {}, 0
    for doc_id, text in sorted(read_sample_rows("documents", "doc_id", "text")):
        ids = np.array([*library_ids(text), 2], "<u4")
        expected[doc_id] = (offset, len(ids), zlib.crc32(ids))
        offset += len(ids)
    result_df = queries.stored_token_ids(spark, get_sample_dir())
    assert by_id(result_df, "start", "n_tokens", "ids_crc32") == expected
