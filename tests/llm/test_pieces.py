from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.chunks import ChunkCache
from tillhouse.llm.pieces import (
    PieceModel,
    build_chunk_table,
    decode_pieces,
    encode_pieces,
)
from tillhouse.llm.tables import PIECE_MODEL_FILE, get_tokenizer_path

FRAGMENTS = [*"a ▁\n\r\té.😀\0", "the", "  ", " " * 17, "<s>"]


@pytest.fixture(scope="module")
def model():
    return PieceModel(get_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(get_tokenizer_path(PIECE_MODEL_FILE)))


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join), max_size=5)
)
@settings(database=None, deadline=None, max_examples=1000)
def test_chunked_encoding_matches_sentencepiece(model, library, texts):
    encoded = ChunkCache(model.segment).encode(
        model.chunks(pa.array(texts, pa.string()))
    )
    assert encoded.to_pylist() == [library.encode(text) for text in texts]


def test_word_is_segmented_once_until_cache_overflows(model):
    def get_cache_misses(max_bytes):
        cache_misses = []

        def segment_spy(words):
            cache_misses.extend(words.to_pylist())
            return model.segment(words)

        cache = ChunkCache(segment_spy, max_bytes=max_bytes)
        for text in ("to be or not to be", "not now"):
            cache.encode(model.chunks(pa.array([text])))
        return cache_misses

    assert get_cache_misses(1 << 20) == ["to", "be", "or", "not", "now"]
    assert get_cache_misses(0) == ["to", "be", "or", "not", "not", "now"]


def test_chunk_table_keeps_most_common_words_within_size_limit(spark, model):
    partition_dfs = [
        documents(spark, [(1, text)]).coalesce(1) for text in ("a b c", "a b d", "a e")
    ]
    docs_df = (
        partition_dfs[0]
        .union(partition_dfs[1])
        .union(partition_dfs[2])
        .where("text IS NOT NULL")
    )
    docs_df = docs_df.repartitionByRange(3, "text")
    assert {row.chunk for row in build_chunk_table(docs_df, model).collect()} == {
        "a",
        "b",
    }
    assert {
        row.chunk for row in build_chunk_table(docs_df, model, max_bytes=8).collect()
    } == {"a"}


@pytest.mark.parametrize("table_bytes", [0, 1 << 20])
def test_edge_case_and_long_texts_match_sentencepiece(
    spark, model, library, table_bytes
):
    texts = [*EDGE_CASE_TEXTS * 3, generate_text(1, 150_000)]
    encoded_df = encode_pieces(
        documents(spark, enumerate(texts)), model, table_bytes=table_bytes
    )
    expected = [library.encode(text or "", add_eos=True) for text in texts]
    actual = by_id(decode_pieces(encoded_df, model), "ids", "decoded")
    assert actual == {i: (ids, library.decode(ids)) for i, ids in enumerate(expected)}


def test_decodes_null_and_empty_token_ids(spark, model):
    encoded_df = spark.sql(
        "VALUES (1, NULL), (2, array()), (3, array(2)) AS t(doc_id, ids)"
    )
    assert by_id(decode_pieces(encoded_df, model), "decoded") == {1: None, 2: "", 3: ""}


def test_sample_corpus_matches_sentencepiece(spark, library):
    result_df = queries.piece_round_trip(spark, get_sample_dir())
    actual = by_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256")
    for doc_id, text in read_sample_rows("documents", "doc_id", "text"):
        ids = library.encode(text, add_eos=True)
        digests = (
            sha256(x.encode()).hexdigest()
            for x in (" ".join(map(str, ids)), library.decode(ids))
        )
        assert actual[doc_id] == (len(ids), *digests)
