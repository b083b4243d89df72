"""Test every operator and stage against empty input, nulls, duplicate rows and column name conflicts."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, nullif

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, get_sample_dir
from tillhouse.llm import (
    near_duplicates,
    repeats,
    token_shards,
)
from tillhouse.llm.byte_bpe import ByteBpe
from tillhouse.llm.tables import BYTE_BPE_FILE, get_tokenizer_path
from tillhouse.session import new_scratch_path

# Names that collide with output or intermediate columns, plus edge cases such as a dotted name.
CONFLICTING_COLUMNS = (
    "score SCORE_ kept ids decoded secrets n_words N_HIT item_ids hit_spans lang_pred label key "
    "size count start end text_key text_id owner other component digest chunk col a.b"
).split()

# The password is a dummy test value.
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 80),
    generate_text(1, 80),
    f"{generate_text(2, 60)} password=madeup123",
]
ROWS = [
    *enumerate(TEXTS),
    *list(enumerate(TEXTS))[-3:],
    (None, TEXTS[-2]),
    (None, None),
    (0, "other"),
]


def make_labels(docs_df):
    return docs_df.select("doc_id", nullif(col("doc_id") % 3, lit(2)).alias("label"))


def round_trip_token_shards(docs_df):
    output_dir = new_scratch_path(docs_df.sparkSession, "tokens")
    token_shards.write_token_shards(
        docs_df, ByteBpe(get_tokenizer_path(BYTE_BPE_FILE)), output_dir, end_id=2
    )
    return token_shards.read_documents(docs_df.sparkSession, output_dir)


@pytest.fixture(scope="module")
def odd_docs(spark):
    nullable_values = [[None, "en", "fr"][i % 3] for i in range(len(ROWS))]
    docs_df = documents(spark, ROWS, lang=nullable_values, source=nullable_values)
    docs_df = docs_df.withColumn("n_chars", lit(None).cast("long"))
    return docs_df.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_passthrough_columns(spark, odd_docs, name, stage):
    result_df = stage(spark, odd_docs, get_sample_dir())
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result_df.dtypes == odd_docs.dtypes
    rows = result_df.collect()
    assert {
        (row["score"], row["kept"], row["n_words"], row["a.b"]) for row in rows
    } == {("theirs",) * 4}
    n_copies = Counter(row.doc_id for row in rows)[len(TEXTS) - 1]
    assert n_copies == (1 if name == "near_duplicates" else 2)
    assert stage(spark, odd_docs.limit(0), get_sample_dir()).collect() == []
