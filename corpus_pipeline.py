"""From raw documents to token ids: identify, deduplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves its input columns. See :mod:`tillhouse.llm` and each stage's
operator for how nulls, duplicate rows, extra columns and empty tables are handled.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from tillhouse.llm import contamination, languages, near_duplicates, pieces, secrets
from tillhouse.llm.batches import stored
from tillhouse.llm.tables import PIECE_MODEL_FILE, read_table, get_tokenizer_path
from tillhouse.session import build_session, cleanup_scratch


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a classifier on ``lang`` and drop texts with no letters or no recognisable language.

    If no row has a ``lang``, only texts without letters are dropped.
    """
    return languages.keep_identified(docs, languages.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (80% similarity on five-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return contamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for masked texts. No document is dropped."""
    n_chars = when(col("text").contains(secrets.MASK), length("text"))
    return secrets.redact_secrets(docs).withColumn(
        "n_chars", n_chars.otherwise(col("n_chars"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode with SentencePiece, adding ``ids``, ``n_tokens`` and an ``intact`` round-trip flag."""
    model = pieces.PieceModel(get_tokenizer_path(PIECE_MODEL_FILE))
    encoded_df = pieces.encode_pieces(docs, model, round_trip=True)
    is_intact = col("decoded") == coalesce("text", lit(""))
    result_df = encoded_df.withColumns(
        {"n_tokens": size("ids").cast("long"), "intact": is_intact}
    )
    return result_df.drop("decoded")


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materialising the output of each stage."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    try:
        run(spark, args.data_dir).write.parquet(args.output)
    finally:
        cleanup_scratch(spark)


if __name__ == "__main__":
    main()
