"""Corpus queries over a directory of ``documents``, ``labels`` and ``benchmark`` Parquet tables.

Each query returns a result for every document. Texts, spans and token ids are reduced to counts
and digests so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tillhouse.llm import (
    contamination,
    languages,
    near_duplicates,
    pieces,
    quality_classifier,
    quality_rules,
    repeats,
    token_shards,
    toxicity,
)
from tillhouse.llm.byte_bpe import ByteBpe
from tillhouse.llm.tables import (
    BYTE_BPE_FILE,
    PIECE_MODEL_FILE,
    read_table,
    get_tokenizer_path,
)
from tillhouse.llm.training import is_in_fold
from tillhouse.session import new_scratch_path


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return labels.select("doc_id", col(label_col).alias("label"))


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the weighted quality rule vote."""
    return quality_rules.evaluate_quality(
        read_table(spark, data_dir, "documents")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality_probability"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model, holding out a fifth of the labels, and score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(5, 0)
    labels = _load_training_labels(spark, data_dir, "toxic", held_out)
    model = toxicity.train_toxicity_model(docs, labels)
    return _select_predictions(
        toxicity.score_toxicity(docs, model), held_out, threshold=0.5
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity of three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    similarity = near_duplicates.SimilarityConfig(shingle_words=3, min_percent=85)
    return near_duplicates.find_near_duplicate_groups(docs, similarity)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(3, 1)
    model = languages.train_language_model(docs.where(~held_out))
    predictions = languages.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, read them back and return each document's offset and checksum."""
    docs = read_table(spark, data_dir, "documents")
    shard_dir = new_scratch_path(spark, "token-shards")
    token_shards.write_token_shards(
        docs, ByteBpe(get_tokenizer_path(BYTE_BPE_FILE)), shard_dir, end_id=2
    )
    shard_docs = token_shards.read_documents(spark, shard_dir)
    return shard_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    model = pieces.PieceModel(get_tokenizer_path(PIECE_MODEL_FILE))
    encoded = pieces.encode_pieces(
        read_table(spark, data_dir, "documents"), model, round_trip=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as repeats and a digest of the remaining text."""
    cleaned = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    normalised_text = trim(regexp_replace("kept_text", r"\s\s+|[\t-\r]", " "))
    digest = sha2(normalised_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination.find_contamination(docs, benchmark).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier, holding out a fifth of the labels, and score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(5, 0)
    labels = _load_training_labels(spark, data_dir, "quality", held_out)
    model = quality_classifier.train_quality_model(docs, labels)
    return _select_predictions(
        quality_classifier.score_quality(docs, model), held_out, threshold=0.3
    )
