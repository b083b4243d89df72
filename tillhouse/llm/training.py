"""Shared classifier utilities: held-out folds, bounded training samples and sparse features."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tillhouse.llm.batches import stored, sanitised_text
from tillhouse.operators.joins import lookup_join

SAMPLE_BYTES = 32 << 20


class Sample(NamedTuple):
    texts: list[str]
    labels: list


class SparseFeatures(NamedTuple):
    """A sparse vector: unique feature indices (``slots``) and their values."""

    slots: np.ndarray
    values: np.ndarray


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def is_in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string falls in ``fold``; null for a null id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def draw_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, balanced: bool
) -> Sample:
    """Sample up to ``max_rows`` whole labelled texts, totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are dropped. Texts are
    deduplicated per label. Selection and order are determined by a hash of the text, so they do
    not depend on ids, partitioning or the cluster. A ``balanced`` sample takes roughly the same
    number of rows per label, until the rarer labels are exhausted.
    """
    keyed = docs.select("doc_id", sanitised_text().alias("text")).withColumn(
        "key", xxhash64("text")
    )
    doc_sizes = keyed.select("doc_id", "key", octet_length("text").alias("size"))
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    examples = (
        lookup_join(doc_sizes, valid_labels, "doc_id", how="inner")
        .drop("doc_id")
        .distinct()
    )
    stratum = col("label") if balanced else lit(0)
    examples = stored(examples.withColumn("stratum", stratum), "examples")

    # Estimate each example's rank in its stratum, so tasks can drop rows far beyond the limit.
    approx_rank = pmod("key", lit(1 << 52)) / (1 << 52) * col("count")
    examples = lookup_join(examples, examples.groupBy("stratum").count(), "stratum")
    examples = examples.where(approx_rank < 2 * max_rows + 100)

    sampled, remaining_bytes = [], max_bytes
    for example in (
        examples.orderBy(approx_rank, "key", "label").limit(max_rows).collect()
    ):
        if example.size <= remaining_bytes:
            sampled.append(example)
            remaining_bytes -= example.size
    if not sampled:
        return Sample([], [])

    keys = docs.sparkSession.createDataFrame(
        pa.table({"key": [row.key for row in sampled]})
    )
    sampled_texts = (
        keyed.join(broadcast(keys), "key", "left_semi").select("key", "text").distinct()
    )
    text_by_key = dict(sampled_texts.collect())
    return Sample(
        [text_by_key[row.key] for row in sampled], [row.label for row in sampled]
    )
