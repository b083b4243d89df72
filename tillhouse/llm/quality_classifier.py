"""Quality classifier: logistic regression on hashed word n-grams.

The weights are fitted with per-coordinate follow-the-regularised-leader (FTRL) updates (McMahan et
al., "Ad Click Prediction: a View from the Trenches", 2013). L1 regularisation leaves most weights
at zero, and scoring a text is a single sparse dot product that needs no shuffle.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import SLICE_BYTES, annotate, slice_by_bytes
from tillhouse.llm.training import (
    SAMPLE_BYTES,
    SparseFeatures,
    Sample,
    draw_sample,
    sigmoid,
)
from tillhouse.llm.words import (
    UPPERCASE,
    DIGITS,
    LETTERS,
    TokenizedTexts,
    mix64,
    factorize,
)

SAMPLE_ROWS = 6000

_SLOT_BITS = 20
_SLOTS = 1 << _SLOT_BITS

# Maps each byte to its word shape character: A for uppercase, a for other letters, 0 for digits.
_BYTE_SHAPES = np.select(
    [UPPERCASE, LETTERS, DIGITS], list(b"Aa0"), np.arange(256)
).astype(np.uint64)


class FtrlParams(NamedTuple):
    """FTRL hyperparameters. A slot's learning rate is ``alpha / (beta + sqrt(sum(gradient**2)))``."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.1
    epochs: int = 4


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, SparseFeatures]:
    """Return the text index of each entry and the concatenated sparse vectors of all texts.

    Features are unigrams and bigrams of words and of word shapes. A shape encodes the character
    classes of a word's first and last bytes, and whether the word starts a bigram that repeats in
    the text. Shapes let the model generalise to unseen words. Each value is the square root of the
    n-gram's relative frequency in the text.
    """
    words = TokenizedTexts(texts)
    bigram_starts = words.windows(2)
    bigrams = words.run_hashes(bigram_starts, 2)
    bigram_codes, _ = factorize(bigrams + words.owners[bigram_starts].astype(np.uint64))
    shapes = (
        _BYTE_SHAPES[words.data[words.starts]] << 9
        | _BYTE_SHAPES[words.data[words.ends - 1]] << 1
    )
    shapes[bigram_starts] |= np.bincount(bigram_codes)[bigram_codes] > 1
    shapes = mix64(shapes)

    shape_bigrams = mix64(3 * shapes[bigram_starts] + shapes[bigram_starts + 1])
    ngrams = np.concatenate((words.hashes, shapes, bigrams, shape_bigrams))
    text_indices = np.concatenate(
        (
            words.owners,
            words.owners,
            words.owners[bigram_starts],
            words.owners[bigram_starts],
        )
    )
    slots = (ngrams >> (64 - _SLOT_BITS)).astype(np.int64)
    packed_keys, counts = np.unique(
        text_indices << _SLOT_BITS | slots, return_counts=True
    )
    text_indices = packed_keys >> _SLOT_BITS
    values = np.sqrt(counts / words.counts[text_indices], dtype=np.float32)
    return text_indices, SparseFeatures(
        (packed_keys & (_SLOTS - 1)).astype(np.int32), values
    )


@dataclass(frozen=True)
class QualityModel:
    weights: SparseFeatures
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        dense_weights = np.zeros(_SLOTS, np.float32)
        dense_weights[self.weights.slots] = self.weights.values
        text_indices, (slots, values) = _extract_features(texts)
        return sigmoid(
            self.bias
            + np.bincount(text_indices, dense_weights[slots] * values, len(texts))
        )


def _build_training_examples(texts: pa.Array) -> list[SparseFeatures]:
    """Return each text's feature vector, with an extra constant feature for the bias."""
    examples = []
    for rows in slice_by_bytes(texts, SLICE_BYTES):
        text_indices, (slots, values) = _extract_features(texts[rows])
        offsets = np.searchsorted(text_indices, np.arange(rows.stop - rows.start + 1))
        examples += [
            SparseFeatures(
                np.insert(slots[start:end], 0, _SLOTS),
                np.insert(values[start:end], 0, 1),
            )
            for start, end in pairwise(offsets)
        ]
    return examples


def fit(sample: Sample, ftrl: FtrlParams = FtrlParams()) -> QualityModel:
    """Train on the sample for ``ftrl.epochs`` epochs, shuffling with a fixed seed."""
    examples = _build_training_examples(pa.array(sample.texts, pa.string()))
    linear_accum = np.zeros(_SLOTS + 1)
    grad_sq_sum = np.zeros(_SLOTS + 1)

    def compute_weights(slots: np.ndarray | slice) -> np.ndarray:
        soft_thresholded = linear_accum[slots] - np.clip(
            linear_accum[slots], -ftrl.l1, ftrl.l1
        )
        return -soft_thresholded / (
            (ftrl.beta + np.sqrt(grad_sq_sum[slots])) / ftrl.alpha + ftrl.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(ftrl.epochs):
        for index in rng.permutation(len(examples)):
            slots, values = examples[index]
            weights = compute_weights(slots)
            prev_sq_sum = grad_sq_sum[slots]
            gradient = (sigmoid(weights @ values) - sample.labels[index]) * values
            grad_sq_sum[slots] = new_sq_sum = prev_sq_sum + gradient**2
            linear_accum[slots] += (
                gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(prev_sq_sum)) / ftrl.alpha * weights
            )

    weights = compute_weights(slice(None))
    nonzero_slots = np.flatnonzero(weights[:_SLOTS]).astype(np.int32)
    return QualityModel(
        SparseFeatures(nonzero_slots, weights[nonzero_slots].astype(np.float32)),
        float(weights[_SLOTS]),
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
    ftrl: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Train a model on ``labels`` (``doc_id`` and a ``label`` of 0 or 1; nulls are skipped).

    The training sample is limited to ``max_rows`` untruncated texts and ``max_bytes``. With no
    training examples, the model scores every text 0.5.
    """
    return fit(draw_sample(docs, labels, max_rows, max_bytes, balanced=False), ftrl)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1. A text without words is scored by the bias alone.

    See :mod:`tillhouse.llm` for the handling of null texts, duplicate rows, empty tables and other
    columns.
    """
    return annotate(docs, lambda texts: {"score": model.scores(texts)}, "score double")
