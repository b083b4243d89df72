"""Toxicity scoring with a bidirectional recurrent network with attention, trained in NumPy.

The network scores overlapping word windows that cover the whole text, and a text's odds of being
toxic are the summed odds of its top-k windows. A single insult in a very long text is therefore not
averaged away, borderline windows accumulate, and length alone adds nothing. Labels are only known
for whole texts, so training backpropagates through each text's top-k windows.

Each word's input consists of its embedding, a character trigram embedding, and features derived
from the per-class document frequencies of the word and its prefix. These lexicon features make a
few dozen toxic examples sufficient where embeddings alone would need thousands.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm import recurrent
from tillhouse.llm.batches import SLICE_BYTES, annotate, slice_by_bytes
from tillhouse.llm.training import SAMPLE_BYTES, Sample, draw_sample, sigmoid
from tillhouse.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    sizes_to_offsets,
    mix64,
    factorize,
    ranges,
)

SAMPLE_ROWS = 8000

WINDOW_WORDS = 32
STRIDE_WORDS = 26
TOP_K_WINDOWS = 8

_HIDDEN_SIZE = 12
_EMBEDDING_DIM = 6
_RECORDS = 4
_VOCAB_SIZE = 1 << 14
_TRIGRAM_BITS = 13
_STEM_BYTES = 5

_BATCH_SIZE = 32
_TRAIN_STEPS = 300
_LEARNING_RATE = 0.02
_WINDOW_BATCH_SIZE = 512

# Loss weight for false positives, since training batches are half toxic and a real corpus is not.
_CLEAN_WEIGHT = 4.0

# Probability that a clean text is mislabelled as toxic. Limits the gradient from such labels.
_LABEL_NOISE = 0.05


class _WindowedTexts:
    """Texts encoded as windows of word ids; the padding id is the number of distinct words."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(pc.utf8_lower(texts), ALPHANUMERIC)
        self.owners = words.owners
        self.numbers, hashes = factorize(words.hashes)
        representatives = np.empty(len(hashes), np.int64)
        representatives[self.numbers] = np.arange(len(words))
        starts = words.starts[representatives]
        self.sizes = (words.ends - words.starts)[representatives]
        self.terms = (
            hashes,
            ~words.byte_hashes(starts, np.minimum(self.sizes, _STEM_BYTES)),
        )

        self.trigram_bounds = sizes_to_offsets(self.sizes)
        middle = words.data[ranges(starts, self.sizes)].astype(np.uint64)
        left = np.roll(middle, 1)
        right = np.roll(middle, -1)
        left[self.trigram_bounds[:-1]] = right[self.trigram_bounds[1:] - 1] = 0
        self.trigrams = (
            mix64(left << 16 | middle << 8 | right) >> (64 - _TRIGRAM_BITS)
        ).astype(int)

        counts = (
            1
            + np.maximum(words.counts - WINDOW_WORDS + STRIDE_WORDS - 1, 0)
            // STRIDE_WORDS
        )
        self.window_bounds = sizes_to_offsets(counts)
        window_starts = np.repeat(words.bounds[:-1], counts) + STRIDE_WORDS * ranges(
            0, counts
        )
        positions = window_starts + np.arange(WINDOW_WORDS)[:, None]
        self.present = positions < np.repeat(words.bounds[1:], counts)
        self.windows = np.append(self.numbers, len(hashes))[
            np.where(self.present, positions, -1)
        ]
        self.present[0] = True


@dataclass(frozen=True)
class _Lexicon:
    """Per-class document frequencies and embedding rows for the words and stems that occur in at
    least two training texts. Entry 0 represents out-of-vocabulary terms."""

    terms: np.ndarray
    counts: np.ndarray
    rows: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, texts_by_label: list[pa.Array]) -> "_Lexicon":
        doc_freqs_by_label = []
        for texts in texts_by_label:
            doc_terms = [np.zeros(0, np.uint64)]
            for chunk in slice_by_bytes(texts, SLICE_BYTES):
                batch = _WindowedTexts(texts[chunk])
                for terms in batch.terms:
                    term_ids, unique_terms = factorize(terms)
                    _, doc_term_pairs = factorize(
                        batch.owners << 32 | term_ids[batch.numbers]
                    )
                    doc_terms.append(unique_terms[doc_term_pairs & 0xFFFFFFFF])
            doc_freqs_by_label.append(
                np.unique(np.concatenate(doc_terms), return_counts=True)
            )

        terms = np.unique(np.concatenate([terms for terms, _ in doc_freqs_by_label]))
        counts = np.zeros((len(terms), 2), np.int32)
        for label, (label_terms, doc_freqs) in enumerate(doc_freqs_by_label):
            counts[np.searchsorted(terms, label_terms), label] = doc_freqs
        recurring = counts.sum(axis=1) > 1
        terms, counts = np.insert(terms[recurring], 0, 0), np.insert(
            counts[recurring], 0, 0, 0
        )
        rows = np.zeros(len(terms), np.int16)
        most_frequent = (
            1 + np.argsort(-counts[1:].sum(axis=1), kind="stable")[: _VOCAB_SIZE - 1]
        )
        rows[most_frequent] = 1 + np.arange(len(most_frequent))
        class_sizes = np.array([len(texts) for texts in texts_by_label]) + 1
        return cls(terms, counts, rows, class_sizes / class_sizes.sum())

    def entries(self, terms: np.ndarray) -> np.ndarray:
        entries = np.searchsorted(self.terms, terms, "right") - 1
        return np.where(self.terms[entries] == terms, entries, 0)

    def records(self, entries: np.ndarray, train_label: int | None) -> list[np.ndarray]:
        """Return two features per term: its association with toxic texts and the significance.

        Training texts use leave-one-out counts, so their features match those of an unseen text.
        """
        counts = self.counts[entries]
        if train_label is not None:
            counts[:, train_label] -= 1
        counts[counts.sum(axis=1) < 2] = 0
        clean, toxic = np.log1p(counts / self.shares).T
        log_likelihood_ratio = counts @ np.log(np.array([0.01, 0.99]) / self.shares)
        return [
            np.maximum(toxic - clean, 0) / 4,
            np.clip(log_likelihood_ratio / 8, 0, 3),
        ]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: _Lexicon
    weights: recurrent.Weights

    def _word_inputs(
        self, batch: _WindowedTexts, train_label: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the input vectors of the distinct words and padding, and the embedding rows."""
        word_entries, stem_entries = map(self.lexicon.entries, batch.terms)
        rows = self.lexicon.rows[word_entries]
        trigrams = self.weights["trigrams"].take(batch.trigrams, axis=0)
        trigram_means = (
            np.add.reduceat(trigrams, batch.trigram_bounds[:-1]) / batch.sizes[:, None]
        )
        lexicon_features = self.lexicon.records(word_entries, train_label)
        lexicon_features += self.lexicon.records(stem_entries, train_label)
        vectors = np.column_stack(
            (self.weights["words"][rows], trigram_means, *lexicon_features)
        )
        return np.pad(vectors.astype(np.float32), ((0, 1), (0, 0))), rows

    def _run(
        self, batch: _WindowedTexts, vectors: np.ndarray, windows: np.ndarray | slice
    ) -> tuple:
        inputs = vectors.take(batch.windows[:, windows], axis=0).swapaxes(1, 2)
        return recurrent.run(self.weights, inputs, batch.present[:, windows])

    def _judge(
        self, batch: _WindowedTexts, vectors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Score all windows. Return per-text logits, the top-k windows and their text indices."""
        starts = range(0, batch.window_bounds[-1], _WINDOW_BATCH_SIZE)
        blocks = (slice(start, start + _WINDOW_BATCH_SIZE) for start in starts)
        logits = np.concatenate(
            [self._run(batch, vectors, block)[0] for block in blocks]
        )
        counts = np.diff(batch.window_bounds)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        top_k_counts = np.minimum(counts, TOP_K_WINDOWS)
        top_k = np.lexsort((-logits, text_indices))[
            ranges(batch.window_bounds[:-1], top_k_counts)
        ]
        return (
            np.logaddexp.reduceat(logits[top_k], sizes_to_offsets(top_k_counts)[:-1]),
            top_k,
            text_indices[top_k],
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        batch = _WindowedTexts(texts)
        logits, _, _ = self._judge(batch, self._word_inputs(batch, None)[0])
        return sigmoid(logits.astype(float))

    def gradients(self, texts: pa.Array, label: int) -> recurrent.Weights:
        """Compute the gradients of the summed loss over training texts that all have ``label``."""
        batch = _WindowedTexts(texts)
        vectors, rows = self._word_inputs(batch, label)
        logits, top_k, text_indices = self._judge(batch, vectors)
        scores = sigmoid(logits)
        toxic_posterior = scores / (scores + _LABEL_NOISE * (1 - scores))
        d_logits = toxic_posterior * (scores - 1) if label else _CLEAN_WEIGHT * scores
        window_logits, backward = self._run(batch, vectors, top_k)
        gradients, d_inputs = backward(
            d_logits[text_indices] * np.exp(window_logits - logits[text_indices])
        )

        words = batch.windows[:, top_k]
        words, d_words = (
            words[words < len(rows)],
            d_inputs.swapaxes(1, 2)[words < len(rows)],
        )
        d_word, d_trigram_means, _ = np.split(
            d_words, [_EMBEDDING_DIM, 2 * _EMBEDDING_DIM], axis=1
        )
        sizes = batch.sizes[words]
        trigrams = batch.trigrams[ranges(batch.trigram_bounds[words], sizes)]
        gradients |= {
            name: np.zeros_like(self.weights[name]) for name in ("words", "trigrams")
        }
        np.add.at(gradients["words"], rows[words], d_word)
        np.add.at(
            gradients["trigrams"],
            trigrams,
            np.repeat(d_trigram_means / sizes[:, None], sizes, 0),
        )
        return gradients


def fit(sample: Sample, steps: int = _TRAIN_STEPS) -> ToxicityModel:
    """Train on batches that are half clean and half toxic, sampled with a fixed seed."""
    texts = pa.array(sample.texts, pa.string())
    is_toxic = np.array(sample.labels, bool)
    by_label = [texts.filter(~is_toxic), texts.filter(is_toxic)]
    rng = np.random.default_rng(0)
    weights = recurrent.init_weights(2 * _EMBEDDING_DIM + _RECORDS, _HIDDEN_SIZE, rng)
    rates = dict.fromkeys(weights, _LEARNING_RATE)
    for name, n_rows in (("words", _VOCAB_SIZE), ("trigrams", 1 << _TRIGRAM_BITS)):
        weights[name] = np.zeros((n_rows, _EMBEDDING_DIM), np.float32)
        # Embeddings overfit small samples, so lower their learning rate the more texts repeat.
        rates[name] = _LEARNING_RATE * min(
            min(map(len, by_label)) / (steps * _BATCH_SIZE), 1
        )

    model = ToxicityModel(_Lexicon.of(by_label), weights)
    optimizer = recurrent.Adam(weights)
    for step in range(steps if len(texts) else 0):
        label_grads = [
            model.gradients(
                examples.take(rng.integers(len(examples), size=_BATCH_SIZE // 2)), label
            )
            for label, examples in enumerate(by_label)
            if len(examples)
        ]
        gradients = {
            name: sum(grads[name] for grads in label_grads) / _BATCH_SIZE
            for name in weights
        }
        optimizer.step(
            gradients, {name: rate * (1 - step / steps) for name, rate in rates.items()}
        )
    return model


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train a model on ``labels`` (``doc_id`` and a ``label`` of 0 or 1; nulls are skipped).

    The class-balanced sample is limited to ``max_rows`` whole texts and ``max_bytes`` in total.
    With no training examples, the model scores every text 0.5.
    """
    return fit(draw_sample(docs, labels, max_rows, max_bytes, balanced=True))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1. A text without words is scored as one window of padding.

    See :mod:`tillhouse.llm` for null texts, duplicate rows, empty tables and other columns.
    """
    return annotate(docs, lambda texts: {"score": model.scores(texts)}, "score double")
