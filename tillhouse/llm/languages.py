"""Two-stage language identification: predict the family, then the language within it.

Both stages use linear support vector machines (SVMs) on hashed character n-grams. Families are
numerous and well separated, so they are classified one-versus-rest. Languages within a family are
classified one-versus-one, so each SVM focuses on what distinguishes two closely related languages.

Each SVM takes 128 KiB. All ``LANGUAGE_FAMILIES`` plus a hundred more languages take about 40 MiB.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillhouse.llm.batches import annotate, temp_column_name, sanitised_text
from tillhouse.llm.training import (
    SAMPLE_BYTES,
    SparseFeatures,
    Sample,
    draw_sample,
    sigmoid,
)

UNDETERMINED = "und"
SAMPLE_ROWS = 6000
MIN_SCORE = 0.35

# ISO 639-1 codes by branch. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "uz"),
}

_SLOT_BITS = 15
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_MAX_EPOCHS = 20
_TOLERANCE = 0.01

# Sigmoid slope for confidence scores: 0.5 on the decision boundary, 0.98 at the edge of the margin.
_SLOPE = 4.0


def _extract_features(text: str) -> SparseFeatures | None:
    """Return the square roots of the relative frequencies of hashed letter n-grams (a unit vector).

    Return None if the text has no letters.
    """
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(characters.view("<U1"))
    if not is_letter.any():
        return None
    # Collapse each run of non-letters into a single space.
    code_points = np.where(is_letter, characters, ord(" "))[
        is_letter | np.append(True, is_letter[:-1])
    ]
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for size in range(1, _MAX_NGRAM_LENGTH):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] ^ code_points[size:]) * _HASH_MULTIPLIER
        )
    counts = np.bincount(np.concatenate(ngram_hashes) >> (32 - _SLOT_BITS))
    slots = np.flatnonzero(counts > 0)
    counts = counts[slots]
    return SparseFeatures(
        slots.astype(np.uint16), np.sqrt(counts / counts.sum(), dtype=np.float32)
    )


def _train_svm(
    positives: Sequence[SparseFeatures],
    negatives: Sequence[SparseFeatures],
    cost: float,
) -> np.ndarray:
    """Train a hinge-loss linear SVM by dual coordinate descent (Hsieh et al., 2008)."""
    examples = [*positives, *negatives]
    weights = np.zeros(1 << _SLOT_BITS, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        largest_step = 0.0
        for index in rng.permutation(len(examples)).tolist():
            slots, values = examples[index]
            label = 1 if index < len(positives) else -1
            neg_gradient = 1 - label * float(weights.take(slots) @ values)
            step = min(max(neg_gradient, -duals[index]), cost - duals[index])
            if step:
                duals[index] += step
                weights[slots] += step * label * values
                largest_step = max(largest_step, abs(step))
        if largest_step < _TOLERANCE:
            break
    return weights


def _compute_margins(
    svm_weights: Sequence[np.ndarray], features: SparseFeatures
) -> list[float]:
    return [
        float(weights.take(features.slots) @ features.values) for weights in svm_weights
    ]


@dataclass(frozen=True)
class OneVersusRest:
    """A classifier with one SVM per class in ``names``, trained against all other classes."""

    names: Sequence[str]
    machines: Sequence[np.ndarray]

    @classmethod
    def fit(
        cls, examples: Mapping[str, Sequence[SparseFeatures]], cost: float
    ) -> "OneVersusRest":
        names = sorted(examples)

        def get_negatives(name: str) -> list[SparseFeatures]:
            return [
                features
                for other in names
                if other != name
                for features in examples[other]
            ]

        return cls(
            names,
            [_train_svm(examples[name], get_negatives(name), cost) for name in names],
        )

    def winner(self, features: SparseFeatures) -> tuple[str, float]:
        """Return the class with the largest margin and a confidence based on the gap to the next.

        Ties go to the first class.
        """
        margins = _compute_margins(self.machines, features)
        *_, second_best, best = sorted([-np.inf, *margins])
        return self.names[margins.index(best)], float(
            sigmoid(_SLOPE * (best - second_best) / 2)
        )


@dataclass(frozen=True)
class OneVersusOne:
    """A classifier with one SVM per pair of ``names``, in ``itertools.combinations`` order."""

    names: Sequence[str]
    machines: Sequence[np.ndarray]

    @classmethod
    def fit(
        cls, examples: Mapping[str, Sequence[SparseFeatures]], cost: float
    ) -> "OneVersusOne":
        names = sorted(examples)
        pairs = combinations(names, 2)
        return cls(
            names,
            [_train_svm(examples[pos], examples[neg], cost) for pos, neg in pairs],
        )

    def winner(self, features: SparseFeatures) -> tuple[str, float]:
        """Return the class with the largest minimum pairwise margin, and its confidence.

        Ties go to the first class.
        """
        min_margins = dict.fromkeys(self.names, np.inf)
        for (pos, neg), margin in zip(
            combinations(self.names, 2), _compute_margins(self.machines, features)
        ):
            min_margins[pos], min_margins[neg] = min(min_margins[pos], margin), min(
                min_margins[neg], -margin
            )
        name = max(min_margins, key=min_margins.get)
        return name, float(sigmoid(_SLOPE * min_margins[name]))


@dataclass(frozen=True)
class LanguageModel:
    between_families: OneVersusRest
    within_family: Mapping[str, OneVersusOne]

    def identify(self, text: str) -> tuple[str, float]:
        features = _extract_features(text)
        if features is None or not self.within_family:
            return UNDETERMINED, 0.0
        family, family_score = self.between_families.winner(features)
        language, language_score = self.within_family[family].winner(features)
        return language, family_score * language_score


def fit(
    sample: Sample,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    cost: float = 1.0,
) -> LanguageModel:
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    by_family, by_language = {}, {}
    for text, language in zip(sample.texts, sample.labels):
        if (features := _extract_features(text)) is not None:
            family = family_by_code.get(language.partition("-")[0], language)
            by_family.setdefault(family, []).append(features)
            by_language.setdefault(family, {}).setdefault(language, []).append(features)
    within_family = {
        family: OneVersusOne.fit(examples, cost)
        for family, examples in by_language.items()
    }
    return LanguageModel(OneVersusRest.fit(by_family, cost), within_family)


def train_language_model(
    docs: DataFrame,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train on a sample of the rows that have an id, a ``lang`` and a text containing a letter.

    The sample is balanced across languages and capped at ``max_rows`` whole texts and ``max_bytes``.
    """
    labels_df = docs.select("doc_id", col("lang").cast("string").alias("label"))
    return fit(
        draw_sample(docs, labels_df, max_rows, max_bytes, balanced=True), families
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, both based only on the text.

    Texts without letters get ``und`` with score 0, as do all texts if the model had no training
    data. See :mod:`tillhouse.llm` for the handling of null texts, duplicate rows, empty tables and
    other columns.
    """

    def predict_batch(texts: pa.Array) -> dict:
        languages, scores = zip(*map(model.identify, texts.to_pylist()))
        return {"lang_pred": languages, "score": scores}

    return annotate(docs, predict_batch, "lang_pred string, score double")


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose language is identified with at least ``min_score``, unchanged.

    If the model had no training data, it cannot score texts, so only those without letters are
    dropped.
    """
    if not model.within_family:
        return docs.where(sanitised_text().rlike(r"\p{L}"))
    row_col = temp_column_name()
    predictions_df = identify_languages(
        docs.select("text", struct("*").alias(row_col)), model
    )
    is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions_df.where(is_identified).select(f"{row_col}.*")
