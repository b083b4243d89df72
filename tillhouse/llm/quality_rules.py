"""Quality filtering by weak supervision.

Heuristic rules vote good, vote bad or abstain based on a text's statistics. No labels are needed:
expectation-maximisation (EM) uses the agreement between rules to estimate how each one votes on
good and bad texts (Dawid and Skene, 1979). Each text is classified by its posterior probability of
being good, so a single bad vote from an unreliable rule is not enough to filter it out.

The model is fitted on the whole corpus, which Spark aggregates to one count per vote pattern.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, exp, expr, lit, when

from tillhouse.llm.batches import annotate, stored
from tillhouse.llm.training import sigmoid
from tillhouse.llm.words import (
    ALPHANUMERIC,
    UPPERCASE,
    LETTERS,
    NON_WHITESPACE,
    TokenizedTexts,
    make_byte_mask,
    factorize,
)

BAD, ABSTAIN, GOOD = 0, 1, 2

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

STATISTICS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *(
        "n_lines",
        "n_capitals",
        "n_non_letters",
        "n_exclamations",
        "n_stutters",
        "n_plain_words",
    ),
)

_SYMBOLS = make_byte_mask(b"#*$%&|<>")
_EXCLAMATION = make_byte_mask(b"!")
_REPEAT_WORDS = 3

# Prior probabilities of voting bad, abstaining and voting good, for bad and for good texts.
_EXPECTED_VOTES = np.array([[0.4, 0.2, 0.4], [0.01, 0.19, 0.8]])
_EXPECTED_GOOD_SHARE = 0.8
_PRIOR_TEXTS = 10
_MAX_STEPS = 500
_TOLERANCE = 1e-9


class Rule(NamedTuple):
    """Two SQL predicates over the ``STATISTICS`` columns. The rule abstains if neither holds."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("length", "n_words < 20", "n_words >= 100"),
    Rule(
        "word_length",
        "word_chars < 3 * n_words OR word_chars > 10 * n_words",
        "word_chars > 4 * n_words AND word_chars < 8 * n_words",
    ),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule(
        "non_letters",
        "n_non_letters > 0.2 * word_chars",
        "n_non_letters < 0.1 * word_chars",
    ),
    Rule("capitals", "n_capitals > 0.3 * word_chars", "n_capitals < 0.1 * word_chars"),
    Rule(
        "shouting", "n_exclamations > 0.2 * n_words", "n_exclamations < 0.05 * n_words"
    ),
    Rule(
        "repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.3 * n_words",
        "n_repeat_words < 0.15 * n_words",
    ),
    Rule("stutter", "n_stutters > 0.15 * n_words", "n_stutters < 0.05 * n_words"),
    Rule(
        "running_text",
        "n_plain_words < 0.55 * n_words",
        "n_plain_words > 0.7 * n_words",
    ),
)


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _compute_statistics(texts: pa.Array) -> dict:
    words = TokenizedTexts(texts)
    ngram_starts = words.windows(_REPEAT_WORDS)
    text_indices = words.owners.astype(np.uint64)
    ngram_codes, _ = factorize(
        words.run_hashes(ngram_starts, _REPEAT_WORDS) + text_indices[ngram_starts]
    )
    in_repeated_ngram = words.covered(
        ngram_starts[np.bincount(ngram_codes)[ngram_codes] > 1], _REPEAT_WORDS
    )
    repeats_previous = np.diff(words.hashes + text_indices, prepend=np.uint64(0)) == 0
    has_alnum_ends = (
        ALPHANUMERIC[words.data[words.starts]]
        & ALPHANUMERIC[words.data[words.ends - 1]]
    )
    line_counts, duplicate_line_counts = zip(
        *map(_count_lines, texts.cast(pa.binary()).to_pylist())
    )
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy()
        - words.count_bytes(~NON_WHITESPACE),
        "n_symbols": words.count_bytes(_SYMBOLS),
        "n_dup_lines": duplicate_line_counts,
        "n_repeat_words": words.count_words(in_repeated_ngram),
        "n_lines": line_counts,
        "n_capitals": words.count_bytes(UPPERCASE),
        "n_non_letters": words.count_bytes(NON_WHITESPACE & ~LETTERS),
        "n_exclamations": words.count_bytes(_EXCLAMATION),
        "n_stutters": words.count_words(repeats_previous),
        "n_plain_words": words.count_words(has_alnum_ends & ~in_repeated_ngram),
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, which are all 0 for a text without words.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines
    are ignored, and a line is a duplicate if it equals an earlier one. ``n_repeat_words`` counts
    words in a trigram that occurs more than once. ``n_stutters`` counts words equal to the previous
    word. ``n_plain_words`` counts words that start and end with a letter or digit and are not in a
    repeated trigram.
    """
    return annotate(
        docs, _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )


@dataclass(frozen=True)
class VoteModel:
    """Dawid-Skene model, where ``likelihood[rule, is_good, vote]`` is a rule's P(vote | is_good)."""

    rules: Sequence[Rule]
    good_share: float
    likelihood: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def weights(self) -> np.ndarray:
        """The contribution of each rule's possible votes to the log-odds that a text is good."""
        return np.log(self.likelihood[:, 1] / self.likelihood[:, 0])

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint = self.likelihood * np.array([[1 - self.good_share], [self.good_share]])
        correct = joint[:, 0, BAD] + joint[:, 1, GOOD]
        incorrect = joint[:, 1, BAD] + joint[:, 0, GOOD]
        return dict(
            zip(
                (rule.name for rule in self.rules),
                (correct / (correct + incorrect)).tolist(),
            )
        )

    def probability(self) -> Column:
        """Return the posterior probability that a text is good, given its ``STATISTICS``."""
        terms = (
            lit(row)[rule.vote()]
            for rule, row in zip(self.rules, self.weights.tolist())
        )
        return 1 / (1 + exp(-sum(terms, lit(self.prior_log_odds))))


def fit_vote_model(statistics: DataFrame, rules: Sequence[Rule] = RULES) -> VoteModel:
    """Fit the model on all rows with EM, collecting at most 3 ** len(rules) counts to the driver."""
    pattern_counts = statistics.groupBy(array(*(rule.vote() for rule in rules))).count()
    pattern_rows = sorted(pattern_counts.collect())
    votes = np.eye(3)[
        np.array([row[0] for row in pattern_rows], int).reshape(-1, len(rules))
    ]
    counts = np.array([row[1] for row in pattern_rows], float)

    model = VoteModel(
        rules, _EXPECTED_GOOD_SHARE, np.tile(_EXPECTED_VOTES, (len(rules), 1, 1))
    )
    for _ in range(_MAX_STEPS):
        p_good = sigmoid(
            model.prior_log_odds + np.einsum("prv,rv->p", votes, model.weights)
        )
        class_counts = np.stack([1 - p_good, p_good]) * counts
        vote_counts = (
            np.einsum("cp,prv->rcv", class_counts, votes)
            + _PRIOR_TEXTS * _EXPECTED_VOTES
        )
        prev_likelihood = model.likelihood
        good_share = vote_counts[0, 1].sum() / vote_counts[0].sum()
        model = VoteModel(
            rules, good_share, vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
        if np.abs(model.likelihood - prev_likelihood).max() < _TOLERANCE:
            break
    return model


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS`` and the filter result per row, dropping other columns.

    ``base_failed`` flags texts with fewer than ``MIN_WORDS`` words, including null and empty ones,
    and texts with more than ``MAX_REPEAT_PERCENT`` of their words in repeated trigrams. The rest
    are ``kept`` if their ``quality_probability`` is at least ``min_probability``. ``objections``
    lists the rules that voted bad. Duplicate rows each count when fitting the model, and empty
    input returns no rows.
    """
    statistics = stored(
        text_statistics(docs).select("doc_id", *STATISTICS), "text-statistics"
    )
    n_words = col("n_words")
    n_repeats = col("n_repeat_words")
    failed_rules = array(*(when(expr(rule.bad), rule.name) for rule in rules))
    scored = statistics.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS)
            | (100 * n_repeats > MAX_REPEAT_PERCENT * n_words),
            "quality_probability": fit_vote_model(statistics, rules).probability(),
            "objections": array_compact(failed_rules),
        }
    )
    meets_threshold = col("quality_probability") >= min_probability
    return scored.withColumn("kept", ~col("base_failed") & meets_threshold)
