from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    split_words,
    words,
)
from tillhouse.llm import queries
from tillhouse.llm.quality_rules import Rule, fit_vote_model, evaluate_quality

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    tokens = split_words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(tokens),
        sum(len(token.decode()) for token in tokens),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        n_repeat_words,
        len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens),
    )


def test_edge_case_and_long_text_statistics_match_brute_force(spark):
    half_repeated = generate_text(1, 50) + " a b c d e" * 10
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 49),
        generate_text(3, 50),
        half_repeated,
        half_repeated + " a",
    ]
    texts += ["a b c", "a b c", "#*$%&|<>", generate_text(4, 300_000)]
    actual = by_id(evaluate_quality(documents(spark, enumerate(texts))), *BASE_COLUMNS)
    assert actual == dict(enumerate(map(brute_force, texts)))


def test_vote_model_estimates_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(1)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    true_labels = rng.random(20_000) < 0.7
    votes = {
        f"v{i}": np.where(
            rng.random(len(true_labels)) < 0.2,
            -1,
            true_labels ^ (rng.random(len(true_labels)) > accuracy),
        )
        for i, accuracy in enumerate(accuracies)
    }
    rules = [Rule(name, f"{name} = 0", f"{name} = 1") for name in votes]
    model = fit_vote_model(spark.createDataFrame(pa.table(votes)), rules)
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_keeps_documents_that_fail_only_one_unreliable_rule(spark):
    # Synthetic test data, deliberately corrupted.
    corrupted_texts = [
        " ".join(f"{word.upper()}###!!" for word in words(seed, 120))
        for seed in range(30)
    ]
    repeated_line_texts = [
        f"{generate_text(seed, 120)}\nOh\nOh\nOh" for seed in range(30, 50)
    ]
    texts = (
        corrupted_texts
        + repeated_line_texts
        + [generate_text(seed, 120) for seed in range(50, 150)]
    )
    actual = by_id(
        evaluate_quality(documents(spark, enumerate(texts))), "kept", "objections"
    )
    assert [actual[i][0] for i in range(150)] == [False] * 30 + [True] * 120
    assert all(actual[i][1] == ["repeated_lines"] for i in range(30, 50))


def test_sample_corpus_matches_brute_force_and_labels(spark):
    actual = by_id(queries.rule_quality(spark, get_sample_dir()), *BASE_COLUMNS, "kept")
    texts = read_sample_rows("documents", "doc_id", "text")
    assert {i: row[:-1] for i, row in actual.items()} == {
        i: brute_force(text) for i, text in texts
    }
    assert not any(base_failed and kept for *_, base_failed, kept in actual.values())
    labels = read_sample_rows("labels", "doc_id", "quality")
    assert (
        np.mean([actual[i][-1] == label for i, label in labels if not actual[i][-2]])
        > 0.97
    )
