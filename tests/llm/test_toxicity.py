import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    labelled,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    words,
)
from tillhouse.llm import queries, recurrent
from tillhouse.llm.toxicity import (
    WINDOW_WORDS,
    fit,
    score_toxicity,
    train_toxicity_model,
)
from tillhouse.llm.training import Sample

# Made-up insults used as test data.
INSULTS = ["grumblewort", "snarkhead", "blithertop"]


def generate_toxic_text(seed):
    tokens, rng = words(seed, 70), random.Random(seed)
    for _ in range(2):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def examples(seeds):
    return Sample(
        [generate_text(s, 70) if s % 3 else generate_toxic_text(s) for s in seeds],
        [s % 3 == 0 for s in seeds],
    )


@pytest.fixture(scope="module")
def model():
    return fit(examples(range(300)))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        n: w + rng.normal(0, 0.3, w.shape)
        for n, w in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_outputs = rng.normal(size=4)
    sequence_mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    gradients, d_inputs = recurrent.run(weights, inputs, sequence_mask)[1](d_outputs)

    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(
                    recurrent.run(weights, inputs, sequence_mask)[0] @ d_outputs
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_classifies_held_out_texts(model):
    held_out = examples(range(300, 600))
    assert (
        (model.scores(pa.array(held_out.texts)) >= 0.5) == held_out.labels
    ).mean() > 0.98


def test_model_learns_word_order():
    def make_text(seed):
        bigram = "dog bites" if seed % 2 else "bites dog"
        return f"{generate_text(seed % 7, seed % 5)} {bigram} {generate_text(seed, 3)}"

    model = fit(
        Sample(
            [make_text(seed) for seed in range(4000)],
            [seed % 2 for seed in range(4000)],
        )
    )
    scores = model.scores(pa.array([make_text(seed) for seed in range(4000, 4100)]))
    assert ((scores >= 0.5) == np.arange(100) % 2).mean() > 0.95


def test_detects_insult_at_any_position(model):
    clean_words = words(1, 3 * WINDOW_WORDS)
    texts = [
        " ".join([*clean_words[:i], "SNARKHEAD!!", *clean_words[i:]])
        for i in range(len(clean_words) + 1)
    ]
    assert (
        model.scores(pa.array(texts)).min()
        >= 0.5
        > model.scores(pa.array([" ".join(clean_words)]))[0]
    )


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    long_text = f"{generate_text(1, 70)} " * 3000
    docs_df = documents(
        spark, enumerate([long_text, long_text + INSULTS[0], *EDGE_CASE_TEXTS])
    )
    scores = by_id(score_toxicity(docs_df, model), "score")
    assert [i for i, score in scores.items() if not 0 <= score < 0.5] == [1]


@pytest.mark.parametrize(
    "labels", [[], [(1, None)], [(1, 0), (2, 0)], [(1, 1)], [(2, 0), (2, 1)]]
)
def test_training_handles_missing_single_class_and_conflicting_labels(spark, labels):
    docs_df = documents(spark, [(1, "a b"), (2, None)])
    model = train_toxicity_model(docs_df, labelled(spark, labels))
    assert all(0 <= score <= 1 for score in model.scores(pa.array(["a b", ""])))


def test_held_out_accuracy_on_sample_corpus(spark):
    actual = by_id(
        queries.toxicity_scores(spark, get_sample_dir("sf0.1")), "held_out", "predicted"
    )
    labels = read_sample_rows("labels", "doc_id", "toxic", scale="sf0.1")
    positive_rates = [
        np.mean(
            [
                actual[i][1]
                for i, label in labels
                if actual[i][0] and label == target_class
            ]
        )
        for target_class in (0, 1)
    ]
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.9
