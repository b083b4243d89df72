import zlib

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
)
from tillhouse.llm import queries
from tillhouse.llm.quality_classifier import (
    FtrlParams,
    fit,
    score_quality,
    train_quality_model,
)
from tillhouse.llm.training import Sample, draw_sample


def generate_corrupted_text(seed):
    """Generate deliberately corrupted synthetic text for testing."""
    text = generate_text(seed, 80)
    return [text.replace(" ", " | "), text.upper(), f"{text[:7]} " * 60][seed % 3]


def examples(seeds):
    return Sample(
        [generate_text(s, 80) if s % 4 else generate_corrupted_text(s) for s in seeds],
        [s % 4 > 0 for s in seeds],
    )


def test_classifies_held_out_texts_and_l1_penalty_makes_weights_sparse():
    model = fit(examples(range(200)))
    held_out = examples(range(200, 400))
    assert (
        (model.scores(pa.array(held_out.texts)) >= 0.5) == held_out.labels
    ).mean() > 0.98
    assert (
        len(model.weights.slots)
        < len(fit(examples(range(200)), FtrlParams(l1=0)).weights.slots) / 3
    )


def test_score_depends_on_word_order():
    model = fit(Sample(["red fox runs", "runs fox red"] * 50, [1, 0] * 50))
    forward_score, reversed_score = model.scores(
        pa.array(["red fox runs", "runs fox red"])
    )
    assert forward_score > 0.9 and reversed_score < 0.1


def test_single_ftrl_update_matches_manual_calculation():
    model = fit(
        Sample([""], [1]), FtrlParams(alpha=0.5, beta=1, l1=0.1, l2=1, epochs=1)
    )
    assert model.bias == pytest.approx((0.5 - 0.1) / ((1 + 0.5) / 0.5 + 1))


def test_scores_edge_case_and_long_texts_without_truncation(spark):
    text_with_corrupted_tail = (
        generate_text(1, 2000) + " " + generate_text(2, 200_000).replace(" ", " | ")
    )
    docs_df = documents(
        spark,
        enumerate(
            [generate_text(1, 200_000), text_with_corrupted_tail, *EDGE_CASE_TEXTS]
        ),
    )
    scores = by_id(score_quality(docs_df, fit(examples(range(200)))), "score")
    assert scores[0] > 0.5 > scores[1]
    assert scores[2] == scores[3] and all(0 <= score <= 1 for score in scores.values())


def test_scores_are_neutral_without_usable_labels(spark):
    docs_df = documents(spark, [(1, "a b"), (2, None)])
    model = train_quality_model(
        docs_df, labelled(spark, [(1, None), (None, 1), (9, 1)])
    )
    assert by_id(score_quality(docs_df, model), "score") == {1: 0.5, 2: 0.5}


def test_samples_are_bounded_balanced_and_independent_of_partitions(spark):
    docs_df = documents(spark, [(i, generate_text(i, 10)) for i in range(300)] * 2)
    labels_df = labelled(spark, [(i, int(i < 30)) for i in range(300)])
    sample = draw_sample(docs_df, labels_df, 40, 1 << 20, balanced=True)
    assert len(set(sample.texts)) == 40 and 12 <= sum(sample.labels) <= 28
    assert (
        draw_sample(docs_df.repartition(7), labels_df, 40, 1 << 20, balanced=True)
        == sample
    )
    assert (
        400
        < sum(map(len, draw_sample(docs_df, labels_df, 40, 500, balanced=False).texts))
        <= 500
    )


def test_held_out_accuracy_on_sample_corpus(spark):
    actual = by_id(
        queries.quality_scores(spark, get_sample_dir()),
        "held_out",
        "score",
        "predicted",
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % i) % 5 == 0)
        for i, (held_out, _, _) in actual.items()
    )
    assert all(predicted == (score >= 0.3) for _, score, predicted in actual.values())
    labels = read_sample_rows("labels", "doc_id", "quality")
    assert (
        np.mean([actual[i][2] == label for i, label in labels if actual[i][0]]) > 0.95
    )
