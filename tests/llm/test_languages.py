import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.languages import (
    fit,
    identify_languages,
    keep_identified,
    train_language_model,
)
from tillhouse.llm.training import Sample

# Synthetic languages with real language codes. Languages in the same family share most syllables.
SYLLABLES = {
    "da": "sk en et og hv ær øj".split(),
    "sv": "sk en et og hv är öj".split(),
    "es": "la de os ra mi ción ñ".split(),
    "pt": "la de os ra mi ção nh".split(),
    "el": "κα λη με ρα το".split(),
}


def examples(seeds):
    pairs = [
        (generate_text(seed, 30, syllables), code)
        for code, syllables in SYLLABLES.items()
        for seed in seeds
    ]
    return Sample(*map(list, zip(*pairs)))


@pytest.fixture(scope="module")
def model():
    return fit(examples(range(30)))


def test_trains_between_family_and_within_family_classifiers(model):
    assert model.between_families.names == ["el", "germanic", "romance"]
    classifier_summary = {
        family: (c.names, len(c.machines)) for family, c in model.within_family.items()
    }
    assert classifier_summary == {
        "germanic": (["da", "sv"], 1),
        "romance": (["es", "pt"], 1),
        "el": (["el"], 0),
    }


def test_distinguishes_closely_related_languages(model):
    held_out = examples(range(30, 80))
    assert [
        model.identify(text.upper())[0] for text in held_out.texts
    ] == held_out.labels


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    mixed_language_text = f"{generate_text(1, 2000, SYLLABLES['da'])} {generate_text(1, 200_000, SYLLABLES['pt'])}"
    texts = [mixed_language_text, "½ Ⅷ ²", *EDGE_CASE_TEXTS]
    predictions = by_id(
        identify_languages(documents(spark, enumerate(texts)), model),
        "lang_pred",
        "score",
    )
    assert predictions[0][0] == "pt"
    for doc_id, text in enumerate(texts):
        assert (predictions[doc_id] == ("und", 0)) == (
            not any(map(str.isalpha, text or ""))
        )
        assert 0 <= predictions[doc_id][1] <= 1


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark, model):
    texts = [
        generate_text(99, 20, SYLLABLES["sv"]),
        "漢字とかなの文章です",
        "123",
        None,
    ]
    assert by_id(
        keep_identified(documents(spark, enumerate(texts)), model), "text"
    ) == {0: texts[0]}


def test_training_with_single_language_or_no_labels(spark):
    rows = [(1, "alpha"), (2, "123"), (3, None), (4, "beta")]
    single_language_model = train_language_model(
        documents(spark, rows, lang=["en", "fr", "de", None])
    )
    assert single_language_model.identify("gamma") == ("en", 1)
    unlabelled_df = documents(spark, rows, lang=[None] * 4)
    empty_model = train_language_model(unlabelled_df)
    assert empty_model.identify("a") == ("und", 0)
    assert by_id(keep_identified(unlabelled_df, empty_model), "text") == {
        1: "alpha",
        4: "beta",
    }


def test_held_out_accuracy_on_sample_corpus(spark):
    predictions = by_id(
        queries.language_predictions(spark, get_sample_dir()), "held_out", "lang_pred"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, (held_out, _) in predictions.items()
    )
    ground_truth = read_sample_rows("documents", "doc_id", "lang")
    assert (
        np.mean(
            [
                predictions[doc_id][1] == lang
                for doc_id, lang in ground_truth
                if predictions[doc_id][0]
            ]
        )
        > 0.98
    )


def test_model_size_scales_linearly_with_family_count():
    def generate_language_text(language, seed):
        rng = random.Random(language)
        syllables = [
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=2)) for _ in range(15)
        ]
        return generate_text(seed, 40, syllables)

    languages = [f"x{i}" for i in range(60)]
    training_pairs = [
        (generate_language_text(language, seed), language)
        for language in languages
        for seed in range(5)
    ]
    model = fit(Sample(*zip(*training_pairs)))
    classifiers = (model.between_families, *model.within_family.values())
    assert sum(len(classifier.machines) for classifier in classifiers) == len(languages)
    predictions, scores = zip(
        *(
            model.identify(generate_language_text(language, 99))
            for language in languages
        )
    )
    assert list(predictions) == languages and min(scores) > 0.5
