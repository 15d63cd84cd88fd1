import random

import numpy as np
import pytest

from carveout.llm.language import (
    LanguageModel,
    fit_language,
    identify_language,
    init_language_model,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    SYLLABLES,
    prose,
    random_sentence,
)

LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, label string"


@pytest.fixture(scope="module")
def model(frame):
    rng = random.Random(1)
    languages = rng.choices(list(SYLLABLES), [10, 3, 1], k=200)
    rows = [
        (n, prose(rng, 3, language), language) for n, language in enumerate(languages)
    ]
    rows = frame(
        [*rows, (300, None, "dd"), (301, "123", "dd"), (302, "no label", None)],
        LABELLED_SCHEMA,
    )
    return fit_language(rows, rows)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_model = init_language_model(("a", "b", "c"), 2, rng)
    model = LanguageModel(
        initial_model.languages,
        *(param.astype(float) for param in initial_model.weights),
    )
    windows = rng.integers(0, 9, (5, 67), np.uint8)
    labels = rng.integers(0, 3, 5)

    def compute_loss() -> float:
        return -np.log(model.chances(windows)[np.arange(5), labels]).mean()

    for param, gradient in zip(model.weights, model.gradients(windows, labels)):
        step = 1e-7 * rng.normal(size=param.shape) * ((param != 0) | (param.ndim == 1))
        loss_before = compute_loss()
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_identifies_short_held_out_texts_case_insensitively(frame, model):
    rng = random.Random(2)
    rows = [
        (n, random_sentence(rng, 5, lang), lang)
        for n in range(60)
        for lang in SYLLABLES
    ]
    rows += [(n, text.upper(), lang) for n, text, lang in rows if text.isascii()]
    predictions = identify_language(frame(rows, LABELLED_SCHEMA), model).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert np.mean([row.language == row.label for row in predictions]) >= 0.98


def test_long_text_is_classified_on_its_full_length(frame, model):
    rng = random.Random(3)
    prefix = prose(rng, 2000, "aa")
    remainder = prose(rng, 6000, "bb")
    row = (
        identify_language(frame([(1, prefix + remainder)], DOCUMENT_SCHEMA), model)
        .drop("text")
        .first()
    )
    assert row.language == "bb"
    assert row.language_score == pytest.approx(
        len(remainder) / len(prefix + remainder), abs=0.02
    )


def test_texts_without_letters_are_undetermined(frame, model, cluttered):
    rows = [(1, "12 + 3 😀"), *EDGE_CASE_ROWS]
    predictions = identify_language(
        cluttered(frame(rows, DOCUMENT_SCHEMA)), model
    ).collect()
    assert [(row.doc_id, row.text) for row in predictions] == rows
    assert [(row.language, row.language_score) for row in predictions[:4]] == [
        ("und", 0.0)
    ] * 4
    assert all(
        row.language in SYLLABLES and 0 < row.language_score <= 1
        for row in predictions[4:]
    )


def test_handles_empty_input(frame):
    untrained_model = fit_language(
        frame([], LABELLED_SCHEMA), frame([], LABELLED_SCHEMA)
    )
    assert (
        identify_language(frame([], DOCUMENT_SCHEMA), untrained_model).collect() == []
    )
    assert (
        identify_language(frame([(1, "words")], DOCUMENT_SCHEMA), untrained_model)
        .first()
        .language
        == "und"
    )
