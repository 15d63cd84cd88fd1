import random
from itertools import product

import numpy as np
import pytest

from carveout.llm.quality import fit_quality, forward_backward, score_quality
from tests.compare import physical_plan
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    EDGE_CASE_ROWS,
    prose,
    random_sentence,
    words,
)


def junk(rng: random.Random, lines: int) -> str:
    """Generate synthetic low-quality text: all caps, menu separators or repeated words."""
    corrupt_word = rng.choice(
        [lambda w: f"{w.upper()}!!", lambda w: f"{w} |", lambda w: f"{w} {w} {w}"]
    )
    return "\n".join(" ".join(map(corrupt_word, words(rng, 12))) for _ in range(lines))


def labelled(seed: int, count: int) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.75) for _ in range(count)]
    return [
        (n, (junk, prose)[label](rng, rng.randint(1, 9)), label)
        for n, label in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def model(frame):
    train_df = frame(
        labelled(1, 400) + [(*row, None) for row in EDGE_CASE_ROWS],
        f"{DOCUMENT_SCHEMA}, label int",
    )
    return fit_quality(train_df, train_df)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    log_odds = 2 * rng.normal(size=10)
    transitions = rng.normal(size=(2, 2))
    has_previous = np.array([0, 1, 1, 1, 1, 1, 0, 0, 1, 1], bool)
    expected = np.zeros((10, 2, 2))
    for labels in map(np.array, product((0, 1), repeat=10)):
        previous_labels = np.roll(labels, 1)
        weight = np.exp(
            log_odds @ labels + transitions[previous_labels, labels] @ has_previous
        )
        expected[np.arange(10), previous_labels, labels] += weight
    expected /= expected[0].sum()
    joint = forward_backward(log_odds, transitions, has_previous)
    assert np.allclose(joint[has_previous], expected[has_previous])
    assert np.allclose(joint.sum(axis=1), expected.sum(axis=1))


def test_classifies_held_out_documents(frame, model):
    scored_df = score_quality(
        frame(labelled(2, 200), f"{DOCUMENT_SCHEMA}, label int"), model
    )
    assert "Exchange" not in physical_plan(scored_df)
    assert (
        np.mean([(row.quality >= 0.3) == row.label for row in scored_df.collect()])
        >= 0.98
    )


def test_quality_is_length_weighted_mean_of_line_scores(frame, model):
    rng = random.Random(3)
    text = f"{prose(rng, 4)}\n\n{junk(rng, 4)}\n{prose(rng, 4)}"
    row = score_quality(frame([(1, text)], DOCUMENT_SCHEMA), model).first()
    assert [round(probability) for probability in row.line_quality] == [1] * 4 + [
        0
    ] * 4 + [1] * 4
    lengths = [len(line) for line in text.split("\n") if line]
    assert row.quality == pytest.approx(np.average(row.line_quality, weights=lengths))


def test_long_text_is_scored_without_truncation(frame, model):
    rng = random.Random(4)
    text = f"{random_sentence(rng, 15)}\n" * 5000 + junk(rng, 30_000)
    assert (
        score_quality(frame([(1, text)], DOCUMENT_SCHEMA), model)
        .select("quality")
        .first()[0]
        < 0.3
    )


def test_scores_every_edge_case_row(frame, model, cluttered):
    rows = score_quality(
        cluttered(frame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA)), model
    ).collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_ROWS
    assert [(row.quality, row.line_quality) for row in rows[:3]] == [(0.0, [])] * 3
    assert rows[4].quality == pytest.approx(rows[5].quality)
    assert all(0 <= row.quality <= 1 and row.key == "extra" for row in rows)


def test_handles_empty_input(frame):
    untrained_model = fit_quality(frame([], DOCUMENT_SCHEMA), frame([], LABEL_SCHEMA))
    assert score_quality(frame([], DOCUMENT_SCHEMA), untrained_model).collect() == []
    assert (
        score_quality(frame([(1, "a\nb")], DOCUMENT_SCHEMA), untrained_model)
        .first()
        .quality
        == 0.5
    )
