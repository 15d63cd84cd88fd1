"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each non-blank line has a binary label, good or bad. Its emission score depends on its own features
and those of the previous and next lines, and transition weights couple adjacent labels. The
forward-backward algorithm gives each line's marginal probability of being good, and document
quality is the mean of those probabilities, weighted by line length.

Labels are only available per document, and lines inherit them. Those chains contain no label
changes, so training splices short runs of lines from different documents into synthetic chains,
from which the model learns the transitions between good and bad spans.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carveout.llm.texts import (
    TextBlock,
    apply_text_udf,
    is_duplicate_in_group,
    expand_group_indices,
    segment_sums,
    window_hashes,
)
from carveout.llm.training import optimize_with_adam, sample_labelled_texts

MAX_TRAINING_DOCUMENTS = 8000
RUN_LINES = 16
RUNS_PER_DOCUMENT = 3

TRAINING_STEPS = 400
RUNS_PER_STEP = 192
SPLICE_PROBABILITY = 0.2
LEARNING_RATE = 0.08
WEIGHT_DECAY = 2e-4
MAX_LOG_ODDS = 30

NUM_FEATURES = 21

_LETTER, _CAPITAL, _DIGIT, _STOP, _PAUSE, _SYMBOL, _SPACE = _KINDS = range(7)


def _classify_character(character: str) -> int:
    chars_by_class = {
        _CAPITAL: string.ascii_uppercase,
        _DIGIT: string.digits,
        _STOP: ".!?",
        _PAUSE: ",;:'\"()-",
        _SPACE: string.whitespace,
    }
    default_class = (
        _LETTER if character.isalpha() or not character.isascii() else _SYMBOL
    )
    return next(
        (
            char_class
            for char_class in chars_by_class
            if character in chars_by_class[char_class]
        ),
        default_class,
    )


_BYTE_CLASSES = bytes(_classify_character(chr(byte)) for byte in range(256))


@dataclass(frozen=True)
class LineFeatures:
    """Per-line features of a block. Text ``i`` spans lines ``bounds[i]`` to ``bounds[i + 1]``."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Linear-chain CRF. ``weights`` has one column each for the current, previous and next line.

    ``transitions[a, b]`` scores label b after label a, where 0 is bad and 1 is good.
    """

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def inputs(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [(features - self.centre) / self.scale, np.ones(len(features))]
        )

    def marginals(self, inputs: np.ndarray, has_prev: np.ndarray) -> np.ndarray:
        """Return each line's pairwise marginals over the previous and current labels.

        ``has_prev`` is false where a line starts a new chain.
        """
        current_scores, prev_scores, next_scores = (inputs @ self.weights).T
        log_odds = (
            current_scores
            + np.roll(prev_scores, 1) * has_prev
            + np.roll(next_scores * has_prev, -1)
        )
        return forward_backward(log_odds, self.transitions, has_prev)

    def score(self, block: TextBlock) -> list[dict]:
        lines = extract_line_features(block)
        _, line_position = expand_group_indices(np.diff(lines.bounds))
        good_probs = self.marginals(self.inputs(lines.features), line_position > 0)[
            :, :, 1
        ].sum(axis=1)
        results = []
        for start, stop in pairwise(lines.bounds):
            line_probs = good_probs[start:stop]
            lengths = lines.lengths[start:stop]
            score = min(1.0, line_probs @ lengths / max(1, lengths.sum()))
            results.append({"quality": score, "line_quality": line_probs})
        return results


def fit_quality(
    documents: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> QualityModel:
    """Train on at most ``max_documents`` documents that appear in ``labels`` (doc_id, label).

    Label 1 is good and any other is bad; null labels are ignored. Each document contributes at most
    ``RUNS_PER_DOCUMENT`` evenly spaced runs of ``RUN_LINES`` lines, which bounds the data collected
    to the driver. If there are no labelled lines, the model predicts 0.5 for every line.
    """
    sample = sample_labelled_texts(documents, labels, max_documents)
    runs = apply_text_udf(
        sample.sparkSession,
        _extract_training_runs,
        "array<array<float>>",
        F.col("text"),
    )
    is_good = F.col("label").cast("int") == 1
    table = (
        sample.select(is_good.alias("good"), F.explode_outer(runs).alias("run"))
        .filter(F.col("run").isNotNull())
        .orderBy(F.xxhash64("run"), "good")
        .limit(max_documents * RUNS_PER_DOCUMENT)
        .toArrow()
    )
    initial_params = np.zeros((NUM_FEATURES + 1, 3)), np.zeros((2, 2))
    if not table.num_rows:
        return QualityModel(
            np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES), *initial_params
        )
    collected_runs = table["run"].combine_chunks()
    features = (
        collected_runs.flatten().to_numpy().reshape(-1, NUM_FEATURES).astype(float)
    )
    model = QualityModel(
        features.mean(axis=0), np.maximum(features.std(axis=0), 0.05), *initial_params
    )
    run_lengths = collected_runs.value_lengths().to_numpy() // NUM_FEATURES
    _train(
        model, model.inputs(features), run_lengths, table["good"].to_numpy().astype(int)
    )
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality`` (0 to 1) and ``line_quality``, the probability each non-blank line is good.

    Each row is scored independently on its full text, so duplicate rows get the same score and ids
    may be null. Null, empty and blank texts have no lines and score 0. Other columns pass through;
    existing ``quality`` and ``line_quality`` columns are overwritten. No shuffle is required.
    """
    return_type = "struct<quality: double, line_quality: array<double>>"
    scores = apply_text_udf(
        documents.sparkSession, model.score, return_type, F.col("text")
    )
    return documents.withColumns(
        {"quality": scores.quality, "line_quality": scores.line_quality}
    )


def extract_line_features(block: TextBlock) -> LineFeatures:
    """Compute language-independent surface features for every non-blank line."""
    words = block.words()
    byte_classes = block.mapped(_BYTE_CLASSES)
    newlines = np.flatnonzero(np.frombuffer(block.data, np.uint8) == ord("\n"))
    word_bounds = np.unique(np.searchsorted(words.starts, np.append(0, newlines)))
    starts = words.starts[word_bounds[:-1]]
    ends = words.ends[word_bounds[1:] - 1]
    lengths = ends - starts
    word_counts = np.diff(word_bounds)

    def count_bytes(char_class: int) -> np.ndarray:
        positions = np.flatnonzero(byte_classes == char_class)
        return np.searchsorted(positions, ends) - np.searchsorted(positions, starts)

    hashes = block.hashes(words)
    line_idx, word_position = expand_group_indices(word_counts)
    text_idx, _ = expand_group_indices(words.counts)
    bigram_ends = np.flatnonzero(word_position > 0)
    is_duplicate_bigram = np.zeros(len(hashes), bool)
    is_duplicate_bigram[bigram_ends] = is_duplicate_in_group(
        window_hashes(hashes, bigram_ends - 1, 2), text_idx[bigram_ends]
    )
    repeats_prev_word = (hashes == np.roll(hashes, 1)) & (word_position > 0)
    word_flags = [
        repeats_prev_word,
        is_duplicate_bigram,
        is_duplicate_in_group(hashes, line_idx),
        words.ends - words.starts <= 3,
    ]

    fractions = [
        count_bytes(char_class) / lengths
        for char_class in (_CAPITAL, _DIGIT, _STOP, _SYMBOL)
    ]
    fractions += [
        segment_sums(flags, word_bounds) / word_counts for flags in word_flags
    ]
    features = [
        *fractions,
        *map(np.sqrt, fractions),
        np.log(lengths),
        1 / word_counts,
        np.log(lengths / word_counts),
        byte_classes[starts] == _CAPITAL,
        byte_classes[ends - 1] == _STOP,
    ]
    return LineFeatures(
        np.column_stack(features), lengths, np.searchsorted(starts, block.bounds)
    )


def forward_backward(
    log_odds: np.ndarray, transitions: np.ndarray, has_prev: np.ndarray
) -> np.ndarray:
    """Return pairwise marginals ``[line, previous label, current label]`` for concatenated chains.

    The potential of a chain's first line has two identical rows, which makes the chain independent
    of earlier lines. A single prefix scan can therefore process all chains, in a number of steps
    logarithmic in the length of the longest.
    """
    potentials = np.exp(transitions * has_prev[:, None, None])
    potentials[:, :, 1] *= np.exp(np.clip(log_odds, -MAX_LOG_ODDS, MAX_LOG_ODDS))[
        :, None
    ]
    max_chain_length = np.diff(np.flatnonzero(np.append(~has_prev, True))).max(
        initial=0
    )
    alpha, beta = np.ones((2, len(has_prev), 2))
    alpha[1:] = _cumulative_matrix_products(potentials[:-1], max_chain_length).sum(
        axis=1
    )
    beta[:-1] = _cumulative_matrix_products(
        potentials[:0:-1].swapaxes(1, 2), max_chain_length
    ).sum(axis=1)[::-1]
    joint = alpha[:, :, None] * potentials * beta[:, None, :]
    return joint / joint.sum(axis=(1, 2), keepdims=True)


def _cumulative_matrix_products(matrices: np.ndarray, min_window: int) -> np.ndarray:
    """Multiply each 2x2 matrix with at least ``min_window - 1`` predecessors, up to scale."""
    products = matrices.transpose(1, 2, 0).copy()
    span = 1
    while span < min_window:
        left = products[:, :, :-span]
        right = products[:, :, span:]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, span:] = combined / combined.sum(axis=(0, 1))
        span *= 2
    return products.transpose(2, 0, 1)


def _extract_training_runs(block: TextBlock) -> list[list[np.ndarray]]:
    lines = extract_line_features(block)

    def sample_runs(features: np.ndarray) -> Iterator[np.ndarray]:
        stride = max(RUN_LINES, -(-len(features) // RUNS_PER_DOCUMENT))
        for start in range(0, len(features), stride):
            yield features[start : start + RUN_LINES].astype(np.float32).ravel()

    return [
        list(sample_runs(lines.features[start:stop]))
        for start, stop in pairwise(lines.bounds)
    ]


def _train(
    model: QualityModel,
    inputs: np.ndarray,
    run_lengths: np.ndarray,
    run_labels: np.ndarray,
) -> None:
    """Maximise the conditional likelihood of the labels on chains of randomly spliced runs."""
    rng = np.random.default_rng(0)
    run_starts = np.cumsum(run_lengths) - run_lengths

    def compute_gradients() -> list[np.ndarray]:
        sampled_runs = rng.integers(len(run_lengths), size=RUNS_PER_STEP)
        run_idx, line_position = expand_group_indices(run_lengths[sampled_runs])
        lines = inputs[run_starts[sampled_runs][run_idx] + line_position]
        labels = run_labels[sampled_runs][run_idx]
        has_prev = (line_position > 0) | (
            (rng.random(RUNS_PER_STEP) < SPLICE_PROBABILITY)[run_idx] & (run_idx > 0)
        )
        residuals = model.marginals(lines, has_prev)
        residuals[np.arange(len(labels)), np.roll(labels, 1), labels] -= 1
        logit_grads = residuals[:, :, 1].sum(axis=1)
        score_grads = np.column_stack(
            [
                logit_grads,
                np.roll(logit_grads * has_prev, -1),
                np.roll(logit_grads, 1) * has_prev,
            ]
        )
        return [
            lines.T @ score_grads / len(lines) + WEIGHT_DECAY * model.weights,
            residuals[has_prev].sum(axis=0) / len(lines)
            + WEIGHT_DECAY * model.transitions,
        ]

    optimize_with_adam(
        [model.weights, model.transitions],
        compute_gradients,
        TRAINING_STEPS,
        LEARNING_RATE,
    )
