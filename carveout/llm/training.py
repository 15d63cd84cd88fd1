"""Shared training utilities: selecting and sampling labelled texts, and gradient descent."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carveout.functions.hashing import unit_hash
from carveout.llm.cluster import is_small, checkpoint_to_storage

MAX_CLASSES = 10_000


def get_labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for every labelled document.

    Rows with a null id, text or label are dropped. An id with multiple labels gets the minimum.
    The result is cheap to rescan: if the labels are too large to broadcast, the shuffle join runs
    once and is checkpointed.
    """
    doc_labels = checkpoint_to_storage(_min_label_per_document(labels), "labels")
    if is_small(doc_labels, F.octet_length(F.concat_ws("", *doc_labels.columns))):
        return _select_non_null_texts(documents).join(F.broadcast(doc_labels), "doc_id")
    return checkpoint_to_storage(
        _select_non_null_texts(documents).join(
            doc_labels.hint("shuffle_hash"), "doc_id"
        ),
        "labelled",
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_documents: int, balanced: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_documents`` ids, sampled by hash.

    Rows with a null id, text or label are dropped. An id with multiple labels gets the minimum.
    With ``balanced``, rare classes are kept in full and the remaining budget is split equally
    among the other classes.
    """
    doc_labels = _min_label_per_document(labels).join(
        documents.select("doc_id"), "doc_id", "semi"
    )
    class_counts = dict(
        doc_labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} different values")
    sample_key = unit_hash(F.col("doc_id"))
    if class_counts:
        rates = _sampling_rates(class_counts, max_documents, balanced)
        sample_key /= F.map_from_arrays(
            F.lit(list(rates)), F.lit(list(rates.values()))
        )[F.col("label")]
    sampled = (
        doc_labels.filter(sample_key < 1)
        .orderBy(sample_key, "doc_id")
        .limit(max_documents)
    )
    return _select_non_null_texts(documents).join(F.broadcast(sampled), "doc_id")


def _min_label_per_document(labels: DataFrame) -> DataFrame:
    non_null_labels = labels.filter(F.col("label").isNotNull())
    return non_null_labels.groupBy("doc_id").agg(F.min("label").alias("label"))


def _select_non_null_texts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.col("text").cast("string")).dropna()


def _sampling_rates(
    class_counts: Mapping[Any, int], budget: float, balanced: bool
) -> dict[Any, float]:
    if not balanced:
        return dict.fromkeys(
            class_counts, min(1.0, budget / sum(class_counts.values()))
        )
    rates = {}
    for label in sorted(class_counts, key=class_counts.get):
        quota = min(class_counts[label], budget / (len(class_counts) - len(rates)))
        rates[label], budget = quota / class_counts[label], budget - quota
    return rates


def optimize_with_adam(
    weights: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update the weights in place with Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(param) for param in weights]
    second_moments = [np.zeros_like(param) for param in weights]
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, m, v, gradient in zip(
            weights, first_moments, second_moments, compute_gradients()
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
