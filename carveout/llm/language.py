"""Language identification with a small byte-level convolutional network.

Each text is split into fixed-length windows. The network embeds each byte, applies convolution
filters of several widths, max-pools each filter over the window, and outputs per-language
probabilities through a softmax layer. A text's probabilities are the mean over all its windows,
weighted by byte count, so a quotation in another language contributes only in proportion to its
length.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carveout.llm.texts import TextBlock, apply_text_udf, expand_group_indices
from carveout.llm.training import optimize_with_adam, sample_labelled_texts

UNDETERMINED = "und"

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 6
WINDOWS_PER_BATCH = 48

MAX_TRAINING_DOCUMENTS = 8000
WINDOWS_PER_DOCUMENT = 12
TRAINING_STEPS = 500
WINDOWS_PER_STEP = 96
TRUNCATED_FRACTION = 0.3
LEARNING_RATE = 0.03

# Windows overlap slightly so that byte n-grams spanning a window boundary are not lost.
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_READ_BYTES = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
_PADDING = 0


@dataclass(frozen=True)
class LanguageModel:
    """Network weights. Narrower filters are zero-padded to the maximum filter width."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def chances(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each language for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            self._convolve(self._patches(windows[batch])).max(axis=0, out=pooled[batch])
        return self._classify(np.maximum(pooled + self.filter_bias, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the same order as ``weights``."""
        patches = self._patches(windows)
        feature_maps = self._convolve(patches)
        max_positions = feature_maps.argmax(axis=0)
        window_idx = np.arange(len(windows))[:, None]
        hidden = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        grad_logits = self._classify(hidden)
        grad_logits[window_idx[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_hidden = grad_logits @ self.output.T * (hidden > 0)
        grad_filters = np.einsum(
            "wf,wfp->pf", grad_hidden, patches[max_positions, window_idx]
        )
        patch_bytes = windows[
            window_idx[:, :, None],
            max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH),
        ]
        embedding_idx = patch_bytes[..., None].astype(int) * EMBEDDING_SIZE + np.arange(
            EMBEDDING_SIZE
        )
        grad_patches = grad_hidden[:, :, None] * self.filters.T
        grad_embedding = np.bincount(
            embedding_idx.ravel(), grad_patches.ravel(), self.embedding.size
        )
        return [
            grad_embedding.reshape(self.embedding.shape),
            grad_filters * _filter_width_mask(len(self.filter_bias)),
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def identify(self, block: TextBlock) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(block.texts)
        text_lengths = np.diff(block.bounds) - 1
        text_idx, window_idx = expand_group_indices(-(-text_lengths // WINDOW_BYTES))
        remaining_bytes = text_lengths[text_idx] - window_idx * WINDOW_BYTES
        windows = _extract_windows(
            block, block.bounds[text_idx] + window_idx * WINDOW_BYTES, remaining_bytes
        )
        window_weights = (
            np.minimum(remaining_bytes, WINDOW_BYTES) / text_lengths[text_idx]
        )
        probs = np.zeros((len(text_lengths), len(self.languages)))
        np.add.at(probs, text_idx, self.chances(windows) * window_weights[:, None])
        predictions = [self.languages[index] for index in probs.argmax(axis=1)]
        return list(zip(predictions, probs.max(axis=1).clip(0, 1).tolist()))

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the byte embeddings at each filter position, as ``[position, window, values]``."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        return np.ascontiguousarray(patches.swapaxes(0, 1))

    def _convolve(self, patches: np.ndarray) -> np.ndarray:
        feature_maps = patches.reshape(-1, len(self.filters)) @ self.filters
        return feature_maps.reshape(*patches.shape[:2], -1)

    def _classify(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_language(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    filters_per_width: int = FILTERS_PER_WIDTH,
    steps: int = TRAINING_STEPS,
) -> LanguageModel:
    """Train a model on at most ``max_documents`` documents labelled by ``labels`` (doc_id, label).

    The sample is balanced across languages. Each document contributes at most
    ``WINDOWS_PER_DOCUMENT`` evenly spaced windows, which bounds the data collected to the driver.
    Null labels and texts with no letters are ignored; if no training data remains, the model has no
    languages. Increase ``filters_per_width`` and ``steps`` for more than a dozen languages.
    """
    text_bytes = F.col("raw")
    stride = F.greatest(
        F.lit(WINDOW_BYTES), F.ceil(F.length(text_bytes) / WINDOWS_PER_DOCUMENT)
    )
    table = (
        sample_labelled_texts(documents, labels, max_documents, balanced=True)
        .filter(has_letter())
        .select(
            F.col("label").cast("string"), F.col("text").cast("binary").alias("raw")
        )
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.length(text_bytes), stride.cast("int"))),
        )
        .select(
            "label",
            F.substring(text_bytes, F.col("start"), _READ_BYTES).alias("window"),
        )
        .orderBy(F.xxhash64("window"), "label")
        .limit(max_documents * WINDOWS_PER_DOCUMENT)
        .toArrow()
    )
    languages, label_ids = np.unique(table["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(0)
    model = init_language_model(tuple(languages), filters_per_width, rng)
    if not model.languages:
        return model
    samples = TextBlock(table["window"].to_pylist())
    windows = _extract_windows(
        samples, samples.bounds[:-1], np.diff(samples.bounds) - 1
    )

    def compute_batch_gradients() -> list[np.ndarray]:
        batch_idx = rng.integers(len(windows), size=WINDOWS_PER_STEP)
        max_lengths = rng.integers(
            _MAX_FILTER_WIDTH, _READ_BYTES / TRUNCATED_FRACTION, size=WINDOWS_PER_STEP
        )
        return model.gradients(
            _truncate_windows(windows[batch_idx], max_lengths), label_ids[batch_idx]
        )

    optimize_with_adam(model.weights, compute_batch_gradients, steps, LEARNING_RATE)
    return model


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted ``language`` of each full text and its ``language_score``, from 0 to 1.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties resolve to the first language in sort order. Predictions depend only on the
    text, so duplicate rows get the same result and ids may be null. Other columns are preserved,
    except that existing columns with these two names are overwritten. Does not trigger a shuffle.
    """
    prediction = apply_text_udf(
        documents.sparkSession,
        model.identify,
        "language string, score double",
        F.col("text"),
    )
    return documents.withColumns(
        {
            "language": F.when(has_letter(), prediction.language).otherwise(
                UNDETERMINED
            ),
            "language_score": F.when(has_letter(), prediction.score).otherwise(0.0),
        }
    )


def has_letter() -> Column:
    return F.col("text").cast("string").rlike(r"\p{L}")


def init_language_model(
    languages: tuple[str, ...], filters_per_width: int, rng: np.random.Generator
) -> LanguageModel:
    num_filters = filters_per_width * len(FILTER_WIDTHS)

    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    return LanguageModel(
        languages,
        embedding=sample_normal(0.3, 256, EMBEDDING_SIZE),
        filters=sample_normal(0.3, _MAX_FILTER_WIDTH * EMBEDDING_SIZE, num_filters)
        * _filter_width_mask(num_filters),
        filter_bias=np.zeros(num_filters, np.float32),
        output=sample_normal(0.1, num_filters, len(languages)),
        output_bias=np.zeros(len(languages), np.float32),
    )


def _filter_width_mask(num_filters: int) -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, num_filters // len(FILTER_WIDTHS))
    return np.arange(_MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)[:, None] < widths


def _extract_windows(
    block: TextBlock, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    data = np.frombuffer(block.data.lower() + bytes(_READ_BYTES), np.uint8)
    return _truncate_windows(sliding_window_view(data, _READ_BYTES)[starts], lengths)


def _truncate_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(np.arange(_READ_BYTES) < lengths[:, None], windows, _PADDING)
