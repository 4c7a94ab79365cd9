"""Language identification with a small byte-level convolutional network.

Each text is split into fixed-length windows. Filters of several widths are convolved with a window's byte
embeddings, followed by max pooling and a softmax classifier. A text's probabilities are the mean over all of
its windows, weighted by letter count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.arrays import boundaries, enumerate_runs, text_bytes
from txnrisk.llm.learning import Adam, balanced_sample, random_weights, softmax
from txnrisk.llm.workers import map_texts

UNDETERMINED = "und"
SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 8 << 20
TRAINING_STEPS = 400

WINDOW_BYTES = 128
FILTER_WIDTHS = (1, 2, 3, 4)
FILTERS_PER_WIDTH = 12
_EMBEDDING_DIM = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_TRAINING_BATCH_SIZE = 64
_SCORING_BATCH_SIZE = 512
# ASCII letters and all bytes of multi-byte characters.
_IS_LETTER_BYTE = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all byte windows and the window count per text. Windows overlap so that filters cover every position."""
    data, offsets = text_bytes(texts)
    counts = np.maximum(1, -(-np.diff(offsets) // WINDOW_BYTES))
    text_ids, window_indices = enumerate_runs(counts)
    starts = offsets[text_ids] + window_indices * WINDOW_BYTES
    length = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(length, np.uint8)]), length
    )[starts]
    windows[np.arange(length) >= (offsets[text_ids + 1] - starts)[:, None]] = 0
    return windows, counts


class ByteCnn:
    """Byte-level CNN. Filters of all widths are stored as columns of one matrix, with narrow filters zero-padded."""

    def __init__(
        self, num_classes: int, filters_per_width: int, rng: np.random.Generator
    ) -> None:
        widths = np.repeat(FILTER_WIDTHS, filters_per_width)
        self._in_reach = (
            np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None]
            < widths * _EMBEDDING_DIM
        )
        self.weights = {
            "embedding": random_weights(rng, 256, _EMBEDDING_DIM, scale=0.5),
            "filters": random_weights(rng, *self._in_reach.shape, scale=0.2)
            * self._in_reach,
            "output": random_weights(rng, len(widths), num_classes, scale=0.05),
            "bias": np.zeros(num_classes, np.float32),
        }

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return a view of the convolution input patches, indexed by position and window."""
        embedded = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        return sliding_window_view(
            embedded, _MAX_FILTER_WIDTH * _EMBEDDING_DIM, axis=1
        )[:, ::_EMBEDDING_DIM].swapaxes(0, 1)

    def _classify(self, pooled: np.ndarray) -> np.ndarray:
        return softmax(pooled @ self.weights["output"] + self.weights["bias"], axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        patches = self._patches(windows)
        filters = self.weights["filters"]
        pooled = patches[0] @ filters
        for patch in patches[1:]:
            np.maximum(pooled, patch @ filters, out=pooled)
        return self._classify(pooled)

    def gradients(
        self, windows: np.ndarray, targets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss. Only each filter's max-pooled position contributes."""
        patches = self._patches(windows)
        filters = self.weights["filters"]
        rows = np.arange(len(windows))
        activations = patches @ filters
        max_positions = activations.argmax(axis=0)
        pooled = activations.max(axis=0)
        d_logits = self._classify(pooled)
        d_logits[rows, targets] -= 1
        d_logits /= len(windows)
        d_pooled = d_logits @ self.weights["output"].T

        patch_bytes = windows[
            rows[:, None, None],
            max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH),
        ].ravel()
        d_embedded = (d_pooled[:, :, None] * filters.T).reshape(-1, _EMBEDDING_DIM)
        return {
            "embedding": np.stack(
                [np.bincount(patch_bytes, column, 256) for column in d_embedded.T],
                axis=1,
            ),
            "filters": np.einsum(
                "wfi,wf->if", patches[max_positions, rows[:, None]], d_pooled
            )
            * self._in_reach,
            "output": pooled.T @ d_logits,
            "bias": d_logits.sum(axis=0),
        }


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: the network and the language label of each output class."""

    languages: list[str]
    network: ByteCnn

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        sample_bytes: int = SAMPLE_BYTES,
        steps: int = TRAINING_STEPS,
        filters_per_width: int = FILTERS_PER_WIDTH,
    ) -> LanguageModel:
        """Train on a ``balanced_sample`` of ``text`` and ``lang``, limited by ``sample_rows`` and ``sample_bytes``.

        Rows with a null in either column are ignored. Use more steps and filters when there are many languages.
        """
        texts, labels = balanced_sample(
            docs.select("text", F.col("lang").alias("label")), sample_rows, sample_bytes
        )
        languages, class_ids = np.unique(labels, return_inverse=True)
        rng = np.random.default_rng(0)
        network = ByteCnn(len(languages), filters_per_width, rng)
        if len(languages) > 1:
            windows, counts = byte_windows(texts)
            # Sample uniformly across languages, and uniformly across texts within each language.
            sample_weights = np.repeat(
                1 / (np.bincount(class_ids)[class_ids] * counts), counts
            )
            window_classes = np.repeat(class_ids, counts)
            optimizer = Adam(network.weights, 0.02, steps)
            for batch in rng.choice(
                len(windows),
                (steps, _TRAINING_BATCH_SIZE),
                p=sample_weights / sample_weights.sum(),
            ):
                # Randomly truncate some windows so that the model generalizes to short texts.
                lengths = rng.integers(
                    WINDOW_BYTES // 16, 2 * WINDOW_BYTES, (len(batch), 1)
                )
                truncated = windows[batch] * (np.arange(windows.shape[1]) < lengths)
                optimizer.update(network.gradients(truncated, window_classes[batch]))
        return cls(languages.tolist(), network)

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        windows, counts = byte_windows(texts)
        batches = np.split(
            windows, range(_SCORING_BATCH_SIZE, len(windows), _SCORING_BATCH_SIZE)
        )
        letter_counts = _IS_LETTER_BYTE.take(windows).sum(axis=1, keepdims=True)
        weighted_probs = (
            np.concatenate([self.network.probabilities(batch) for batch in batches])
            * letter_counts
        )
        totals = np.add.reduceat(weighted_probs, boundaries(counts)[:-1])
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 0.5)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages:
            probabilities = self._probabilities(texts)[has_letter]
            labels[has_letter] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letter] = probabilities.max(axis=1).round(5)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    return map_texts(
        docs.sparkSession,
        model.predict,
        "text",
        "struct<lang_pred: string, score: double>",
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the full ``text`` only.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages.
    Ties go to the first language in code point order. Duplicate rows are preserved, empty input produces empty
    output, and existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    prediction_cols = {
        name: F.col("lang_pred")[name] for name in ("lang_pred", "score")
    }
    return docs.withColumn("lang_pred", _predict_language(docs, model)).withColumns(
        prediction_cols
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, for which ``identify_language`` detects a language with at least ``min_score``."""
    scored = docs.select(
        F.struct("*").alias("row"), _predict_language(docs, model).alias("found")
    )
    is_identified = (F.col("found.lang_pred") != UNDETERMINED) & (
        F.col("found.score") >= min_score
    )
    return scored.filter(is_identified).select("row.*")
