"""Shared training utilities for the text classifiers: bounded sampling, deterministic folds and an optimizer."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.workers import sanitize_text

_SAMPLING_BUCKETS = 1 << 40


def fold(num_folds: int) -> Column:
    """Assign a fold from the CRC-32 of ``doc_id`` as a string, so any tool can reproduce it. Null ids get fold 0."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % num_folds


def balanced_sample(
    examples: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect a deterministic, stratified sample of distinct ``text`` and ``label`` pairs, without truncating texts.

    The sample is capped at ``max_rows`` rows and roughly ``max_bytes`` of text, and each label gets an equal quota
    of both. Empty texts, null labels and texts larger than a quarter of ``max_bytes`` are excluded.
    """
    text_size = F.octet_length("text")
    eligible = examples.filter(
        F.col("label").isNotNull() & text_size.between(1, max_bytes // 4)
    )
    label_stats = (
        eligible.groupBy("label")
        .agg(F.count("*"), F.sum(text_size))
        .limit(max_rows + 1)
        .collect()
    )
    if len(label_stats) > max_rows:
        raise ValueError(
            f"there are more labels than the {max_rows} rows of the sample"
        )
    rows = []
    if label_stats:
        fractions = {
            label: min(max_rows / count, max_bytes / num_bytes) / len(label_stats)
            for label, count, num_bytes in label_stats
        }
        fraction = F.create_map(
            *(F.lit(item) for entry in fractions.items() for item in entry)
        )[F.col("label")]
        sample_key = (
            F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_BUCKETS))
            / _SAMPLING_BUCKETS
            / fraction
        )
        sampled = eligible.filter(sample_key < 1).select(
            sample_key.alias("draw"), sanitize_text("text").alias("text"), "label"
        )
        rows = (
            sampled.distinct()
            .orderBy("draw", "text", "label")
            .limit(max_rows)
            .collect()
        )
    return pa.array([row.text for row in rows], pa.string()), np.array(
        [row.label for row in rows]
    )


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def random_weights(rng: np.random.Generator, *shape: int, scale: float) -> np.ndarray:
    return rng.normal(0, scale, shape).astype(np.float32)


class Adam:
    """Adam optimizer that updates named arrays in place. The learning rate decays linearly to zero over ``steps``."""

    def __init__(
        self, weights: Mapping[str, np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._step = 0
        self._moments = {
            name: (np.zeros_like(array), np.zeros_like(array))
            for name, array in weights.items()
        }

    def update(self, gradients: Mapping[str, np.ndarray]) -> None:
        step_size = self._rate * (1 - self._step / self._steps)
        self._step += 1
        step_size *= (1 - 0.999**self._step) ** 0.5 / (1 - 0.9**self._step)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name][...] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
