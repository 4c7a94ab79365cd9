"""Toxicity scoring with a recurrent network over sliding windows of a text.

Each word is represented by its own embedding and by those of its character n-grams, which capture inflected
and concatenated forms. A text's score is the maximum over its windows. Labels only indicate that some window
is toxic (multiple-instance learning), so training alternates between selecting the top windows and fitting them.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.arrays import (
    TokenizedWords,
    boundaries,
    byte_ngrams,
    enumerate_runs,
    hash_strings,
    text_bytes,
)
from txnrisk.llm.learning import Adam, balanced_sample, sigmoid
from txnrisk.llm.recurrent import AttentiveGru
from txnrisk.llm.workers import map_texts

THRESHOLD = 0.7
SAMPLE_ROWS = 4_000
SAMPLE_BYTES = 6 << 20
EPOCHS = 3

WINDOW_WORDS = 32
STRIDE = 24
NGRAM_BYTES = 5
_EMBEDDING_DIM = 8
_HIDDEN_DIM = 16
_MIN_FEATURE_COUNT = 2
_MAX_FEATURE_COUNT_PER_TEXT = 4
_STEPS_PER_EPOCH = 60
_TRAINING_BATCH_SIZE = 64
_SCORING_BATCH_SIZE = 512
# Kept low so that the embeddings do not memorise the rare words of mislabelled texts.
_EMBEDDING_LEARNING_RATE = 0.03
# Each epoch skips this lowest-scoring fraction of the texts labelled toxic, as they may be mislabelled.
_LABEL_NOISE_FRACTION = 0.05
_CONFIDENCE_Z_SCORE = 3.0


def word_windows(words: TokenizedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return all sliding windows of word ids and the count per text. The padding id is ``len(words.distinct)``."""
    counts = 1 + -(-np.maximum(words.counts - WINDOW_WORDS, 0) // STRIDE)
    text_indices, window_indices = enumerate_runs(counts)
    offsets = boundaries(words.counts)
    positions = (offsets[text_indices] + window_indices * STRIDE)[:, None] + np.arange(
        WINDOW_WORDS
    )
    return (
        np.where(
            positions < offsets[text_indices + 1, None],
            words.ids.take(positions, mode="clip"),
            len(words.distinct),
        ),
        counts,
    )


@dataclass(frozen=True)
class FeatureBags:
    """A ragged array of word features, stored as the flattened features and the count per word."""

    features: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: TokenizedWords) -> tuple[FeatureBags, FeatureBags]:
        """Build word and n-gram bags for each distinct word, with outer punctuation stripped, and for the padding."""
        stripped = pc.ascii_trim(words.distinct, string.punctuation)
        data, offsets = text_bytes(pc.binary_join_element_wise("", stripped, "", " "))
        sizes = np.maximum(np.diff(offsets) - NGRAM_BYTES + 1, 0)
        word_indices, positions = enumerate_runs(sizes)
        ngrams = byte_ngrams(data, NGRAM_BYTES)[offsets[word_indices] + positions]
        return cls(hash_strings(stripped), np.append(np.ones_like(sizes), 0)), cls(
            ngrams, np.append(sizes, 0)
        )

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def take(self, word_ids: np.ndarray) -> FeatureBags:
        word_indices, positions = enumerate_runs(self.sizes[word_ids])
        return FeatureBags(
            self.features[boundaries(self.sizes)[word_ids][word_indices] + positions],
            self.sizes[word_ids],
        )

    def numbered(self, vocabulary: np.ndarray) -> FeatureBags:
        """Map each feature to its index in ``vocabulary``, dropping out-of-vocabulary features."""
        indices = (
            pc.index_in(self.features, pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        return FeatureBags(
            indices[indices >= 0],
            np.bincount(self.owners[indices >= 0], minlength=len(self.sizes)),
        )


@dataclass(frozen=True)
class Embedding:
    """An embedding table for features seen repeatedly in training. A word's vector is the sum over its features."""

    known: np.ndarray
    vectors: np.ndarray

    @classmethod
    def start(
        cls, bags: FeatureBags, words: TokenizedWords, labels: np.ndarray
    ) -> Embedding:
        """Initialise the first dimension to each feature's association with toxic texts, and the rest to zero."""
        vocabulary = np.unique(bags.features)
        clean, toxic = _count_features_by_class(
            bags.numbered(vocabulary), len(vocabulary), words, labels
        )
        is_frequent = clean + toxic >= _MIN_FEATURE_COUNT
        vectors = np.zeros((is_frequent.sum(), _EMBEDDING_DIM), np.float32)
        vectors[:, 0] = _wilson_evidence(
            clean[is_frequent],
            toxic[is_frequent],
            toxic.sum() / max(1, (clean + toxic).sum()),
        )
        return cls(vocabulary[is_frequent], vectors)

    def embed(self, bags: FeatureBags) -> np.ndarray:
        sums = np.zeros((len(bags.sizes), _EMBEDDING_DIM), np.float32)
        non_empty = bags.sizes > 0
        sums[non_empty] = np.add.reduceat(
            self.vectors.take(bags.features, axis=0),
            boundaries(bags.sizes)[:-1][non_empty],
        )
        return sums

    def descend(self, bags: FeatureBags, gradient: np.ndarray) -> None:
        np.subtract.at(
            self.vectors,
            bags.features,
            _EMBEDDING_LEARNING_RATE * gradient[bags.owners],
        )


def _count_features_by_class(
    bags: FeatureBags, num_features: int, words: TokenizedWords, labels: np.ndarray
) -> np.ndarray:
    """Count each feature's occurrences in the distinct words of clean and of toxic texts, capped per text."""
    counts = np.zeros((2, num_features), np.int64)
    offsets = boundaries(bags.sizes)
    for label, word_ids in zip(
        labels, map(np.unique, np.split(words.ids, np.cumsum(words.counts)))
    ):
        word_indices, positions = enumerate_runs(bags.sizes[word_ids])
        feature_ids, occurrences = np.unique(
            bags.features[offsets[word_ids][word_indices] + positions],
            return_counts=True,
        )
        counts[label, feature_ids] += np.minimum(
            occurrences, _MAX_FEATURE_COUNT_PER_TEXT
        )
    return counts


def _wilson_evidence(
    clean: np.ndarray, toxic: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return how far the Wilson lower bound of each feature's toxic rate exceeds the base rate, scaled to [0, 4]."""
    total, z = clean + toxic, _CONFIDENCE_Z_SCORE
    lower_bound = (
        toxic + z**2 / 2 - z * np.sqrt(toxic * clean / total + z**2 / 4)
    ) / (total + z**2)
    return 4 * np.maximum(lower_bound - base_rate, 0) / max(1 - base_rate, 1e-9)


@dataclass(frozen=True)
class ToxicityModel:
    """Word and n-gram embeddings plus the network. All are absent unless the training data has both classes."""

    embeddings: tuple[Embedding, ...] = ()
    network: AttentiveGru | None = None

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        sample_bytes: int = SAMPLE_BYTES,
        epochs: int = EPOCHS,
    ) -> ToxicityModel:
        """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels_df``.

        Uses a ``balanced_sample`` limited by ``sample_rows`` and ``sample_bytes``. A document with conflicting
        labels is treated as toxic. Null ids, labels and texts are ignored.
        """
        valid_labels_df = labels_df.filter(
            F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
        )
        doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
            F.max(F.col("toxic").cast("int")).alias("label")
        )
        clean_df, toxic_df = (
            doc_labels_df.filter(F.col("label") == label)
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(sample_rows // 2)
            for label in (0, 1)
        )
        # There are at most sample_rows ids, so broadcast them to avoid shuffling the texts.
        examples_df = docs_df.select("doc_id", "text").join(
            F.broadcast(clean_df.union(toxic_df)), "doc_id"
        )
        return cls.fit_sample(
            *balanced_sample(
                examples_df.select("text", "label"), sample_rows, sample_bytes
            ),
            epochs,
        )

    @classmethod
    def fit_sample(
        cls, texts: pa.Array, labels: np.ndarray, epochs: int = EPOCHS
    ) -> ToxicityModel:
        if len(set(labels)) < 2:
            return cls()
        words = TokenizedWords.of(texts)
        rng = np.random.default_rng(0)
        embeddings = tuple(
            Embedding.start(bags, words, labels) for bags in FeatureBags.of(words)
        )
        model = cls(
            embeddings, AttentiveGru(len(embeddings) * _EMBEDDING_DIM, _HIDDEN_DIM, rng)
        )
        model._train(words, labels, epochs, rng)
        return model

    def _train(
        self,
        words: TokenizedWords,
        labels: np.ndarray,
        epochs: int,
        rng: np.random.Generator,
    ) -> None:
        all_bags, (windows, counts) = self._bags(words), word_windows(words)
        text_indices = enumerate_runs(counts)[0]
        window_labels = np.repeat(labels, counts)
        optimizer = Adam(self.network.weights, 0.03, epochs * _STEPS_PER_EPOCH)
        for epoch in range(epochs):
            inputs = self._inputs(all_bags)
            # The network is untrained in the first epoch, so rank the windows by their initial embeddings.
            scores = (
                self._logits(inputs, windows)
                if epoch
                else (inputs.sum(axis=1) ** 2)[windows].sum(axis=1)
            )
            top_windows = np.lexsort((scores, text_indices))[np.cumsum(counts) - 1]
            positives = top_windows[labels == 1]
            confident_positives = positives[
                scores[positives]
                >= np.quantile(scores[positives], _LABEL_NOISE_FRACTION)
            ]
            pools = (
                confident_positives,
                confident_positives,
                top_windows[labels == 0],
                np.flatnonzero(window_labels == 0),
            )
            for _ in range(_STEPS_PER_EPOCH):
                batch = np.concatenate(
                    [
                        rng.choice(pool, _TRAINING_BATCH_SIZE // len(pools))
                        for pool in pools
                    ]
                )
                self._learn(all_bags, windows[batch], window_labels[batch], optimizer)

    def _learn(
        self,
        all_bags: list[FeatureBags],
        windows: np.ndarray,
        labels: np.ndarray,
        optimizer: Adam,
    ) -> None:
        """Run one gradient descent step on the network and on the embeddings of the words in ``windows``."""
        batch_bags = [bags.take(windows.T.ravel()) for bags in all_bags]
        sequences = (
            self._inputs(batch_bags)
            .reshape(WINDOW_WORDS, len(windows), -1)
            .swapaxes(1, 2)
        )
        gradients, d_sequences = self.network.gradients(sequences, labels)
        optimizer.update(gradients)
        d_inputs = np.split(
            d_sequences.swapaxes(1, 2).reshape(windows.size, -1),
            len(batch_bags),
            axis=1,
        )
        for embedding, bags, gradient in zip(self.embeddings, batch_bags, d_inputs):
            embedding.descend(bags, gradient)

    def _bags(self, words: TokenizedWords) -> list[FeatureBags]:
        return [
            bags.numbered(embedding.known)
            for embedding, bags in zip(self.embeddings, FeatureBags.of(words))
        ]

    def _inputs(self, all_bags: list[FeatureBags]) -> np.ndarray:
        return np.hstack(
            [
                embedding.embed(bags)
                for embedding, bags in zip(self.embeddings, all_bags)
            ]
        )

    def _logits(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batches = np.split(
            windows, range(_SCORING_BATCH_SIZE, len(windows), _SCORING_BATCH_SIZE)
        )
        return np.concatenate(
            [
                self.network.logits(inputs.take(batch.T, axis=0).swapaxes(1, 2))
                for batch in batches
            ]
        )

    def score(self, texts: pa.Array) -> pa.Array:
        if self.network is None:
            return pa.array(np.zeros(len(texts)))
        words = TokenizedWords.of(texts)
        windows, counts = word_windows(words)
        max_logits = np.maximum.reduceat(
            self._logits(self._inputs(self._bags(words)), windows),
            boundaries(counts)[:-1],
        )
        return pc.if_else(
            pc.match_substring_regex(texts, r"\S"),
            sigmoid(max_logits.astype(float)).round(6),
            0.0,
        )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted``, which is 1 at or above ``threshold``. Only ``text`` is read.

    Texts are never truncated. Null, empty and whitespace-only texts score 0, as does every text if the model
    was trained on a single class. Duplicate rows are kept, empty input gives an empty result, and existing
    ``score`` and ``predicted`` columns are overwritten.
    """
    scored_df = docs_df.withColumn(
        "score", map_texts(docs_df.sparkSession, model.score, "text", "double")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
