"""Token counting under a unigram model, using Viterbi dynamic programming over a shared prefix trie.

The best segmentation of a prefix doesn't depend on what follows it. The distinct pre-tokens of many texts are
therefore inserted into one trie, whose nodes hold the forward score and the token count of their prefix. Each node
is scored once, and the count of a pre-token is read at its terminal node. Tokens are never materialised.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from txnrisk.llm.arrays import text_bytes
from txnrisk.llm.workers import map_texts

# Vectorised scoring of a trie level only pays off when at least this many pre-tokens reach that depth.
MIN_LEVEL_WIDTH = 32
# Log-probability penalty for an out-of-vocabulary character, relative to the rarest piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0

_SPACE_MARKER = "▁"
_MAX_UTF8_CHAR_BYTES = 4


def _is_continuation_byte(byte: int | np.ndarray) -> bool | np.ndarray:
    return byte & 0xC0 == 0x80


class PieceMatcher:
    """An Aho-Corasick automaton over UTF-8 bytes that finds the pieces ending at the current byte.

    Each state is a prefix of a piece, and has a finite score if it is a complete piece. ``shorter`` holds the
    dictionary suffix links, which lead from a state through every piece that is a suffix of it to the root state 0.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        pieces = {piece.encode(): score for piece, score in scores.items()}
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}, key=len
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.scores = np.array([pieces.get(prefix, -math.inf) for prefix in prefixes])
        self.lengths = np.array([len(prefix) for prefix in prefixes])
        self.shorter = np.zeros(len(prefixes), np.int64)
        self.moves = np.zeros((len(prefixes), 256), np.min_scalar_type(len(prefixes)))
        for state, prefix in enumerate(prefixes[1:], 1):
            self.moves[states[prefix[:-1]], prefix[-1]] = state
        for state, prefix in enumerate(prefixes[1:], 1):
            suffix = next(
                prefix[start:]
                for start in range(1, len(prefix) + 1)
                if prefix[start:] in states
            )
            self.shorter[state] = (
                states[suffix] if suffix in pieces else self.shorter[states[suffix]]
            )
            np.copyto(
                self.moves[state],
                self.moves[states[suffix]],
                where=self.moves[state] == 0,
            )

    def count(self, pre_token: bytes) -> int:
        """Count the tokens in one pre-token of any length, in constant memory. Scoring matches ``PrefixTrie``."""
        transitions, scores, lengths, suffix_links = map(
            memoryview, (self.moves, self.scores, self.lengths, self.shorter)
        )
        history = deque([(0.0, 0)], max(lengths[-1], _MAX_UTF8_CHAR_BYTES))
        state = 0
        width = 0
        for byte in pre_token:
            piece = state = transitions[state, byte]
            best_score, best_count = -math.inf, 0
            while piece:
                forward, count = history[-lengths[piece]]
                if forward + scores[piece] > best_score:
                    best_score = forward + scores[piece]
                    best_count = count + 1
                piece = suffix_links[piece]
            width = width + 1 if _is_continuation_byte(byte) else 1
            forward, count = history[-width]
            history.append(
                (forward + self.unknown, count + width)
                if forward + self.unknown > best_score
                else (best_score, best_count)
            )
        return history[-1][1]


class PrefixTrie:
    """A trie of sorted pre-tokens with one node per distinct byte prefix, built level by level."""

    def __init__(self, matcher: PieceMatcher, pre_tokens: pa.Array) -> None:
        data, offsets = text_bytes(pre_tokens)
        self._matcher, self.nodes = matcher, 0
        self._forward = np.zeros(len(data) + 1)
        self._counts, self._states, self._widths = np.zeros(
            (3, len(data) + 1), np.int32
        )
        # The concatenated paths of all pre-tokens. Each is the root 0 followed by one node per byte.
        self._paths = np.zeros(len(data) + len(pre_tokens), np.int64)

        lengths = np.diff(offsets)
        active = np.arange(len(pre_tokens))
        for depth in range(lengths.max(initial=0)):
            active = active[lengths[active] > depth]
            positions = offsets[active] + depth
            self._add_level(positions + active + 1, data[positions])
        self.terminal_counts = self._counts[
            self._paths[offsets[1:] + np.arange(len(pre_tokens))]
        ]

    def _add_level(self, path_indices: np.ndarray, edge_bytes: np.ndarray) -> None:
        """Extend each path by one byte. The input is sorted, so paths that share a node are adjacent."""
        is_new = (
            np.diff(self._paths[path_indices - 1] << 8 | edge_bytes, prepend=-1) != 0
        )
        self._paths[path_indices] = self.nodes + np.cumsum(is_new)
        path_indices = path_indices[is_new]
        edge_bytes = edge_bytes[is_new]
        level = slice(self.nodes + 1, self.nodes + 1 + len(path_indices))
        parents = self._paths[path_indices - 1]
        self.nodes += len(path_indices)
        self._states[level] = self._matcher.moves[self._states[parents], edge_bytes]
        self._widths[level] = np.where(
            _is_continuation_byte(edge_bytes), self._widths[parents] + 1, 1
        )
        self._forward[level], self._counts[level] = self._best_endings(
            path_indices, self._states[level], self._widths[level]
        )

    def _best_endings(
        self, path_indices: np.ndarray, pieces: np.ndarray, widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return new nodes' forward scores and counts. Ties prefer longer pieces, and any piece over byte fallback."""
        matcher = self._matcher
        rows = np.arange(len(path_indices))
        best_scores = np.full(len(path_indices), -math.inf)
        counts = np.zeros(len(path_indices), np.int32)
        while len(rows):
            start_nodes = self._paths[path_indices[rows] - matcher.lengths[pieces]]
            forward = self._forward[start_nodes] + matcher.scores[pieces]
            improved = np.flatnonzero(forward > best_scores[rows])
            best_scores[rows[improved]], counts[rows[improved]] = (
                forward[improved],
                self._counts[start_nodes[improved]] + 1,
            )
            pieces = matcher.shorter[pieces]
            rows = rows[pieces > 0]
            pieces = pieces[pieces > 0]
        start_nodes = self._paths[path_indices - widths]
        fallback_scores = self._forward[start_nodes] + matcher.unknown
        return np.maximum(fallback_scores, best_scores), np.where(
            fallback_scores > best_scores, self._counts[start_nodes] + widths, counts
        )


def pre_tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prepend a space and split before each run of spaces. Also return the index of each text's first pre-token."""
    spaced = pc.replace_substring(texts, _SPACE_MARKER, " ").cast(pa.large_binary())
    data, offsets = text_bytes(pc.binary_replace_slice(spaced, 0, 0, " "))
    is_space = data == ord(" ")
    is_split = np.ones(len(data) + 1, bool)
    is_split[1:-1] = is_space[1:] & ~is_space[:-1]
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    pre_tokens = pa.Array.from_buffers(
        pa.large_binary(),
        len(splits) - 1,
        [None, pa.py_buffer(splits), pa.py_buffer(data)],
    )
    return pre_tokens.dictionary_encode(), np.searchsorted(splits, offsets[:-1])


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model with a log-probability for each piece. Spaces may only appear at the start of a piece."""

    scores: Mapping[str, float]

    @classmethod
    def load(cls, path: Path | str) -> UnigramModel:
        """Load the pieces from a SentencePiece model file.

        A BPE model stores ranks where a unigram model stores log-probabilities. Ranks are converted to
        probabilities using Zipf's law, so the counts approximate BPE's but do not always match exactly.
        """
        model = SentencePieceProcessor(model_file=str(path))
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in reserved_checks)
        ]
        scores = [model.get_score(piece_id) for piece_id in ids]
        if all(score.is_integer() for score in scores):
            ranks = range(1, len(ids) + 1)
            total = sum(1 / rank for rank in ranks)
            scores = [-math.log(rank * total) for rank in ranks]
        return cls(
            {
                model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): score
                for piece_id, score in zip(ids, scores)
            }
        )

    def __reduce__(self) -> tuple:
        """Pickle only the scores. Each worker builds its own matcher."""
        return UnigramModel, (self.scores,)

    @cached_property
    def _matcher(self) -> PieceMatcher:
        return PieceMatcher(self.scores)

    def _count_distinct(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count tokens in one trie, except for the longest pre-tokens, whose deep levels would be nearly empty."""
        lengths = pc.binary_length(pre_tokens).to_numpy()
        order = pc.sort_indices(pre_tokens).to_numpy()
        max_depth = (
            np.sort(lengths)[-MIN_LEVEL_WIDTH] if len(lengths) >= MIN_LEVEL_WIDTH else 0
        )
        trie_indices = order[lengths[order] <= max_depth]
        long_indices = np.flatnonzero(lengths > max_depth)
        counts = np.zeros(len(pre_tokens), np.int64)
        counts[trie_indices] = PrefixTrie(
            self._matcher, pre_tokens.take(trie_indices)
        ).terminal_counts
        counts[long_indices] = [
            self._matcher.count(pre_token)
            for pre_token in pre_tokens.take(long_indices).to_pylist()
        ]
        return counts

    def count(self, texts: pa.Array) -> pa.Array:
        pre_tokens, text_starts = pre_tokenize(texts)
        counts = self._count_distinct(pre_tokens.dictionary)[
            pre_tokens.indices.to_numpy()
        ]
        return pa.array(
            np.add.reduceat(counts, text_starts)
            * (pc.binary_length(texts).to_numpy() > 0)
        )


def count_tokens(
    docs_df: DataFrame, model: UnigramModel, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the most likely segmentation of each full text.

    As in SentencePiece, a space is prepended to the text, and an out-of-vocabulary character counts as one token
    per UTF-8 byte. The text is not normalised. Null and empty texts count as 0. Duplicate rows are kept, empty
    input gives an empty result, and an existing ``n_tokens`` column is overwritten.
    """
    return docs_df.withColumn(
        "n_tokens", map_texts(docs_df.sparkSession, model.count, text_col, "bigint")
    )
