"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible, meaning that
encoding the pair's concatenated text yields the same two tokens. The encoder therefore never replays merges.
It takes the longest matching token, then tries shorter ones or backtracks when that breaks compatibility.
Each position is abandoned at most once, so the running time is linear in the word length.

Null text is treated as an empty string, which has no tokens. Texts and words are never truncated. Rows are
processed independently, so duplicates are preserved and an empty input produces an empty output. An input
column with the same name as an output column is overwritten.
"""

from __future__ import annotations

import json
from array import array
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnrisk.llm.arrays import to_list_array
from txnrisk.llm.vocabularies import WordCache
from txnrisk.llm.workers import map_texts, ship_package

# Byte-level vocabularies map these bytes to the same code point. All others are remapped starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}
# Internally, tokens use one character per byte. This offset is added to a word's last byte to mark its end.
_END_OF_WORD = 0x100
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Below this code point, all Unicode versions agree on letter classes and casing, and text is already in NFC.
_FIRST_COMBINING_MARK = chr(0x300)
_COMPATIBILITY_ENTRIES = 1 << 17


class BacktrackingEncoder:
    """Single-word BPE encoder. Tokens are identified by rank: base symbols first, then merged tokens in merge order."""

    def __init__(self, symbols: list[str], merges: list[tuple[int, int]]) -> None:
        self._symbols = len(symbols)
        self._halves = [None] * len(symbols) + merges
        self._merged = {pair: rank for rank, pair in enumerate(merges, len(symbols))}
        self._compatible = lru_cache(_COMPATIBILITY_ENTRIES)(self._stay_apart)

        token_texts = list(symbols)
        reachable = set(range(len(symbols)))
        for rank, (left, right) in enumerate(merges, len(symbols)):
            token_texts.append(token_texts[left] + token_texts[right])
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, rank)
            ):
                reachable.add(rank)
        self._lengths = [len(text) for text in token_texts]
        ranks = {token_texts[rank]: rank for rank in reachable}
        self._next_shorter = [
            next(
                (
                    ranks[text[:end]]
                    for end in range(len(text) - 1, 0, -1)
                    if text[:end] in ranks
                ),
                None,
            )
            for text in token_texts
        ]
        self._automaton = ahocorasick.Automaton()
        for text, rank in ranks.items():
            self._automaton.add_word(text, (len(text) - 1, rank))
        self._automaton.make_automaton()

    def _stay_apart(
        self, left: int, right: int, rank_limit: float = float("inf")
    ) -> bool:
        """Return whether no merge crosses the tokens' boundary as they form, or later at a rank below ``rank_limit``.

        Undoes the tokens' merges in reverse order. When two merges have equal rank, the left one applies first.
        """
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < self._symbols:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def encode(self, word: str) -> list[int]:
        # Matches are ordered by end index, so the last match for each start index is the longest.
        longest_match = {
            end_index - span: rank
            for end_index, (span, rank) in self._automaton.iter(word)
        }
        lengths = self._lengths
        next_shorter = self._next_shorter
        is_compatible = self._compatible
        tokens = []
        dead_ends = set()
        start = 0
        token = longest_match[0]
        while token is not None:
            end = start + lengths[token]
            if end not in dead_ends and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                start, token = end, longest_match.get(end)
            elif (token := next_shorter[token]) is None:
                dead_ends.add(start)
                token = tokens.pop()
                start -= lengths[token]
        return tokens


class _TextEncoder:
    """Splits text into special tokens and words, and encodes them as packed 32-bit token IDs."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"]
        symbols = {char: chr(byte) for char, byte in _CHAR_TO_BYTE.items()}
        symbols |= {
            char + suffix: chr(byte + _END_OF_WORD)
            for char, byte in _CHAR_TO_BYTE.items()
        }
        merges = config["model"]["merges"]
        tokens = [*symbols, *(left + right for left, right in merges)]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._encoder = BacktrackingEncoder(
            list(symbols.values()), [(ranks[a], ranks[b]) for a, b in merges]
        )
        self._packed = [array("i", [vocab[token]]).tobytes() for token in tokens]

        added_tokens = sorted(
            config["added_tokens"], key=lambda token: -len(token["content"])
        )
        self._special_ids = {
            token["content"]: array("i", [token["id"]]).tobytes()
            for token in added_tokens
        }
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, self._special_ids))})"
        )
        self._pattern = regex.compile(
            config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        )
        empty_vocab_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(config | empty_vocab_config))
        self._normalizer = preprocessor.normalizer
        self._pre_tokenizer = preprocessor.pre_tokenizer
        self._memo = WordCache(self._encode_chunk)

    def _encode_word(self, word: bytes) -> bytes:
        symbols = word[:-1].decode("latin-1") + chr(word[-1] + _END_OF_WORD)
        return b"".join(map(self._packed.__getitem__, self._encoder.encode(symbols)))

    def _encode_chunk(self, chunk: str) -> bytes:
        """Encode one space-delimited chunk as packed token IDs."""
        if chunk.isascii() or max(chunk) < _FIRST_COMBINING_MARK:
            words = self._pattern.findall(chunk.lower())
            if words == [chunk]:
                return self._encode_word(chunk.encode())
            return b"".join(map(self._memo.__getitem__, words))
        pre_tokens = self._pre_tokenizer.pre_tokenize_str(
            self._normalizer.normalize_str(chunk)
        )
        return b"".join(
            self._encode_word(bytes(map(_CHAR_TO_BYTE.get, chars)))
            for chars, _ in pre_tokens
        )

    def encode(self, text: str) -> bytes:
        parts = (
            self._special.split(text)
            if any(token in text for token in self._special_ids)
            else [text]
        )
        parts[::2] = (
            b"".join(map(self._memo.__getitem__, part.replace("\n", " ").split(" ")))
            for part in parts[::2]
        )
        parts[1::2] = map(self._special_ids.get, parts[1::2])
        return b"".join(parts)


@dataclass(frozen=True)
class BpeTokenizer:
    """Lowercasing byte-level BPE tokenizer with an end-of-word suffix.

    Only the JSON definition is serialized; each worker builds the lookup tables once.
    """

    definition: str

    @classmethod
    def load(cls, path: Path | str) -> BpeTokenizer:
        """Load a Hugging Face ``tokenizers`` file. Its truncation and padding settings are ignored."""
        definition = Tokenizer.from_file(str(path)).to_str()
        config = json.loads(definition)
        normalizers = (config["normalizer"] or {}).get("normalizers")
        if not config["model"].get("end_of_word_suffix") or normalizers != _NORMALIZERS:
            raise ValueError(f"{path} is not a lower-casing BPE with word ends")
        return cls(definition)

    def __reduce__(self) -> tuple:
        return BpeTokenizer, (self.definition,)

    @cached_property
    def _encoder(self) -> _TextEncoder:
        return _TextEncoder(self.definition)

    @cached_property
    def _offset_table(self) -> pa.StringArray:
        """All token strings in one contiguous buffer, with offsets indexed by token ID."""
        config = json.loads(self.definition)
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        return pa.array([id_to_token[token_id] for token_id in range(len(id_to_token))])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        packed = [self._encoder.encode(text) for text in texts.to_pylist()]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return to_list_array(
            ids, np.array([len(row) // ids.itemsize for row in packed])
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self._offset_table))
        if not in_vocab.all():
            row_indices = np.repeat(np.arange(len(id_lists)), lengths)
            ids = ids[in_vocab]
            lengths = np.bincount(row_indices[in_vocab], minlength=len(id_lists))
        return pc.binary_join(to_list_array(self._offset_table.take(ids), lengths), " ")

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )


def encode(df: DataFrame, tokenizer: BpeTokenizer, text_col: str = "text") -> DataFrame:
    """Add a ``token_ids`` column. Special tokens are not inserted, but any present in the text map to their own IDs."""
    return df.withColumn(
        "token_ids",
        map_texts(df.sparkSession, tokenizer.encode, text_col, "array<int>"),
    )


def decode(
    df: DataFrame, tokenizer: BpeTokenizer, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column of space-joined tokens. Null arrays count as empty; null and unknown IDs are skipped."""
    ship_package(df.sparkSession)
    broadcast = df.sparkSession.sparkContext.broadcast(tokenizer)
    return df.withColumn(
        "decoded",
        F.arrow_udf(lambda id_lists: broadcast.value.decode(id_lists), "string")(
            token_ids_col
        ),
    )


def round_trip(
    df: DataFrame, tokenizer: BpeTokenizer, text_col: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single Python UDF."""
    result = map_texts(
        df.sparkSession,
        tokenizer.round_trip,
        text_col,
        "struct<token_ids: array<int>, decoded: string>",
    )
    output_cols = {name: F.col("token_ids")[name] for name in ("token_ids", "decoded")}
    return df.withColumn("token_ids", result).withColumns(output_cols)


def token_ids_digest(token_ids_col: str = "token_ids") -> Column:
    """Return the SHA-256 digest of the space-joined decimal token IDs, for comparing tokenization across runs."""
    return F.sha2(F.concat_ws(" ", F.col(token_ids_col).cast("array<string>")), 256)
