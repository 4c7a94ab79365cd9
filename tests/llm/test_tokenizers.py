"""Tests for BPE and token counting, validated against the ``tokenizers`` library. Edge-case texts are synthetic."""

import hashlib
import itertools
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.llm.support import table
from tests.support import data_folder
from txnrisk.llm import bpe, jobs
from txnrisk.llm.token_counts import (
    PieceMatcher,
    PrefixTrie,
    UnigramModel,
    count_tokens,
)
from txnrisk.llm.vocabularies import WordCache, resolve_vocabulary_path

EDGE_CASE_TEXTS = [
    "",
    " \t\r\n ",
    "  It's  they'll 'S ''re a'd'm   12345 3.14 ",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> </w> x</w>",
    "ΟΔΟΣ İstanbul STRAẞE e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT} 漢字かな 👩‍👩‍👧 ½ ǅ ▁a▁ b",
    "a\x00b\x1cc\x85d\xa0e\N{LINE SEPARATOR}f\N{ZERO WIDTH SPACE}g",
    "a" * 20_001,
    "!?" * 5_000,
]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.BpeTokenizer.load(resolve_vocabulary_path(jobs.BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_vocabulary_path(jobs.BPE_FILE)))


@pytest.fixture(scope="module")
def unigrams():
    return UnigramModel.load(resolve_vocabulary_path(jobs.PIECES_FILE))


def load_corpus():
    return pq.read_table(f"{data_folder('sf0.001')}/documents.parquet").to_pylist()


def random_texts(count):
    rng = random.Random(0)
    all_chars = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    alphabets = [
        "ab ",
        "aeinst' ",
        all_chars[:0x80],
        all_chars[:0x300],
        all_chars[:0x400],
        all_chars,
    ]
    return [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 60)))
        for _ in range(count)
    ]


def test_token_ids_and_decoded_text_match_reference(tokenizer, library):
    texts = (
        EDGE_CASE_TEXTS
        + random_texts(3000)
        + [f"a{chr(code)}b {chr(code)}'s" for code in range(0x300)]
    )
    for text, actual in zip(texts, tokenizer.round_trip(pa.array(texts)).to_pylist()):
        ids = library.encode(text, add_special_tokens=False).ids
        assert actual == {
            "token_ids": ids,
            "decoded": library.decode(ids, skip_special_tokens=False),
        }, text


@pytest.mark.parametrize("seed", range(10))
def test_backtracking_encoder_matches_reference_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(range(len(tokens)), k=2)
        if len(merged := tokens[left] + tokens[right]) <= 5 and merged not in tokens:
            tokens.append(merged)
            merges.append((left, right))
    encoder = bpe.BacktrackingEncoder(tokens[:2], merges)
    reference = models.BPE(
        {token: rank for rank, token in enumerate(tokens)},
        [(tokens[a], tokens[b]) for a, b in merges],
    )
    for word in map("".join, itertools.product("ab", repeat=9)):
        assert encoder.encode(word) == [token.id for token in reference.tokenize(word)]


def test_corpus_digests_match_reference(spark, library):
    def expected_row(document):
        ids = library.encode(document["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return (
            document["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    assert sorted(jobs.bpe_digests(spark, data_folder("sf0.001")).collect()) == sorted(
        map(expected_row, load_corpus())
    )


def test_encode_and_decode_edge_cases(spark, tokenizer):
    docs = table(
        spark,
        [(None, 1, 2), ("", 1, 2), ("A b", 1, 2), ("A b", 1, 2)],
        "text string, token_ids int, decoded int",
    )
    expected = [(None, [], ""), ("", [], ""), *[("A b", [320, 321], "a</w> b</w>")] * 2]
    assert bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect() == expected
    assert bpe.round_trip(docs, tokenizer).collect() == expected
    assert bpe.round_trip(docs.limit(0), tokenizer).collect() == []
    token_ids_df = table(
        spark, [(None,), ([320, None, -1, 10**6, 49407],)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(token_ids_df, tokenizer).collect()] == [
        "",
        "a</w> <|endoftext|>",
    ]
    invalid_utf8_df = spark.range(1).select(
        F.unhex(F.lit("61FF")).cast("string").alias("text")
    )
    assert (
        bpe.encode(invalid_utf8_df, tokenizer).select("token_ids").first()[0][0] == 320
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        bpe.BpeTokenizer.load(resolve_vocabulary_path("byte_bpe_50k.json"))


def test_token_counts_match_reference_unigram_on_full_text(unigrams):
    pieces = [
        (piece.replace(" ", "▁"), score) for piece, score in unigrams.scores.items()
    ]
    reserved = [
        (name, pieces[-1][1])
        for name in ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    ]
    reference = models.Unigram(reserved + pieces, 0, True)
    texts = (
        EDGE_CASE_TEXTS[1:]
        + random_texts(1000)
        + [document["text"] for document in load_corpus()[:50]]
    )
    expected = [len(reference.tokenize(f" {text}".replace(" ", "▁"))) for text in texts]
    assert unigrams.count(pa.array(texts)).to_pylist() == expected


def test_corpus_token_counts_approximate_sentencepiece_bpe(spark):
    reference = SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(jobs.PIECES_FILE))
    )
    counts = dict(jobs.document_token_counts(spark, data_folder("sf0.001")).collect())
    assert counts.keys() == {document["doc_id"] for document in load_corpus()}
    assert sum(counts.values()) == pytest.approx(
        sum(len(reference.encode(row["text"])) for row in load_corpus()), rel=0.03
    )


def test_trie_scores_shared_prefixes_once():
    matcher = PieceMatcher({"a": -2.0, "b": -2.0, "ab": -3.0, "bab": -3.0})
    words = [word.encode() for word in ("aba", "abab", "ababé", "abb")]
    trie = PrefixTrie(matcher, pa.array(words))
    assert (
        trie.terminal_counts.tolist()
        == [matcher.count(word) for word in words]
        == [2, 2, 4, 2]
    )
    assert trie.nodes == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


def test_trie_and_matcher_break_ties_consistently():
    matcher = PieceMatcher(
        {"a": -1.0, "aa": -2.0, "ab": -2.0, "b": -1.0, "aab": -3.0, "éa": -2.0}
    )
    char_sequences = (
        chars for size in range(7) for chars in itertools.product("abé😀", repeat=size)
    )
    words = sorted("".join(chars).encode() for chars in char_sequences)
    counts = dict(
        zip(words, PrefixTrie(matcher, pa.array(words)).terminal_counts.tolist())
    )
    assert counts == {word: matcher.count(word) for word in words}
    assert (counts[b"aa"], counts[b"aab"]) == (1, 1)


def test_token_count_is_independent_of_batch(unigrams):
    texts = EDGE_CASE_TEXTS + random_texts(200)
    batched = unigrams.count(
        pa.array(["left out", *texts], pa.large_string())[1:]
    ).to_pylist()
    assert batched == [unigrams.count(pa.array([text]))[0].as_py() for text in texts]


def test_count_tokens_edge_cases(spark, unigrams):
    docs = table(
        spark,
        [(None, "x"), ("", "x"), ("the", None), ("the", None)],
        "text string, n_tokens string",
    )
    assert count_tokens(docs, unigrams).collect() == [
        (None, 0),
        ("", 0),
        ("the", 1),
        ("the", 1),
    ]
    assert count_tokens(docs.limit(0), unigrams).collect() == []


def test_word_cache_size_is_bounded():
    cache = WordCache(len, entries=10)
    assert [cache["x" * length] for length in range(100)] == list(range(100))
    assert len(cache) <= 10 and "" in cache
