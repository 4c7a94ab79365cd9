"""Jobs that each apply one corpus operator to a full table in the data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import (
    bpe,
    chat,
    fingerprints,
    language,
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    token_counts,
    toxicity,
)
from txnrisk.llm.learning import fold
from txnrisk.llm.tables import read_corpus_table
from txnrisk.llm.vocabularies import resolve_vocabulary_path

BPE_FILE = "word_bpe_49k.json"
PIECES_FILE = "piece_bpe_32k.model"
QUERY_EVERY = 50
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str = BPE_FILE
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    round_tripped = bpe.round_trip(
        _read_documents(spark, data_dir),
        bpe.BpeTokenizer.load(resolve_vocabulary_path(tokenizer_file)),
    )
    return round_tripped.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        bpe.token_ids_digest().alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, pieces_file: str = PIECES_FILE
) -> DataFrame:
    """Count the tokens in each document, to plan a training budget without tokenizing the corpus."""
    model = token_counts.UnigramModel.load(resolve_vocabulary_path(pieces_file))
    return token_counts.count_tokens(_read_documents(spark, data_dir), model).select(
        "doc_id", "n_tokens"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are ``held_out`` from training for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = fold(5) == 0
    predictions = language.identify_language(
        docs, language.LanguageModel.fit(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Score each document for toxicity. One third of the documents are ``held_out`` from training for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = fold(3) == 1
    model = toxicity.ToxicityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs, model, threshold)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def embedding_neighbours(
    spark: SparkSession,
    data_dir: str,
    count: int = neighbours.NUM_NEIGHBOURS,
    query_every: int = QUERY_EVERY,
) -> DataFrame:
    """Index all embeddings and find the nearest neighbours of those whose id is divisible by ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), count
    )


def source_mix(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Report each source's contribution to the mixture, assigning ``weights`` round-robin to the sorted sources."""
    return mixing.Mixture.plan(_read_documents(spark, data_dir), weights).report()


def mixed_blocks(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Return the mixed texts in blocks of equal word count. Ordering by ``slot`` interleaves the sources."""
    docs = _read_documents(spark, data_dir)
    return mixing.Mixture.plan(docs, weights).block_texts(docs)


def deduplicated_lines(
    spark: SparkSession, data_dir: str, max_edits: int = line_dedup.MAX_EDITS
) -> DataFrame:
    """Drop lines that duplicate an earlier line, returning each document's text and removed character count."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", F.length("text").cast("long").alias("chars_before")
    )
    chars_removed = F.coalesce(F.col("chars_before") - F.length("text"), F.lit(0))
    return line_dedup.dedup_lines(docs, max_edits).select(
        "doc_id", "text", chars_removed.alias("chars_removed")
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its smallest document id."""
    return near_dedup.duplicate_classes(
        _read_documents(spark, data_dir), near_dedup.SimilarityConfig(threshold)
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, scale: int = fingerprints.SCALE
) -> DataFrame:
    """Compute each document's fingerprint, which samples about one in ``scale`` of its shingle hashes."""
    fingerprint = fingerprints.fingerprint(spark, "text", scale).alias("fingerprint")
    return _read_documents(spark, data_dir).select("doc_id", fingerprint)


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant turn in ``conversations``."""
    return chat.expand_examples(read_corpus_table(spark, data_dir, "conversations"))
