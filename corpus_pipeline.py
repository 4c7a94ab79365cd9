"""Corpus preprocessing pipeline: language filtering, deduplication, source mixing, and tokenization.

Every stage takes the Spark session, the output of the previous stage, and the data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import bpe, language, line_dedup, mixing, near_dedup
from txnrisk.llm.jobs import BPE_FILE, SOURCE_WEIGHTS
from txnrisk.llm.tables import read_corpus_table
from txnrisk.llm.vocabularies import resolve_vocabulary_path
from txnrisk.sources.scratch import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier and drop documents with no letters or no language covering half their text."""
    return language.filter_by_language_score(docs, language.LanguageModel.fit(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence, then drop blank documents."""
    return line_dedup.drop_blank(line_dedup.dedup_lines(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so each source reaches its target share of the word count."""
    return mixing.Mixture.plan(docs, SOURCE_WEIGHTS).whole_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with token IDs, a token count, and the SHA-256 digest of the decoded text."""
    encoded_df = bpe.round_trip(
        docs, bpe.BpeTokenizer.load(resolve_vocabulary_path(BPE_FILE))
    )
    summary_cols = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded_df.withColumns(summary_cols).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
