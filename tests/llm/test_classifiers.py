"""Tests for the language and toxicity classifiers: gradients, held-out accuracy, edge cases. Toxic text is synthetic."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import random_words, table
from tests.support import data_folder, brute_force_roc_auc
from txnrisk.llm import jobs, toxicity
from txnrisk.llm.arrays import TokenizedWords
from txnrisk.llm.language import (
    ByteCnn,
    LanguageModel,
    byte_windows,
    identify_language,
    filter_by_language_score,
)
from txnrisk.llm.learning import balanced_sample
from txnrisk.llm.recurrent import AttentiveGru
from txnrisk.llm.toxicity import ToxicityModel, score_toxicity

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "el": "αβγδεζηθ"}


def random_text(rng, num_words, alphabet="abcdefgh"):
    return " ".join(random_words(rng, num_words, alphabet))


def assert_gradient_matches_numeric(array, gradient, loss_fn):
    perturbation = (
        np.random.default_rng(0).normal(size=array.shape) * (gradient != 0) * 1e-7
    )
    base_loss = loss_fn()
    array += perturbation
    assert gradient.any() and loss_fn() - base_loss == pytest.approx(
        (gradient * perturbation).sum(), rel=1e-3
    )
    array -= perturbation


def read(table_name, scale="sf0.1"):
    return pd.read_parquet(f"{data_folder(scale)}/{table_name}.parquet")


def hash_buckets(ids, num_buckets):
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_buckets)


def test_cnn_gradients_match_finite_differences():
    network = ByteCnn(3, 4, np.random.default_rng(0))
    network.weights = {
        name: array.astype(float) for name, array in network.weights.items()
    }
    windows, _ = byte_windows(
        pa.array([random_text(random.Random(seed), 12) for seed in range(3)])
    )

    def loss():
        return -np.log(network.probabilities(windows).diagonal()).mean()

    for name, gradient in network.gradients(windows, np.arange(3)).items():
        assert_gradient_matches_numeric(network.weights[name], gradient, loss)


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentiveGru(5, 4, rng)
    sequences = rng.normal(size=(7, 5, 3))
    labels = np.array([1, 0, 1])
    network.weights = {
        name: array.astype(float) for name, array in network.weights.items()
    }

    def loss():
        return np.logaddexp(0, network.logits(sequences) * (1 - 2 * labels)).mean()

    gradients, d_sequences = network.gradients(sequences, labels)
    assert_gradient_matches_numeric(sequences, d_sequences, loss)
    for name, array in network.weights.items():
        assert_gradient_matches_numeric(array, gradients[name], loss)


def test_sample_is_bounded_balanced_and_deterministic(spark):
    columns = (
        "repeat(string(id), 20) AS text",
        "if(id % 10 = 0, 'rare', 'usual') AS label",
    )
    examples = spark.range(20_000).selectExpr(*columns)
    texts, labels = balanced_sample(examples, 400, 10**9)
    assert 300 < len(texts) <= 400 and 0.4 < (labels == "rare").mean() < 0.6
    assert balanced_sample(examples.repartition(3), 400, 10**9)[0] == texts
    assert (
        0 < len("".join(balanced_sample(examples, 400, 10_000)[0].to_pylist())) < 13_000
    )


def test_language_id_held_out_accuracy(spark):
    rows = (
        jobs.document_languages(spark, data_folder("sf0.1"))
        .toPandas()
        .merge(read("documents"), how="right")
    )
    assert (
        rows.held_out == (hash_buckets(rows.doc_id, 5) == 0)
    ).all() and rows.score.between(0, 1).all()
    assert (rows.lang_pred == rows.lang)[rows.held_out].groupby(
        rows.lang
    ).mean().min() > 0.97


def test_language_id_edge_cases(spark):
    rng = random.Random(0)
    examples = [
        (random_text(rng, 40, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(20)
    ]
    examples = table(
        spark,
        [*examples, (None, "xx"), ("", "xx"), ("abc", None)],
        "text string, lang string",
    )
    model = LanguageModel.fit(examples, steps=100)
    mostly_greek = (
        f"{random_text(rng, 20_000)} {random_text(rng, 300_000, ALPHABETS['el'])}"
    )
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 3 😀", "und"),
        *[("ijk lij kli", "bb")] * 2,
        (mostly_greek, "el"),
    ]
    docs = table(
        spark,
        [(text, 1, 2, 3) for text, _ in cases],
        "text string, lang_pred int, score int, row int",
    )
    actual = identify_language(docs, model).drop("text").collect()
    assert [(row.lang_pred, row.score > 0) for row in actual] == [
        (lang, lang != "und") for _, lang in cases
    ]
    assert (
        filter_by_language_score(docs, model).drop("text").collect() == [(1, 2, 3)] * 3
    )

    untrained_model = LanguageModel.fit(examples.limit(0))
    assert untrained_model.predict(pa.array(["abc"])).to_pylist() == [
        {"lang_pred": "und", "score": 0.0}
    ]
    assert identify_language(docs.limit(0), untrained_model).collect() == []


def test_toxicity_held_out_metrics(spark):
    rows = jobs.document_toxicity(spark, data_folder("sf0.1")).toPandas()
    assert (
        sorted(rows.doc_id) == sorted(read("documents").doc_id)
        and rows.score.between(0, 1).all()
    )
    assert (rows.held_out == (hash_buckets(rows.doc_id, 3) == 1)).all() and (
        rows.predicted == (rows.score >= 0.7)
    ).all()
    eval_df = rows[rows.held_out].merge(read("labels"))
    flag_rate = eval_df.groupby("toxic").predicted.mean()
    assert (
        brute_force_roc_auc(eval_df.toxic, eval_df.score) > 0.93
        and flag_rate[1] > 0.85
        and flag_rate[0] < 0.02
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = read("documents", "sf0.001")
    labels = read("labels", "sf0.001")
    docs.assign(
        lang=docs.lang.mask(hash_buckets(docs.doc_id, 5) == 0, "xx")
    ).to_parquet(tmp_path / "documents.parquet")
    flipped = labels.toxic.mask(hash_buckets(labels.doc_id, 3) == 1, 1 - labels.toxic)
    labels.assign(toxic=flipped).to_parquet(tmp_path / "labels.parquet")
    for job in (jobs.document_languages, jobs.document_toxicity):
        assert sorted(job(spark, str(tmp_path)).collect()) == sorted(
            job(spark, data_folder("sf0.001")).collect()
        )


def test_windows_overlap_and_cover_every_word():
    for length in (1, 32, 33, 56, 57, 500):
        windows, _ = toxicity.word_windows(
            TokenizedWords.of(pa.array([" ".join(map(str, range(length)))]))
        )
        assert set(windows.ravel()) - {length} == set(range(length))
        assert (windows[1:, 0] < windows[:-1, -1]).all()


def test_toxicity_edge_cases(spark):
    rng = random.Random(0)
    texts = [
        f"{random_text(rng, 30)} {'snollygoster, ' * (i % 2)}{random_text(rng, 30)}"
        for i in range(200)
    ]
    examples = table(spark, [*enumerate(texts), (200, None), (None, "x")])
    label_rows = [
        *((i, i % 2) for i in range(201)),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    labels = table(spark, label_rows, "doc_id bigint, toxic int")
    model = ToxicityModel.fit(examples, labels)
    long_text = random_text(rng, 50_000)
    cases = [(None, 0), ("", 0), (" \n", 0), (long_text, 0)]
    cases += [(f"{long_text} Snollygoster!", 1), *[("snollygosters", 1)] * 2]
    docs = table(
        spark,
        [(text, "x", "y") for text, _ in cases],
        "text string, score string, predicted string",
    )
    actual = score_toxicity(docs, model).drop("text").collect()
    assert [row.predicted for row in actual] == [
        label for _, label in cases
    ] and actual[:3] == [(0.0, 0)] * 3

    single_class_model = ToxicityModel.fit(examples, labels.where(F.col("toxic") == 0))
    assert single_class_model.score(pa.array(["snollygoster"])).to_pylist() == [0.0]
    assert (
        score_toxicity(
            docs.limit(0), ToxicityModel.fit(examples.limit(0), labels)
        ).collect()
        == []
    )
