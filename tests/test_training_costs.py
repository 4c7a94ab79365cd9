"""Tests that training and scoring avoid redundant work and run independent steps concurrently."""

import threading
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    count_scans,
    executed_plans,
    make_message,
    make_transaction,
    make_user,
    write_tables,
)
from txnrisk.models.boosting import TreeParams
from txnrisk.models.dataset import TrainingData
from txnrisk.models.layout import TrainingMatrix
from txnrisk.models.recipes import Trainer
from txnrisk.models.scorer import Scorer
from txnrisk.operators.encoding import ENTRIES_COLUMN, get_vector_entries
from txnrisk.operators.validation import ValidationResult
from txnrisk.plans import from_features, scoring, training
from txnrisk.sources.inputs import read_tables
from txnrisk.streaming.transactions import stream_score_transactions

USERS = [make_user(f"u{i}", i % 3 == 0, birth_year=1960 + i % 4) for i in range(10)]
# Users u10 and u11 are missing from USERS, so their transactions are unlabeled.
PAYMENTS = [
    make_transaction(
        f"t{n}",
        f"u{n % 12}",
        amount_usd=n % 7,
        currency="EUR" if n % 3 == 0 and n % 5 else "GBP",
    )
    for n in range(480)
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"), transactions=PAYMENTS, users=USERS
    )


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return training.training_data(spark, data_dir)


def assert_no_vector_reads(plans, operator):
    assert any(operator in plan for plan in plans) and not any(
        "unwrap_udt" in plan for plan in plans
    )


def assert_runs_concurrently(monkeypatch, job, num_calls, *patch_targets):
    """Block the patched methods on a barrier and abort the job once ``num_calls`` calls are running concurrently."""
    barrier = threading.Barrier(num_calls, timeout=120)

    def wait_then_raise(*_):
        barrier.wait()
        raise InterruptedError

    for target, method_name in patch_targets:
        monkeypatch.setattr(target, method_name, wait_then_raise)
    with pytest.raises(InterruptedError):
        job()


def test_score_features_matches_score_encoded_without_assembling_vectors(spark, data):
    model = Trainer(data, trees=4).weighted()
    features_df = data.features.replace("GBP", "never seen", "currency").union(
        data.features
    )
    with executed_plans(spark) as plans:
        actual = model.score_features(features_df).select("id", "score").collect()
    assert_no_vector_reads(plans, "ArrowEvalPython")
    assert len({row.score for row in actual}) > 2
    assert_same_rows(
        actual,
        model.score_encoded(data.encode(features_df)).select("id", "score").collect(),
    )


def test_model_is_fitted_calibrated_and_evaluated_without_assembling_vectors(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(
        "pyspark.sql.functions.unwrap_udt", lambda _: pytest.fail("a vector was read")
    )
    rows = scoring.evaluate_saved_model(spark, data_dir, trees=2).collect()
    assert [(row.test_rows, row.test_frauds) for row in rows] == [
        (80, 32)
    ] * 3 and rows[0].auc > 0.8


def test_small_tuning_trials_run_concurrently_to_use_all_cores(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    job = partial(from_features.feature_table_to_actions, spark, data_dir, candidates=8)
    assert_runs_concurrently(monkeypatch, job, 24, (Scorer, "fit"))


def test_train_users_are_selected_from_aggregates_without_rescanning_transactions(
    spark, data_dir, as_if_large
):
    with executed_plans(spark) as plans:
        data = TrainingData.split_by_users(
            *read_tables(spark, data_dir, "transactions", "users")
        )
    semi_join_plans = [plan for plan in plans if "LeftSemi" in plan]
    assert semi_join_plans and count_scans(semi_join_plans, "transactions") == 0
    assert (
        data.statistics.medians["birth_year"]
        == data.part("train").toPandas().birth_year.median()
    )


def test_delivery_validation_runs_concurrently_with_training(
    spark, data_dir, monkeypatch
):
    patch_targets = (TrainingData, "split_within_users"), (ValidationResult, "of")
    assert_runs_concurrently(
        monkeypatch,
        lambda: scoring.score_new_deliveries(spark, data_dir),
        2,
        *patch_targets,
    )


def test_unlabeled_users_are_scored_without_assembling_vectors(spark, data_dir):
    with executed_plans(spark) as plans:
        rows = scoring.score_unlabeled(spark, data_dir, trees=2).collect()
    assert_no_vector_reads(plans, "ArrowEvalPython")
    assert sorted(row.user_id for row in rows) == ["u10"] * 40 + ["u11"] * 40


def test_feed_is_scored_without_assembling_vectors(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        transactions=PAYMENTS,
        users=USERS,
        transaction_feed=[make_message(1, "new", "u0")],
    )
    with executed_plans(spark) as plans:
        rows = stream_score_transactions(spark, data_dir, trees=2).collect()
    assert_no_vector_reads(plans, "ArrowEvalPython")
    assert [(row.id, row.txn_count) for row in rows] == [("new", 41)]


def test_scalar_features_match_vector_features_in_training_and_scoring(
    data, monkeypatch
):
    entries_schema = (
        data.encoded.select(get_vector_entries(data.encoded)).schema[0].dataType
    )
    assert [field.dataType.simpleString() for field in entries_schema] == [
        "double"
    ] * 12 + ["int"] * 10
    monkeypatch.setattr("txnrisk.models.ensemble.RUN_NUMBERS", 100)
    params = TreeParams(trees=3, min_leaf_rows=5)
    scores = []
    for encoded_df in (data.encoded, data.encoded.drop(ENTRIES_COLUMN)):
        labeled_df = encoded_df.withColumn("label", F.pmod(F.hash("id"), F.lit(2)))
        with TrainingMatrix.of(labeled_df, params) as matrix:
            scores.append(
                sorted(
                    Scorer.fit(matrix, params)
                    .score(labeled_df)
                    .select("id", "score")
                    .collect()
                )
            )
    assert scores[0] == scores[1] and len({row.score for row in scores[0]}) > 5
