import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    make_logged_score,
    query_pandas,
    make_user,
    write_tables,
)
from txnrisk.functions.numbers import percent, round_half_even
from txnrisk.plans import evaluation, evaluation_sql, policy
from txnrisk.sources.warehouse import Warehouse

LIVE_SCORES = {
    "a": [0.9, 0.5, 0.3],
    "b": [0.6],
    "c": [0.3],
    "d": [0.2],
    "e": [0.15, 0.05],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Only user a is a fraudster. The score log includes duplicates, invalid scores, and single-class or unlabeled models."""
    score_log = [
        make_logged_score(f"{user_id}{n}", user_id, score)
        for user_id, scores in LIVE_SCORES.items()
        for n, score in enumerate(scores)
    ]
    score_log += score_log[:2]
    score_log += [
        make_logged_score(f"bad{n}", "f", score)
        for n, score in enumerate([None, float("nan"), -0.1, 1.1])
    ]
    score_log += [
        make_logged_score("x", "stranger", 0.7),
        make_logged_score("x", "stranger", 0.7, "unlabeled", margin=3.0),
    ]
    score_log += [
        make_logged_score("a0", "a", 0.0, "frauds", margin=-1e308),
        make_logged_score("a1", "a", 1.0, "frauds", margin=1e308),
    ]
    score_log += [make_logged_score("b0", "b", 0.4, "normals", margin=float("inf"))]
    requests = [(1, "a"), (1, "a"), (2, "A"), (3, None), (4, "e"), (5, "f")]
    return write_tables(
        tmp_path_factory.mktemp("data"),
        model_scores=score_log,
        users=[make_user(user_id, user_id == "a") for user_id in "abcdef"],
        action_requests=[
            {"request_id": request_id, "user_id": user_id, "requested_at": 0}
            for request_id, user_id in requests
        ],
    )


def live_model_rows(df):
    return sorted(tuple(row)[1:] for row in df.where("model = 'live'").collect())


def test_metrics_match_hand_computed_values(spark, data_dir):
    assert live_model_rows(evaluation.confusion_matrix(spark, data_dir)) == [
        (1, 2, 1, 4, 0.5, 0.333)
    ]
    assert live_model_rows(evaluation.threshold_sweep(spark, data_dir)) == [
        (0.18, 6, 0, 3),
        (0.3, 3, 1, 1),
        (0.5, 2, 2, 1),
    ]
    assert live_model_rows(evaluation.roc_auc(spark, data_dir)) == [
        pytest.approx((3, 5, 12.5 / 15, 8.5 / 15))
    ]
    assert live_model_rows(evaluation.average_precision(spark, data_dir)) == [
        pytest.approx((8, 3, (1 + 2 / 3 + 3 / 5) / 3))
    ]
    assert live_model_rows(evaluation.cost_threshold(spark, data_dir)) == [
        (2, 0.2, 2, 0, 2)
    ]
    assert [
        count
        for _, count in live_model_rows(evaluation.score_histogram(spark, data_dir))
    ] == [1, 1, 1, 2, 0, 1, 1, 0, 0, 1]
    assert [
        row[0] for row in live_model_rows(evaluation.reliability_curve(spark, data_dir))
    ] == [1, 2, 3, 5, 6, 9]


EDGE_CASES = {
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_COUNTS,
    evaluation.roc_curve: evaluation_sql.ROC_POINTS,
    evaluation.roc_auc: evaluation_sql.ROC_AREAS,
    evaluation.pr_curve: evaluation_sql.PRECISION_RECALL_POINTS,
    evaluation.average_precision: evaluation_sql.AVERAGE_PRECISION,
    evaluation.cost_threshold: evaluation_sql.CHEAPEST_THRESHOLD,
    evaluation.score_histogram_by_group: evaluation_sql.SCORE_HISTOGRAM_BY_GROUP,
}


@pytest.mark.parametrize("job", EDGE_CASES)
def test_single_class_models_match_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, EDGE_CASES[job])


def test_minmax_scale_handles_extreme_margins_without_overflow(spark, data_dir):
    scaled = (
        evaluation.minmax_scale(spark, data_dir).select("model", "scaled").collect()
    )
    assert_same_rows(scaled, [("frauds", 0.0), ("frauds", 1.0), ("unlabeled", None)])


def test_thresholds_are_exclusive_and_configurable(spark, data_dir):
    def get_actions(**thresholds):
        return dict(
            policy.user_actions(spark, data_dir, **thresholds)
            .select("user_id", "action")
            .collect()
        )

    alerted = dict.fromkeys("cd", "ALERT_AGENT")
    locked = dict.fromkeys(["a", "b", "stranger"], "LOCK")
    assert get_actions() == {**locked, **alerted, "e": "NOTHING"}
    assert get_actions(alert=0.1, lock=0.2) == {
        **locked,
        **alerted,
        "c": "LOCK",
        "e": "ALERT_AGENT",
    }
    with pytest.raises(ValueError, match="above the lock threshold"):
        get_actions(alert=0.5)


def test_unscored_user_gets_no_action(spark, data_dir):
    expected = [
        (1, "a", True, 0.9, "LOCK"),
        (2, "A", False, None, None),
        (3, None, False, None, None),
        (4, "e", True, 0.15, "NOTHING"),
        (5, "f", False, None, None),
    ]
    assert_same_rows(policy.lookup_action(spark, data_dir).collect(), expected)


def test_looks_up_user_ids_in_published_action_table(spark, data_dir, tmp_path):
    policy.user_actions(spark, data_dir, str(tmp_path), lock=0.95)
    actions_df = policy.lookup_action(
        spark, data_dir, action_table=f"{tmp_path}/user_actions", user_ids=["a", "z"]
    )
    assert_same_rows(
        actions_df.collect(),
        [(1, "a", True, 0.9, "ALERT_AGENT"), (2, "z", False, None, None)],
    )


def brute_force_isotonic(scores, labels):
    """Fit isotonic regression at each distinct score using the max-min formula over interval label means."""
    knots, knot_indices = np.unique(scores, return_inverse=True)
    sums, counts = (
        np.concatenate([[0], np.bincount(knot_indices, weights).cumsum()])
        for weights in (labels, None)
    )
    fitted = np.zeros(len(knots))
    for start in range(len(knots)):
        means = (sums[start + 1 :] - sums[start]) / (
            counts[start + 1 :] - counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return knots, fitted


def test_calibration_matches_isotonic_regression_across_partitions(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        calibrated_pdf = evaluation.calibrate_prefit(
            spark, data_dir, str(tmp_path)
        ).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(calibrated_pdf) == len(
        query_pandas(data_dir, evaluation_sql.VALID_SCORES)
    )

    versions = Warehouse(spark, str(tmp_path)).versions("calibrations")
    for model, model_pdf in calibrated_pdf.groupby("model"):
        labeled_pdf = model_pdf.dropna(subset="label")
        knots, fitted = brute_force_isotonic(
            labeled_pdf.score.to_numpy(), labeled_pdf.label.to_numpy()
        )
        np.testing.assert_allclose(
            model_pdf.calibrated, np.interp(model_pdf.score, knots, fitted), atol=1e-9
        )
        loaded_model = IsotonicRegressionModel.load(
            f"{versions.latest().path}/{versions.note()[model]}"
        )
        assert loaded_model.predict(0.25) == pytest.approx(
            np.interp(0.25, knots, fitted)
        )


def test_calibration_requires_at_least_one_labeled_row(spark, data_dir):
    rows = {
        (row.model, row.transaction_id): row
        for row in evaluation.calibrate_prefit(spark, data_dir).collect()
    }
    assert rows["unlabeled", "x"].calibrated is None
    assert rows["normals", "b0"].calibrated == 0.0
    assert rows["live", "x"].label is None and rows[
        "live", "x"
    ].calibrated == pytest.approx(2 / 3)


def test_rounds_half_to_even(spark):
    rounded = spark.range(4000).select(round_half_even(F.col("id") / 40, 2)).collect()
    assert [row[0] for row in rounded] == np.round(np.arange(4000) / 40, 2).tolist()
    assert tuple(
        spark.range(1).select(*(percent(F.lit(n), F.lit(800)) for n in (1, 3))).first()
    ) == (0.12, 0.38)
