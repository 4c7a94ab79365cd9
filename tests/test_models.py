"""Tests for fitted models. They check invariants and held-out performance, never exact scores."""

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    data_folder,
    make_landed_file,
    brute_force_roc_auc,
    setting,
    query_pandas,
    query_rows,
    make_transaction,
    make_user,
    write_table,
    write_tables,
)
from txnrisk.models import search
from txnrisk.models.boosting import TreeParams
from txnrisk.models.dataset import TrainingData
from txnrisk.models.fraud_model import FraudModel
from txnrisk.models.layout import TrainingMatrix
from txnrisk.models.recipes import Trainer, is_calibration_row
from txnrisk.models.scorer import Scorer
from txnrisk.plans import (
    end_to_end,
    features,
    from_features,
    loading_sql,
    scoring,
    steps_sql,
    training,
)
from txnrisk.sources import files
from txnrisk.sources.inputs import read_tables
from txnrisk.sources.warehouse import Warehouse

# Short training runs are enough to verify that the components work together.
TREES = 8
SMALL_SEARCH = {"trees": TREES, "candidates": 4}


@pytest.fixture(scope="module")
def data_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return TrainingData.split_within_users(
        *read_tables(spark, data_dir, "transactions", "users")
    )


def assert_valid_scores(rows, data_dir, least_area=0.8):
    trainable = query_pandas(data_dir, steps_sql.TRAINABLE_TRANSACTIONS)
    assert sorted(zip(rows.id, rows.user_id, rows.label)) == sorted(
        trainable.itertuples(index=False, name=None)
    )
    assert rows.score.between(0, 1).all()
    if "prediction" in rows:
        assert (rows.prediction == (rows.score > 0.5)).all()
    held_out = rows[rows.split == "test"]
    assert brute_force_roc_auc(held_out.label, held_out.score) >= least_area


def tier(score):
    return "LOCK" if score > 0.3 else "ALERT_AGENT" if score > 0.15 else "NOTHING"


def test_search_saves_best_params_for_later_fit(spark, data_dir, tmp_path, monkeypatch):
    trials = training.random_search(
        spark, data_dir, str(tmp_path), **SMALL_SEARCH
    ).toPandas()
    assert list(trials.candidate) == [1, 2, 3, 4] and trials.mean_f1.between(0, 1).all()
    # Baseline: predicting fraud for every row of a balanced sample gives an F1 of 2/3.
    assert trials.mean_f1.max() > 0.75
    assert list(trials.index[trials.is_best]) == [trials.mean_f1.idxmax()]

    original_fit, used_params = Scorer.fit, []
    monkeypatch.setattr(
        Scorer,
        "fit",
        lambda matrix, params: used_params.append(params)
        or original_fit(matrix, params),
    )
    rows = training.gbt_fit(spark, data_dir, str(tmp_path), trees=TREES).toPandas()
    assert [(params.row_share, params.trees) for params in used_params] == [
        (trials.row_share[trials.is_best].item(), TREES)
    ]
    assert_valid_scores(rows, data_dir)
    sample = rows[rows.in_sample]
    fraud_count = rows.label[rows.split == "train"].sum()
    assert set(sample.split) == {"train"} and Counter(sample.label) == {
        0: fraud_count,
        1: fraud_count,
    }
    assert set(trials.balanced_rows) == {len(sample)}


def test_candidates_are_deterministic_and_within_bounds():
    candidates = search.sample_candidates(200, trees=250)
    assert (
        candidates == search.sample_candidates(200, trees=250)
        and len(set(candidates)) == 200
    )
    for params in candidates:
        assert (
            6 <= params.max_leaves <= 49
            and 2**-0.5 < 2**params.depth / params.max_leaves < 2**0.5
        )
        assert 0.2 <= params.row_share <= 1 and 0.4 <= params.feature_share <= 1
        assert (
            100 <= params.min_leaf_rows <= 2999
            and 150 <= params.max_bins <= 399
            and 2 <= params.fraud_weight <= 89
        )
        assert (
            params.leaf_rows(10**9) == params.min_leaf_rows
            and 4 * params.leaf_rows(300) < 300 * params.row_share
        )


def test_training_job_saves_model_and_params(spark, data_dir, tmp_path):
    result = training.train_fraud_model(
        spark, data_dir, str(tmp_path), "chosen", **SMALL_SEARCH
    )
    assert_valid_scores(result.toPandas(), data_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    search_result = warehouse.versions(training.SEARCH_RESULT)
    (scorer,) = FraudModel.load(warehouse.versions("chosen")).scorers
    assert scorer.params == TreeParams(
        **search_result.note()["params"]
    ) and scorer.params in search.sample_candidates(4, TREES)
    classifier = scorer.classifier
    assert (
        classifier.getNumTrees,
        classifier.getStepSize(),
        scorer.applied["partitions"],
    ) == (TREES, 0.1, 1)
    assert classifier.getMaxDepth() == scorer.applied["depth"]
    assert classifier.getMinInstancesPerNode() == scorer.applied["leaf_rows"]


def test_model_is_independent_of_test_labels_and_row_order(data):
    flipped_label = F.when(F.col("split") == "test", 1 - F.col("label")).otherwise(
        F.col("label")
    )
    perturbed = TrainingData(
        data.features.withColumn("label", flipped_label).repartition(5), data.statistics
    )
    original_scores, perturbed_scores = (
        Trainer(dataset, trees=2)
        .calibrated_weighted()
        .score_encoded(dataset.encoded)
        .select("id", "score")
        .collect()
        for dataset in (data, perturbed)
    )
    assert_same_rows(original_scores, perturbed_scores)


@pytest.mark.parametrize("feature_share", [1.0, 0.5])
def test_pruning_rare_one_hot_features_does_not_change_scores(data, feature_share):
    params = TreeParams(trees=2, feature_share=feature_share)
    train = data.encoded.where("split = 'train'")
    with TrainingMatrix.of(train, params) as pruned, TrainingMatrix.of(train) as full:
        assert (pruned.inputs is not None) == (
            feature_share == 1
        ) and full.inputs is None
        pruned_scores, full_scores = (
            Scorer.fit(matrix, params).score(data.encoded) for matrix in (pruned, full)
        )
    assert_same_rows(
        pruned_scores.select("id", "score").collect(),
        full_scores.select("id", "score").collect(),
    )


def test_learns_rare_category_regardless_of_shuffle_partitions(spark, tmp_path):
    # Fraudsters account for 0.1% of transactions and differ from other users only by currency.
    users = [make_user(f"u{i}", i < 10) for i in range(10_000)]
    transactions = [
        make_transaction(f"t{n}", f"u{n // 10}", currency="XTS" if n < 100 else "GBP")
        for n in range(100_000)
    ]
    for i, transaction in enumerate(transactions):
        transaction["amount_usd"] = i * 7919 % 10_007
    data_dir = write_tables(tmp_path, transactions=transactions, users=users)
    results = []
    for partitions in ("4", "8"):
        with setting(spark, "spark.sql.shuffle.partitions", partitions):
            results.append(
                training.gbt_weighted(spark, data_dir, trees=2).toArrow().sort_by("id")
            )
    assert results[0] == results[1] and results[0]["prediction"] == results[0]["label"]


def test_fraud_class_weight_is_three_times_normal(spark, tmp_path):
    # One user per class with two identical transactions: too few rows to split, so one leaf holds the weighted mean.
    transactions = [
        make_transaction(f"{user_id}{n}", user_id) for user_id in "ab" for n in range(2)
    ]
    data_dir = write_tables(
        tmp_path,
        transactions=transactions,
        users=[make_user("a", True), make_user("b")],
    )
    margin = (0.9 - 0.3) / (0.9 + 0.3)
    scores = [
        row.score for row in training.gbt_weighted(spark, data_dir, trees=1).collect()
    ]
    assert scores == pytest.approx([1 / (1 + np.exp(-2 * margin))] * 4)


def test_trials_stop_early_and_clean_up_checkpoints_and_cache(spark, data, monkeypatch):
    original_fit = Scorer.fit
    scorers = []
    cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    monkeypatch.setattr(
        Scorer,
        "fit",
        lambda *args: scorers.append(scorer := original_fit(*args)) or scorer,
    )
    assert Trainer(data, candidates=1).search.best_params.trees == 250
    assert (
        len(scorers) == 3
        and 1 < max(scorer.classifier.getNumTrees for scorer in scorers) < 250
    )
    assert files.list_names(spark, spark.sparkContext.getCheckpointDir()) == []
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached_before


@pytest.fixture(scope="module")
def production(spark, data_dir, tmp_path_factory):
    """Return the directory of a saved production model and its training-time scores."""
    model_dir = str(tmp_path_factory.mktemp("production"))
    return (
        model_dir,
        training.calibrated_weighted_model(
            spark, data_dir, model_dir, trees=TREES
        ).toPandas(),
    )


@pytest.fixture
def no_fitting(monkeypatch):
    monkeypatch.delattr(Scorer, "fit")


def test_production_model_is_calibrated_and_assigns_actions_without_refitting(
    spark, data_dir, production, no_fitting
):
    model_dir, rows = production
    assert_valid_scores(rows, data_dir)
    assert set(rows.split) == {"fit", "calibration", "test"}
    calibration_rows = rows[rows.split == "calibration"]
    assert calibration_rows.score.mean() == pytest.approx(
        calibration_rows.label.mean(), abs=1e-9
    )
    assert rows.sort_values(["raw_score", "score"]).score.is_monotonic_increasing

    actions = scoring.patrol_users(spark, data_dir, model_dir=model_dir).collect()
    top_per_user = (
        rows.sort_values(["score", "id"], ascending=[False, True])
        .groupby("user_id")
        .head(1)
    )
    txn_counts = Counter(rows.user_id)
    expected = [
        (row.user_id, txn_counts[row.user_id], row.score, row.id, tier(row.score))
        for row in top_per_user.itertuples()
    ]
    assert_same_rows(actions, expected)
    lock_rates = (top_per_user.score > 0.3).groupby(top_per_user.label).mean()
    assert lock_rates[1] > 0 and lock_rates[1] >= 3 * lock_rates[0]


def test_saved_model_metrics_match_training_time_scores(
    spark, data_dir, tmp_path, production, no_fitting
):
    model_dir, rows = production
    metrics = scoring.evaluate_saved_model(
        spark, data_dir, str(tmp_path), model_dir
    ).collect()
    rows = rows[rows.split == "test"]
    is_fraud = rows.label == 1
    precisions = rows.score.map(lambda score: rows.label[rows.score >= score].mean())
    assert [row.threshold for row in metrics] == [0.5, 0.3, 0.18]
    for row in metrics:
        flagged = rows.score > row.threshold
        confusion_counts = [
            (actual & predicted).sum()
            for actual in (is_fraud, ~is_fraud)
            for predicted in (flagged, ~flagged)
        ]
        precision_recall = round(is_fraud[flagged].mean(), 3), round(
            flagged[is_fraud].mean(), 3
        )
        aucs = brute_force_roc_auc(rows.label, rows.score), precisions[is_fraud].mean()
        assert row[1:] == pytest.approx(
            (len(rows), is_fraud.sum(), *confusion_counts, *precision_recall, *aucs)
        )
    outputs = Warehouse(spark, str(tmp_path))
    assert outputs.table("test_roc_curve").read().count() == rows.score.nunique() + 1
    assert (
        outputs.table("test_pr_curve").exists()
        and outputs.table("most_split_inputs").read().count() == 10
    )


def test_saved_model_scores_and_reports_importance_without_refitting(
    spark, data_dir, production, no_fitting
):
    model_dir, training_scores = production
    options = {"model_dir": model_dir, "name": training.PRODUCTION_MODEL}
    scores = dict(
        scoring.score_transactions(spark, data_dir, **options)
        .select("id", "score")
        .collect()
    )
    unlabeled_scores = dict(
        scoring.score_unlabeled(spark, data_dir, **options)
        .select("id", "score")
        .collect()
    )
    assert (
        unlabeled_scores
        and (
            dict(zip(training_scores.id, training_scores.score)) | unlabeled_scores
        ).items()
        <= scores.items()
    )
    assert scoring.feature_importance(spark, data_dir, **options).count() == 10


def test_new_deliveries_are_scored_using_stored_user_history(
    spark, data_dir, tmp_path, production, no_fitting
):
    rows = scoring.score_new_deliveries(spark, data_dir, str(tmp_path), production[0])
    query = f"""
        WITH known AS (
            SELECT id, is_fraudster FROM users
            UNION ALL SELECT id, is_fraudster FROM ({loading_sql.ACCEPTED_USERS}) ANTI JOIN users USING (id)
        ), histories AS (
            SELECT *, count(*) OVER past AS txn_count, (sum(amount_usd) OVER past)::BIGINT AS rolling_sum
            FROM ({loading_sql.APPENDED_TRANSACTIONS}) WINDOW past AS (PARTITION BY user_id ORDER BY created_date, id)
        )
        SELECT h.id, user_id, batch_id, txn_count, rolling_sum, is_fraudster::INT
        FROM histories h LEFT JOIN known ON known.id = user_id WHERE batch_id IS NOT NULL"""
    assert_same_rows(
        rows.drop("score", "max_score", "action").collect(), query_rows(data_dir, query)
    )
    rows = rows.toPandas()
    assert (
        rows.score.between(0, 1).all()
        and (rows.max_score == rows.groupby("user_id").score.transform("max")).all()
    )
    actions = (
        Warehouse(spark, str(tmp_path))
        .table("delivery_actions")
        .read()
        .select("user_id", "action")
    )
    assert dict(actions.collect()) == dict(zip(rows.user_id, rows.max_score.map(tier)))


def test_training_from_feature_table_matches_training_from_raw_tables(
    spark, data_dir, tmp_path, production
):
    features.feature_table(spark, data_dir, str(tmp_path))
    rows = from_features.train_from_features(
        spark, str(tmp_path), recipe="calibrated_weighted", trees=TREES
    )
    assert dict(rows.select("id", "score").collect()) == dict(
        zip(production[1].id, production[1].score)
    )
    features.feature_table(spark, data_folder("sf0.001"), str(tmp_path))
    with pytest.raises(ValueError, match="statistics"):
        from_features.patrol_features(spark, str(tmp_path))


def test_derives_actions_from_feature_table_only(spark, data_dir):
    rows = from_features.feature_table_to_actions(
        spark, data_dir, **SMALL_SEARCH
    ).toPandas()
    assert_valid_scores(rows, data_dir)
    calibration_rows = rows[rows.split == "calibration"]
    assert calibration_rows.score.mean() == pytest.approx(
        calibration_rows.label.mean(), abs=1e-9
    )
    assert (rows.max_score == rows.groupby("user_id").score.transform("max")).all()
    assert (
        rows.action == rows.max_score.map(tier)
    ).all() and rows.cv_accuracy.unique() > 0.6


def test_cross_validated_calibration_supports_any_classifier(spark, data_dir):
    classifiers = {
        "logistic": LogisticRegression(maxIter=5),
        "forest": RandomForestClassifier(numTrees=10, seed=1),
        "margin": LinearSVC(maxIter=5),
    }
    rows = training.calibrate_any_classifier(spark, data_dir, classifiers).toPandas()
    assert (
        set(rows.model) == set(classifiers)
        and (rows.fold.isna() == rows.held_out_output.isna()).all()
    )
    assert rows.held_out_output[rows.model == "margin"].min() < 0
    for _, model_rows in rows.groupby("model"):
        assert_valid_scores(model_rows, data_dir, least_area=0.75)
        for fold, fold_rows in model_rows.sort_values("held_out_output").groupby(
            "fold"
        ):
            calibrated = fold_rows[f"score_{int(fold)}"]
            assert calibrated.is_monotonic_increasing
            np.testing.assert_allclose(
                fold_rows.label.groupby(calibrated).transform("mean"),
                calibrated,
                atol=1e-9,
            )


def test_prefit_classifier_is_calibrated_and_saved_without_refitting(
    spark, data, no_fitting
):
    train = data.encoded.where("split = 'train'")
    is_calibration = is_calibration_row(data.seed)
    model_versions = Warehouse(spark).versions("model")
    Trainer(data).calibrated_as_fitted(
        LinearSVC(maxIter=3).fit(train.where(~is_calibration))
    ).save(model_versions)
    scored = FraudModel.load(model_versions).score_encoded(train.where(is_calibration))
    mean_score, mean_label = scored.agg(F.avg("score"), F.avg("label")).first()
    assert mean_score == pytest.approx(mean_label)


def test_each_fold_calibrates_its_own_model(spark, data_dir):
    rows = training.calibrate_cv(spark, data_dir, trees=2).toPandas()
    assert_valid_scores(rows, data_dir)
    np.testing.assert_allclose(
        rows.score, rows[[f"score_{fold}" for fold in range(1, 6)]].mean(axis=1)
    )
    sizes = rows.groupby(["label", "fold"]).size()
    assert (
        len(sizes) == 10
        and sizes.max() - sizes.min() <= 1
        and set(rows.split[rows.fold.notna()]) == {"train"}
    )
    for fold, fold_rows in rows.groupby("fold"):
        assert fold_rows[f"score_{int(fold)}"].mean() == pytest.approx(
            fold_rows.label.mean(), abs=1e-9
        )


def test_saved_model_scores_depend_only_on_prior_user_history(
    spark, data_dir, tmp_path
):
    rows = scoring.score_transactions(
        spark, data_dir, str(tmp_path), trees=TREES
    ).toPandas()
    assert_valid_scores(rows[rows.split.isin(["train", "test"])], data_dir)
    assert (
        set(rows.split) == {"unlabeled", "dropped", "train", "test"}
        and rows.score.between(0, 1).all()
    )
    assert (rows.score == rows.score_before_save).all()

    transactions, users = read_tables(spark, data_dir, "transactions", "users")
    model = FraudModel.load(
        Warehouse(spark, str(tmp_path)).versions(training.WEIGHTED_MODEL)
    )
    history_subset = transactions.where(
        "user_id > '8' AND created_date < TIMESTAMP_NTZ '2024-06-01'"
    )
    subset_scores = dict(
        model.score(history_subset, users).select("id", "score").collect()
    )
    assert (
        subset_scores
        and subset_scores.items() <= dict(zip(rows.id, rows.score)).items()
    )


def test_production_model_save_load_roundtrip(spark):
    report = training.model_roundtrip(spark, data_folder("sf0.001"), trees=2).collect()
    assert sum(row.row_count for row in report) == len(
        query_rows(data_folder("sf0.001"), "FROM transactions")
    )
    assert {row.max_difference for row in report} == {0.0}


def test_feature_importance_matches_split_counts_of_saved_trees(
    spark, data_dir, tmp_path
):
    importances = sorted(
        scoring.feature_importance(spark, data_dir, str(tmp_path), trees=2).collect()
    )
    model = FraudModel.load(
        Warehouse(spark, str(tmp_path)).versions(training.WEIGHTED_MODEL)
    )
    (scorer,), feature_names = model.scorers, dict(
        model.encoder.vocabulary.input_names().collect()
    )
    feature_indices = re.findall(r"If \(feature (\d+)", scorer.classifier.toDebugString)
    split_counts = Counter(
        feature_names[scorer.inputs[int(index)]] for index in feature_indices
    )
    ranked = sorted(split_counts.items(), key=lambda item: (-item[1], item[0]))[:10]
    assert importances == [
        (rank, name, count, split_counts.total())
        for rank, (name, count) in enumerate(ranked, 1)
    ]


def test_unlabeled_user_actions_are_based_on_max_score(spark, data_dir):
    rows = scoring.score_unlabeled(spark, data_dir, trees=2).toPandas()
    expected = query_rows(
        data_dir,
        f"FROM ({steps_sql.RUNNING_COUNTS}) WHERE user_id NOT IN (SELECT id FROM users)",
    )
    assert sorted(zip(rows.id, rows.user_id, rows.txn_count)) == sorted(expected)
    assert (
        rows.score.between(0, 1).all()
        and (rows.max_score == rows.groupby("user_id").score.transform("max")).all()
    )
    assert (rows.action == rows.max_score.map(tier)).all()


def test_model_generalizes_to_unseen_fraudsters(spark):
    data_dir = data_folder("sf0.1")
    rows = training.user_holdout_evaluation(spark, data_dir, trees=TREES).toPandas()
    assert_valid_scores(rows, data_dir, least_area=0.7)
    assert rows.groupby("user_id").split.nunique().max() == 1
    held_out = rows[rows.split == "test"]
    assert rows.test_auc.unique() == pytest.approx(
        [brute_force_roc_auc(held_out.label, held_out.score)]
    )


def test_held_out_users_do_not_leak_into_preprocessing(spark, tmp_path):
    user_ids = "abcde"
    transactions = [
        make_transaction(f"{user_id}{n}", user_id, currency=user_id)
        for user_id in user_ids
        for n in range(2)
    ]
    users = [
        make_user(user_id, birth_year=2**power)
        for power, user_id in enumerate(user_ids)
    ]
    tables = read_tables(
        spark,
        write_tables(tmp_path, transactions=transactions, users=users),
        "transactions",
        "users",
    )
    data = TrainingData.split_by_users(*tables)
    train = data.features.where("split = 'train'").toPandas()
    levels = data.encoder.vocabulary.levels.where(
        "feature = 'currency' AND category IS NOT NULL"
    ).collect()
    assert len(train) == 8 and {row.category for row in levels} == set(train.user_id)
    assert data.statistics.medians["birth_year"] == train.birth_year.median()


@pytest.mark.parametrize("job", [training.gbt_fit, training.gbt_weighted])
def test_predicts_normal_when_training_data_has_no_fraud(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path,
        transactions=[make_transaction(f"t{n}", "a") for n in range(5)],
        users=[make_user("a")],
    )
    assert [row.prediction for row in job(spark, data_dir, trees=1).collect()] == [
        0
    ] * 5


def test_model_is_not_published_without_training_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, transactions=[make_transaction("t", "a")], users=[make_user("a")]
    )
    with pytest.raises(ValueError, match="no rows"):
        scoring.patrol_users(spark, data_dir, data_dir)
    assert not Warehouse(spark, data_dir).versions(training.PRODUCTION_MODEL).exists()


def test_model_tradeoff_compares_all_models(spark):
    rows = training.model_tradeoff(
        spark, data_folder("sf0.001"), trees=1, candidates=1
    ).collect()
    assert sorted(row.model for row in rows) == sorted(Trainer.MODELS)
    assert len({(row.test_rows, row.test_frauds) for row in rows}) == 1
    assert all(
        row.false_negatives <= row.test_frauds <= row.test_rows - row.false_positives
        for row in rows
    )


def test_resumed_run_matches_uninterrupted_run(spark, data_dir, tmp_path, monkeypatch):
    baseline = end_to_end.csv_to_actions(spark, data_dir, trees=2).toPandas()
    query = f"""SELECT user_id, is_fraudster, count(*) FROM ({loading_sql.ACCEPTED_TRANSACTIONS})
                JOIN ({loading_sql.ACCEPTED_USERS}) u ON u.id = user_id GROUP BY ALL HAVING count(*) >= 2"""
    assert sorted(
        zip(baseline.user_id, baseline.is_fraudster, baseline.txn_count)
    ) == sorted(query_rows(data_dir, query))
    means = baseline.groupby("is_fraudster").max_score.mean()
    assert (
        means[True] > means[False]
        and (baseline.action == baseline.max_score.map(tier)).all()
    )

    def interrupt(*_):
        raise InterruptedError

    out_dir = str(tmp_path)
    end_to_end.csv_to_actions(spark, data_dir, out_dir, stages=["load"])
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Trainer, "calibrated_weighted", interrupt)
        end_to_end.csv_to_actions(spark, data_dir, out_dir, trees=2)
    executed_stages = []
    for name in end_to_end.STAGES:
        stage_fn = getattr(end_to_end._PipelineRun, name)
        monkeypatch.setattr(
            end_to_end._PipelineRun,
            name,
            lambda run, name=name, stage_fn=stage_fn: executed_stages.append(name)
            or stage_fn(run),
        )
    resumed = end_to_end.csv_to_actions(spark, data_dir, out_dir, trees=2)
    assert_same_rows(resumed.collect(), baseline.itertuples(index=False))
    assert executed_stages == ["model", "actions"]
    assert (
        end_to_end.csv_to_actions(spark, data_dir, out_dir, trees=2, lock=1.0)
        .where("action = 'LOCK'")
        .isEmpty()
    )


def test_rerun_starts_at_first_stage_with_changed_input(
    spark, data_dir, tmp_path, monkeypatch
):
    executed_stages = []
    out_dir = str(tmp_path / "out")
    write_table(tmp_path, "csv_lines", pq.read_table(f"{data_dir}/csv_lines.parquet"))
    Warehouse(spark, out_dir).publish_all(
        dict.fromkeys(["training_data", "actions"], spark.range(1))
    )
    for name in end_to_end.STAGES:
        monkeypatch.setattr(
            end_to_end._PipelineRun,
            name,
            lambda _, name=name: executed_stages.append(name),
        )

    def run_pipeline(input_dir=str(tmp_path), **options):
        executed_stages.clear()
        end_to_end.csv_to_actions(spark, input_dir, out_dir, **options)
        return executed_stages

    assert run_pipeline() == list(end_to_end.STAGES)
    assert run_pipeline() == []
    assert run_pipeline(lock=0.9) == ["actions"]
    assert run_pipeline(stages=["features"]) == ["features"]
    assert run_pipeline() == ["model", "actions"]
    assert run_pipeline(trees=5) == ["model", "actions"]
    write_table(
        tmp_path, "csv_lines", make_landed_file(10**6, "users", "header"), part=1
    )
    assert run_pipeline(trees=5) == list(end_to_end.STAGES)
    assert run_pipeline(data_dir, trees=5) == list(end_to_end.STAGES)


def test_training_does_not_materialize_feature_vectors(spark, tmp_path, monkeypatch):
    transactions = [
        make_transaction(f"{user_id}{n}", user_id)
        for user_id in "ab"
        for n in range(10)
    ]
    data_dir = write_tables(
        tmp_path,
        transactions=transactions,
        users=[make_user("a", True), make_user("b")],
    )
    data = training.training_data(spark, data_dir)
    monkeypatch.setattr(
        "txnrisk.models.dataset.stage", lambda _: pytest.fail("the vectors were stored")
    )
    (scorer,) = Trainer(data, trees=1).weighted().scorers
    assert scorer.applied["rows"] == 16
