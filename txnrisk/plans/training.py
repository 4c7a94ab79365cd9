"""Jobs that train, compare and save fraud models.

Models are saved to ``<out_dir>/<name>``. ``trees`` is the number of boosting rounds. ``partitions`` is the number
of tasks per fit and scales with the row count by default. Boosted tree results are independent of the
partition count; those of other classifiers are not.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.ml.classification import (
    Classifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.risk import predict
from txnrisk.models.boosting import MAX_SEARCH_TREES, NUM_TREES, TreeParams
from txnrisk.models.dataset import KEY_COLUMNS, TrainingData
from txnrisk.models.fraud_model import FraudModel, score_models
from txnrisk.models.recipes import Trainer, split_role
from txnrisk.models.search import NUM_CANDIDATES, SearchResult
from txnrisk.operators import evaluation, ranking
from txnrisk.operators.frames import create_literal_df, unpivot_columns, union_all
from txnrisk.operators.sampling import CALIBRATION_FOLDS
from txnrisk.session import run_concurrently
from txnrisk.sources.inputs import read_tables
from txnrisk.sources.scratch import stage
from txnrisk.sources.warehouse import Warehouse

PRODUCTION_MODEL = "calibrated_weighted_model"
WEIGHTED_MODEL = "weighted_model"
SEARCH_RESULT = "best_parameters"

_FOLD_SCORE_COLUMNS = tuple(f"score_{fold}" for fold in range(1, CALIBRATION_FOLDS + 1))


def training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    return TrainingData.split_within_users(
        *read_tables(spark, data_dir, "transactions", "users")
    )


def save_best_parameters(search_result: SearchResult, warehouse: Warehouse) -> None:
    """Save the best hyperparameters as sampled, so later fits can scale leaf size to their own row count."""
    metadata = {
        "params": asdict(search_result.best_params),
        "metric": search_result.metric,
        "mean": max(search_result.means),
    }
    warehouse.versions(SEARCH_RESULT).record("search", metadata)


def _select_predictions(scored: DataFrame) -> DataFrame:
    return scored.select(*KEY_COLUMNS, "score", predict().alias("prediction"))


def _save_and_reload(model: FraudModel, warehouse: Warehouse, name: str) -> FraudModel:
    model.save(warehouse.versions(name))
    return FraudModel.load(warehouse.versions(name))


def gbt_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: TreeParams | None = None,
    trees: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Fit boosted trees on the balanced training sample, and score the train and test sets.

    ``params`` defaults to the search result saved in ``out_dir``, or else to 250 trees with default settings.
    """
    if params is None:
        search_store = Warehouse(spark, out_dir).versions(SEARCH_RESULT)
        params = (
            TreeParams(**search_store.note()["params"])
            if search_store.exists()
            else TreeParams(trees=MAX_SEARCH_TREES)
        )
    data = training_data(spark, data_dir)
    scored = (
        Trainer(data, trees, partitions)
        .balanced(params)
        .score_features(data.part("train", "test"))
    )
    return _select_predictions(scored).withColumn("in_sample", data.in_balanced_sample)


def gbt_weighted(
    spark: SparkSession,
    data_dir: str,
    trees: int = NUM_TREES,
    partitions: int | None = None,
) -> DataFrame:
    """Fit boosted trees on the full training set with class weights, and score the train and test sets."""
    data = training_data(spark, data_dir)
    return _select_predictions(
        Trainer(data, trees, partitions).weighted().score_encoded(data.encoded)
    )


def random_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: int = MAX_SEARCH_TREES,
    partitions: int | None = None,
    candidates: int = NUM_CANDIDATES,
    metric: str = "f1",
) -> DataFrame:
    """Run a cross-validated random search on the balanced training sample, and save the best hyperparameters.

    ``metric`` is ``f1`` or ``accuracy``. A trial stops early if it converges before ``trees`` boosting rounds.
    """
    search_result = Trainer(
        training_data(spark, data_dir), trees, partitions, candidates, metric
    ).search
    save_best_parameters(search_result, Warehouse(spark, out_dir))
    return search_result.report(spark)


def train_fraud_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = "searched_model",
    trees: int = MAX_SEARCH_TREES,
    partitions: int | None = None,
    candidates: int = NUM_CANDIDATES,
    metric: str = "f1",
) -> DataFrame:
    """Tune, refit and save a model on the balanced sample, then reload it to score the train and test sets."""
    trainer = Trainer(
        training_data(spark, data_dir), trees, partitions, candidates, metric
    )
    warehouse = Warehouse(spark, out_dir)
    save_best_parameters(trainer.search, warehouse)
    loaded_model = _save_and_reload(trainer.searched(), warehouse, name)
    return _select_predictions(
        loaded_model.score_features(trainer.data.part("train", "test"))
    )


def calibrated_weighted_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = PRODUCTION_MODEL,
    trees: int = NUM_TREES,
    partitions: int | None = None,
) -> DataFrame:
    """Fit, calibrate and save the production model, and return each row's raw and calibrated scores."""
    data = training_data(spark, data_dir)
    model = Trainer(data, trees, partitions).calibrated_weighted()
    model.save(Warehouse(spark, out_dir).versions(name))
    scored = model.scorers[0].score(data.encoded, raw_name="raw_score")
    return scored.withColumn("split", split_role(data.seed)).select(
        *KEY_COLUMNS, "raw_score", "score"
    )


def _add_calibration_folds(data: TrainingData) -> DataFrame:
    """Return all encoded train and test rows with a 1-based ``fold``, null outside the balanced sample."""
    sampled = data.balanced_sample.withColumn("fold", F.col("calibration_fold") + 1)
    unsampled = data.encode(data.part("train", "test").filter(~data.in_balanced_sample))
    return sampled.unionByName(unsampled, allowMissingColumns=True)


def calibrate_cv(
    spark: SparkSession,
    data_dir: str,
    trees: int = NUM_TREES,
    partitions: int | None = None,
) -> DataFrame:
    """Fit five models on the balanced sample, calibrate each on its held-out fold, and average their scores."""
    data = training_data(spark, data_dir)
    scored = (
        Trainer(data, trees, partitions)
        .cross_calibrated()
        .score_encoded(_add_calibration_folds(data))
    )
    return scored.select(*KEY_COLUMNS, "fold", *_FOLD_SCORE_COLUMNS, "score")


def calibrate_any_classifier(
    spark: SparkSession,
    data_dir: str,
    classifiers: Mapping[str, Classifier] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Calibrate several classifiers on the same cross-validation folds to produce comparable probabilities.

    ``classifiers`` maps names to MLlib classifiers that output probabilities or margins. It defaults to logistic
    regression, a random forest and a linear SVM. ``held_out_output`` is each row's raw out-of-fold prediction.
    To calibrate an already fitted classifier, see ``Trainer.calibrated_as_fitted``.
    """
    classifiers = classifiers or {
        "logistic": LogisticRegression(regParam=0.01),
        "forest": RandomForestClassifier(numTrees=100, maxDepth=8, seed=10),
        "margin": LinearSVC(regParam=0.01),
    }
    trainer = Trainer(training_data(spark, data_dir), partitions=partitions)
    encoded = stage(_add_calibration_folds(trainer.data))
    held_out_output = F.element_at(
        F.array(*(f"raw_{name}" for name in _FOLD_SCORE_COLUMNS)), F.col("fold")
    )
    columns = (
        *KEY_COLUMNS,
        "fold",
        held_out_output.alias("held_out_output"),
        *_FOLD_SCORE_COLUMNS,
        "score",
    )

    def calibrate_and_score(name: str) -> DataFrame:
        scored = trainer.cross_calibrated(classifiers[name]).score_encoded(encoded)
        return scored.select(F.lit(name).alias("model"), *columns)

    return union_all(run_concurrently(spark, calibrate_and_score, classifiers))


def score_test_rows(trainer: Trainer, warehouse: Warehouse) -> DataFrame:
    """Fit all five models, save the production and weighted models, and publish ``test_scores``."""
    models = trainer.all_models()
    models["calibrated_weighted"].save(warehouse.versions(PRODUCTION_MODEL))
    models["weighted"].save(warehouse.versions(WEIGHTED_MODEL))
    scored = score_models(trainer.data.encoded.filter("split = 'test'"), models)
    unpivoted_scores = unpivot_columns(
        {name: F.col(name) for name in models}, "model", "score"
    )
    test_scores = scored.select(
        F.col("id").alias("transaction_id"), "user_id", "label", unpivoted_scores
    )
    return warehouse.publish("test_scores", test_scores)


def compare_models(test_scores: DataFrame) -> DataFrame:
    """Return one row of test metrics for each of the five models, even if the test set is empty."""
    model_names = create_literal_df(
        test_scores.sparkSession,
        ({"model": name} for name in Trainer.MODELS),
        "model string",
    )
    metrics = evaluation.confusion_counts(test_scores).join(
        ranking.areas(test_scores), "model"
    )
    return model_names.join(metrics, "model", "left").selectExpr(
        "model",
        "coalesce(frauds + normals, 0) AS test_rows",
        "coalesce(frauds, 0) AS test_frauds",
        "coalesce(fn, 0) AS false_negatives",
        "coalesce(fp, 0) AS false_positives",
        "auc AS roc_auc",
    )


def model_tradeoff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: int | None = None,
    partitions: int | None = None,
    candidates: int = NUM_CANDIDATES,
    metric: str = "f1",
) -> DataFrame:
    """Compare the false negatives and false positives of five models on the same test set."""
    trainer = Trainer(
        training_data(spark, data_dir), trees, partitions, candidates, metric
    )
    return compare_models(score_test_rows(trainer, Warehouse(spark, out_dir)))


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = PRODUCTION_MODEL,
    trees: int = NUM_TREES,
    partitions: int | None = None,
) -> DataFrame:
    """Fit the production model and verify its save/load round trip before release.

    The reloaded model scores the raw tables from scratch. ``max_difference`` is the maximum absolute
    difference from the training-time scores in each split, and should be 0.
    """
    transactions, users = read_tables(spark, data_dir, "transactions", "users")
    data = TrainingData.split_within_users(transactions, users)
    fitted_model = Trainer(data, trees, partitions).calibrated_weighted()
    loaded_model = _save_and_reload(fitted_model, Warehouse(spark, out_dir), name)
    rescored = loaded_model.score(transactions, users).selectExpr(
        "id", "score AS loaded_score"
    )
    return (
        fitted_model.score_features(data.features)
        .join(rescored, "id")
        .groupBy("split")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("max(abs(score - loaded_score)) AS max_difference"),
        )
    )


def user_holdout_evaluation(
    spark: SparkSession,
    data_dir: str,
    trees: int = NUM_TREES,
    partitions: int | None = None,
) -> DataFrame:
    """Evaluate the weighted model on held-out users who have no transactions in the training set."""
    data = TrainingData.split_by_users(
        *read_tables(spark, data_dir, "transactions", "users")
    )
    scored = Trainer(data, trees, partitions).weighted().score_encoded(data.encoded)
    scores = stage(
        scored.select(*KEY_COLUMNS, "score", F.lit(WEIGHTED_MODEL).alias("model"))
    )
    test_auc = ranking.areas(scores.filter("split = 'test'")).select("auc")
    return scores.drop("model").withColumn("test_auc", test_auc.scalar())
