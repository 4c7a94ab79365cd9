"""Training and scoring jobs that read a published feature table instead of the raw tables.

``features_dir`` is the output directory of a job that has published ``training_data``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.risk import ALERT_THRESHOLD, LOCK_THRESHOLD
from txnrisk.models.dataset import ENCODED_SETS, KEY_COLUMNS, EncodedSets, TrainingData
from txnrisk.models.fraud_model import FraudModel
from txnrisk.models.recipes import Trainer, split_role
from txnrisk.models.search import NUM_CANDIDATES
from txnrisk.operators.sampling import SEED
from txnrisk.operators.slicing import skew_join
from txnrisk.plans.features import feature_table, read_features
from txnrisk.plans.scoring import compute_patrol_actions, publish_patrol_actions
from txnrisk.plans.training import SEARCH_RESULT, save_best_parameters
from txnrisk.sources.warehouse import Warehouse

DEFAULT_MODEL = "calibrated_searched_model"


def train_from_features(
    spark: SparkSession,
    features_dir: str,
    model_dir: str | None = None,
    name: str = DEFAULT_MODEL,
    recipe: str = "calibrated_searched",
    trees: int | None = None,
    partitions: int | None = None,
    candidates: int = NUM_CANDIDATES,
    metric: str = "accuracy",
) -> DataFrame:
    """Split and encode a feature table, fit a model on the persisted datasets, and score them with the saved model.

    ``recipe`` is one of the five models in ``model_tradeoff``. The datasets, the model and any tuned hyperparameters
    are written to ``model_dir``, which defaults to ``features_dir``.
    """
    warehouse = Warehouse(spark, model_dir or features_dir)
    training_data = TrainingData.from_feature_table(
        *read_features(Warehouse(spark, features_dir))
    )
    datasets = EncodedSets.write(training_data, warehouse.versions(ENCODED_SETS))
    trainer = Trainer(datasets, trees, partitions, candidates, metric)
    trainer.model(recipe).save(warehouse.versions(name))
    if recipe.endswith("searched"):
        save_best_parameters(trainer.search, warehouse)
    return (
        FraudModel.load(warehouse.versions(name))
        .score_encoded(datasets.encoded)
        .select(*KEY_COLUMNS, "score")
    )


def patrol_features(
    spark: SparkSession,
    features_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    name: str = DEFAULT_MODEL,
    alert: float = ALERT_THRESHOLD,
    lock: float = LOCK_THRESHOLD,
) -> DataFrame:
    """Score a feature table with a saved model and overwrite ``patrol_actions``.

    ``out_dir`` and ``model_dir`` default to ``features_dir``. Raises ``ValueError`` if the table was built with
    medians or date origins that differ from the model's.
    """
    features, statistics = read_features(Warehouse(spark, features_dir))
    model = FraudModel.load(Warehouse(spark, model_dir or features_dir).versions(name))
    if statistics != model.encoder.statistics:
        raise ValueError(
            f"the features in {features_dir} were not built with the statistics of the model {name}"
        )
    return publish_patrol_actions(
        compute_patrol_actions(model, features, alert, lock),
        Warehouse(spark, out_dir or features_dir),
    )


def feature_table_to_actions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: int | None = None,
    partitions: int | None = None,
    candidates: int = NUM_CANDIDATES,
    metric: str = "accuracy",
    alert: float = ALERT_THRESHOLD,
    lock: float = LOCK_THRESHOLD,
) -> DataFrame:
    """Publish the feature table, then tune, fit, calibrate and assign actions using only that table.

    Returns each train and test row with its score, its user's action, and the best candidate's mean
    cross-validation score as ``cv_<metric>``.
    """
    warehouse = Warehouse(spark, out_dir)
    feature_table(spark, data_dir, warehouse.folder)
    scores = train_from_features(
        spark,
        warehouse.folder,
        trees=trees,
        partitions=partitions,
        candidates=candidates,
        metric=metric,
    )
    actions = patrol_features(spark, warehouse.folder, alert=alert, lock=lock)
    cv_mean = F.lit(warehouse.versions(SEARCH_RESULT).note()["mean"]).alias(
        f"cv_{metric}"
    )
    scores_with_actions = skew_join(
        scores.withColumn("split", split_role(SEED)), actions, ["user_id"]
    )
    return scores_with_actions.select(*scores.columns, "max_score", "action", cv_mean)
