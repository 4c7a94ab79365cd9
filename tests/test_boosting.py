"""Tests that boosting matches MLlib, is independent of partitioning, and has a cost that depends only on row count."""

import pickle
import uuid
from contextlib import closing, contextmanager

import numpy as np
import pytest
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from txnrisk.models import histograms, tree_fit
from txnrisk.models.boosting import TreeParams
from txnrisk.models.fraud_model import FraudModel, score_models
from txnrisk.models.histograms import TreeGrower, EncodedRows, Tree
from txnrisk.models.layout import (
    VALIDATION_COLUMN,
    TrainingMatrix,
    packed_partition_count,
)
from txnrisk.models.scorer import Scorer
from txnrisk.models.search import SearchResult
from txnrisk.models.tree_fit import fit_trees
from txnrisk.operators.features import NUMERIC_COLUMNS
from txnrisk.sources.scratch import stage
from txnrisk.sources.shipping import ship_package


@pytest.fixture(scope="module")
def encoded(spark):
    """Sparse and dense feature vectors with two categorical features, and noisy labels derived from a few inputs."""
    rng = np.random.default_rng(1)
    num_numeric = len(NUMERIC_COLUMNS)
    rows = []
    for i in range(3001):
        vector = np.zeros(num_numeric + 35)
        vector[:4] = (
            rng.normal(),
            rng.integers(5),
            rng.exponential(),
            rng.integers(-50, 50),
        )
        vector[
            [
                num_numeric + rng.integers(5),
                num_numeric + 5 + min(29, int(rng.exponential(6))),
            ]
        ] = 1
        risk = (
            vector[0] * (vector[1] - 1)
            + 2 * vector[num_numeric]
            - 3 * vector[num_numeric + 6]
            + rng.normal()
        )
        sparse = Vectors.sparse(
            len(vector), np.flatnonzero(vector), vector[vector != 0]
        )
        rows.append(
            (f"t{i}", int(risk > 1), sparse if i % 7 else Vectors.dense(vector))
        )
    return stage(
        spark.createDataFrame(rows, ["id", "label", "features"]).repartition(6)
    )


def fit(df, params, partitions=None):
    with TrainingMatrix.of(df, params, partitions) as matrix:
        return Scorer.fit(matrix, params)


def fit_learner(df, estimator, partitions=None):
    with TrainingMatrix.of(df, partitions=partitions) as matrix:
        return Scorer.fit(matrix, estimator)


def scores(scorer, df):
    return [
        score for _, score in sorted(scorer.score(df).select("id", "score").collect())
    ]


@contextmanager
def jobs_of(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def count_completed_tasks(spark, job_ids):
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        info.numCompletedTasks
        for stage_id in stage_ids
        if (info := tracker.getStageInfo(stage_id))
    )


@pytest.mark.parametrize("validated", [False, True])
def test_trees_and_early_stopping_match_mllib(encoded, validated):
    num_trees = 40 if validated else 6
    params = TreeParams(
        num_trees, max_leaves=8, min_leaf_rows=60, max_bins=31, fraud_weight=3
    )
    estimator = GBTClassifier(
        maxIter=num_trees,
        maxDepth=3,
        minInstancesPerNode=60,
        maxBins=31,
        weightCol="weight",
    )
    train_df = encoded.withColumn("weight", 1.0 + 2 * F.col("label"))
    if validated:
        train_df = train_df.withColumn(VALIDATION_COLUMN, F.col("id").endswith("3"))
        estimator.setValidationIndicatorCol(VALIDATION_COLUMN)
    actual = fit(train_df, params)
    expected = estimator.fit(train_df)
    assert 1 < actual.classifier.getNumTrees == expected.getNumTrees < 40
    np.testing.assert_allclose(
        scores(actual, encoded), scores(Scorer(expected), encoded), atol=1e-9
    )
    importances = expected.featureImportances.toArray()[actual.inputs]
    np.testing.assert_allclose(
        actual.classifier.featureImportances.toArray(), importances, atol=1e-9
    )


def test_fit_is_independent_of_partitioning_and_leaves_nothing_cached(
    spark, encoded, monkeypatch
):
    monkeypatch.setattr("txnrisk.models.tree_fit.LINEAGE_TREES", 2)
    params = TreeParams(
        5,
        max_leaves=16,
        row_share=0.6,
        feature_share=0.5,
        fraud_weight=0.9,
        normal_weight=0.3,
    )
    train_df = encoded.withColumn(VALIDATION_COLUMN, F.col("id").endswith("3"))
    cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    single_partition = fit(train_df, params, 1)
    distributed = fit(train_df.repartition(3), params, 4)
    assert distributed.classifier.getNumTrees > 2 and scores(
        single_partition, encoded
    ) == scores(distributed, encoded)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached_before


def test_small_fit_runs_fewer_jobs_than_trees(spark, encoded):
    with jobs_of(spark) as job_ids:
        assert fit(encoded, TreeParams(trees=50)).classifier.getNumTrees == 50
    assert 0 < len(job_ids) < 50


def test_small_search_runs_fewer_jobs_than_trees(spark, encoded):
    sample_df = encoded.withColumn("tuning_fold", F.pmod(F.hash("id"), F.lit(3)))
    with jobs_of(spark) as job_ids:
        assert SearchResult.run(sample_df, [TreeParams(trees=250)]).means[0] > 0.6
    assert 0 < len(job_ids) < 100


def test_calibration_scores_each_row_once(spark, encoded, as_if_large):
    scorer = fit(encoded, TreeParams(trees=2))
    row_counter = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda label: row_counter.add(1) or label, "int", useArrow=False
    ).asNondeterministic()
    assert (
        scorer.calibrated_on(
            encoded.withColumn("label", counting_udf("label"))
        ).calibration
        is not None
    )
    assert row_counter.value == encoded.count()


def test_partition_count_matches_cores_until_partitions_are_full():
    assert [
        packed_partition_count(num_rows, cores=12)
        for num_rows in (2 * 10**6, 2 * 10**7, 10**9)
    ] == [12, 12, 504]


def test_fit_is_distributed_above_single_partition_limit():
    assert [
        packed_partition_count(num_rows, cores=12) for num_rows in (1, 10**6, 10**6 + 1)
    ] == [1, 1, 6]


def test_bundling_low_cardinality_features_preserves_histograms():
    rng, size = np.random.default_rng(2), 20_000
    numeric = np.array(
        [rng.integers(cardinality, size=size) for cardinality in (200, 2, 3)], float
    )
    indicators = np.array(
        [rng.integers(4, size=size), 4 + rng.integers(5, size=size)], np.uint8
    )
    labels = rng.integers(2, size=size, dtype=np.uint8)
    rows = EncodedRows(
        numeric,
        indicators,
        labels,
        np.arange(size, dtype=np.uint64),
        np.zeros(size, bool),
    )
    grower = TreeGrower(TreeParams(), size, 3 + 9).with_edges([rows])
    (block,) = grower.bundled([rows])
    bin_indices = np.vstack([numeric + [[0], [200], [202]], indicators + 205]).astype(
        int
    )
    normal, fraud = (
        np.bincount(bin_indices[:, labels == label].ravel()) for label in (0, 1)
    )
    assert len(block.bundles) == 2
    np.testing.assert_array_equal(
        grower.histograms(Tree(0), [1], [block])[1], [normal, fraud, fraud - normal]
    )


def test_tree_level_runs_one_task_per_partition_plus_one_for_split_selection(
    spark, encoded
):
    with TrainingMatrix.of(encoded, partitions=2) as matrix:
        rows = matrix.packed.rows()
        rows.count()
        grower = TreeGrower(
            TreeParams(trees=2, max_leaves=8), matrix.size, matrix.packed.width
        )
        with jobs_of(spark) as job_ids:
            fit_trees(rows, grower, validated=False)
    assert len(job_ids) == 1 + 2 * 3 and 0 < count_completed_tasks(
        spark, job_ids
    ) <= 3 * len(job_ids)


def test_boosted_tree_batch_scoring_matches_mllib(encoded, monkeypatch):
    monkeypatch.setattr("txnrisk.models.ensemble.RUN_NUMBERS", 1000)
    scorer = fit(encoded, TreeParams(trees=12))
    assert (
        "ArrowEvalPython"
        in scorer.score(encoded)._jdf.queryExecution().executedPlan().toString()
    )
    mllib_scorer = Scorer(scorer.classifier, scorer.inputs)
    np.testing.assert_allclose(
        scores(scorer, encoded), scores(mllib_scorer, encoded), rtol=0, atol=1e-14
    )


def test_search_does_not_write_trial_models(encoded, monkeypatch):
    monkeypatch.setattr(
        "txnrisk.models.scorer.as_classifier",
        lambda *_: pytest.fail("a trial was written out"),
    )
    sample_df = encoded.withColumn("tuning_fold", F.pmod(F.hash("id"), F.lit(3)))
    assert (
        min(
            SearchResult.run(
                sample_df, [TreeParams(trees=5), TreeParams(trees=9, row_share=0.8)]
            ).means
        )
        > 0.6
    )


def test_single_pass_multi_model_scoring_matches_individual_scoring(encoded):
    small_scorer, large_scorer = (
        fit(encoded, TreeParams(num_trees)) for num_trees in (1, 4)
    )
    scored_df = score_models(
        encoded,
        {
            "one": FraudModel(None, [large_scorer]),
            "both": FraudModel(None, [small_scorer, large_scorer]),
        },
    )
    assert (
        scored_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    _, single_scores, averaged_scores = zip(
        *sorted(scored_df.select("id", "one", "both").collect())
    )
    assert list(single_scores) == scores(large_scorer, encoded)
    np.testing.assert_array_equal(
        averaged_scores, np.add(scores(small_scorer, encoded), single_scores) / 2
    )


def test_random_forest_batch_scoring_matches_mllib(encoded):
    scorer = fit_learner(
        encoded, RandomForestClassifier(numTrees=7, maxDepth=8, seed=1)
    )
    assert len(scorer.ensemble.trees) == 7
    np.testing.assert_allclose(
        scores(scorer, encoded),
        scores(Scorer(scorer.classifier), encoded),
        rtol=0,
        atol=1e-14,
    )


def test_deterministic_estimator_uses_fewer_partitions_with_same_result(
    encoded, monkeypatch
):
    monkeypatch.setattr("txnrisk.models.layout.ROWS_PER_PARTITION", 500)
    coalesced, explicit = (
        fit_learner(encoded, LogisticRegression(maxIter=5), partitions)
        for partitions in (None, 7)
    )
    assert (coalesced.applied["partitions"], explicit.applied["partitions"]) == (1, 7)
    np.testing.assert_allclose(
        scores(coalesced, encoded), scores(explicit, encoded), atol=1e-9
    )


def test_multi_level_aggregation_matches_single_partition_fit(encoded, monkeypatch):
    monkeypatch.setattr("txnrisk.models.tree_fit.FAN_IN", 2)
    params = TreeParams(2, max_leaves=8)
    assert scores(fit(encoded, params, 5), encoded) == scores(
        fit(encoded, params, 1), encoded
    )


def random_rows(size):
    rng = np.random.default_rng(3)
    numeric = rng.normal(size=(2, size))
    indicators = rng.integers(3, size=(1, size), dtype=np.uint8)
    labels = (numeric.sum(axis=0) > rng.normal(size=size)).astype(np.uint8)
    return EncodedRows(
        numeric,
        indicators,
        labels,
        np.arange(size, dtype=np.uint64),
        np.zeros(size, bool),
    )


def test_single_partition_fit_samples_rows_once_per_tree(monkeypatch):
    original_uniform = histograms._uniform
    iterations = []
    monkeypatch.setattr(
        histograms,
        "_uniform",
        lambda *args: iterations.append(args[-1]) or original_uniform(*args),
    )
    grower = TreeGrower(TreeParams(trees=3, row_share=0.5), 2000, 5)
    _, trees = tree_fit._fit_boosted_trees(
        tree_fit._SinglePartitionTrainingData([random_rows(2000)], grower),
        validated=False,
    )
    assert iterations == [-1, 0, 1, 2] and all(
        len(tree.splits) > 7 and 900 < tree.rows(1) < 1100 for tree in trees
    )


def test_merging_batches_into_one_block_preserves_histograms():
    rows = random_rows(500)
    grower = TreeGrower(TreeParams(), 20 * 500, 5).with_edges([rows])
    (block,) = grower.bundled([rows] * 20)
    merged, single = (
        grower.histograms(Tree(0), [1], blocks)[1]
        for blocks in ([block], grower.bundled([rows]))
    )
    np.testing.assert_array_equal(merged, 20 * single)


def test_cached_blocks_store_each_feature_once_and_produce_same_trees(spark):
    rng, size = np.random.default_rng(4), 40_000
    numeric = np.array(
        [rng.integers(cardinality, size=size) for cardinality in (200, *[2] * 12)],
        float,
    )
    indicators = np.array(
        [rng.integers(3, size=size), 3 + rng.integers(300, size=size)], np.uint16
    )
    risk = (
        numeric[0] / 50
        + numeric[1:5].sum(axis=0)
        + 2 * (indicators[0] == 1)
        + rng.normal(size=size)
    )
    rows = EncodedRows(
        numeric,
        indicators,
        (risk > 5).view(np.uint8),
        np.arange(size, dtype=np.uint64),
        np.zeros(size, bool),
    )
    batches = [
        EncodedRows(*(array[..., offset::2] for array in rows)) for offset in (0, 1)
    ]
    grower = TreeGrower(TreeParams(trees=2), size, 13 + 303)
    ship_package(spark)
    with closing(
        tree_fit._DistributedTrainingData(
            spark.sparkContext.parallelize(batches, 2), grower
        )
    ) as distributed:
        assert (
            distributed.blocks.map(lambda block: len(pickle.dumps(block))).sum()
            < 10 * size
        )
        _, trees = tree_fit._fit_boosted_trees(distributed, validated=False)
    assert len(trees[1].splits) > 20
    assert (
        trees
        == tree_fit._fit_boosted_trees(
            tree_fit._SinglePartitionTrainingData([rows], grower), validated=False
        )[1]
    )
