"""Convert fitted trees to an MLlib model for standard persistence, and to arrays for scoring."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence

from pyspark.ml.classification import (
    ClassificationModel,
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession

from txnrisk.models.ensemble import Ensemble, Node
from txnrisk.models.histograms import TreeGrower, Tree
from txnrisk.sources import files
from txnrisk.sources.scratch import new_scratch_path, scratch_scope

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)
# Placeholder for a node's variance and sum of squares, which splits, scores and feature importances do not use.
_MISSING_STAT = float("nan")


def as_classifier(
    spark: SparkSession,
    grower: TreeGrower,
    trees: Sequence[Tree],
    inputs: Sequence[int] | None,
) -> GBTClassificationModel:
    """Write the trees in MLlib's model format and load them as a classifier.

    The model's features column is ``_inputs``, the feature vector sliced to the indices in ``inputs``.
    """
    params, inputs = grower.params, inputs or range(grower.width)
    tree_param_map = {
        "impurity": "variance",
        "maxDepth": params.depth,
        "maxBins": params.max_bins,
        "minInstancesPerNode": params.leaf_rows(grower.size),
        "seed": params.seed,
    }
    model_param_map = tree_param_map | {
        "maxIter": params.trees,
        "stepSize": float(params.step_size),
        "subsamplingRate": float(params.row_share),
        "featureSubsetStrategy": str(float(params.feature_share)),
        "featuresCol": "_inputs",
        "predictionCol": "_prediction",
    }
    model_metadata = _build_metadata_json(
        spark,
        "classification.GBTClassificationModel",
        model_param_map,
        len(inputs),
        numTrees=len(trees),
    )
    tree_metadata = _build_metadata_json(
        spark, "regression.DecisionTreeRegressionModel", tree_param_map, len(inputs)
    )
    tables = {
        "treesMetadata": (
            [(tree.number, tree_metadata, grower.step(tree)) for tree in trees],
            _TREES_SCHEMA,
        ),
        "data": (
            [
                (tree.number, node)
                for tree in trees
                for node in _nodes(grower, tree, inputs)
            ],
            _NODES_SCHEMA,
        ),
    }
    with scratch_scope(spark):
        model_path = new_scratch_path(spark, "trees")
        files.write_text(spark, f"{model_path}/metadata/part-00000", model_metadata)
        for name, (rows, schema) in tables.items():
            df = spark.createDataFrame(
                spark.sparkContext.parallelize(rows, 1), schema, verifySchema=False
            )
            df.write.parquet(f"{model_path}/{name}")
        return GBTClassificationModel.load(model_path)


def build_ensemble(grower: TreeGrower, trees: Sequence[Tree]) -> Ensemble:
    """Build an array-based ensemble directly from the fitted trees."""
    nodes = (
        Node(
            tree.number,
            node_id,
            left,
            right,
            feature_index,
            min(threshold, default=None),
            prediction * grower.step(tree),
        )
        for tree in trees
        for node_id, prediction, *_, left, right, (
            feature_index,
            threshold,
            _,
        ) in _nodes(grower, tree, range(grower.width))
    )
    return Ensemble.of(nodes, None, boosted=True)


def extract_forest_ensemble(
    spark: SparkSession, classifier: ClassificationModel, inputs: Sequence[int] | None
) -> Ensemble | None:
    """Return a random forest's trees as arrays, or None for other classifiers.

    The model is saved first because MLlib exposes tree nodes only in its model files.
    """
    if not isinstance(classifier, RandomForestClassificationModel):
        return None
    with scratch_scope(spark):
        model_path = new_scratch_path(spark, "forest")
        classifier.save(model_path)
        return read_ensemble(spark, classifier, model_path, inputs)


def read_ensemble(
    spark: SparkSession,
    classifier: ClassificationModel,
    model_path: str,
    inputs: Sequence[int] | None,
) -> Ensemble | None:
    """Read the trees of the classifier saved at ``model_path`` as arrays. Return None to fall back to MLlib scoring."""
    if isinstance(classifier, GBTClassificationModel):
        nodes, tree_weights = (
            _read_nodes(spark, model_path, "prediction"),
            classifier.treeWeights,
        )
        return Ensemble.of(
            (
                node._replace(value=node.value * tree_weights[node.tree])
                for node in nodes
            ),
            inputs,
            boosted=True,
        )
    if (
        isinstance(classifier, RandomForestClassificationModel)
        and classifier.numClasses == 2
    ):
        nodes = _read_nodes(
            spark,
            model_path,
            "try_divide(impurityStats[1], impurityStats[0] + impurityStats[1])",
        )
        # The fraud rate is null for a tree whose bootstrap sample was empty.
        if all(node.value is not None for node in nodes):
            return Ensemble.of(nodes, inputs, boosted=False)
    return None


def _read_nodes(spark: SparkSession, model_path: str, value_expr: str) -> list[Node]:
    saved_df = spark.read.schema(_NODES_SCHEMA).parquet(f"{model_path}/data")
    split_exprs = (
        "leftChild",
        "rightChild",
        "split.featureIndex",
        "get(split.leftCategoriesOrThreshold, 0)",
    )
    nodes_df = saved_df.select("treeID", "nodeData.*").selectExpr(
        "treeID", "id", *split_exprs, value_expr
    )
    return [Node(*row) for row in nodes_df.collect()]


def _build_metadata_json(
    spark: SparkSession,
    class_name: str,
    param_map: dict,
    num_features: int,
    **extra: int,
) -> str:
    header = {
        "class": f"org.apache.spark.ml.{class_name}",
        "uid": f"trees_{uuid.uuid4().hex}",
        "timestamp": 0,
    }
    body = {
        "sparkVersion": spark.version,
        "paramMap": param_map,
        "defaultParamMap": {},
        "numFeatures": num_features,
    }
    return json.dumps(header | body | extra)


def _nodes(grower: TreeGrower, tree: Tree, inputs: Sequence[int]) -> Iterator[tuple]:
    # A node's binary digits encode its path from the root, so sorting by them gives MLlib's depth-first ID order.
    node_ids = {
        node: node_id for node_id, node in enumerate(sorted(tree.totals, key=bin))
    }
    bin_offsets = grower.starts
    bin_to_feature = grower.cell_inputs
    for node, node_id in node_ids.items():
        totals = tree.totals[node]
        split_fields = (-1.0, -1, -1, (-1, [], -1))
        if split := tree.splits.get(node):
            feature_index = int(bin_to_feature[split.cell])
            threshold = (
                float(
                    grower.edges[feature_index][split.cell - bin_offsets[feature_index]]
                )
                if feature_index < len(grower.edges)
                else 0.5
            )
            split_fields = (
                split.gain,
                node_ids[2 * node],
                node_ids[2 * node + 1],
                (inputs.index(feature_index), [threshold], -1),
            )
        impurity_stats = [float(grower.weight(totals)), totals[2], _MISSING_STAT]
        yield node_id, grower.mean(totals), _MISSING_STAT, impurity_stats, tree.rows(
            node
        ), *split_fields
