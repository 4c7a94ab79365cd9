import json
from itertools import combinations_with_replacement

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    data_folder,
    setting,
    query_pandas,
    query_rows,
    make_transaction,
    write_tables,
)
from txnrisk.operators.features import NUMERIC_COLUMNS
from txnrisk.plans import features_sql, segments, steps_sql


def numpy_correlations(data_dir):
    query = f"FROM ({features_sql.TRAINING_TABLE}) WHERE user_id IN ({features_sql.TRAINABLE_USERS})"
    rows = query_pandas(data_dir, query)
    variables = {name: rows[name].astype(float) for name in NUMERIC_COLUMNS}
    variables = {name: values - values.min() for name, values in variables.items()}
    for name in (
        "transaction_state",
        "entry_method",
        "type",
        "source",
        "kyc",
        "terms_version",
    ):
        variables[f"{name}:null"] = rows[name].isna()
        variables.update(
            {
                f"{name}={level}": rows[name] == level
                for level in set(rows[name].dropna())
            }
        )
    weights = 1 / rows.groupby("is_fraudster").id.transform("size")

    def pearson(x, y):
        if x.nunique() < 2 or y.nunique() < 2:
            return None
        covariance = np.cov(x, y, aweights=weights)
        return pytest.approx(
            covariance[0, 1] / np.sqrt(covariance[0, 0] * covariance[1, 1]), abs=1e-10
        )

    return {
        (a, b): pearson(variables[a], variables[b])
        for a, b in combinations_with_replacement(sorted(variables), 2)
    }


def test_clusters_are_compact_and_deterministic(spark):
    data_dir = data_folder("sf0.01")
    result = segments.user_clusters(spark, data_dir)
    rows = result.toPandas()
    assert dict(zip(rows.user_id, rows.txn_count)) == dict(
        query_rows(data_dir, steps_sql.USER_TRANSACTION_COUNTS)
    )
    points = np.log1p(rows[list(segments.BEHAVIOUR_FEATURES)].astype(float))
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(rows.cluster).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert set(centroids.index) <= set(range(8))
    np.testing.assert_allclose(
        rows.distance,
        distances[rows.index, centroids.index.get_indexer(rows.cluster)],
        atol=1e-9,
    )
    assert (rows.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert (rows.distance**2).mean() <= 1.3
    with setting(spark, "spark.sql.shuffle.partitions", "3"):
        assert_same_rows(
            segments.user_clusters(spark, data_dir).collect(), result.collect()
        )


def test_identical_users_form_one_cluster(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, transactions=[make_transaction(user_id, user_id) for user_id in "abc"]
    )
    assert {
        (row.cluster, row.distance)
        for row in segments.user_clusters(spark, data_dir).collect()
    } == {(0, 0.0)}


VALID_COUNTS = {
    "cleaned": (100, 10),
    "features": (100, 10),
    "unlabeled": (4, 0),
    "dropped": (1, 0),
    "train": (76, 8),
    "test": (19, 2),
    "balanced": (16, 8),
}
