"""K-means clustering of users by behaviour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.models.layout import laid_out, partition_count
from txnrisk.operators.sampling import SEED
from txnrisk.sources.scratch import stage

NUM_CLUSTERS = 8


def cluster_users(
    users_df: DataFrame,
    feature_cols: Sequence[str],
    num_clusters: int = NUM_CLUSTERS,
    num_partitions: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add each user's k-means ``cluster`` and the ``distance`` to its centroid.

    The features are ln(1 + x) of the non-negative ``feature_cols``, each standardised across all users.
    """
    users_df = stage(users_df)
    stat_exprs = (
        f"struct(avg(log1p({name})) AS mean, stddev_pop(log1p({name})) AS deviation, "
        f"min({name}) < max({name}) AS varies) AS {name}"
        for name in feature_cols
    )
    stats = users_df.selectExpr("count(*) AS users", *stat_exprs).first()
    if not any(stats[name].varies for name in feature_cols):
        return users_df.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    scaled_cols = (
        (
            (F.log1p(name) - stats[name].mean) / stats[name].deviation
            if stats[name].varies
            else F.lit(0.0)
        )
        for name in feature_cols
    )

    # The initial centroids are sampled by row position, so put the users in a deterministic order first.
    features_df = users_df.withColumn("point", F.array(*scaled_cols)).withColumn(
        "features", array_to_vector("point")
    )
    with laid_out(
        features_df, "user_id", partition_count(stats.users, num_partitions)
    ) as ordered_df:
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=0.005, predictionCol="cluster"
        ).fit(ordered_df)

    clustered_df = model.transform(features_df)
    centroid = F.array(*(F.avg(F.get("point", i)) for i in range(len(feature_cols))))
    centroids_df = clustered_df.groupBy("cluster").agg(centroid.alias("mean"))
    distance = F.expr(
        f"sqrt({' + '.join(f'pow(point[{i}] - mean[{i}], 2)' for i in range(len(feature_cols)))})"
    )
    # Safe to broadcast: one row per cluster.
    return clustered_df.join(F.broadcast(centroids_df), "cluster").select(
        *users_df.columns, "cluster", distance.alias("distance")
    )
