"""Isotonic calibration: a non-decreasing mapping from any model's score to the observed fraud rate."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.numbers import clamp


def fit_calibration(
    scores_df: DataFrame, score_col: str = "score"
) -> IsotonicRegressionModel | None:
    """Fit a least-squares isotonic regression on rows with a non-null ``label``, or return None if there are none.

    Rows are aggregated by score before fitting, so a very frequent score becomes a single weighted point.
    MLlib then fits score ranges in parallel and merges only their constant segments.
    """
    points_df = (
        scores_df.filter("label IS NOT NULL")
        .groupBy(F.col(score_col).alias("_score"))
        .agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    )
    model = IsotonicRegression(
        featuresCol="_score", weightCol="weight", predictionCol="_calibrated"
    ).fit(points_df)
    return model if len(model.boundaries) else None


def calibrate(
    scores_df: DataFrame,
    calibration: IsotonicRegressionModel,
    score_col: str,
    output_col: str,
) -> DataFrame:
    """Add the calibrated score as ``output_col``, linear between fitted points and constant outside their range."""
    calibrated_df = calibration.transform(
        scores_df.withColumn("_score", F.col(score_col))
    )
    return calibrated_df.withColumn(
        output_col, clamp(F.col("_calibrated"), 0.0, 1.0)
    ).drop("_score", "_calibrated")
