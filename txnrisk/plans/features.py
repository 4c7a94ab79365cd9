"""Jobs that build the cleaned transactions table, the training table and its categorical encoding."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import cleaning, sampling
from txnrisk.operators.encoding import Vocabulary
from txnrisk.operators.features import (
    CATEGORICAL_COLUMNS,
    FeatureStatistics,
    build_features,
    fill_missing_country,
)
from txnrisk.operators.slicing import skew_join
from txnrisk.plans.loading import load_records
from txnrisk.session import run_concurrently
from txnrisk.sources.catalog import Catalog
from txnrisk.sources.csv_files import export_csv
from txnrisk.sources.deliveries import read_delivered_lines
from txnrisk.sources.inputs import read_tables
from txnrisk.sources.layouts import TRANSACTIONS, USERS
from txnrisk.sources.warehouse import Warehouse


def clean_transactions(
    spark: SparkSession, data_dir: str, mask_entry_method: bool = True
) -> DataFrame:
    """Enrich transactions with user attributes and labels, dropping columns that are redundant or leak the target."""
    return cleaning.clean_and_enrich(
        *read_tables(spark, data_dir, "transactions", "users"), mask_entry_method
    )


def publish_features(
    transactions: DataFrame,
    users: DataFrame,
    warehouse: Warehouse,
    mask: bool = True,
    first_use_ranks: bool = False,
) -> DataFrame:
    """Overwrite ``training_data`` and its CSV export. The feature statistics are committed as column metadata."""
    statistics = FeatureStatistics.learn(
        cleaning.prepare_payments(transactions), cleaning.prepare_accounts(users)
    )
    features = build_features(transactions, users, mask, first_use_ranks, statistics)
    annotated_df = features.withMetadata(
        "id", {"statistics": json.dumps(asdict(statistics))}
    )
    published_df = warehouse.publish("training_data", annotated_df).withMetadata(
        "id", {}
    )
    export_csv(published_df, warehouse.versions("training_data_csv"))
    return published_df


def read_features(warehouse: Warehouse) -> tuple[DataFrame, FeatureStatistics]:
    """Return the published ``training_data`` table and the medians and reference dates used to build it."""
    features = warehouse.table("training_data").read()
    statistics = FeatureStatistics(
        **json.loads(features.schema["id"].metadata["statistics"])
    )
    return features.withMetadata("id", {}), statistics


def load_transactions_and_users(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> list[DataFrame]:
    """Load the valid records from the raw transaction and user files, and quarantine the rest."""
    lines = read_delivered_lines(spark, data_dir)
    return run_concurrently(
        spark,
        lambda layout: load_records(lines, layout, warehouse),
        (TRANSACTIONS, USERS),
    )


def feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mask_entry_method: bool = True,
    first_use_ranks: bool = False,
    catalog_name: str | None = None,
) -> DataFrame:
    """Build the training table: cleaned transactions with history features, day offsets and imputed numeric values.

    Overwrites ``training_data`` and its export ``training_data_csv``. If ``first_use_ranks`` is set, the ranks
    from ``first_seen_ordinal`` replace the features for currencies and countries used so far. If ``catalog_name``
    is given, the table is registered under that name in the Spark catalog so that it can be queried with SQL.
    """
    transactions, users = read_tables(spark, data_dir, "transactions", "users")
    warehouse = Warehouse(spark, out_dir)
    features = publish_features(
        transactions, users, warehouse, mask_entry_method, first_use_ranks
    )
    if catalog_name:
        Catalog(spark, warehouse.folder).register(
            catalog_name, warehouse.versions("training_data").latest().path
        )
    return features


def features_from_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and publish the training table directly from the raw CSV files."""
    warehouse = Warehouse(spark, out_dir)
    return publish_features(
        *load_transactions_and_users(spark, data_dir, warehouse), warehouse
    )


def _fit_training_vocabulary(transactions: DataFrame, users: DataFrame) -> Vocabulary:
    accounts = cleaning.prepare_accounts(users).join(
        sampling.get_trainable_users(transactions, users), "user_id", "left_semi"
    )
    return Vocabulary.learn(
        fill_missing_country(
            skew_join(
                cleaning.prepare_payments(transactions), accounts, ["user_id"], "inner"
            )
        )
    )


def category_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and publish the one-hot vocabulary: every category level seen among users eligible for training."""
    vocabulary = _fit_training_vocabulary(
        *read_tables(spark, data_dir, "transactions", "users")
    )
    return Warehouse(spark, out_dir).publish("category_vocabulary", vocabulary.levels)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot index of each categorical feature for every transaction, labeled or not."""
    transactions, users = read_tables(spark, data_dir, "transactions", "users")
    vocabulary = _fit_training_vocabulary(transactions, users)
    indexed_df = vocabulary.with_indexes(
        fill_missing_country(cleaning.clean_and_enrich(transactions, users)).select(
            "id", *CATEGORICAL_COLUMNS
        )
    )
    return indexed_df.drop(*CATEGORICAL_COLUMNS).withColumn(
        "width", F.lit(vocabulary.width)
    )
