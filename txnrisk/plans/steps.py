"""Individual pipeline steps, each runnable as a standalone job over the full tables.

Use these to trace an unexpected training table value or action to the step that produced it. They call
the same operators as the full pipelines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import numbers, risk
from txnrisk.operators import (
    cleaning,
    frames,
    history,
    policy,
    sampling,
    score_log,
    validation,
)
from txnrisk.operators.features import (
    DATE_COLUMNS,
    MEDIAN_IMPUTED_COLUMNS,
    FeatureStatistics,
    build_features,
    fill_missing_country,
)
from txnrisk.operators.slicing import skew_join
from txnrisk.plans.evaluation import confusion_matrix
from txnrisk.plans.exports import HISTORY_ORDER
from txnrisk.plans.loading import ingest
from txnrisk.plans.profiling import WIDE_FEATURES
from txnrisk.sources.deliveries import read_delivered_lines
from txnrisk.sources.inputs import read_table, read_tables
from txnrisk.sources.layouts import TRANSACTIONS, USERS
from txnrisk.sources.scratch import stage_if_large
from txnrisk.sources.warehouse import Warehouse


def _raw(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "transactions", "users")


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.prepare_payments(read_table(spark, data_dir, "transactions"))


def _compute_history_measures(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    return history.add_history_features(_read_payments(spark, data_dir), names).select(
        "id", "user_id", *names
    )


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_scores = score_log.filter_valid_scores(
        read_table(spark, data_dir, "model_scores")
    )
    return valid_scores.select("model", "transaction_id", "score").distinct()


def csv_typed_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``ingest`` and return the transactions table, built only from files that are accepted in full."""
    warehouse = Warehouse(spark, out_dir)
    ingest(spark, data_dir, warehouse.folder, layouts=[TRANSACTIONS], show=False)
    return warehouse.table(TRANSACTIONS.name).read()


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp of each well-formed landed transaction and user record; null if missing or invalid."""
    lines = read_delivered_lines(spark, data_dir)
    return frames.union_all(
        validation.validate_records(lines, layout)
        .filter("well_formed")
        .select(*validation.FILE_KEY, "line_no", "record.created_date")
        for layout in (TRANSACTIONS, USERS)
    )


def join_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join transactions to users, keeping all columns."""
    transactions, users = _raw(spark, data_dir)
    renamed = transactions.withColumnsRenamed(cleaning.TRANSACTION_RENAMES)
    return skew_join(
        renamed, users.withColumnsRenamed(cleaning.USER_RENAMES), ["user_id"]
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, state and timestamp columns of transactions and users, renamed to avoid collisions."""
    return join_users(spark, data_dir).select(
        "id", *cleaning.TRANSACTION_RENAMES.values(), *cleaning.USER_RENAMES.values()
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop redundant and target-leaking columns from the joined rows, leaving the entry method unmasked."""
    return cleaning.clean_and_enrich(*_raw(spark, data_dir), mask=False)


def mask_entry_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's entry method, set to null unless a card was read."""
    return _read_payments(spark, data_dir).select("id", "type", "entry_method")


def fill_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's merchant country, with nulls replaced by a placeholder."""
    return fill_missing_country(_read_payments(spark, data_dir)).select(
        "id", "merchant_country"
    )


def days_since_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert both date columns to fractional days since their minimum values, before imputation."""
    transactions, users = _raw(spark, data_dir)
    statistics = FeatureStatistics.learn(
        cleaning.prepare_payments(transactions), cleaning.prepare_accounts(users)
    )
    return statistics.to_day_offsets(
        cleaning.clean_and_enrich(transactions, users)
    ).select("id", *DATE_COLUMNS)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's numeric user features, with nulls imputed using exact medians."""
    transactions, users = _raw(spark, data_dir)
    statistics = FeatureStatistics.learn(
        cleaning.prepare_payments(transactions), cleaning.prepare_accounts(users)
    )
    imputed = statistics.fill_numbers(
        statistics.to_day_offsets(cleaning.clean_and_enrich(transactions, users))
    )
    return imputed.select("id", *MEDIAN_IMPUTED_COLUMNS)


def select_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table without its high-cardinality categorical columns."""
    features = build_features(*_raw(spark, data_dir))
    return features.select(
        *frames.exclude_matching_names(features.columns, WIDE_FEATURES)
    )


def sort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all transactions by user and time, matching the export order."""
    return read_table(spark, data_dir, "transactions").orderBy(*HISTORY_ORDER)


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running transaction count per user."""
    return _compute_history_measures(spark, data_dir, "txn_count")


def running_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running distinct counts of currencies and merchant countries per user."""
    return _compute_history_measures(spark, data_dir, *history.DISTINCT_COUNTS)


def minutes_since_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of whole minutes since the user's previous transaction."""
    return _compute_history_measures(spark, data_dir, "time_since_last_transaction")


def expanding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative mean USD amount per user."""
    return _compute_history_measures(spark, data_dir, "rolling_avg")


def expanding_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative USD amount per user."""
    return _compute_history_measures(spark, data_dir, "rolling_sum")


def join_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its user's all-time usage counts for its currency and merchant country."""
    payments = _read_payments(spark, data_dir)
    names = {"currency": "currency_uses", "merchant_country": "country_uses"}
    usage_counts = stage_if_large(
        history.get_first_uses(payments, list(names)).drop("first_id", "first_date")
    )
    return history.join_first_use_measure(payments, usage_counts, "uses", names).select(
        "id", "user_id", *names.values()
    )


def user_txn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per user."""
    return history.aggregate_user_activity(_read_payments(spark, data_dir)).select(
        "user_id", "txn_count"
    )


def cast_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binary label of each transaction with a known user."""
    return cleaning.label_transactions(*_raw(spark, data_dir))


def split_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each transaction has a label."""
    return cleaning.clean_and_enrich(*_raw(spark, data_dir)).selectExpr(
        "id", "user_id", "is_fraudster IS NOT NULL AS is_labeled"
    )


def filter_by_class(
    spark: SparkSession, data_dir: str, fraud: bool = True
) -> DataFrame:
    """Filter the cleaned transactions to one class. Unlabelled transactions are always excluded."""
    return cleaning.clean_and_enrich(*_raw(spark, data_dir)).filter(
        F.col("is_fraudster") == fraud
    )


def drop_singleton_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled transactions, excluding users with only one transaction."""
    transactions, users = _raw(spark, data_dir)
    trainable = skew_join(
        transactions,
        sampling.get_trainable_users(transactions, users),
        ["user_id"],
        "inner",
    )
    return trainable.select("id", "user_id", "label")


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Assign each trainable transaction to the train or test split without building features."""
    transactions, users = _raw(spark, data_dir)
    split = sampling.split_within_users(transactions, users, seed=seed)
    trainable = skew_join(
        transactions,
        split.users.filter(sampling.is_trainable("label", "user_rows")),
        ["user_id"],
        "inner",
    )
    return trainable.select("id", "user_id", "label", split.name.alias("split"))


def union_all(
    spark: SparkSession, data_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Union all fraud transactions with an equally sized random sample of non-fraud transactions."""
    labeled = stage_if_large(cleaning.label_transactions(*_raw(spark, data_dir)))
    normal_sample = labeled.filter("label = 0").filter(
        sampling.undersample_normal_rows(labeled, seed).contains
    )
    return frames.union_all([labeled.filter("label = 1"), normal_sample])


def seeded_shuffle(
    spark: SparkSession, data_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Return each transaction's position in a reproducible random ordering."""
    shuffled = sampling.add_random_position(
        _read_payments(spark, data_dir), "shuffle", seed
    )
    return shuffled.selectExpr("id", "position AS shuffle_position")


def attach_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join live model scores to transactions on id, without relying on row order."""
    scores = score_log.pivot_scores_by_model(
        read_table(spark, data_dir, "model_scores"), [score_log.LIVE_MODEL]
    )
    return (
        _read_payments(spark, data_dir)
        .select("id", "user_id")
        .join(scores, "id", "left")
    )


def round_half_even(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Round each valid score half to even, the rounding mode used for all reported figures."""
    return _read_valid_scores(spark, data_dir).withColumn(
        "rounded", numbers.round_half_even(F.col("score"), places)
    )


def threshold_scores(
    spark: SparkSession, data_dir: str, threshold: float = risk.PREDICT_THRESHOLD
) -> DataFrame:
    """Add a binary prediction to each valid score."""
    return _read_valid_scores(spark, data_dir).withColumn(
        "prediction", risk.predict("score", threshold)
    )


def precision_recall(
    spark: SparkSession, data_dir: str, threshold: float = risk.PREDICT_THRESHOLD
) -> DataFrame:
    """Return each model's precision and recall for the fraud class."""
    return confusion_matrix(spark, data_dir, threshold).select(
        "model", "fraud_precision", "fraud_recall"
    )


def user_max_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum live model score per user."""
    live_scores = score_log.filter_valid_scores(
        read_table(spark, data_dir, "model_scores"), score_log.LIVE_MODEL
    )
    return policy.decide(live_scores).select("user_id", "max_score")


def action_tier(
    spark: SparkSession,
    data_dir: str,
    alert: float = risk.ALERT_THRESHOLD,
    lock: float = risk.LOCK_THRESHOLD,
) -> DataFrame:
    """Map each valid score to its action tier, without aggregating by user."""
    return _read_valid_scores(spark, data_dir).withColumn(
        "action", risk.action_tier("score", alert, lock)
    )
