from datetime import datetime

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_message,
    make_transaction,
    make_user,
    write_tables,
)
from txnrisk.operators import cleaning, encoding
from txnrisk.operators.encoding import Vocabulary
from txnrisk.operators.features import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    build_features,
)
from txnrisk.plans import features, features_sql, history, history_sql
from txnrisk.sources.csv_files import read_export
from txnrisk.sources.inputs import read_tables
from txnrisk.sources.scratch import stage
from txnrisk.sources.warehouse import VersionedTable, Warehouse

# User a is a fraudster, b has one transaction and c is missing from USERS. t3 and t4 have the same timestamp.
TRANSACTIONS = [
    make_transaction(
        "t1", "a", "2024-01-01 00:00:00", merchant_country="GBR", amount_usd=100
    ),
    make_transaction(
        "t2", "a", "2024-01-01 00:01:59.9", currency="EUR", type="TOPUP", amount_usd=0
    ),
    make_transaction(
        "t4",
        "a",
        "2024-01-01 00:02:30",
        currency="USD",
        merchant_country="GBR",
        amount_usd=51,
    ),
    make_transaction(
        "t3",
        "a",
        "2024-01-01 00:02:30",
        merchant_country="",
        type="ATM",
        amount_usd=250,
    ),
    make_transaction("t5", "b", "2024-01-02 12:00:00", type="ATM ", amount_usd=500),
    make_transaction(
        "t6",
        "c",
        "2024-01-03 00:00:00",
        currency="EUR",
        merchant_country="LTU",
        amount_usd=10,
    ),
    make_transaction(
        "t7",
        "c",
        "2024-01-03 06:00:00",
        currency="EUR",
        merchant_country="LTU",
        amount_usd=15,
    ),
]
USERS = [
    make_user("a", True, birth_year=1980, kyc=""),
    make_user(
        "b", birth_year=1990, has_email=False, created_date=datetime(2022, 12, 30, 12)
    ),
    make_user("idle", birth_year=1900, created_date=datetime(2000, 1, 1)),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("data"), transactions=TRANSACTIONS, users=USERS
    )


def column_values(rows, column):
    return [row[column] for row in sorted(rows, key=lambda row: row.id)]


def test_feature_table_matches_hand_computed_values(spark, data_dir, tmp_path):
    features_df = features.feature_table(spark, data_dir, str(tmp_path))
    rows = features_df.collect()
    assert column_values(rows, "currencies_used") == [1, 2, 2, 3, 1, 1, 1]
    assert column_values(rows, "merch_countries_used") == [1, 1, 2, 2, 0, 1, 1]
    assert column_values(rows, "time_since_last_transaction") == [0, 1, 0, 0, 0, 0, 360]
    assert column_values(rows, "txn_count") == [1, 2, 3, 4, 1, 1, 2]
    assert column_values(rows, "rolling_avg") == [
        100.0,
        50.0,
        116.67,
        100.25,
        500.0,
        10.0,
        12.5,
    ]
    assert column_values(rows, "rolling_sum") == [100, 100, 350, 401, 500, 10, 25]
    assert column_values(rows, "entry_method") == [
        "chip",
        None,
        "chip",
        "chip",
        None,
        "chip",
        "chip",
    ]
    assert column_values(rows, "merchant_country") == [
        "GBR",
        "0",
        "",
        "GBR",
        "0",
        "LTU",
        "LTU",
    ]
    assert column_values(rows, "is_fraudster") == [True] * 4 + [False, None, None]
    assert column_values(rows, "transaction_date")[4:] == [1.5, 2.0, 2.25]
    assert column_values(rows, "account_created_date") == [1.5] * 4 + [0.0, 1.5, 1.5]
    assert column_values(rows, "birth_year") == [1980.0] * 4 + [1990.0, 1980.0, 1980.0]
    assert column_values(rows, "failed_sign_in_attempts") == [None] * 7

    export_path = (
        Warehouse(spark, str(tmp_path)).versions("training_data_csv").latest().path
    )
    assert_same_rows(
        read_export(spark, export_path, features_df.schema).collect(), rows
    )


def test_entry_method_masking_can_be_disabled(spark, data_dir):
    cleaned_df = features.clean_transactions(spark, data_dir, mask_entry_method=False)
    assert cleaned_df.columns == list(cleaning.CLEAN_COLUMNS)
    assert set(column_values(cleaned_df.collect(), "entry_method")) == {"chip"}


def test_first_use_ranks_are_not_monotonic(spark, data_dir):
    rank_rows = history.first_seen_ordinal(spark, data_dir).collect()
    assert column_values(rank_rows, "currency_rank") == [1, 2, 1, 3, 1, 1, 1]
    assert column_values(rank_rows, "country_rank") == [1, None, 2, 1, None, 1, 1]
    assert column_values(rank_rows, "country_rank_filled") == [
        1.0,
        1.0,
        2.0,
        1.0,
        1.0,
        1.0,
        1.0,
    ]
    feature_rows = features.feature_table(
        spark, data_dir, first_use_ranks=True
    ).collect()
    assert column_values(feature_rows, "currencies_used") == column_values(
        rank_rows, "currency_rank"
    )
    assert column_values(feature_rows, "merch_countries_used") == column_values(
        rank_rows, "country_rank_filled"
    )


def test_same_as_previous_is_false_for_first_transaction(spark, data_dir):
    rows = history.same_as_previous(spark, data_dir).collect()
    assert column_values(rows, "previous_id") == [
        None,
        "t1",
        "t2",
        "t3",
        None,
        None,
        "t6",
    ]
    assert (
        column_values(rows, "same_currency")
        == column_values(rows, "same_country")
        == [False] * 6 + [True]
    )


def test_time_features_ignore_daylight_saving(spark, tmp_path):
    timestamps = [
        "2024-03-10 01:30:00",
        "2024-03-10 02:30:00",
        "2024-03-10 03:29:59.999999",
        "2024-11-03 02:30:00",
    ]
    data_dir = write_tables(
        tmp_path,
        transactions=[
            make_transaction(f"t{n}", "a", ts) for n, ts in enumerate(timestamps)
        ],
    )
    features_df = features.feature_table(spark, data_dir)
    assert column_values(features_df.collect(), "time_since_last_transaction")[:3] == [
        0,
        60,
        59,
    ]
    assert_matches_sql(features_df, data_dir, features_sql.TRAINING_TABLE)


@pytest.mark.parametrize("broadcast_bytes", [encoding.MAX_BROADCAST_BYTES, 0])
def test_vectors_contain_numeric_and_one_hot_features(
    spark, data_dir, as_if_large, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(encoding, "MAX_BROADCAST_BYTES", broadcast_bytes)
    features_df = stage(
        build_features(*read_tables(spark, data_dir, "transactions", "users"))
    )
    vocabulary = Vocabulary.learn(features_df.filter("user_id = 'a'"))
    feature_names = dict(vocabulary.input_names().collect())
    assert sorted(feature_names) == list(range(len(NUMERIC_COLUMNS) + vocabulary.width))
    assert {"kyc=", "kyc:null", "terms_version=2023-01-15", "currency:null"} < set(
        feature_names.values()
    )

    for row in vocabulary.with_vectors(features_df).collect():
        expected = {
            column: float(row[column]) for column in NUMERIC_COLUMNS if row[column]
        }
        for column in CATEGORICAL_COLUMNS:
            level = f"{column}={row[column]}"
            expected[level if level in feature_names.values() else f"{column}:null"] = (
                1.0
            )
        assert {
            feature_names[i]: value
            for i, value in enumerate(row.features.toArray())
            if value
        } == expected


def test_incremental_refresh_rewrites_only_affected_rows_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    feed = [
        make_message(1, "t3", "d", "2023-12-01"),
        make_message(2, "late", "a", "2024-01-01 00:02:00", currency="EUR"),
        make_message(3, "t6", "c", state=None),
    ]
    data_dir = write_tables(tmp_path, transactions=TRANSACTIONS, transaction_feed=feed)
    out_dir = str(tmp_path / "out")
    original_upsert = VersionedTable.upsert

    def fail_on_ledger_upsert(table, *args):
        if table.versions.folder.endswith("ledger"):
            raise InterruptedError
        return original_upsert(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "upsert", fail_on_ledger_upsert)
        history.incremental_history_features(spark, data_dir, out_dir)
    for _ in range(2):
        refreshed_df = history.incremental_history_features(spark, data_dir, out_dir)
        assert_matches_sql(
            refreshed_df, data_dir, history_sql.REFRESHED_HISTORY_FEATURES
        )
    written_df = spark.read.parquet(
        Warehouse(spark, out_dir).versions("history_features").latest().path
    )
    assert {row.id for row in written_df.collect()} == {"late", "t3", "t4"}
