import math

import numpy as np
import pytest

from tests.support import data_folder, query_pandas, query_rows, write_tables
from txnrisk.operators import sketches
from txnrisk.plans import estimates, history_sql, profiling_sql


@pytest.fixture(scope="module")
def data_dir():
    """A dataset large enough that the sketches must discard values and approximate."""
    return data_folder("sf0.1")


def test_quartiles_are_observed_values_within_rank_error(spark, data_dir):
    exact = query_pandas(
        data_dir,
        f"""SELECT amount_usd, birth_year, failed_sign_in_attempts, time_since_last_transaction, rolling_sum
            FROM ({history_sql.HISTORY_FEATURES}) h JOIN transactions USING (id)
            LEFT JOIN users u ON u.id = h.user_id""",
    )
    approx = estimates.approx_feature_quantiles(spark, data_dir).collect()
    assert {(row.feature, row.quartile) for row in approx} == {
        (name, q) for name in exact for q in (1, 2, 3)
    }
    for row in approx:
        values = exact[row.feature].dropna().to_numpy()
        quantile = row.quartile / 4
        assert row.value_count == len(values) and row.estimate in values
        assert (values < row.estimate).sum() <= (quantile + 0.001) * len(values) + 1
        assert (values <= row.estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_active_user_estimates_are_within_five_percent(spark, data_dir):
    query = f"""
        SELECT coalesce(month, 'all'), user_class, count(*), count(DISTINCT user_id)
        FROM (SELECT strftime(t.created_date, '%Y-%m') AS month, {profiling_sql.USER_CLASS} AS user_class, user_id
              FROM transactions t LEFT JOIN users u ON u.id = user_id)
        GROUP BY user_class, ROLLUP (month)"""
    exact = {row[:2]: row[2:] for row in query_rows(data_dir, query)}
    approx = {
        row[:2]: row[2:]
        for row in estimates.approx_active_users(spark, data_dir).collect()
    }
    assert approx.keys() == exact.keys()
    for key, (transaction_count, user_count) in exact.items():
        assert approx[key] == (
            transaction_count,
            pytest.approx(user_count, rel=0.05, abs=2),
        )


def test_top_amounts_include_frequent_and_exclude_rare_values(spark, data_dir):
    exact = dict(
        query_rows(
            data_dir, "SELECT amount_usd, count(*) FROM transactions GROUP BY ALL"
        )
    )
    total = sum(exact.values())
    approx = estimates.approx_top_amounts(spark, data_dir).collect()
    assert {row.amount_usd for row in approx} >= {
        amount for amount, count in exact.items() if count > 0.005 * total
    }
    for row in approx:
        assert row.all_transactions == total and exact[row.amount_usd] >= 0.003 * total
        assert abs(row.count_estimate - exact[row.amount_usd]) <= math.ceil(
            0.001 * total
        )


def test_finds_frequent_item_in_high_cardinality_column(spark):
    df = spark.range(0, 1_000_000, 1, 16).selectExpr(
        "if(id % 190 = 0, -1, id) AS amount"
    )
    ((amount, count, total),) = sketches.estimate_frequent_items(
        df, "amount", 0.004
    ).collect()
    assert (amount, total) == (-1, 1_000_000) and abs(count - 5264) <= 1000


def test_empty_tables_return_empty_estimates(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    assert estimates.approx_top_amounts(spark, data_dir).collect() == []
    quartiles = estimates.approx_feature_quantiles(spark, data_dir).collect()
    assert [(row.value_count, row.estimate) for row in quartiles] == [(0, None)] * 15
