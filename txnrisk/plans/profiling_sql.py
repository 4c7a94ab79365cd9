"""DuckDB SQL equivalents of the profiling jobs."""

from txnrisk.plans.history_sql import HISTORY_FEATURES

_TRANSACTIONS_JOIN_USERS = "transactions t LEFT JOIN users u ON u.id = t.user_id"
_LABELED_HISTORY = f"SELECT h.*, is_fraudster FROM ({HISTORY_FEATURES}) h JOIN users ON users.id = h.user_id"
_FRAUD_RATE_AGGREGATES = """
count(*) AS user_count, count(*) FILTER (is_fraudster) AS fraudster_count, avg(is_fraudster::INTEGER) AS fraud_rate
"""

USER_CLASS = "CASE is_fraudster WHEN true THEN 'fraud' WHEN false THEN 'normal' ELSE 'unknown' END"

UNLABELED_SUMMARY = f"""
SELECT count(*) AS all_transactions, count(*) FILTER (u.id IS NULL) AS unlabeled_transactions,
       count(DISTINCT user_id) FILTER (u.id IS NULL) AS unlabeled_users,
       coalesce(sum(amount_usd) FILTER (u.id IS NULL), 0)::BIGINT AS unlabeled_usd
FROM {_TRANSACTIONS_JOIN_USERS}
"""

USER_CLASS_BALANCE = f"""
SELECT *, round_even(10000 * user_count / sum(user_count) OVER (), 0) / 100 AS pct
FROM (SELECT {USER_CLASS} AS user_class, count(DISTINCT user_id) AS user_count FROM {_TRANSACTIONS_JOIN_USERS} GROUP BY ALL)
"""

TRANSACTION_CLASS_BALANCE = f"""
SELECT *, round_even(10000 * txn_count / sum(txn_count) OVER (), 0) / 100 AS pct
FROM (SELECT is_fraudster, count(*) AS txn_count FROM {_TRANSACTIONS_JOIN_USERS} WHERE u.id IS NOT NULL GROUP BY ALL)
"""

FRAUD_RATE_BY_KYC = f"SELECT kyc, {_FRAUD_RATE_AGGREGATES} FROM users WHERE kyc IS NOT NULL GROUP BY kyc"

FRAUD_RATE_BY_SIGN_INS = f"""
SELECT failed_sign_in_attempts, {_FRAUD_RATE_AGGREGATES} FROM users WHERE failed_sign_in_attempts IS NOT NULL
GROUP BY failed_sign_in_attempts HAVING bool_or(is_fraudster)
"""

FRAUD_RATE_BY_POSITION = f"""
SELECT position_from, count(*) AS txn_count, count(DISTINCT user_id) AS user_count,
       count(*) FILTER (is_fraudster) AS fraud_count, avg(is_fraudster::INTEGER) AS fraud_rate
FROM (SELECT user_id, is_fraudster, (2 ** floor(log2(txn_count)))::BIGINT AS position_from FROM ({_LABELED_HISTORY}))
GROUP BY position_from
"""

VALUE_COUNTS_BY_CLASS = f"""
SELECT feature, is_fraudster, feature_value, count(*) AS txn_count
FROM ({_LABELED_HISTORY}) UNPIVOT (feature_value FOR feature IN (currencies_used, merch_countries_used))
GROUP BY feature, is_fraudster, feature_value
"""

DISTRIBUTION_BY_CLASS = f"""
SELECT feature, is_fraudster, count(*) AS value_count, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT 'birth_year' AS feature, is_fraudster, birth_year::BIGINT AS x FROM users WHERE birth_year IS NOT NULL
      UNION ALL
      SELECT 'time_since_last_transaction', is_fraudster, time_since_last_transaction FROM ({_LABELED_HISTORY}))
GROUP BY feature, is_fraudster
"""

TOP_FRAUD_COUNTRIES = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, merchant_country))::INTEGER AS place, merchant_country,
       count(*) AS fraud_count
FROM {_TRANSACTIONS_JOIN_USERS} WHERE is_fraudster AND merchant_country <> '0'
GROUP BY merchant_country QUALIFY place <= 6
"""

TOP_VALUES = f"""
SELECT feature, (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, feature_value))::INTEGER AS place,
       feature_value, count(*) AS txn_count
FROM (SELECT 'amount_usd' AS feature, amount_usd AS feature_value FROM transactions
      UNION ALL
      SELECT 'merch_countries_used', merch_countries_used FROM ({_LABELED_HISTORY}) WHERE NOT is_fraudster)
GROUP BY feature, feature_value QUALIFY place <= 10
"""
