"""DuckDB reference queries for the individual pipeline steps."""

from txnrisk.plans.evaluation_sql import ATTACHED_SCORES, CONFUSION_COUNTS, VALID_SCORES
from txnrisk.plans.features_sql import (
    CLEANED_TRANSACTIONS,
    CLEANED_WITH_DAY_OFFSETS,
    TRAINABLE_USERS,
    TRAINING_TABLE,
)
from txnrisk.plans.history_sql import HISTORY_FEATURES
from txnrisk.plans.loading_sql import (
    VALIDATED_TRANSACTIONS,
    VALIDATED_USERS,
    FILE_STATUSES,
)
from txnrisk.plans.policy_sql import ACTION, USER_ACTIONS
from txnrisk.sources.layouts import TRANSACTIONS

INGESTED_TRANSACTIONS = f"""
SELECT {', '.join(TRANSACTIONS.columns)}, batch_id
FROM ({VALIDATED_TRANSACTIONS}) JOIN ({FILE_STATUSES}) USING (batch_id, table_name) WHERE status = 'loaded'
"""

LANDED_TIMES = f"""
SELECT batch_id, table_name, line_no, created_date FROM ({VALIDATED_TRANSACTIONS}) WHERE len(fields) = 12
UNION ALL
SELECT batch_id, table_name, line_no, created_date FROM ({VALIDATED_USERS}) WHERE len(fields) = 11
"""

TRANSACTIONS_WITH_USERS = """
SELECT t.* RENAME (state AS transaction_state, created_date AS transaction_date),
       u.* EXCLUDE (id) RENAME (state AS user_state, created_date AS account_created_date)
FROM transactions t LEFT JOIN users u ON u.id = t.user_id
"""

RENAMED_COLUMNS = f"""
SELECT id, transaction_state, transaction_date, user_id, user_state, account_created_date
FROM ({TRANSACTIONS_WITH_USERS})
"""

USED_COLUMNS = f"SELECT * EXCLUDE (amount, merchant_category, user_state) FROM ({TRANSACTIONS_WITH_USERS})"
MASKED_ENTRY_METHODS = f"SELECT id, type, entry_method FROM ({CLEANED_TRANSACTIONS})"
FILLED_COUNTRIES = (
    "SELECT id, coalesce(merchant_country, '0') AS merchant_country FROM transactions"
)
DAY_OFFSETS = f"SELECT id, transaction_date, account_created_date FROM ({CLEANED_WITH_DAY_OFFSETS})"
FILLED_NUMBERS = f"""
SELECT id, has_email, account_created_date, birth_year, failed_sign_in_attempts FROM ({TRAINING_TABLE})
"""
NARROW_FEATURES = f"SELECT * EXCLUDE (currency, merchant_country, phone_country, country) FROM ({TRAINING_TABLE})"

SORTED_HISTORY = "SELECT * FROM transactions ORDER BY user_id, created_date, id"
RUNNING_COUNTS = f"SELECT id, user_id, txn_count FROM ({HISTORY_FEATURES})"
RUNNING_DISTINCT_COUNTS = f"SELECT id, user_id, currencies_used, merch_countries_used FROM ({HISTORY_FEATURES})"
MINUTES_SINCE_LAST = (
    f"SELECT id, user_id, time_since_last_transaction FROM ({HISTORY_FEATURES})"
)
RUNNING_MEANS = f"SELECT id, user_id, rolling_avg FROM ({HISTORY_FEATURES})"
RUNNING_SUMS = f"SELECT id, user_id, rolling_sum FROM ({HISTORY_FEATURES})"

VALUE_USAGE_COUNTS = """
SELECT id, user_id, count(*) OVER (PARTITION BY user_id, currency) AS currency_uses,
       nullif(count(merchant_country) OVER (PARTITION BY user_id, merchant_country), 0) AS country_uses
FROM transactions
"""

USER_TRANSACTION_COUNTS = (
    "SELECT user_id, count(*) AS txn_count FROM transactions GROUP BY user_id"
)
LABELS = "SELECT t.id, user_id, is_fraudster::INTEGER AS label FROM transactions t JOIN users ON users.id = user_id"
LABEL_PRESENCE = "SELECT id, user_id, user_id IN (SELECT id FROM users) AS is_labeled FROM transactions"
FRAUD_TRANSACTIONS = f"SELECT * FROM ({CLEANED_TRANSACTIONS}) WHERE is_fraudster"
TRAINABLE_TRANSACTIONS = (
    f"SELECT * FROM ({LABELS}) WHERE user_id IN ({TRAINABLE_USERS})"
)

TRANSACTION_LIVE_SCORES = f"SELECT id, user_id, live_score FROM ({ATTACHED_SCORES})"
ROUNDED_SCORES = f"""
SELECT model, transaction_id, score, round_even(score * 1000, 0) / 1000 AS rounded FROM ({VALID_SCORES})
"""
PREDICTIONS = f"SELECT model, transaction_id, score, (score > 0.5)::INTEGER AS prediction FROM ({VALID_SCORES})"
PRECISION_AND_RECALL = (
    f"SELECT model, fraud_precision, fraud_recall FROM ({CONFUSION_COUNTS})"
)
USER_MAX_SCORES = f"SELECT user_id, max_score FROM ({USER_ACTIONS})"

SCORE_ACTIONS = f"""
SELECT model, transaction_id, score, {ACTION} AS action FROM (SELECT *, score AS max_score FROM ({VALID_SCORES}))
"""
