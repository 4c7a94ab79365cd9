"""DuckDB SQL equivalents of the feature jobs."""

from txnrisk.operators.features import CATEGORICAL_COLUMNS
from txnrisk.plans.history_sql import build_history_sql
from txnrisk.plans.loading_sql import ACCEPTED_TRANSACTIONS, ACCEPTED_USERS


def build_cleaned_sql(
    transactions: str, users: str = "users", key: str = "t.id"
) -> str:
    return f"""
    SELECT {key}, currency, t.state AS transaction_state, t.created_date AS transaction_date, merchant_country,
           CASE WHEN type IN ('CARD_PAYMENT', 'ATM') THEN entry_method END AS entry_method,
           user_id, type, source, amount_usd, has_email, phone_country, is_fraudster, terms_version,
           u.created_date AS account_created_date, country, birth_year, kyc, failed_sign_in_attempts
    FROM {transactions} t LEFT JOIN {users} u ON u.id = t.user_id
    """


def _build_day_offsets_sql(transactions: str, users: str) -> str:
    offset_exprs = (
        f"(epoch_us({name}) - min(epoch_us({name})) OVER ()) / 86400e6 AS {name}"
        for name in ("transaction_date", "account_created_date")
    )
    return f"SELECT * REPLACE ({', '.join(offset_exprs)}) FROM ({build_cleaned_sql(transactions, users)})"


def _build_features_sql(transactions: str, users: str) -> str:
    impute_exprs = (
        f"coalesce({name}::DOUBLE, median({name}::DOUBLE) OVER ()) AS {name}"
        for name in (
            "has_email",
            "account_created_date",
            "birth_year",
            "failed_sign_in_attempts",
        )
    )
    return f"""
    SELECT * REPLACE (coalesce(merchant_country, '0') AS merchant_country, {', '.join(impute_exprs)})
    FROM ({_build_day_offsets_sql(transactions, users)})
    JOIN (SELECT * EXCLUDE (user_id, transaction_date) FROM ({build_history_sql(transactions)})) USING (id)
    """


CLEANED_TRANSACTIONS = build_cleaned_sql("transactions")
CLEANED_WITH_DAY_OFFSETS = _build_day_offsets_sql("transactions", "users")
TRAINING_TABLE = _build_features_sql("transactions", "users")

TRAINING_TABLE_FROM_CSV = f"""
WITH landed_transactions AS MATERIALIZED ({ACCEPTED_TRANSACTIONS}), landed_users AS MATERIALIZED ({ACCEPTED_USERS})
{_build_features_sql("landed_transactions", "landed_users")}
"""

TRAINABLE_USERS = """
SELECT user_id FROM transactions WHERE user_id IN (SELECT id FROM users) GROUP BY user_id HAVING count(*) >= 2
"""

_CATEGORIES = f"""
SELECT id, user_id, unnest({list(CATEGORICAL_COLUMNS)}) AS feature, unnest([{', '.join(CATEGORICAL_COLUMNS)}]) AS category
FROM (SELECT * REPLACE (coalesce(merchant_country, '0') AS merchant_country, terms_version::VARCHAR AS terms_version)
      FROM ({CLEANED_TRANSACTIONS}))
"""

VOCABULARY = f"""
SELECT (row_number() OVER (ORDER BY list_position({list(CATEGORICAL_COLUMNS)}, feature), category NULLS LAST) - 1)::INTEGER
           AS column_index,
       feature, category, sum(uses)::BIGINT AS row_count
FROM (SELECT feature, category, 1 AS uses FROM ({_CATEGORIES}) WHERE user_id IN ({TRAINABLE_USERS})
      UNION ALL
      SELECT unnest({list(CATEGORICAL_COLUMNS)}), NULL, 0)
GROUP BY feature, category
"""

_INDEXES = ", ".join(
    f"max(indicator) FILTER (feature = '{name}') AS {name}_index"
    for name in CATEGORICAL_COLUMNS
)

INDICATOR_INDEXES = f"""
WITH levels AS MATERIALIZED ({VOCABULARY})
SELECT id, {_INDEXES}, (SELECT count(*) FROM levels)::INTEGER AS width
FROM (SELECT id, c.feature, coalesce(known.column_index, other.column_index) AS indicator
      FROM ({_CATEGORIES}) c
      LEFT JOIN levels known ON known.feature = c.feature AND known.category = c.category
      JOIN levels other ON other.feature = c.feature AND other.category IS NULL)
GROUP BY id
"""
