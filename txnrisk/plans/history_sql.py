"""DuckDB SQL equivalents of the history jobs."""

from txnrisk.plans.loading_sql import MERGED_TRANSACTIONS

_HISTORY_WINDOW = "PARTITION BY user_id ORDER BY created_date, id"


def build_history_sql(transactions: str) -> str:
    return f"""
    SELECT id, user_id, created_date AS transaction_date,
           count(DISTINCT currency) OVER so_far AS currencies_used,
           count(DISTINCT merchant_country) OVER so_far AS merch_countries_used,
           coalesce(date_sub('minute', lag(created_date) OVER ({_HISTORY_WINDOW}), created_date), 0)
               AS time_since_last_transaction,
           count(*) OVER so_far AS txn_count,
           round_even((sum(amount_usd) OVER so_far)::DOUBLE / count(*) OVER so_far * 100, 0) / 100 AS rolling_avg,
           (sum(amount_usd) OVER so_far)::BIGINT AS rolling_sum
    FROM {transactions}
    WINDOW so_far AS ({_HISTORY_WINDOW} ROWS UNBOUNDED PRECEDING)
    """


HISTORY_FEATURES = build_history_sql("transactions")

USER_CATEGORIES = """
SELECT user_id, feature, category,
       row_number() OVER (PARTITION BY user_id, feature ORDER BY first_date, first_id) AS ordinal,
       first_id, first_date, uses
FROM (SELECT user_id, feature, category, first(id ORDER BY created_date, id) AS first_id,
             min(created_date) AS first_date, count(*) AS uses
      FROM transactions UNPIVOT (category FOR feature IN (currency, merchant_country))
      GROUP BY ALL)
"""

FIRST_USE_RANKS = f"""
WITH ranks AS ({USER_CATEGORIES})
SELECT t.id, t.user_id, c.ordinal AS currency_rank, m.ordinal AS country_rank,
       coalesce(m.ordinal, median(m.ordinal) OVER ())::DOUBLE AS country_rank_filled
FROM transactions t
LEFT JOIN ranks c ON c.user_id = t.user_id AND c.feature = 'currency' AND c.category = t.currency
LEFT JOIN ranks m ON m.user_id = t.user_id AND m.feature = 'merchant_country' AND m.category = t.merchant_country
"""

SAME_AS_PREVIOUS = f"""
SELECT id, user_id, lag(id) OVER history AS previous_id,
       previous_id IS NOT NULL AND currency IS NOT DISTINCT FROM lag(currency) OVER history AS same_currency,
       previous_id IS NOT NULL AND merchant_country IS NOT DISTINCT FROM lag(merchant_country) OVER history
           AS same_country
FROM transactions WINDOW history AS ({_HISTORY_WINDOW})
"""

USER_PROFILES = """
SELECT user_id, count(*) AS txn_count, sum(amount_usd)::BIGINT AS total_usd, avg(amount_usd) AS mean_usd,
       count(DISTINCT currency) AS currencies_used, count(DISTINCT merchant_country) AS merch_countries_used,
       min(t.created_date) AS first_date, max(t.created_date) AS last_date, is_fraudster,
       is_fraudster IS NOT NULL AND count(*) >= 2 AS trainable
FROM transactions t LEFT JOIN users u ON u.id = t.user_id
GROUP BY user_id, is_fraudster
"""

ZERO_AMOUNT_FOLLOWUPS = """
SELECT zero.id, zero.user_id, is_fraudster, later.id AS next_id, later.amount_usd AS next_amount_usd,
       date_sub('minute', zero.created_date, later.created_date) AS minutes_to_next
FROM transactions zero
LEFT JOIN users ON users.id = zero.user_id
LEFT JOIN (SELECT * FROM transactions WHERE amount_usd <> 0) later
     ON later.user_id = zero.user_id AND (later.created_date, later.id) > (zero.created_date, zero.id)
WHERE zero.amount_usd = 0
QUALIFY row_number() OVER (PARTITION BY zero.id ORDER BY later.created_date, later.id) = 1
"""

REFRESHED_HISTORY_FEATURES = f"""
WITH merged AS MATERIALIZED ({MERGED_TRANSACTIONS}),
touched AS (
    SELECT user_id FROM merged WHERE change_kind <> 'kept'
    UNION
    SELECT user_id FROM transactions WHERE id IN (SELECT id FROM merged WHERE change_kind = 'updated'))
SELECT *, user_id IN (SELECT user_id FROM touched) AS user_touched FROM ({build_history_sql("merged")})
"""
