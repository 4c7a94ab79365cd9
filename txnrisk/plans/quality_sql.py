"""DuckDB SQL equivalents of the data quality checks."""

from txnrisk.plans.quality import LINKS
from txnrisk.sources.layouts import LAYOUTS

SOURCE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{layout.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
           CASE WHEN {field.spark_type == "string"} THEN count(*) FILTER (cell::VARCHAR = '') END AS empty_count,
           CASE WHEN {field.spark_type == "string"} THEN max(length(cell::VARCHAR))::INTEGER END AS max_length
    FROM (SELECT "{field.name}" AS cell FROM {layout.name})
    """ for layout in LAYOUTS for field in layout.fields)

REFERENTIAL_INTEGRITY = " UNION ALL ".join(f"""
    SELECT '{fk_name}' AS link, count(*) AS row_count, count(*) - count(cell) AS null_rows,
           count(cell) FILTER (unmatched) AS unmatched_rows, count(DISTINCT cell) FILTER (unmatched) AS unmatched_values
    FROM (SELECT own.{column} AS cell,
                 NOT EXISTS (SELECT 1 FROM {ref_table} other WHERE other.{ref_column} = own.{column}) AS unmatched
          FROM {table} own)
    """ for fk_name, (table, column, ref_table, ref_column) in LINKS.items())

FRAUDSTER_RECONCILIATION = """
WITH suspects AS (SELECT user_id FROM fraudsters UNION SELECT id FROM users WHERE is_fraudster)
SELECT s.user_id,
       CASE WHEN u.id IS NULL THEN 'unknown_user' WHEN NOT u.is_fraudster THEN 'list_only'
            WHEN s.user_id IN (SELECT user_id FROM fraudsters) THEN 'agreed' ELSE 'flag_only' END AS status,
       (SELECT count(*) FROM transactions t WHERE t.user_id = s.user_id) AS txn_count,
       (SELECT coalesce(sum(amount_usd), 0)::BIGINT FROM transactions t WHERE t.user_id = s.user_id) AS total_usd
FROM suspects s LEFT JOIN users u ON u.id = s.user_id
"""

STATE_LEAKAGE = """
SELECT *,
       (SELECT nullif(corr((u.state = s.state)::INTEGER, u.is_fraudster::INTEGER), 'NaN') FROM users u) AS correlation
FROM (SELECT state, count(*) AS user_count, count(*) FILTER (is_fraudster) AS fraudster_count,
             avg(is_fraudster::INTEGER) AS fraud_rate
      FROM users GROUP BY state) s
"""

AMOUNT_COLLINEARITY = """
SELECT currency, exponent, is_crypto, count(*) AS txn_count,
       CASE WHEN count(DISTINCT amount) > 1 AND count(DISTINCT amount_usd) > 1 THEN corr(amount, amount_usd) END
           AS correlation
FROM transactions LEFT JOIN currency_details ON ccy = currency
GROUP BY currency, exponent, is_crypto
"""

STAGE_SHAPES = """
WITH sizes AS (
    SELECT is_fraudster, count(*) AS n, CASE WHEN is_fraudster IS NOT NULL AND n > 1 THEN n ELSE 0 END AS trainable
    FROM transactions LEFT JOIN users ON users.id = user_id GROUP BY user_id, is_fraudster
    UNION ALL
    SELECT false, 0, 0),
stages AS (
    SELECT stage, sum(size)::BIGINT AS row_count, coalesce(sum(size) FILTER (is_fraudster), 0)::BIGINT AS fraud_rows
    FROM (SELECT is_fraudster, unnest(['cleaned', 'features', 'unlabeled', 'dropped', 'train', 'test']) AS stage,
                 unnest([n, n, if(is_fraudster IS NULL, n, 0), if(is_fraudster IS NULL, 0, n - trainable),
                         trainable - (trainable + 2) // 5, (trainable + 2) // 5]) AS size
          FROM sizes)
    GROUP BY stage)
SELECT * FROM stages
UNION ALL
SELECT 'balanced', fraud_rows + least(fraud_rows, row_count - fraud_rows), fraud_rows FROM stages WHERE stage = 'train'
"""
