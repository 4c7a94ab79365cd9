"""DuckDB reference queries for the expected final output of the transaction streams.

Streaming history features are identical to the batch features.
"""

from txnrisk.plans.features_sql import build_cleaned_sql
from txnrisk.plans.loading_sql import COMPLETE_MESSAGES, LATEST_MESSAGES

CLEANED_MESSAGES = build_cleaned_sql(f"({COMPLETE_MESSAGES})", key="message_id, t.id")

FEED_USER_PROFILES = f"""
SELECT user_id, count(*) AS txn_count, sum(amount_usd)::BIGINT AS total_usd,
       count(DISTINCT currency) AS currencies_used, count(DISTINCT merchant_country) AS merch_countries_used,
       max(created_date) AS last_date
FROM ({LATEST_MESSAGES}) GROUP BY user_id
"""
