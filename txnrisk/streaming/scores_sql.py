"""DuckDB reference queries for the expected final output of the score streams."""

from txnrisk.plans.policy_sql import ACTION, LIVE_SCORES

CURRENT_ACTIONS = f"""
SELECT user_id, max(score) AS max_score, max(scored_at) AS last_scored_at, {ACTION} AS action
FROM ({LIVE_SCORES}) GROUP BY user_id
"""

OPEN_ALERTS = f"""
SELECT user_id, action, transaction_id, scored_at, score
FROM (SELECT *, unnest(['ALERT_AGENT', 'LOCK']) AS action, unnest([0.15, 0.3]::DOUBLE[]) AS threshold
      FROM ({LIVE_SCORES}))
WHERE score > threshold
QUALIFY row_number() OVER (PARTITION BY user_id, action ORDER BY scored_at, transaction_id) = 1
    AND (action = 'LOCK' OR score <= 0.3)
"""

DAILY_SCORES = """
SELECT model, scored_at::DATE AS score_day, count(*) AS row_count, count(*) - count(usable) AS unusable_count,
       avg(usable) AS mean_score, count(*) FILTER (usable > 0.15 AND usable <= 0.3) AS alert_count,
       count(*) FILTER (usable > 0.3) AS lock_count
FROM (SELECT DISTINCT model, transaction_id, scored_at, CASE WHEN score BETWEEN 0 AND 1 THEN score END AS usable
      FROM model_scores)
GROUP BY model, score_day
"""
