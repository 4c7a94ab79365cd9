"""DuckDB SQL equivalents of the policy jobs."""

from txnrisk.plans.evaluation_sql import VALID_SCORES
from txnrisk.plans.profiling_sql import USER_CLASS

ACTION = "CASE WHEN max_score > 0.3 THEN 'LOCK' WHEN max_score > 0.15 THEN 'ALERT_AGENT' ELSE 'NOTHING' END"

LIVE_SCORES = f"SELECT * FROM ({VALID_SCORES}) WHERE model = 'live'"

USER_ACTIONS = f"""
SELECT user_id, count(*) AS scored_count, max(score) AS max_score, {ACTION} AS action
FROM ({LIVE_SCORES}) GROUP BY user_id
"""

ANSWERED_REQUESTS = f"""
SELECT DISTINCT request_id, r.user_id, a.user_id IS NOT NULL AS found, max_score, action
FROM action_requests r LEFT JOIN ({USER_ACTIONS}) a ON a.user_id = r.user_id
"""

ACTION_OUTCOMES = f"""
SELECT *, user_count / sum(user_count) OVER (PARTITION BY model, user_class) AS class_share
FROM (SELECT model, {USER_CLASS} AS user_class, {ACTION} AS action, count(*) AS user_count
      FROM (SELECT model, user_id, max(score) AS max_score FROM ({VALID_SCORES}) GROUP BY ALL)
      LEFT JOIN users ON id = user_id
      GROUP BY ALL)
"""

LOCK_IMPACT = f"""
SELECT user_id, is_fraudster,
       first(t.id ORDER BY t.created_date, t.id) FILTER (blocked) AS lock_id,
       min(t.created_date) FILTER (blocked) AS lock_date,
       count(*) FILTER (NOT blocked) AS passed_count,
       coalesce(sum(amount_usd) FILTER (NOT blocked), 0)::BIGINT AS passed_usd,
       count(*) FILTER (blocked) AS blocked_count, (sum(amount_usd) FILTER (blocked))::BIGINT AS blocked_usd
FROM (SELECT *, bool_or(id IN (SELECT transaction_id FROM ({LIVE_SCORES}) WHERE score > 0.3))
                    OVER (PARTITION BY user_id ORDER BY created_date, id) AS blocked
      FROM transactions) t
LEFT JOIN users ON users.id = user_id
GROUP BY user_id, is_fraudster HAVING bool_or(blocked)
"""
