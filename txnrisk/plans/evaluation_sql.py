"""DuckDB reference queries for the expected results of the evaluation jobs."""

VALID_SCORES = """
SELECT DISTINCT model, transaction_id, user_id, scored_at, score FROM model_scores WHERE score BETWEEN 0 AND 1
"""

_LABELED_SCORES = f"(SELECT s.*, is_fraudster AS fraud FROM ({VALID_SCORES}) s JOIN users ON users.id = s.user_id)"

_CURVE = f"""
SELECT model, row_number() OVER downwards AS point_no, score AS threshold, frauds,
       (sum(frauds) OVER downwards)::BIGINT AS tp, (sum(normals) OVER downwards)::BIGINT AS fp,
       sum(frauds) OVER (PARTITION BY model) AS all_frauds, sum(normals) OVER (PARTITION BY model) AS all_normals
FROM (SELECT model, score, count(*) FILTER (fraud) AS frauds, count(*) FILTER (NOT fraud) AS normals
      FROM {_LABELED_SCORES} GROUP BY model, score)
WINDOW downwards AS (PARTITION BY model ORDER BY score DESC)
"""

CONFUSION_COUNTS = f"""
SELECT *, round_even(coalesce(tp / nullif(tp + fp, 0), 0) * 1000, 0) / 1000 AS fraud_precision,
       round_even(coalesce(tp / nullif(tp + fn, 0), 0) * 1000, 0) / 1000 AS fraud_recall
FROM (SELECT model, count(*) FILTER (fraud AND score > 0.5) AS tp, count(*) FILTER (fraud AND score <= 0.5) AS fn,
             count(*) FILTER (NOT fraud AND score > 0.5) AS fp, count(*) FILTER (NOT fraud AND score <= 0.5) AS tn
      FROM {_LABELED_SCORES} GROUP BY model)
"""

ROC_POINTS = f"""
WITH curve AS ({_CURVE})
SELECT model, point_no, threshold, tp, fp, tp / nullif(all_frauds, 0) AS tpr, fp / nullif(all_normals, 0) AS fpr
FROM (SELECT * FROM curve
      UNION ALL
      SELECT * REPLACE (0 AS point_no, NULL AS threshold, 0 AS tp, 0 AS fp) FROM curve WHERE point_no = 1)
"""

# ROC AUC via the rank-sum (Mann-Whitney U) formula, with ties assigned their average rank.
ROC_AREAS = f"""
SELECT model, count(*) FILTER (fraud) AS frauds, count(*) FILTER (NOT fraud) AS normals,
       (sum(by_score) FILTER (fraud) - frauds * (frauds + 1) / 2) / nullif(frauds * normals, 0) AS auc,
       (sum(by_flag) FILTER (fraud) - frauds * (frauds + 1) / 2) / nullif(frauds * normals, 0) AS prediction_auc
FROM (SELECT model, fraud, (rank() OVER scores + count(*) OVER scores) / 2 AS by_score,
             (rank() OVER flags + count(*) OVER flags) / 2 AS by_flag
      FROM {_LABELED_SCORES}
      WINDOW scores AS (PARTITION BY model ORDER BY score), flags AS (PARTITION BY model ORDER BY score > 0.5))
GROUP BY model
"""

PRECISION_RECALL_POINTS = f"""
WITH ends AS (SELECT model, min(score) AS lowest_fraud FROM {_LABELED_SCORES} WHERE fraud GROUP BY model)
SELECT model, point_no, threshold, tp / (tp + fp) AS fraud_precision, tp / all_frauds AS fraud_recall
FROM ({_CURVE}) JOIN ends USING (model) WHERE threshold >= lowest_fraud
UNION ALL
SELECT model, 0, NULL, 1, 0 FROM ends
"""

AVERAGE_PRECISION = f"""
SELECT model, count(*) AS row_count, count(*) FILTER (fraud) AS frauds, avg(share) FILTER (fraud) AS average_precision
FROM (SELECT model, fraud, avg(fraud::INTEGER) OVER (PARTITION BY model ORDER BY score DESC) AS share FROM {_LABELED_SCORES})
GROUP BY model
"""

RELIABILITY = f"""
SELECT model, 1 + floor(10 * score / (1 + 1e-8))::INTEGER AS bin, count(*) AS row_count, avg(score) AS mean_score,
       avg(fraud::INTEGER) AS fraud_share
FROM {_LABELED_SCORES} GROUP BY ALL
"""

SCORE_HISTOGRAM = f"""
SELECT model, bin, count(score) AS row_count
FROM (SELECT model, unnest(range(1, 11))::INTEGER AS bin FROM (SELECT DISTINCT model FROM {_LABELED_SCORES}))
LEFT JOIN (SELECT model, score, least(1 + floor(10 * score), 10)::INTEGER AS bin FROM {_LABELED_SCORES}) USING (model, bin)
GROUP BY model, bin
"""

SCORE_HISTOGRAM_BY_GROUP = f"""
WITH used AS {_LABELED_SCORES},
members AS (
    SELECT model, score, if(fraud, 'fraud', 'normal') AS score_group FROM used
    UNION ALL
    SELECT used.model, used.score, if((live.score > 0.5) = live.fraud, 'right', 'wrong')
    FROM used JOIN used live ON live.transaction_id = used.transaction_id AND live.model = 'live')
SELECT model, score_group,
       if(low = high, 1, least(1 + floor((score - low) / (high - low) * 50), 50))::INTEGER AS bin,
       low, high, count(*) AS row_count
FROM (SELECT *, min(score) OVER peers AS low, max(score) OVER peers AS high
      FROM members WINDOW peers AS (PARTITION BY model, score_group))
GROUP BY ALL
"""

THRESHOLD_SWEEP = f"""
SELECT model, threshold, count(*) FILTER (score > threshold) AS flagged,
       count(*) FILTER (fraud AND score <= threshold) AS missed_frauds,
       count(*) FILTER (NOT fraud AND score > threshold) AS false_locks
FROM (SELECT *, unnest([0.5, 0.3, 0.18]::DOUBLE[]) AS threshold FROM {_LABELED_SCORES})
GROUP BY model, threshold
"""

CHEAPEST_THRESHOLD = f"""
WITH used AS {_LABELED_SCORES},
costs AS (
    SELECT DISTINCT model, score AS best_threshold, count(*) FILTER (fraud) OVER upwards AS missed_frauds,
           count(*) FILTER (NOT fraud) OVER (PARTITION BY model) - count(*) FILTER (NOT fraud) OVER upwards
               AS false_locks
    FROM (SELECT model, score, fraud FROM used UNION ALL SELECT DISTINCT model, 0, NULL FROM used)
    WINDOW upwards AS (PARTITION BY model ORDER BY score))
SELECT model, rule_cost, best_threshold, 3 * missed_frauds + false_locks AS best_cost, missed_frauds, false_locks
FROM costs
JOIN (SELECT model, 3 * count(*) FILTER (fraud AND score <= 0.25) + count(*) FILTER (NOT fraud AND score > 0.25)
                 AS rule_cost
      FROM used GROUP BY model) USING (model)
QUALIFY row_number() OVER (PARTITION BY model ORDER BY best_cost, best_threshold DESC) = 1
"""

MISCLASSIFIED = f"""
SELECT model, transaction_id, s.user_id, score, if(fraud, 'missed_fraud', 'false_lock') AS error_kind,
       type, amount_usd, created_date
FROM {_LABELED_SCORES} s LEFT JOIN transactions ON id = transaction_id
WHERE fraud <> (score > 0.5)
"""

ATTACHED_SCORES = f"""
WITH usable AS ({VALID_SCORES})
SELECT t.id, t.user_id, amount_usd, is_fraudster,
       (SELECT score FROM usable WHERE transaction_id = t.id AND model = 'live') AS live_score,
       (SELECT score FROM usable WHERE transaction_id = t.id AND model = 'trial') AS trial_score,
       (SELECT score FROM usable WHERE transaction_id = t.id AND model = 'coarse') AS coarse_score
FROM transactions t LEFT JOIN users ON users.id = t.user_id
"""

SCALED_MARGINS = """
SELECT *, (margin - min(margin) OVER own) / nullif(max(margin) OVER own - min(margin) OVER own, 0) AS scaled
FROM (SELECT DISTINCT model, transaction_id, margin FROM model_scores WHERE isfinite(margin))
WINDOW own AS (PARTITION BY model)
"""
