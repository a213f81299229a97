"""DuckDB SQL reference queries for the model selection jobs."""

from riskloom.plans.shared_sql import (
    HAS_VALID_SCORE,
    HAS_VALID_LABEL_AND_SCORE,
    metrics_sql,
)

FOLD_METRICS = f"""
SELECT * EXCLUDE (positives, negatives, true_positives, false_positives)
FROM ({metrics_sql("cv_scores", "num_leaves, max_depth, round_no, fold")})
"""

CV_CURVE = f"""
SELECT num_leaves, max_depth, round_no, metric, count(value)::INT AS folds,
    avg(value) AS mean_value, stddev_pop(value) AS std_value
FROM (
    SELECT *, unnest(['auc', 'f1', 'blended', 'error', 'log_loss']) AS metric,
        unnest([auc, f1, blended, error, log_loss]) AS value
    FROM ({FOLD_METRICS})
)
GROUP BY ALL
"""

EARLY_STOP = f"""
WITH curve AS (
    SELECT *, round(mean_value, 10) * if(metric = 'error', 1, -1) AS cost
    FROM ({CV_CURVE}) WHERE metric IN ('error', 'blended')
),
walked AS (
    SELECT *, (
        SELECT first(round_no ORDER BY cost, round_no) FROM curve AS seen
        WHERE seen.num_leaves = curve.num_leaves AND seen.max_depth = curve.max_depth
            AND seen.metric = curve.metric AND seen.round_no <= curve.round_no
            AND seen.cost IS NOT NULL
    ) AS best_round
    FROM curve
),
stop AS (
    SELECT DISTINCT ON (num_leaves, max_depth)
        num_leaves, max_depth, round_no AS stop_round, metric AS stalled_metric, best_round
    FROM walked WHERE round_no >= best_round + 10
    ORDER BY round_no, metric DESC
)
SELECT num_leaves, max_depth, stop_round, stalled_metric,
    coalesce(max(best_round), max(round_no)) AS kept_round
FROM curve LEFT JOIN stop USING (num_leaves, max_depth) GROUP BY ALL
"""

BEST_CONFIG = f"""
SELECT *, row_number() OVER (ORDER BY round(error, 10), num_leaves, max_depth)::INT AS position,
    position = 1 AS chosen
FROM (
    SELECT DISTINCT ON (num_leaves, max_depth)
        num_leaves, max_depth, round_no AS best_round, mean_value AS error
    FROM ({CV_CURVE}) JOIN ({EARLY_STOP}) USING (num_leaves, max_depth)
    WHERE metric = 'error' AND round_no <= kept_round
    ORDER BY round(mean_value, 10), round_no
)
"""

CUSTOM_METRIC = f"""
WITH per_fold AS (
    SELECT num_leaves, max_depth, round_no, 'res' AS metric, true AS higher_is_better,
        blended AS value
    FROM ({FOLD_METRICS})
    UNION ALL
    SELECT num_leaves, max_depth, round_no, 'brier', false, avg((score - label) ** 2)
    FROM cv_scores WHERE {HAS_VALID_LABEL_AND_SCORE} GROUP BY num_leaves, max_depth, round_no, fold
)
SELECT DISTINCT ON (num_leaves, max_depth, metric) num_leaves, max_depth, metric, higher_is_better,
    CASE WHEN mean_value IS NOT NULL THEN round_no END AS best_round, mean_value AS best_value
FROM (SELECT * EXCLUDE value, avg(value) AS mean_value FROM per_fold GROUP BY ALL)
ORDER BY round(mean_value, 10) * if(higher_is_better, -1, 1) NULLS LAST, round_no
"""

_LAST_ROUND = (
    "QUALIFY round_no = max(round_no) OVER (PARTITION BY num_leaves, max_depth)"
)

BEST_THRESHOLD = f"""
SELECT DISTINCT ON (num_leaves, max_depth) *
FROM (
    SELECT num_leaves, max_depth, round_no, score AS cutoff,
        2 * sum(label) OVER above / (count() OVER above + sum(label) OVER setting) AS f1,
        count() OVER above AS flagged,
        coalesce(2 * sum(label) FILTER (score >= 0.5) OVER setting
            / (count() FILTER (score >= 0.5) OVER setting + sum(label) OVER setting), 0)
            AS f1_at_half
    FROM (FROM cv_scores WHERE {HAS_VALID_LABEL_AND_SCORE} {_LAST_ROUND})
    WINDOW setting AS (PARTITION BY num_leaves, max_depth),
        above AS (PARTITION BY num_leaves, max_depth ORDER BY score DESC)
)
ORDER BY f1 DESC, cutoff DESC
"""

BLEND_MODEL_SCORES = f"""
SELECT uid, count()::INT AS models, avg(own) AS score, max(own) - min(own) AS spread,
    rank() OVER (ORDER BY round(avg(own), 10) DESC) AS position
FROM (
    SELECT uid, avg(score) AS own
    FROM (FROM cv_scores WHERE {HAS_VALID_SCORE} AND uid IS NOT NULL {_LAST_ROUND})
    GROUP BY uid, num_leaves, max_depth
)
GROUP BY uid
"""
