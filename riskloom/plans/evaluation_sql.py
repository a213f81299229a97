"""DuckDB SQL equivalents of the evaluation jobs."""

from riskloom.plans.shared_sql import (
    HAS_VALID_SCORE,
    HAS_VALID_LABEL_AND_SCORE,
    metrics_sql,
)

EVALUATE_SCORES = f"SELECT * EXCLUDE n_rows FROM ({metrics_sql('past_scores')})"

AUC_CONFIDENCE = f"""
WITH placed AS (
    SELECT label,
        (rank() OVER (ORDER BY score) + count() OVER (PARTITION BY score) / 2
            - rank() OVER (PARTITION BY label ORDER BY score)
            - count() OVER (PARTITION BY label, score) / 2)
        / nullif(count() OVER () - count() OVER (PARTITION BY label), 0) AS others_below
    FROM past_scores WHERE {HAS_VALID_LABEL_AND_SCORE}
)
SELECT count() FILTER (label = 1) AS positives, count() FILTER (label = 0) AS negatives,
    avg(others_below) FILTER (label = 1) AS auc,
    sqrt(var_samp(others_below) FILTER (label = 1) / positives
        + var_samp(others_below) FILTER (label = 0) / negatives) AS standard_error,
    if(standard_error >= 0, greatest(auc - 1.959963984540 * standard_error, 0), NULL) AS auc_low,
    if(standard_error >= 0, least(auc + 1.959963984540 * standard_error, 1), NULL) AS auc_high
FROM placed
"""

ROC_CURVE = f"""
SELECT DISTINCT score AS cutoff,
    count() FILTER (label = 1) OVER flagged AS true_positives,
    count() FILTER (label = 0) OVER flagged AS false_positives,
    true_positives / nullif(sum(label) OVER (), 0) AS recall,
    false_positives / nullif(sum(1 - label) OVER (), 0) AS false_positive_rate,
    true_positives / (true_positives + false_positives) AS precision_value
FROM past_scores WHERE {HAS_VALID_LABEL_AND_SCORE}
WINDOW flagged AS (ORDER BY score DESC)
"""

GAINS_BY_DECILE = f"""
WITH placed AS (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY score DESC) - 1) // count() OVER ())::INT AS decile
    FROM past_scores WHERE {HAS_VALID_LABEL_AND_SCORE}
)
SELECT decile, count() AS n_rows, sum(label)::BIGINT AS positives, min(score) AS min_score,
    avg(score) AS mean_score, avg(label) AS positive_rate,
    avg(label) / (SELECT nullif(avg(label), 0) FROM placed) AS lift,
    sum(sum(label)) OVER (ORDER BY decile) / nullif(sum(sum(label)) OVER (), 0) AS captured_share
FROM placed GROUP BY decile
"""

WRITE_RANKED = f"""
SELECT row_number() OVER (ORDER BY score DESC, uid NULLS FIRST) AS position, uid, score,
    (score >= 0.5)::INT AS label
FROM past_scores WHERE {HAS_VALID_SCORE}
"""

TOP_RISK_USERS = f"""
SELECT row_number() OVER (ORDER BY score DESC, uid)::INT AS position, uid, score
FROM (
    SELECT uid, max(score) AS score FROM past_scores
    WHERE {HAS_VALID_SCORE} AND uid IS NOT NULL GROUP BY uid
)
QUALIFY position <= 100
"""
