"""DuckDB SQL reference queries for the audit jobs."""

from riskloom.features.catalog import STANDARD_FEATURES
from riskloom.plans.features_sql import SCORING_FEATURES, TRAIN_FEATURES, TRAINING_ROWS
from riskloom.plans.shared_sql import VALID_DATE, valid_time
from riskloom.sources.schemas import SOURCE_TABLES, WEB_MEASURES

_VALIDATION_RULES = {
    "label": "label IN (0, 1)",
    "start_time": valid_time("start_time"),
    "end_time": valid_time("end_time"),
    "date": VALID_DATE,
    **{measure: f"{measure} >= 0" for measure in WEB_MEASURES},
}

INPUT_QUALITY_REPORT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count() AS n_rows,
        count() - (SELECT count() FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
        count() - count({column}) AS null_values, count(DISTINCT {column}) AS distinct_values,
        count() FILTER (NOT ({_VALIDATION_RULES.get(column, "true")})) AS invalid_values
    FROM {table}""" for table, columns in SOURCE_TABLES.items() for column in columns)

_ALL_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{table}' AS source, * FROM {table} WHERE uid IS NOT NULL"
    for table in SOURCE_TABLES
)

LABEL_AUDIT = f"""
WITH users AS (
    SELECT uid, count() FILTER (source = 'user_labels') AS label_rows,
        count() - label_rows AS log_rows,
        count(DISTINCT label) FILTER (label IN (0, 1)) = 2 AS "conflict",
        label_rows > 1 AS repeated,
        count() FILTER (label IN (0, 1)) < label_rows AS bad_label,
        log_rows = 0 AS no_activity,
        label_rows = 0 AND bool_or(source LIKE '%train') AS unlabelled
    FROM ({_ALL_ROWS}) GROUP BY uid
)
SELECT uid, issue, label_rows, log_rows
FROM (UNPIVOT users ON COLUMNS(* EXCLUDE (uid, label_rows, log_rows)) INTO NAME issue VALUE applies)
WHERE applies
"""

USER_COVERAGE = f"""
WITH patterns AS (
    SELECT {", ".join(f"bool_or(source = '{table}') AS in_{table}" for table in SOURCE_TABLES)},
        count() FILTER (source <> 'user_labels') AS n
    FROM ({_ALL_ROWS}) GROUP BY uid
)
SELECT * EXCLUDE n, count() AS users, sum(n)::BIGINT AS log_rows,
    (in_voice_test OR in_sms_test) AND NOT in_wa_test AS unscored
FROM patterns GROUP BY ALL
"""

_FEATURE_NAMES = list(STANDARD_FEATURES)
_FEATURE_VALUES = f"[{', '.join(STANDARD_FEATURES)}]::DOUBLE[]"
_ALL_FEATURES = f"(SELECT unnest({_FEATURE_NAMES}) AS feature)"
_UNPIVOT_COLUMNS = (
    f"unnest({_FEATURE_NAMES}) AS feature, unnest({_FEATURE_VALUES}) AS value"
)

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT true AS train, {_UNPIVOT_COLUMNS} FROM ({TRAIN_FEATURES})
    UNION ALL SELECT false, {_UNPIVOT_COLUMNS} FROM ({SCORING_FEATURES})
),
shares AS (
    SELECT *,
        count(value) FILTER (train) OVER up_to
            / nullif(count(value) FILTER (train) OVER (PARTITION BY feature), 0)
        - count(value) FILTER (NOT train) OVER up_to
            / nullif(count(value) FILTER (NOT train) OVER (PARTITION BY feature), 0) AS gap
    FROM cells WINDOW up_to AS (PARTITION BY feature ORDER BY round(value, 6))
)
SELECT feature,
    avg((value IS NULL)::INT) FILTER (train) AS train_missing_share,
    avg((value IS NULL)::INT) FILTER (NOT train) AS test_missing_share,
    avg(value) FILTER (train) AS train_mean, avg(value) FILTER (NOT train) AS test_mean,
    max(abs(gap)) AS ks
FROM {_ALL_FEATURES} LEFT JOIN shares USING (feature) GROUP BY feature
"""

FEATURE_AUC = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY round(value, 6))
        + (count() OVER (PARTITION BY feature, round(value, 6)) - 1) / 2 AS mid_rank
    FROM (SELECT label, {_UNPIVOT_COLUMNS} FROM ({TRAINING_ROWS})) WHERE value IS NOT NULL
)
SELECT feature, count() FILTER (label = 1) AS positives, count() FILTER (label = 0) AS negatives,
    avg(value) FILTER (label = 1) AS positive_mean, avg(value) FILTER (label = 0) AS negative_mean,
    (sum(mid_rank) FILTER (label = 1) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM {_ALL_FEATURES} LEFT JOIN ranked USING (feature) GROUP BY feature
"""

INFORMATION_VALUE = f"""
WITH placed AS (
    SELECT feature, label, CASE WHEN value IS NOT NULL THEN
        10 * (rank() OVER (PARTITION BY feature ORDER BY round(value, 6) NULLS LAST) - 1)
        // count(value) OVER (PARTITION BY feature) END AS bin_no
    FROM (SELECT label, {_UNPIVOT_COLUMNS} FROM ({TRAINING_ROWS}))
),
shares AS (
    SELECT feature,
        (sum(label) + 0.5) / sum(sum(label) + 0.5) OVER (PARTITION BY feature) AS risky,
        (sum(1 - label) + 0.5) / sum(sum(1 - label) + 0.5) OVER (PARTITION BY feature) AS other
    FROM placed GROUP BY feature, bin_no
)
SELECT feature, count(risky)::INT AS n_bins,
    sum((risky - other) * ln(risky / other)) AS information_value
FROM {_ALL_FEATURES} LEFT JOIN shares USING (feature) GROUP BY feature
"""

FEATURE_CORRELATION = f"""
WITH pair AS (
    SELECT a, unnest(range(a + 1, {len(_FEATURE_NAMES) + 1})) AS b FROM range(1, {len(_FEATURE_NAMES)}) AS first(a)
),
cells AS (
    SELECT a, b, point[a] AS x, point[b] AS y
    FROM (
        SELECT {_FEATURE_VALUES} AS point, unnest((SELECT list(pair) FROM pair), recursive := true)
        FROM ({TRAINING_ROWS})
    )
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT {_FEATURE_NAMES}[a] AS feature_a, {_FEATURE_NAMES}[b] AS feature_b, count(x) AS n_rows,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pair LEFT JOIN cells USING (a, b) GROUP BY a, b
"""
