"""DuckDB SQL reference queries for the preparation jobs that involve no randomness."""

from riskloom.features.catalog import STANDARD_FEATURES
from riskloom.plans.features_sql import SCORING_FEATURES, TRAIN_FEATURES, TRAINING_ROWS

CLASS_REPORT = """
SELECT label, row_number() OVER (ORDER BY count() DESC, label)::INT AS position,
    CASE label WHEN 0 THEN 'zero' WHEN 1 THEN 'one' END AS class_name,
    count() AS n_rows, count() / (SELECT count() FROM user_labels) AS share,
    printf('%.2f%%', floor(10000 * count() / sum(count()) OVER () + 0.5) / 100) AS percent_text
FROM user_labels WHERE label IS NOT NULL GROUP BY label
"""

BALANCE_WEIGHTS = """
SELECT uid, label, max(class_rows) OVER () / class_rows AS weight
FROM (
    SELECT *, count() OVER (PARTITION BY label) AS class_rows FROM user_labels WHERE label IN (0, 1)
)
"""

_BOTH_SPLITS = f"""
SELECT 'train' AS split, * FROM ({TRAIN_FEATURES})
UNION ALL BY NAME SELECT 'test' AS split, * FROM ({SCORING_FEATURES})
"""

_SPLIT_MEAN_IMPUTED = [
    f"coalesce({name}, avg({name}) OVER (PARTITION BY split)) AS {name}"
    for name in STANDARD_FEATURES
]

IMPUTE_MEAN = (
    f"SELECT split, uid, label, {', '.join(_SPLIT_MEAN_IMPUTED)} FROM ({_BOTH_SPLITS})"
)

_TRAIN_MEAN_IMPUTED = [
    f"coalesce({name}, avg({name}) FILTER (label IN (0, 1)) OVER ()) AS {name}"
    for name in STANDARD_FEATURES
]
_FEATURE_VECTOR = f"[{', '.join(STANDARD_FEATURES)}]::DOUBLE[]"

IMPUTE_FROM_TRAIN = f"""
SELECT uid, (list_count({_FEATURE_VECTOR}) - present)::INT AS filled_cells, {", ".join(STANDARD_FEATURES)}
FROM (
    SELECT split, uid, list_count({_FEATURE_VECTOR}) AS present, {", ".join(_TRAIN_MEAN_IMPUTED)}
    FROM ({_BOTH_SPLITS})
)
WHERE split = 'test'
"""

ENCODE_MISSING = f"""
SELECT uid, label, (len(point) - list_count(point))::INT AS missing_cells,
    [coalesce(x, -1e30) FOR x IN point] AS low_filled,
    [coalesce(x, 1e30) FOR x IN point] AS high_filled
FROM (SELECT uid, label, {_FEATURE_VECTOR} AS point FROM ({TRAINING_ROWS}))
"""
