"""DuckDB SQL equivalents of the feature jobs."""

from riskloom.plans.shared_sql import (
    POOLED_LOGS,
    WEB_FEATURE_COLUMNS,
    contact_features_sql,
    unique_count,
)

VOICE_FEATURES = f"""
WITH {POOLED_LOGS}
SELECT uid, {contact_features_sql("voice")} FROM voice WHERE uid IS NOT NULL GROUP BY uid
"""

SMS_FEATURES = f"""
WITH {POOLED_LOGS}
SELECT uid, {contact_features_sql("sms")} FROM sms WHERE uid IS NOT NULL GROUP BY uid
"""

WEB_FEATURES = f"""
WITH {POOLED_LOGS}
SELECT uid, {WEB_FEATURE_COLUMNS} FROM wa WHERE uid IS NOT NULL GROUP BY uid
"""

SCORING_SPINE = "SELECT DISTINCT uid FROM wa_test"

_FEATURE_BLOCK_JOINS = f"""
LEFT JOIN ({VOICE_FEATURES}) USING (uid)
LEFT JOIN ({SMS_FEATURES}) USING (uid)
LEFT JOIN ({WEB_FEATURES}) USING (uid)
"""

TRAIN_FEATURES = f"SELECT * FROM user_labels {_FEATURE_BLOCK_JOINS}"

SCORING_FEATURES = f"SELECT * FROM ({SCORING_SPINE}) {_FEATURE_BLOCK_JOINS}"

TRAINING_ROWS = f"{TRAIN_FEATURES} WHERE label IN (0, 1)"


def _category_codes_sql(voice_table: str, sms_table: str) -> str:
    """Build SQL for one row per code occurrence; ``place`` is the feature block's sort order."""
    return f"""
    SELECT * FROM (
        SELECT uid, 'voice_opp_len' AS block, 4 AS place, opp_len AS code FROM {voice_table}
        UNION ALL SELECT uid, 'voice_call_type', 5, call_type FROM {voice_table}
        UNION ALL SELECT uid, 'voice_in_out', 6, in_out FROM {voice_table}
        UNION ALL SELECT uid, 'sms_opp_len', 10, opp_len FROM {sms_table}
        UNION ALL SELECT uid, 'sms_in_out', 11, in_out FROM {sms_table}
    ) WHERE uid IS NOT NULL AND code IS NOT NULL"""


def _catalog_sql(voice_table: str, sms_table: str) -> str:
    return f"""
    SELECT feature, block, code, row_number() OVER (ORDER BY place, code)::INT AS position
    FROM (
        SELECT DISTINCT block || '_' || code AS feature, place, block, code
        FROM ({_category_codes_sql(voice_table, sms_table)})
        UNION ALL BY NAME
        FROM (VALUES
            ('voice_opp_num_unique_count', 1), ('voice_opp_num_count', 2),
            ('voice_opp_head_unique_count', 3), ('sms_opp_num_unique_count', 7),
            ('sms_opp_num_count', 8), ('sms_opp_head_unique_count', 9),
            ('wa_name_unique_count', 12), ('wa_name_count', 13)
        ) AS fixed(feature, place)
        UNION ALL BY NAME
        SELECT 14 + i AS place,
            'wa_' || ['visit_cnt', 'visit_dura', 'up_flow', 'down_flow'][i // 6 + 1]
            || '_' || ['std', 'max', 'min', 'median', 'mean', 'sum'][i % 6 + 1] AS feature
        FROM range(24) AS statistic(i)
    )"""


# Compute every ``catalog`` feature for each row of ``users`` from the voice, sms and wa logs.
_FEATURE_VALUE_CTES = f"""
coded AS ({_category_codes_sql("voice", "sms")}),
per_log AS (
    SELECT uid, {unique_count("opp_num")} AS voice_opp_num_unique_count,
        count(opp_num) AS voice_opp_num_count,
        {unique_count("opp_head")} AS voice_opp_head_unique_count
    FROM voice GROUP BY uid
    UNION ALL BY NAME
    SELECT uid, {unique_count("opp_num")} AS sms_opp_num_unique_count,
        count(opp_num) AS sms_opp_num_count,
        {unique_count("opp_head")} AS sms_opp_head_unique_count
    FROM sms GROUP BY uid
    UNION ALL BY NAME
    SELECT uid, {WEB_FEATURE_COLUMNS} FROM wa GROUP BY uid
),
present AS (
    FROM (
        UNPIVOT (SELECT uid, COLUMNS(* EXCLUDE uid)::DOUBLE FROM per_log)
        ON COLUMNS(* EXCLUDE uid) INTO NAME feature VALUE value
    )
    UNION ALL SELECT uid, block || '_' || code, count() FROM coded GROUP BY ALL
),
wanted AS (SELECT *, unnest((SELECT list(catalog) FROM catalog), recursive := true) FROM users),
cells AS (
    SELECT wanted.* EXCLUDE (block, code),
        CASE WHEN used.uid IS NOT NULL THEN coalesce(value, 0) ELSE value END AS value
    FROM wanted
    LEFT JOIN present ON present.uid = wanted.uid AND present.feature = wanted.feature
    LEFT JOIN (SELECT DISTINCT uid, block FROM coded) used
        ON used.uid = wanted.uid AND used.block = wanted.block
)
"""

BUILD_FEATURE_TABLES = f"""
WITH {POOLED_LOGS},
catalog AS ({_catalog_sql("voice", "sms")}),
users AS (
    SELECT 'train' AS split, uid, label FROM user_labels
    UNION ALL SELECT 'test', uid, NULL FROM ({SCORING_SPINE})
),
{_FEATURE_VALUE_CTES}
SELECT * FROM cells
"""

NEW_BATCH_FEATURES = f"""
WITH voice AS (FROM voice_test), sms AS (FROM sms_test), wa AS (FROM wa_test),
catalog AS ({_catalog_sql("voice_train", "sms_train")}),
users AS ({SCORING_SPINE} WHERE uid IS NOT NULL),
{_FEATURE_VALUE_CTES}
SELECT * FROM cells
"""

READ_FEATURES = f"""
WITH {POOLED_LOGS},
catalog AS ({_catalog_sql("voice", "sms")}),
header AS (
    SELECT 'train' AS split, 'label' AS feature, 2 AS position
    UNION ALL SELECT 'train', feature, position + 2 FROM catalog
    UNION ALL SELECT 'test', feature, position + 1 FROM catalog
),
written AS (
    SELECT split, feature, value FROM ({BUILD_FEATURE_TABLES})
    UNION ALL SELECT 'train', 'label', label FROM user_labels
)
SELECT split, feature AS column_name, position, count(value) AS filled,
    count(written.split) - count(value) AS missing,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM header LEFT JOIN written USING (split, feature)
GROUP BY ALL
"""

FEATURE_CATALOG = f"""
WITH {POOLED_LOGS},
train AS (
    SELECT block, code, count() AS n FROM ({_category_codes_sql("voice_train", "sms_train")}) GROUP BY ALL
),
test AS (SELECT block, code, count() AS n FROM ({_category_codes_sql("voice_test", "sms_test")}) GROUP BY ALL)
SELECT feature, position,
    if(regexp_matches(feature, '_(std|median|mean)$'), 'double', 'bigint') AS data_type, code,
    CASE WHEN code IS NOT NULL THEN coalesce(train.n, 0) END AS train_rows,
    CASE WHEN code IS NOT NULL THEN coalesce(test.n, 0) END AS test_rows
FROM ({_catalog_sql("voice", "sms")})
LEFT JOIN train USING (block, code)
LEFT JOIN test USING (block, code)
"""

CATEGORY_COUNTS = f"""
WITH {POOLED_LOGS}
SELECT uid, block, code, count() AS n_rows,
    count() / sum(count()) OVER (PARTITION BY uid, block) AS share
FROM ({_category_codes_sql("voice", "sms")})
GROUP BY uid, block, code
"""

PIVOT_PREFIX_COUNTS = f"""
WITH {POOLED_LOGS},
used AS (FROM voice WHERE uid IS NOT NULL AND opp_head IS NOT NULL),
callers AS (
    SELECT uid, list(opp_head) AS own,
        (SELECT list(DISTINCT opp_head ORDER BY opp_head) FROM used) AS prefixes
    FROM used GROUP BY uid
)
SELECT uid, len(own) AS calls,
    [len([head FOR head IN own IF head = prefix]) FOR prefix IN prefixes] AS counts
FROM callers
"""
