"""DuckDB SQL fragments shared by the reference queries of several job modules."""

from __future__ import annotations

from collections.abc import Sequence

from riskloom.features.catalog import STANDARD_CATALOG
from riskloom.functions.aggregates import STATISTICS
from riskloom.sources.schemas import WEB_MEASURES

POOLED_LOGS = """
voice AS (FROM voice_train UNION ALL FROM voice_test),
sms AS (FROM sms_train UNION ALL FROM sms_test),
wa AS (FROM wa_train UNION ALL FROM wa_test),
contact AS (SELECT 'voice' AS log, * FROM voice UNION ALL BY NAME SELECT 'sms' AS log, * FROM sms)
"""

HAS_VALID_SCORE = "NOT isnan(score) AND score >= 0 AND score <= 1"
HAS_VALID_LABEL_AND_SCORE = f"label IN (0, 1) AND {HAS_VALID_SCORE}"
VALID_DATE = "regexp_full_match(date, '[0-9]{2}')"


def valid_time(column: str) -> str:
    return f"""(regexp_full_match({column}, '[0-9]{{8}}')
        AND {column}[3:4] < '24' AND {column}[5:6] < '60' AND {column}[7:8] < '60')"""


def to_seconds(column: str) -> str:
    return f"""CASE WHEN {valid_time(column)} THEN {column}[1:2]::BIGINT * 86400
        + {column}[3:4]::INT * 3600 + {column}[5:6]::INT * 60 + {column}[7:8]::INT END"""


CONTACT_DAY = f"CASE WHEN {valid_time('start_time')} THEN start_time[1:2]::INT END"
WEB_DAY = f"CASE WHEN {VALID_DATE} THEN date::INT END"


def unique_count(column: str) -> str:
    return f"count(DISTINCT {column}) + max(({column} IS NULL)::INT)"


def statistics_sql(
    column: str, prefix: str, statistics: Sequence[str] = STATISTICS
) -> str:
    expressions = {
        "std": f"stddev_samp({column})",
        "max": f"max({column})",
        "min": f"min({column})",
        "median": f"median({column}::DOUBLE)",
        "mean": f"avg({column})",
        "sum": f"coalesce(sum({column}), 0)::BIGINT",
    }
    return ", ".join(f"{expressions[name]} AS {prefix}_{name}" for name in statistics)


def contact_features_sql(log: str) -> str:
    """Return the SQL aggregate expressions for the standard voice or SMS features."""
    code_counts = [
        f"CASE WHEN count({column}) > 0 THEN count() FILTER ({column} = {code}) END "
        f"AS {block}_{code}"
        for block, codes in STANDARD_CATALOG.codes.items()
        if (column := block.removeprefix(f"{log}_")) != block
        for code in codes
    ]
    return f"""{unique_count("opp_num")} AS {log}_opp_num_unique_count,
        count(opp_num) AS {log}_opp_num_count,
        {unique_count("opp_head")} AS {log}_opp_head_unique_count, {", ".join(code_counts)}"""


WEB_FEATURE_COLUMNS = f"""
{unique_count("wa_name")} AS wa_name_unique_count, count(wa_name) AS wa_name_count,
{", ".join(statistics_sql(measure, f"wa_{measure}") for measure in WEB_MEASURES)}
"""


def metrics_sql(table: str, keys: str = "") -> str:
    """Return a query for the standard metrics per group, computing AUC from the rank sum of the positives."""
    key_prefix = f"{keys}," if keys else ""
    return f"""
    SELECT {key_prefix} count() AS n_rows,
        count() FILTER (label = 1) AS positives, count() FILTER (label = 0) AS negatives,
        count() FILTER (label = 1 AND score >= 0.5) AS true_positives,
        count() FILTER (label = 0 AND score >= 0.5) AS false_positives,
        (sum(mid_rank) FILTER (label = 1) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc,
        coalesce(2 * true_positives / nullif(true_positives + false_positives + positives, 0), 0)
            AS f1,
        0.6 * auc + 0.4 * f1 AS blended,
        avg(((score > 0.5)::INT <> label)::INT) AS error,
        avg(-ln(greatest(if(label = 1, score, 1 - score), 1e-15))) AS log_loss
    FROM (
        SELECT *, rank() OVER (PARTITION BY {key_prefix} true ORDER BY score)
            + (count() OVER (PARTITION BY {key_prefix} score) - 1) / 2 AS mid_rank
        FROM {table} WHERE {HAS_VALID_LABEL_AND_SCORE}
    )
    GROUP BY ({keys})"""
