"""DuckDB SQL equivalents of the incremental jobs, computed as a full refresh."""

from riskloom.plans.features_sql import WEB_FEATURES
from riskloom.plans.shared_sql import (
    CONTACT_DAY,
    POOLED_LOGS,
    WEB_DAY,
    statistics_sql,
    unique_count,
)

UPSERT_WEB_FEATURES = f"""
SELECT uid,
    CASE WHEN NOT EXISTS (FROM wa_train WHERE uid = merged.uid) THEN 'inserted'
        WHEN EXISTS (FROM wa_test WHERE uid = merged.uid) THEN 'updated'
        ELSE 'unchanged' END AS last_change,
    * EXCLUDE uid
FROM ({WEB_FEATURES}) merged
"""

BACKFILL_WEEKLY_FEATURES = f"""
WITH {POOLED_LOGS},
dated AS (
    FROM (
        SELECT uid, log, {CONTACT_DAY} AS day_no, opp_num AS party, NULL AS down_flow FROM contact
        UNION ALL SELECT uid, 'wa', {WEB_DAY}, wa_name, down_flow FROM wa
    ) WHERE uid IS NOT NULL AND day_no IS NOT NULL
),
cutoffs AS (SELECT unnest(range(7, greatest(max(day_no), 1) + 7, 7))::INT AS cutoff_day FROM dated),
per_log AS (
    SELECT cutoff_day, uid, log, {unique_count("party")} AS parties, count(party) AS n,
        {statistics_sql("down_flow", "flow", ["median", "sum"])}
    FROM dated JOIN cutoffs ON day_no <= cutoff_day
    GROUP BY ALL
)
SELECT cutoff_day, uid,
    max(parties) FILTER (log = 'voice') AS voice_opp_num_unique_count,
    max(n) FILTER (log = 'voice') AS voice_opp_num_count,
    max(parties) FILTER (log = 'sms') AS sms_opp_num_unique_count,
    max(n) FILTER (log = 'sms') AS sms_opp_num_count,
    max(parties) FILTER (log = 'wa') AS wa_name_unique_count,
    max(n) FILTER (log = 'wa') AS wa_name_count,
    max(flow_median) FILTER (log = 'wa') AS wa_down_flow_median,
    max(flow_sum) FILTER (log = 'wa') AS wa_down_flow_sum
FROM per_log GROUP BY ALL
"""
