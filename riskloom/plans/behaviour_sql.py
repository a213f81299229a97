"""DuckDB SQL reference queries for the behaviour jobs."""

from riskloom.plans.shared_sql import (
    CONTACT_DAY,
    POOLED_LOGS,
    WEB_DAY,
    WEB_FEATURE_COLUMNS,
    to_seconds,
    statistics_sql,
    unique_count,
    valid_time,
)

CALL_DURATION_PROFILE = f"""
WITH {POOLED_LOGS},
timed AS (
    SELECT uid, in_out, {to_seconds("end_time")} - {to_seconds("start_time")} AS difference,
        CASE WHEN difference >= 0 THEN difference END AS duration
    FROM voice WHERE uid IS NOT NULL
)
SELECT uid, in_out, count() AS calls, count(duration) AS timed_calls,
    {statistics_sql("duration", "duration")}
FROM timed GROUP BY uid, in_out
"""

CALL_GAP_PROFILE = f"""
WITH {POOLED_LOGS},
starts AS (
    SELECT uid, {to_seconds("start_time")} AS started FROM voice
    WHERE uid IS NOT NULL AND in_out = 0 AND {valid_time("start_time")}
),
gaps AS (
    SELECT uid, started - lag(started) OVER (PARTITION BY uid ORDER BY started) AS gap FROM starts
)
SELECT uid, count() AS calls, {statistics_sql("gap", "gap")} FROM gaps GROUP BY uid
"""

HOURLY_ACTIVITY_COUNTS = f"""
WITH {POOLED_LOGS},
users AS (
    SELECT uid, list({{'log': log, 'hh': start_time[3:4]::INT}}) AS events
    FROM contact WHERE uid IS NOT NULL AND {valid_time("start_time")} GROUP BY uid
),
hours AS (
    SELECT uid,
        [len([e FOR e IN events IF e.hh = h AND e.log = 'voice']) FOR h IN range(24)] AS calls,
        [len([e FOR e IN events IF e.hh = h AND e.log = 'sms']) FOR h IN range(24)] AS messages,
        [len([e FOR e IN events IF e.hh = h]) FOR h IN range(24)] AS together
    FROM users
)
SELECT uid, calls AS calls_by_hour, messages AS messages_by_hour,
    (list_position(together, list_max(together)) - 1)::INT AS peak_hour
FROM hours
"""

DAILY_ACTIVITY_PROFILE = f"""
WITH {POOLED_LOGS},
days AS (
    SELECT uid, day_no, count() AS n,
        day_no - row_number() OVER (PARTITION BY uid ORDER BY day_no) AS run
    FROM (SELECT uid, {CONTACT_DAY} AS day_no FROM contact UNION ALL SELECT uid, {WEB_DAY} FROM wa)
    WHERE uid IS NOT NULL AND day_no IS NOT NULL GROUP BY uid, day_no
)
SELECT uid, count()::INT AS active_days, min(day_no) AS first_day, max(day_no) AS last_day,
    max(streak)::INT AS longest_streak,
    max(n) AS daily_rows_max, avg(n) AS daily_rows_mean, stddev_samp(n) AS daily_rows_std
FROM (SELECT *, count() OVER (PARTITION BY uid, run) AS streak FROM days)
GROUP BY uid
"""

ROLLING_WEB_FEATURES = f"""
WITH {POOLED_LOGS},
dated AS (SELECT *, {WEB_DAY} AS visited FROM wa),
active AS (SELECT DISTINCT uid, visited AS day_no FROM dated)
SELECT active.uid, day_no,
    {unique_count("wa_name")} AS wa_name_unique_count, count(wa_name) AS wa_name_count,
    {statistics_sql("visit_cnt", "wa_visit_cnt", ["sum"])},
    {statistics_sql("up_flow", "wa_up_flow", ["sum"])},
    {statistics_sql("down_flow", "wa_down_flow", ["sum"])}
FROM active JOIN dated ON dated.uid = active.uid AND visited BETWEEN day_no - 6 AND day_no
GROUP BY ALL
"""

WEB_PROFILE_BY_TYPE = f"""
WITH {POOLED_LOGS}
SELECT uid, wa_type, {WEB_FEATURE_COLUMNS} FROM wa WHERE uid IS NOT NULL GROUP BY uid, wa_type
"""

CONTACT_OVERLAP = f"""
WITH {POOLED_LOGS},
pairs AS (
    SELECT uid, count() AS n, count(DISTINCT log) AS logs,
        count() FILTER (in_out = 0) AS sent, count() FILTER (in_out = 1) AS received
    FROM contact WHERE uid IS NOT NULL AND opp_num IS NOT NULL GROUP BY uid, opp_num
)
SELECT uid, count() AS contacts, count() FILTER (logs = 2) AS both_logs,
    count() FILTER (sent > 0 AND received > 0) AS two_way,
    count() FILTER (sent > 0 AND received = 0) AS outgoing_only,
    max(n) / sum(n) AS top_contact_share
FROM pairs GROUP BY uid
"""
