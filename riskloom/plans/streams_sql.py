"""DuckDB batch queries that reproduce the final results of the streaming jobs."""

from riskloom.plans.ingest_sql import INGEST_LOG_FILES
from riskloom.plans.shared_sql import (
    CONTACT_DAY,
    contact_features_sql,
    metrics_sql,
    statistics_sql,
)
from riskloom.sources.schemas import WEB_MEASURES

STREAM_INGEST_LINES = f"""
SELECT source_file, status, count() AS n_lines, min(line_id) AS first_line_id,
    max(line_id) AS last_line_id, count(DISTINCT uid) AS users
FROM ({INGEST_LOG_FILES}) GROUP BY ALL
"""

STREAM_VOICE_FEATURES = f"""
SELECT uid, {contact_features_sql("voice")} FROM voice_train WHERE uid IS NOT NULL GROUP BY uid
"""

_RUNNING = ("std", "max", "min", "mean", "sum")

STREAM_WEB_PROFILE = f"""
SELECT uid, count() AS n_rows,
    {", ".join(statistics_sql(measure, f"wa_{measure}", _RUNNING) for measure in WEB_MEASURES)}
FROM wa_train WHERE uid IS NOT NULL GROUP BY uid
"""

STREAM_DAILY_ACTIVITY = f"""
SELECT uid, day_no, count() FILTER (is_call) AS calls, count() FILTER (NOT is_call) AS messages,
    count(DISTINCT opp_num) AS contacts
FROM (
    SELECT uid, {CONTACT_DAY} AS day_no, opp_num, true AS is_call FROM voice_train
    UNION ALL SELECT uid, {CONTACT_DAY}, opp_num, false FROM sms_train
)
WHERE uid IS NOT NULL AND day_no IS NOT NULL GROUP BY ALL
"""

STREAM_NEW_USERS = """
SELECT uid FROM wa_test WHERE uid IS NOT NULL
EXCEPT SELECT uid FROM user_labels WHERE label IN (0, 1)
"""

STREAM_SCORE_METRICS = f"""
SELECT (SELECT count() FROM past_scores) - n_rows AS skipped, true_positives, false_positives,
    positives - true_positives AS false_negatives, negatives - false_positives AS true_negatives,
    f1, error, log_loss
FROM ({metrics_sql("past_scores")})
"""
