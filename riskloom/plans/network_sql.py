"""DuckDB SQL reference queries for the network jobs."""

from riskloom.plans.shared_sql import POOLED_LOGS, statistics_sql

_KNOWN_LABELS_CTE = """
known AS (SELECT uid, max(label) AS known_label FROM user_labels WHERE label IN (0, 1) GROUP BY uid)
"""

_USER_LABEL_AGGREGATES = """
count(DISTINCT uid) AS users,
count(DISTINCT uid) FILTER (known_label IS NOT NULL) AS labelled_users,
count(DISTINCT uid) FILTER (known_label = 1) AS risky_users,
risky_users / nullif(labelled_users, 0) AS risky_share
"""

_EDGES_CTE = """
link AS (
    SELECT DISTINCT uid, opp_num FROM contact
    WHERE opp_len = 11 AND uid IS NOT NULL AND opp_num IS NOT NULL
)
"""

SITE_PROFILE = f"""
WITH {POOLED_LOGS}, {_KNOWN_LABELS_CTE}
SELECT wa_name, count() AS n_rows, {_USER_LABEL_AGGREGATES}, {statistics_sql("down_flow", "down_flow")}
FROM wa LEFT JOIN known USING (uid) WHERE wa_name IS NOT NULL GROUP BY wa_name
"""

NUMBER_PROFILE = f"""
WITH {POOLED_LOGS}, {_KNOWN_LABELS_CTE}
SELECT opp_num, count() FILTER (log = 'voice') AS calls, count() FILTER (log = 'sms') AS messages,
    {_USER_LABEL_AGGREGATES}
FROM contact LEFT JOIN known USING (uid) WHERE opp_num IS NOT NULL GROUP BY opp_num
"""

CONTACT_GROUPS = f"""
WITH RECURSIVE {POOLED_LOGS}, {_KNOWN_LABELS_CTE}, {_EDGES_CTE},
star AS (SELECT DISTINCT uid, min(uid) OVER (PARTITION BY opp_num) AS other FROM link),
edge AS (SELECT uid, other FROM star UNION SELECT other, uid FROM star),
reached(uid, origin) AS (
    SELECT uid, uid FROM edge GROUP BY uid HAVING uid <= min(other)
    UNION
    SELECT other, origin FROM reached JOIN edge USING (uid) WHERE other > origin
),
member AS (SELECT uid, min(origin) AS group_uid FROM reached GROUP BY uid)
SELECT uid, group_uid, count() OVER own_group AS group_users,
    count() FILTER (known_label = 1) OVER own_group AS risky_users
FROM member LEFT JOIN known USING (uid)
WINDOW own_group AS (PARTITION BY group_uid)
"""

CONTACT_RISK = f"""
WITH {POOLED_LOGS}, {_KNOWN_LABELS_CTE}, {_EDGES_CTE},
ties AS (
    SELECT uid, count(known_label) OVER company AS labelled,
        count(nullif(known_label, 0)) OVER company AS risky
    FROM link LEFT JOIN known USING (uid)
    WINDOW company AS (
        PARTITION BY opp_num ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
        EXCLUDE CURRENT ROW
    )
)
SELECT uid, count() AS contacts, count() FILTER (risky > 0) AS risky_contacts,
    sum(labelled)::BIGINT AS labelled_ties, sum(risky)::BIGINT AS risky_ties,
    risky_ties / nullif(labelled_ties, 0) AS risky_share
FROM ties GROUP BY uid
"""

_PROPAGATION_STEPS = [f"""step_{step + 1} AS MATERIALIZED (
        SELECT uid, links, known_label, coalesce(known_label, avg(number_risk)) AS risk
        FROM (
            SELECT *, avg(risk) OVER (PARTITION BY opp_num) AS number_risk
            FROM link JOIN step_{step} USING (uid)
        )
        GROUP BY uid, links, known_label
    )""" for step in range(10)]

RISK_PROPAGATION = f"""
WITH {POOLED_LOGS}, {_KNOWN_LABELS_CTE}, {_EDGES_CTE},
step_0 AS (
    SELECT uid, count() AS links, known_label,
        coalesce(known_label, avg(known_label) OVER (), 0) AS risk
    FROM link LEFT JOIN known USING (uid) GROUP BY uid, known_label
),
{", ".join(_PROPAGATION_STEPS)}
SELECT * FROM step_10
"""
