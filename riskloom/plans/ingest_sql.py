"""DuckDB SQL equivalents of the ingest jobs."""

from riskloom.plans.features_sql import BUILD_FEATURE_TABLES
from riskloom.plans.shared_sql import CONTACT_DAY, WEB_DAY
from riskloom.sources.lines import MISSING_TOKENS
from riskloom.sources.schemas import SOURCE_TABLES, LOGS, SPLITS


def _parsed_lines_sql(table: str) -> str:
    """Build SQL that parses each line of one source file into a status and typed columns."""
    column_exprs, cast_failure_checks = {}, []
    for position, (column, data_type) in enumerate(
        SOURCE_TABLES[table].items(), start=1
    ):
        column_exprs[column] = raw_field = f"texts[{position}]"
        if data_type != "string":
            column_exprs[
                column
            ] = f"""CASE WHEN regexp_full_match({raw_field}, '-?[0-9]+([.]0+)?')
                THEN try_cast(split_part({raw_field}, '.', 1) AS {data_type}) END"""
            cast_failure_checks.append(
                f"({raw_field} IS NOT NULL AND {column} IS NULL)"
            )
    return rf"""(
    WITH typed AS MATERIALIZED (
        SELECT *, {", ".join(f"{expr} AS {column}" for column, expr in column_exprs.items())}
        FROM (
            SELECT *, string_split(regexp_replace(raw_text, '\r$', ''), chr(9)) AS fields,
                [if(field IN {MISSING_TOKENS}, NULL, field) FOR field IN fields] AS texts
            FROM raw_lines WHERE source_file = '{table}'
        )
    )
    SELECT line_id, source_file,
        CASE WHEN fields = [''] THEN 'blank'
            WHEN len(fields) > {len(column_exprs)} THEN 'extra_fields'
            WHEN {" OR ".join(cast_failure_checks)} THEN 'bad_number'
            ELSE 'ok' END AS status,
        {", ".join(f"CASE WHEN status = 'ok' THEN {column} END AS {column}" for column in column_exprs)}
    FROM typed)"""


INGEST_LOG_FILES = f"""
SELECT line_id, source_file, 'unknown_file' AS status
FROM raw_lines WHERE source_file NOT IN {tuple(SOURCE_TABLES)}
UNION ALL BY NAME {" UNION ALL BY NAME ".join(map(_parsed_lines_sql, SOURCE_TABLES))}
"""

_VALID_LINE_CTES = [
    f"{name} AS (FROM {_parsed_lines_sql(name)} WHERE status = 'ok')"
    for name in SOURCE_TABLES
]

FEATURES_FROM_RAW_LINES = (
    f"WITH {', '.join(_VALID_LINE_CTES)} SELECT * FROM ({BUILD_FEATURE_TABLES})"
)

_DATED_LOG_QUERIES = [
    f"""SELECT '{log}' AS log_name, {WEB_DAY if log == "wa" else CONTACT_DAY} AS day_no,
        '{split}' AS side, uid FROM {log}_{split}""" for log in LOGS for split in SPLITS
]

UNION_LOGS = f"""
SELECT log_name, day_no, count() FILTER (side = 'train') AS train_rows,
    count() FILTER (side = 'test') AS test_rows, count(DISTINCT uid) AS users
FROM ({" UNION ALL ".join(_DATED_LOG_QUERIES)})
GROUP BY ALL
"""
