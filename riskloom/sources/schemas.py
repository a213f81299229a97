"""Input table names and schemas."""

from __future__ import annotations

LOGS = ("voice", "sms", "wa")
CONTACT_LOGS = ("voice", "sms")
SPLITS = ("train", "test")

WEB_MEASURES = ("visit_cnt", "visit_dura", "up_flow", "down_flow")

# Columns of the source files, in TSV field order.
LABEL_COLUMNS = {"uid": "string", "label": "int"}
LOG_COLUMNS = {
    "voice": {
        "uid": "string",
        "opp_num": "string",
        "opp_head": "string",
        "opp_len": "int",
        "start_time": "string",
        "end_time": "string",
        "call_type": "int",
        "in_out": "int",
    },
    "sms": {
        "uid": "string",
        "opp_num": "string",
        "opp_head": "string",
        "opp_len": "int",
        "start_time": "string",
        "in_out": "int",
    },
    "wa": {
        "uid": "string",
        "wa_name": "string",
        "visit_cnt": "bigint",
        "visit_dura": "bigint",
        "up_flow": "bigint",
        "down_flow": "bigint",
        "wa_type": "int",
        "date": "string",
    },
}

LOG_TABLES = {f"{log}_{split}": LOG_COLUMNS[log] for log in LOGS for split in SPLITS}

# The seven source files that make up one input dataset.
SOURCE_TABLES = {"user_labels": LABEL_COLUMNS, **LOG_TABLES}

TABLES = {
    **SOURCE_TABLES,
    "raw_lines": {"line_id": "bigint", "source_file": "string", "raw_text": "string"},
    "past_scores": {"uid": "string", "label": "int", "score": "double"},
    "cv_scores": {
        "uid": "string",
        "num_leaves": "int",
        "max_depth": "int",
        "round_no": "int",
        "fold": "int",
        "label": "int",
        "score": "double",
    },
}


def get_schema(table: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(f"`{column}` {dtype}" for column, dtype in TABLES[table].items())
