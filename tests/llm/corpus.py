"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.reshape import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    row row_key key node words lines size host kept score position target fingerprint spans value
    found rule count tile n_words whole coded
""".split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu vä wé xi yo zu".split()


def prose(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    )


EDGE_CASE_ROWS = [
    (1, prose(1), "a"),
    (1, prose(1), "a"),
    (1, prose(2), "a"),
    (2, None, "a"),
    (3, "", None),
    (4, " \t\r\n\x0b\x0c ", "b"),
    (None, prose(3), "b"),
    (None, None, None),
    (5, prose(4, 40_000), "é"),
    (6, "x" * 30_000, "b"),
    (7, "again " * 5_000, "b"),
    (8, "One", "b"),
    (
        9,
        "😀 no\u00a0break İ ÄB \x00 end\r\n😀 no\u00a0break İ ÄB \x00 end\r\n#1 <b>",
        "Z",
    ),
    (-10, prose(1), None),
]


def documents(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    if not rows:
        return documents(spark, EDGE_CASE_ROWS[:1]).limit(0)
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "with.dot"]
    }
    return df.withColumns({**extra_columns, "tags": F.create_map(F.lit("k"), F.lit(1))})


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_binary_array(texts: Iterable[str]) -> pa.LargeBinaryArray:
    return pa.array([text.encode() for text in texts], pa.large_binary())


def reference_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components
