"""Feature column names and ordering.

Most features are fixed. The rest count a user's rows per categorical code, such as a call type, so
the feature list depends on the data and must be saved with every model trained on it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.aggregates import FRACTIONAL_STATISTICS, STATISTICS
from riskloom.functions.values import all_not_null, quoted
from riskloom.operators.reshape import collect_pivot_values, union_all
from riskloom.sources.folders import Folder
from riskloom.sources.schemas import CONTACT_LOGS, LOGS, WEB_MEASURES

CATALOG_FILE = "catalog.json"

# Categorical columns to count by code. Each produces a block of features named LOG_COLUMN_CODE.
CODE_COLUMNS = {
    "voice": ("opp_len", "call_type", "in_out"),
    "sms": ("opp_len", "in_out"),
}

_BLOCKS = [
    f"{log}_{column}" for log, columns in CODE_COLUMNS.items() for column in columns
]
_CODE_FEATURE_PATTERN = re.compile(f"({'|'.join(_BLOCKS)})_(-?[0-9]+)")


class Feature(NamedTuple):
    name: str
    data_type: str = "bigint"
    block: str | None = None
    code: int | None = None


def explode_codes(logs: Mapping[str, DataFrame], *extra_columns: str) -> DataFrame:
    """Unpivot the code columns of each call and SMS into rows of ``uid``, ``block``, ``code``."""

    def unpivot_log(log: str) -> DataFrame:
        block_columns = [
            F.col(column).alias(f"{log}_{column}") for column in CODE_COLUMNS[log]
        ]
        return logs[log].unpivot(
            ["uid", *extra_columns], block_columns, "block", "code"
        )

    codes_df = union_all(unpivot_log(log) for log in CONTACT_LOGS if log in logs)
    return codes_df.filter(all_not_null("uid", "code"))


@dataclass(frozen=True)
class Catalog:
    """A feature list defined by each block's codes, in ascending order."""

    codes: Mapping[str, Sequence[int]]

    @classmethod
    def of(cls, block_codes: Iterable[Sequence]) -> Catalog:
        """Build a catalog from (block, code) pairs."""
        codes: dict[str, list[int]] = {}
        for block, code in sorted(block_codes):
            codes.setdefault(block, []).append(code)
        return cls(codes)

    @classmethod
    def from_names(cls, names: Iterable[str]) -> Catalog:
        """Infer a catalog from a table's column names or a model's input names."""
        matches = filter(None, map(_CODE_FEATURE_PATTERN.fullmatch, names))
        return cls.of((match[1], int(match[2])) for match in matches)

    @classmethod
    def discover(cls, logs: Mapping[str, DataFrame]) -> Catalog:
        """Build a catalog from the distinct codes in the logs, ignoring rows with a null uid."""
        return cls.of(collect_pivot_values(explode_codes(logs).select("block", "code")))

    @classmethod
    def load(cls, folder: Folder) -> Catalog:
        return cls(folder.read_json(CATALOG_FILE)["codes"])

    def save(self, folder: Folder) -> None:
        folder.write_json(CATALOG_FILE, {"codes": self.codes, "features": self.names()})

    def features(self, logs: Sequence[str] = LOGS) -> list[Feature]:
        return [feature for log in logs for feature in self._features_of(log)]

    def names(self, logs: Sequence[str] = LOGS) -> list[str]:
        return [feature.name for feature in self.features(logs)]

    def conform(self, df: DataFrame, logs: Sequence[str] = LOGS) -> DataFrame:
        """Align ``df`` to this catalog's schema. It must have a column for every code in its data.

        A missing code column means the code never occurred, so it is filled with 0 for users with
        any code in that block and with null for the rest.
        """
        source_catalog = Catalog.from_names(df.columns)
        source_features = set(source_catalog.names(logs))

        def build_select_expr(feature: Feature) -> str:
            name = quoted(feature.name)
            if feature.name in source_features:
                return name
            if block_codes := source_catalog.codes.get(feature.block):
                return f"0L * {quoted(f'{feature.block}_{block_codes[0]}')} AS {name}"
            return f"bigint(NULL) AS {name}"

        passthrough_columns = [
            quoted(name) for name in df.columns if name not in source_features
        ]
        return df.selectExpr(
            *passthrough_columns, *map(build_select_expr, self.features(logs))
        )

    def _features_of(self, log: str) -> Iterator[Feature]:
        if log in CONTACT_LOGS:
            yield Feature(f"{log}_opp_num_unique_count")
            yield Feature(f"{log}_opp_num_count")
            yield Feature(f"{log}_opp_head_unique_count")
            for column in CODE_COLUMNS[log]:
                block = f"{log}_{column}"
                for code in self.codes.get(block, ()):
                    yield Feature(f"{block}_{code}", block=block, code=code)
        else:
            yield Feature("wa_name_unique_count")
            yield Feature("wa_name_count")
            for measure in WEB_MEASURES:
                for statistic in STATISTICS:
                    data_type = (
                        "double" if statistic in FRACTIONAL_STATISTICS else "bigint"
                    )
                    yield Feature(f"wa_{measure}_{statistic}", data_type)


# The documented phone number lengths, call types and directions. Outputs that guarantee a stable
# schema include these codes whether or not they occur in the input data.
STANDARD_CATALOG = Catalog(
    {
        "voice_opp_len": [3, 5, 8, 11, 12, 13, 16],
        "voice_call_type": [1, 2, 3, 4, 5],
        "voice_in_out": [0, 1],
        "sms_opp_len": [5, 8, 11, 13, 16, 20],
        "sms_in_out": [0, 1],
    }
)
STANDARD_FEATURES = tuple(STANDARD_CATALOG.names())
