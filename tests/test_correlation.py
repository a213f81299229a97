from __future__ import annotations

import numpy as np
import pytest

from riskloom.operators.correlation import pairwise_correlation
from riskloom.operators.reshape import create_local_df


def test_handles_large_offsets_and_zero_variance_on_pairwise_complete_rows(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 50, 400).astype(float)
    y = x + rng.integers(0, 50, 400)
    rows = [
        (x[n] + 1e9, y[n], 0.1 if n % 2 else float(n), y[n] if n % 2 else None, None)
        for n in range(400)
    ]
    df = create_local_df(
        spark, rows, "x double, y double, level double, odd double, none double"
    )
    result_df = pairwise_correlation(df.repartition(7), df.columns)
    actual = {row[:2]: row[2:] for row in result_df.collect()}

    assert len(actual) == 10
    assert actual["x", "y"] == pytest.approx((400, np.corrcoef(x, y)[0, 1]), abs=1e-9)
    assert actual["y", "odd"] == pytest.approx((200, 1))
    assert actual["level", "odd"] == (200, None)
    assert actual["x", "none"] == (0, None)
