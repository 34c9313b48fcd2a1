"""Change points against a search over all segmentations."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from frames import assert_same_rows
from flowlens.plans import network
from flowlens.plans.changes import NETWORK_FEATURES, level_segments, network_change_points


def plain_segments(values: np.ndarray, shortest: int) -> list[int]:
    """The best segmentation, found by trying every last segment of every beginning."""
    n = len(values)
    if n < shortest:
        return [0]
    charge = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    best = {0: (0.0, 0, [])}
    for end in range(shortest, n + 1):
        options = []
        for start, (cost, count, starts) in best.items():
            if end - start >= shortest:
                part = values[start:end]
                options.append((cost + ((part - part.mean()) ** 2).sum() + charge, count + 1, [*starts, start]))
        best[end] = min(options, key=lambda o: (round(o[0], 6), o[1]))
    return best[n][2]


def test_segments_equal_an_exhaustive_search():
    rng = np.random.default_rng(4)
    for n in (1, 4, 5, 9, 10, 60, 150):
        for levels in (1, 3, 8):
            values = rng.normal(size=n) + np.repeat(rng.normal(scale=5, size=levels), -(-n // levels))[:n]
            assert level_segments(values, 5) == plain_segments(values, 5)
    assert level_segments(np.full(40, 7.3), 5) == [0]


def test_whole_table(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = network_change_points(spark, data_dir, scale="5min")
    windows = network.network_windows_table(spark, data_dir, scale="5min").toPandas().sort_values("window_start").iloc[::2]
    rows = []
    for feature in NETWORK_FEATURES:
        values = windows[feature].fillna(0).to_numpy(float)
        starts = plain_segments(values / (values.std() or 1), 5)
        levels = [values[a:b].mean() for a, b in zip(starts, [*starts[1:], len(values)])]
        rows += [(feature, windows["window_start"].iloc[s], a, b) for s, a, b in zip(starts[1:], levels, levels[1:])]
    assert len(NETWORK_FEATURES) == 24 and rows
    assert_same_rows(got.toPandas(), pd.DataFrame(rows, columns=got.columns))
