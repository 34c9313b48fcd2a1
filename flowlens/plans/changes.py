"""When the level of the network's traffic features shifts and stays."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.network import NETWORK_FAMILIES, network_windows
from flowlens.plans.common import flows_and_grid

NETWORK_FEATURES = [o for family in NETWORK_FAMILIES for o in family.outputs]
#: Weight of the charge for each segment, in noise variances times the logarithm of the series' length.
CHARGE = 3.0


def level_segments(values: np.ndarray, shortest: int) -> list[int]:
    """First places of the segments, each of ``shortest`` values or more, that fit a series best.

    What is minimised is the squared distance to each segment's mean plus a charge for every
    segment; of equal fits the one with fewest segments wins. Prefix sums give the cost of
    any segment at once, and a start that can no longer be part of a best fit is dropped, so
    the effort grows with the series, not with its square, if it has changes.
    """
    n = len(values)
    if n < shortest:
        return [0]
    charge = CHARGE * np.mean(np.diff(values) ** 2) / 2 * np.log(n) if n > 1 else 0.0
    values = values - values[0]
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values**2))
    best, count, before = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0], useful_until = 0.0, np.full(n + 1, n + 1)
    starts = np.array([0])
    for end in range(shortest, n + 1):
        if end >= 2 * shortest:
            starts = np.append(starts, end - shortest)
        starts = starts[useful_until[starts] > end]
        length = end - starts
        fit = best[starts] + np.maximum(squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / length, 0)
        equal = np.flatnonzero(fit <= fit.min() * (1 + 1e-12))
        first = equal[np.argmin(count[starts[equal]])]
        best[end], before[end], count[end] = fit[first] + charge, starts[first], count[starts[first]] + 1
        # From the next possible segment on, ending one here is better than going on from these starts.
        worse = starts[fit > best[end] * (1 + 1e-9)]
        useful_until[worse] = np.minimum(useful_until[worse], end + shortest)
    cuts, at = [], n
    while at:
        at = before[at]
        cuts.append(int(at))
    return cuts[::-1]


def network_change_points(spark: SparkSession, data_dir: str, scale: str = "1min", shortest: int = 5) -> DataFrame:
    """The start of every new level of each network feature, such as the begin and end of a flood or scan.

    Windows do not overlap, and a missing value counts as 0. A task handles the series of one
    feature, whose length depends on the time covered and not on the number of flows.
    """
    flows, grid = flows_and_grid(spark, data_dir, scale)
    step = grid.scales[0].step_us
    windows = network_windows(spark, flows, grid, label_col=None).where(
        (F.unix_micros("window_start") - F.lit(grid.origin_us or 0)) % (2 * step) == 0)
    series = windows.select("window_start", F.inline(F.array(*(
        F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("value")) for c in NETWORK_FEATURES))))

    def changes(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("window_start")
        values = rows["value"].to_numpy()
        starts = level_segments(values, shortest)
        levels = [values[a:b].mean() for a, b in zip(starts, [*starts[1:], len(values)])]
        return pd.DataFrame({"feature": rows["feature"].iloc[0], "changed_at": rows["window_start"].to_numpy()[starts[1:]],
                             "level_before": levels[:-1], "level_after": levels[1:]})

    return series.groupBy("feature").applyInPandas(changes, "feature string, changed_at timestamp, level_before double, level_after double")
