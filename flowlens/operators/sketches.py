"""Approximate distinct counts per window from mergeable HLL sketches.

Each step of the grid is a *pane*: with ``W = m * S`` window ``k`` is the union of panes
``k .. k + m - 1``. Flows are sketched once per pane and key, and each window unions the
sketches of its panes, so no flow row is repeated per window and very busy windows cost
no more than a few sketch merges. Sketch aggregation is partial on the map side, so a hot
key is combined before any shuffle. Small sets stay exact, since the sketch keeps
individual hashes until it fills up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.grid import Grid, assign_windows, floor_div

# log2 of the number of HLL buckets: about 1.6% relative standard error.
LG_K = 12


def approx_distinct(flows: DataFrame, grid: Grid, keys: list[str], columns: dict[str, str],
                    us_col: str = "_us", lg_k: int = LG_K) -> DataFrame:
    """Estimated distinct non-null values of each ``columns`` item per window and key.

    ``columns`` maps output names to input columns. Returns ``window``, ``window_start``,
    ``window_end``, the keys and the estimates (bigint), for windows holding a flow.
    """
    scale_rows = []
    for s in grid.scales:
        if s.size_us % s.step_us:
            return _by_windows(flows, grid, keys, columns, us_col, lg_k)
        scale_rows.append((s, s.size_us // s.step_us, grid.last_k(s)))
    parts = []
    origin = F.lit(grid.origin_us).cast("bigint")
    for s, panes, last in scale_rows:
        d = F.col(us_col) - origin
        timed = flows.where(F.col(us_col).isNotNull() & (d >= 0)).withColumn("_pane", floor_div(d, s.step_us))
        sketches = timed.groupBy("_pane", *keys).agg(
            *[F.hll_sketch_agg(F.col(c), lg_k).alias(f"_sk_{name}") for name, c in columns.items()])
        lo = F.greatest(F.col("_pane") - (panes - 1), F.lit(0).cast("bigint"))
        hi = F.col("_pane") if last is None else F.least(F.col("_pane"), F.lit(last).cast("bigint"))
        per_window = (sketches.withColumn("k", F.explode(F.when(lo <= hi, F.sequence(lo, hi))))
                      .groupBy("k", *keys)
                      .agg(*[F.hll_union_agg(f"_sk_{name}", True).alias(f"_sk_{name}") for name in columns]))
        ws = origin + F.col("k") * s.step_us
        parts.append(per_window.select(
            F.lit(s.name).alias("window"), F.timestamp_micros(ws).alias("window_start"),
            F.timestamp_micros(ws + s.size_us).alias("window_end"), *keys,
            *[F.hll_sketch_estimate(f"_sk_{name}").alias(name) for name in columns]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _by_windows(flows, grid, keys, columns, us_col, lg_k) -> DataFrame:
    """Fallback for steps that do not divide the window: sketch flow-window rows."""
    windowed = assign_windows(flows, grid, us_col)
    return (windowed.groupBy("window", "window_start", "window_end", *keys)
            .agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).alias(name)
                   for name, c in columns.items()]))
