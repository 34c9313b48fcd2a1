"""Inter-arrival gaps without sorting a whole window of one entity in one task.

Within a window, consecutive flows of an entity are consecutive in the entity's overall
time order, because a window is an interval. So each flow needs only its predecessor's
time ``prev``: the gap ``t - prev`` belongs to a window exactly when ``prev`` is not
before the window's start. The predecessor is found before windows are assigned:

1. Flows are salted by a short time bucket; ``lag`` inside (entity, bucket) finds the
   predecessor of every flow but the first of its bucket. A hot entity is spread over
   as many groups as it has busy buckets.
2. The per-(entity, bucket) last times form a small summary. Buckets are grouped into
   chunks at least as long as the largest window, and each chunk also sees the previous
   chunk, so ``lag`` over a chunk gives the first flow of each bucket its predecessor.
   A predecessor further back than one chunk can never share a window with the flow.

Every sort group is bounded by the bucket or chunk length, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.grid import Grid, assign_windows, floor_div


def with_previous(flows: DataFrame, keys: list[str], lookback_us: int, bucket_us: int,
                  us_col: str = "_us", out_col: str = "_prev") -> DataFrame:
    """Add ``out_col``: time of the entity's previous flow, if within ``lookback_us``.

    ``keys`` name the entity (empty for the whole network) and must not be null;
    ``us_col`` holds the time in epoch microseconds. Rows with a null time are dropped,
    since they lie in no window. Equal times are each other's predecessors, giving gaps
    of zero.
    """
    us = F.col(us_col)
    per_chunk = max(1, -(-lookback_us // bucket_us))
    timed = flows.where(us.isNotNull()).withColumn("_bkt", floor_div(us, bucket_us))
    timed = timed.withColumn(
        "_p_in", F.lag(us).over(Window.partitionBy(*keys, "_bkt").orderBy(us)))

    last = timed.groupBy(*keys, "_bkt").agg(F.max(us).alias("_last"))
    chunk = floor_div(F.col("_bkt"), per_chunk)
    own = last.withColumn("_chunk", chunk).withColumn("_own", F.lit(True))
    ahead = last.withColumn("_chunk", chunk + 1).withColumn("_own", F.lit(False))
    carry = (own.unionByName(ahead)
             .withColumn("_p_carry", F.lag("_last").over(
                 Window.partitionBy(*keys, "_chunk").orderBy("_bkt")))
             .where(F.col("_own"))
             .select(*keys, "_bkt", "_p_carry"))

    joined = timed.join(carry, [*keys, "_bkt"], "left")
    out = joined.withColumn(out_col, F.coalesce(F.col("_p_in"), F.col("_p_carry")))
    return out.drop("_bkt", "_p_in", "_p_carry")


def windows_with_gaps(flows: DataFrame, grid: Grid, keys: list[str], bucket_us: int) -> DataFrame:
    """Flow-window rows with ``_gap``, the time since the entity's previous flow in the same window."""
    if grid.empty:
        return assign_windows(flows, grid).withColumn("_gap", F.lit(None).cast("bigint"))
    return assign_windows(with_previous(flows, keys, grid.max_size_us, bucket_us), grid).withColumn("_gap", gap_us())


def gap_us(prev_col: str = "_prev", us_col: str = "_us", ws_col: str = "_ws"):
    """The gap to the predecessor in microseconds when both flows lie in the row's window."""
    return F.when(F.col(prev_col) >= F.col(ws_col), F.col(us_col) - F.col(prev_col))
