"""The sliding-window grid and the assignment of flows to its windows.

A scale has a window size ``W`` and a step ``S``. With origin ``t0`` (by default the first
flow of the whole capture) window ``k >= 0`` is the half-open interval
``[t0 + k*S, t0 + k*S + W)``. For a data-anchored grid the windows continue while their end
is at most ``t1 + S``, ``t1`` being the last flow. All arithmetic is in integer
microseconds, so window membership is exact.

A flow lies in at most ``ceil(W / S)`` windows, so windows are assigned by arithmetic and
an ``explode`` instead of a range join, which Spark could only plan as a nested loop.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

US = 1_000_000

# The five window sizes of the multi-scale feature set, in microseconds.
SCALE_SIZES_US = {
    "10s": 10 * US,
    "1min": 60 * US,
    "5min": 300 * US,
    "15min": 900 * US,
    "1hr": 3600 * US,
}
SCALE_NAMES = tuple(SCALE_SIZES_US)


@dataclass(frozen=True)
class Scale:
    """A named window size and step, in microseconds."""

    name: str
    size_us: int
    step_us: int


def make_scales(names=None, step_fraction: float = 0.5) -> tuple[Scale, ...]:
    """Scales for ``names`` (default all five) with ``step = size * step_fraction``.

    The step is rounded to whole microseconds and must be at least one.
    """
    if names is None:
        names = SCALE_NAMES
    elif isinstance(names, str):
        names = (names,)
    out = []
    for name in names:
        if name not in SCALE_SIZES_US:
            raise ValueError(f"unknown scale {name!r}; expected one of {', '.join(SCALE_NAMES)}")
        size = SCALE_SIZES_US[name]
        step = round(size * step_fraction)
        if step < 1:
            raise ValueError(f"step fraction {step_fraction} gives a step below one microsecond")
        out.append(Scale(name, size, step))
    return tuple(out)


@dataclass(frozen=True)
class Grid:
    """Window grid: origin, optional last flow time, and the scales laid on it.

    ``last_us`` is None for an open grid with a fixed origin (streams, incremental tables):
    such a grid has no last window.
    """

    origin_us: int | None
    last_us: int | None
    scales: tuple[Scale, ...]

    @property
    def empty(self) -> bool:
        return self.origin_us is None

    def last_k(self, scale: Scale) -> int | None:
        """Index of the last window at ``scale``; -1 when the capture is too short for any."""
        if self.origin_us is None:
            return -1
        if self.last_us is None:
            return None
        span = self.last_us - self.origin_us + scale.step_us - scale.size_us
        if span < 0:
            return -1
        return span // scale.step_us

    @property
    def max_size_us(self) -> int:
        return max(s.size_us for s in self.scales)

    @property
    def pane_us(self) -> int:
        """The longest stretch of time that every window, at every scale, holds whole or not at all."""
        return gcd(*[length for s in self.scales for length in (s.size_us, s.step_us)])


def capture_bounds(flows: DataFrame, ts_col: str = "timestamp") -> tuple[int | None, int | None]:
    """Least and greatest non-null timestamp, in epoch microseconds (one small aggregate)."""
    us = F.unix_micros(F.col(ts_col))
    row = flows.agg(F.min(us).alias("lo"), F.max(us).alias("hi")).first()
    return row["lo"], row["hi"]


def data_grid(flows: DataFrame, scales: tuple[Scale, ...], ts_col: str = "timestamp",
              bounds: tuple[int | None, int | None] | None = None) -> Grid:
    """Grid anchored on the data: origin at the first flow, ending after the last.

    ``bounds`` may be given to skip the scan, or to line up runs over separate files.
    """
    lo, hi = bounds if bounds is not None else capture_bounds(flows, ts_col)
    return Grid(lo, hi, scales)


def fixed_grid(origin_us: int, scales: tuple[Scale, ...]) -> Grid:
    """Open grid with a fixed origin, for data that arrives over time."""
    return Grid(origin_us, None, scales)


def floor_div(a: Column, b: Column | int) -> Column:
    """Exact floor division of integers (Spark's ``div`` truncates towards zero)."""
    b = F.lit(b) if isinstance(b, int) else b
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def _scale_table(grid: Grid) -> Column:
    rows = []
    for i, s in enumerate(grid.scales):
        last = grid.last_k(s)
        rows.append(F.struct(
            F.lit(i).alias("_scale"),
            F.lit(s.name).alias("window"),
            F.lit(s.size_us).cast("bigint").alias("_size"),
            F.lit(s.step_us).cast("bigint").alias("_step"),
            F.lit(last).cast("bigint").alias("_last_k"),
        ))
    return F.array(*rows)


def assign_windows(flows: DataFrame, grid: Grid, us_col: str = "_us") -> DataFrame:
    """One row per flow and window holding it, for every scale of ``grid``.

    Adds ``window`` (scale name), ``_scale`` (its position in ``grid.scales``), ``k``,
    ``_ws`` (window start in microseconds), ``window_start`` and ``window_end``. Flows with a null time, or before the origin,
    are in no window. ``us_col`` must hold the flow time in epoch microseconds.
    """
    if grid.empty:
        return (flows.where(F.lit(False))
                .withColumn("window", F.lit(None).cast("string"))
                .withColumn("_scale", F.lit(None).cast("int"))
                .withColumn("k", F.lit(None).cast("bigint"))
                .withColumn("_ws", F.lit(None).cast("bigint"))
                .withColumn("window_start", F.lit(None).cast("timestamp"))
                .withColumn("window_end", F.lit(None).cast("timestamp")))
    origin = F.lit(grid.origin_us).cast("bigint")
    d = F.col(us_col) - origin
    out = (flows.where(F.col(us_col).isNotNull() & (d >= 0))
           .select("*", F.inline(_scale_table(grid))))
    size, step = F.col("_size"), F.col("_step")
    lo = F.when(d < size, F.lit(0).cast("bigint")).otherwise(floor_div(d - size, step) + 1)
    hi = floor_div(d, step)
    hi = F.when(F.col("_last_k").isNull(), hi).otherwise(F.least(hi, F.col("_last_k")))
    out = out.withColumn("_lo", lo).withColumn("_hi", hi)
    k = F.explode(F.when(F.col("_lo") <= F.col("_hi"), F.sequence(F.col("_lo"), F.col("_hi"))))
    out = out.withColumn("k", k)
    ws = origin + F.col("k") * step
    return (out.withColumn("_ws", ws)
            .withColumn("window_start", F.timestamp_micros(F.col("_ws")))
            .withColumn("window_end", F.timestamp_micros(F.col("_ws") + size))
            .drop("_size", "_step", "_last_k", "_lo", "_hi"))


def dense_grid(spark: SparkSession, grid: Grid, windows_per_partition: int = 1_000_000) -> DataFrame:
    """Every window of a data-anchored grid at every scale, empty ones included.

    All scales come from one distributed ``range`` over the total window count, mapped
    to (scale, k) by the scales' offsets, with about ``windows_per_partition`` windows per
    task, so a long capture at a small step never materialises its windows in one task.
    """
    if grid.last_us is None and not grid.empty:
        raise ValueError("an open grid has no finite list of windows")
    counts = [grid.last_k(s) + 1 for s in grid.scales]
    offsets = [sum(counts[:i]) for i in range(len(counts))]
    total = sum(counts)
    parts = max(1, -(-total // windows_per_partition))
    ids = spark.range(0, total, numPartitions=parts)
    scale = None
    for i in range(len(counts) - 1, -1, -1):
        if counts[i] <= 0:
            continue
        cond = F.col("id") >= offsets[i]
        scale = F.when(cond, F.lit(i)) if scale is None else scale.when(cond, F.lit(i))
    if scale is None:
        return spark.createDataFrame([], "window string, _scale int, k bigint, _ws bigint, "
                                         "window_start timestamp, window_end timestamp")
    pick = F.col("_scale") + 1
    off = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), pick)
    step = F.element_at(F.array(*[F.lit(s.step_us).cast("bigint") for s in grid.scales]), pick)
    size = F.element_at(F.array(*[F.lit(s.size_us).cast("bigint") for s in grid.scales]), pick)
    name = F.element_at(F.array(*[F.lit(s.name) for s in grid.scales]), pick)
    out = ids.withColumn("_scale", scale).withColumn("k", F.col("id") - off)
    out = out.withColumn("_ws", F.lit(grid.origin_us or 0).cast("bigint") + F.col("k") * step)
    return out.select(name.alias("window"), "_scale", "k", "_ws",
                      F.timestamp_micros(F.col("_ws")).alias("window_start"),
                      F.timestamp_micros(F.col("_ws") + size).alias("window_end"))
