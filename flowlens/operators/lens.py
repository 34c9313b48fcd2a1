"""Generic per-window aggregation shared by the network, host and target lenses.

A lens groups flow-window rows by window (scale position and index ``k``) plus an
entity key. Its features come
in *families*. A family declares the input columns it needs, the aggregates it adds to
the main ``groupBy``, the statistics it needs over value frequencies, and the final
expressions that name its output columns. Only the chosen families are planned, so a
query for one feature reads and aggregates only what that feature needs.

Statistics over values (distinct counts, the most frequent value, values seen once,
entropy, the majority label) come from one *frequency table*: each flow-window row is
stacked into one row per needed column with a non-null value, and counted per
``(group, column, value)``. Both that count and the later per-group summary are
ordinary aggregations with map-side partial aggregation, so an entity that holds a
large share of all flows is combined on the map side before any shuffle and never
lands whole in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions import (
    FAILED_STATES_HOST,
    FAILED_STATES_NETWORK,
    is_common_port,
    is_failed,
    is_internal,
    num,
)
from flowlens.operators.gaps import gap_us
from flowlens.operators.grid import Grid, assign_windows, floor_div

EPS = 1e-9
# Flow-window rows that one task aggregates, so that its groups fit into memory.
ROWS_PER_TASK = 200_000
# Window key of every lens: the scale's position in the grid and the window index.
GROUP = ["_scale", "k"]


@dataclass(frozen=True)
class Family:
    """A group of features computed together.

    ``aggs`` maps intermediate names to aggregates of the main ``groupBy``; families may
    share a name for the same aggregate. ``stats`` lists ``(kind, column)`` pairs over
    value frequencies, with kind one of ``distinct``, ``top``, ``singles``, ``argmax``,
    ``majority`` or ``entropy``; they reach ``finals`` as ``_<kind>_<column>``. ``gaps``
    asks for inter-arrival gaps (``_gap``) and ``special`` names a feature that the lens
    builds apart.
    """

    name: str
    requires: tuple[str, ...]
    outputs: tuple[str, ...]
    finals: Callable[[], list[Column]]
    aggs: Callable[[], dict[str, Column]] = lambda: {}
    stats: tuple[tuple[str, str], ...] = ()
    gaps: bool = False
    special: str | None = None


def flow_us(flows: DataFrame) -> Column:
    """The flow time in epoch microseconds."""
    ts = F.col("timestamp")
    if dict(flows.dtypes).get("timestamp") == "timestamp_ntz":
        ts = ts.cast("timestamp")
    return F.unix_micros(ts)


def prepare_flows(flows: DataFrame) -> DataFrame:
    """Per-flow columns computed once, before windows multiply the rows.

    Adds ``_us`` (epoch microseconds) and, for the inputs present, the coerced measures
    and the flags. Catalyst prunes whatever a query does not use.
    """
    cols = set(flows.columns)
    extra = [flow_us(flows).alias("_us")]
    if "orig_bytes" in cols:
        extra.append(num("orig_bytes").alias("_ob"))
    if "dst_bytes" in cols:
        extra.append(num("dst_bytes").alias("_db"))
    if "duration" in cols:
        extra.append(num("duration").alias("_dur"))
    if "conn_state" in cols:
        extra.append(is_failed("conn_state", FAILED_STATES_NETWORK).alias("_fail_n"))
        extra.append(is_failed("conn_state", FAILED_STATES_HOST).alias("_fail_h"))
    if "dst_ip" in cols:
        extra.append(is_internal("dst_ip").alias("_internal"))
    if "dst_port" in cols:
        extra.append(is_common_port("dst_port").alias("_common"))
    if "protocol" in cols:
        extra.append(F.lower(F.col("protocol")).alias("_proto"))
    return flows.select("*", *extra)


def entity_windows(flows: DataFrame, grid: Grid, keys: list[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Prepared flow-window rows with ``_gap`` and ``_cell``, all rows of one group in one partition.

    Time is cut into cells as long as the largest window, and a window belongs to the cell
    in which it starts. Flows move once, to the one or two cells whose windows hold them,
    and are copied into their windows only there. With ``keys`` and ``_cell`` among the
    grouping columns, later aggregates and joins need no further shuffle. ``keys`` name the
    entity and must not be null; ``_gap`` is the time since its previous flow in the window.
    All other columns of ``flows`` move too, so it should have only those that are needed.
    """
    if grid.empty:
        return assign_windows(prepare_flows(flows), grid).withColumns(
            {"_cell": F.lit(None).cast("bigint"), "_gap": F.lit(None).cast("bigint")})
    length = grid.max_size_us
    since = flow_us(flows) - F.lit(grid.origin_us).cast("bigint")
    starts = [F.when(since < s.size_us, 0).otherwise((floor_div(since - s.size_us, s.step_us) + 1) * s.step_us) for s in grid.scales]
    cells = F.sequence(floor_div(F.least(since, *starts), length), floor_div(since, length))
    held = flows.where(since >= 0)
    copies = sum(-(-s.size_us // s.step_us) for s in grid.scales)
    parts = max(2, flows.sparkSession.sparkContext.defaultParallelism, -(-held.count() * copies // rows_per_task))
    moved = prepare_flows(move_whole(held.withColumn("_cell", F.explode(cells)), parts, [*keys, "_cell"]))
    timed = moved.withColumn("_prev", F.lag("_us").over(Window.partitionBy(*keys, "_cell").orderBy("_us")))
    return (assign_windows(timed, grid).where(floor_div(F.col("_ws") - F.lit(grid.origin_us).cast("bigint"), length) == F.col("_cell"))
            .withColumn("_gap", gap_us()))


def move_whole(rows: DataFrame, parts: int, keys: list[str]) -> DataFrame:
    """``rows`` in ``parts`` partitions by ``keys``, moved once however many aggregates read them.

    Spark moves only the columns that a reader uses, so readers of different columns would each
    move the rows again. Packed into one value, the columns are the same for all readers.
    """
    others = [c for c in rows.columns if c not in keys]
    if len(others) == 1:
        return rows.repartition(parts, *keys)
    packed = rows.select(*keys, F.array(F.struct(*others)).alias("_row"))
    return packed.repartition(parts, *keys).select(*keys, F.inline("_row"))


def only_needed(flows: DataFrame, keys: list[str], families: list[Family]) -> DataFrame:
    """Flows with their time, the ``keys`` and the columns that the families read."""
    return flows.select("timestamp", *keys, *sorted({c for f in families for c in f.requires} - {"timestamp", *keys}))


def select_families(all_families, names) -> list[Family]:
    """The families called ``names``, in that order (all of them when ``names`` is None)."""
    if names is None:
        return list(all_families)
    if isinstance(names, str):
        names = (names,)
    by_name = {f.name: f for f in all_families}
    unknown = [n for n in names if n not in by_name]
    if unknown:
        raise ValueError(f"unknown feature families: {unknown}")
    return [by_name[n] for n in names]


def usable(families: list[Family], columns: list[str]) -> list[Family]:
    """The families whose inputs are all present."""
    have = set(columns)
    return [f for f in families if set(f.requires) <= have]


def _stat_agg(kind: str, column: str, numeric: bool, code: int) -> Column:
    is_dim = F.col("_dim") == code
    value = F.col("_vn") if numeric else F.col("_vs")
    name = f"_{kind}_{column}"
    if kind == "distinct":
        return F.count_if(is_dim).alias(name)
    if kind == "top":
        return F.max(F.when(is_dim, F.col("_cnt"))).alias(name)
    if kind == "singles":
        return F.count_if(is_dim & (F.col("_cnt") == 1)).alias(name)
    if kind == "entropy":  # -sum(p * log2(p + eps)) with p = count / total, in sums that need no total beforehand
        count = F.when(is_dim, F.col("_cnt"))
        several = (F.log2(F.sum(count)) - F.sum(count * F.log2(count)) / F.sum(count)
                   - F.count_if(is_dim) * F.lit(EPS / math.log(2)))
        return F.when(F.count_if(is_dim) == 1, -F.log2(F.lit(1 + EPS))).otherwise(several).alias(name)
    if kind == "argmax":
        order = F.struct((-F.col("_cnt")).alias("c"), F.col("_first").alias("f"), value.alias("v"))
        return F.min_by(F.when(is_dim, value), F.when(is_dim, order)).alias(name)
    if kind == "majority":
        order = F.struct((-F.col("_cnt")).alias("c"), value.alias("v"))
        return F.min_by(F.when(is_dim, value), F.when(is_dim, order)).alias(name)
    raise ValueError(f"unknown statistic {kind!r}")


def stack_values(rows: DataFrame, keep: list[str], columns: list[str]) -> DataFrame:
    """One row per row and non-null value of ``columns``, with the columns ``keep``.

    ``_dim`` is the position of the value's column in ``columns``. Integral columns are
    compared as numbers and everything else as exact text.
    """
    types = dict(rows.dtypes)
    entries = []
    for code, c in enumerate(columns):
        numeric = types[c] in ("tinyint", "smallint", "int", "bigint")
        entries.append(F.struct(
            F.lit(code).alias("_dim"),
            (F.lit(None).cast("string") if numeric else F.col(c).cast("string")).alias("_vs"),
            (F.col(c).cast("bigint") if numeric else F.lit(None).cast("bigint")).alias("_vn"),
        ))
    return rows.select(*keep, F.inline(F.array(*entries))).where(F.col("_vs").isNotNull() | F.col("_vn").isNotNull())


def value_frequencies(windowed: DataFrame, group: list[str], columns: list[str],
                      first_seen: bool = True) -> DataFrame:
    """Count each non-null value of ``columns`` per group, with the time of its first flow."""
    stacked = stack_values(windowed, [*group, *(["_us"] if first_seen else [])], columns)
    aggs = [F.count(F.lit(1)).alias("_cnt")]
    if first_seen:
        aggs.append(F.min("_us").alias("_first"))
    return stacked.groupBy(*group, "_dim", "_vs", "_vn").agg(*aggs)


def side_by_side(a: DataFrame, b: DataFrame, group: list[str]) -> DataFrame:
    """The columns of two tables with at most one row per group, in one row per group.

    Stacked and grouped rather than joined: a union keeps how both tables are partitioned,
    while a join would move and sort them again.
    """
    values = [c for c in [*a.columns, *b.columns] if c not in group]
    return a.unionByName(b, allowMissingColumns=True).groupBy(*group).agg(*[F.max(c).alias(c) for c in values])


def aggregate_lens(windowed: DataFrame, keys: list[str], families: list[Family],
                   gapped: DataFrame | None = None, others: Sequence[DataFrame] = ()) -> DataFrame:
    """Aggregate flow-window rows into one row per group with the families' features.

    ``gapped`` holds the group, ``_gap`` and a row per flow and window when the gaps are not
    in ``windowed``. ``others`` are tables with further values per group that families need.
    Returns ``_scale``, ``k``, the keys and every family output.
    """
    group = [*GROUP, *keys]
    main_aggs: dict[str, Column] = {"_n": F.count(F.lit(1))}
    gap_aggs: dict[str, Column] = {}
    stats: dict[tuple[str, str], None] = {}
    for fam in families:
        (gap_aggs if fam.gaps and gapped is not None else main_aggs).update(fam.aggs())
        for st in fam.stats:
            stats[st] = None
    out = windowed.groupBy(*group).agg(*[c.alias(name) for name, c in main_aggs.items()])
    if gap_aggs:
        out = side_by_side(out, gapped.groupBy(*group).agg(*[c.alias(name) for name, c in gap_aggs.items()]), group)

    freq_columns = sorted({c for _, c in stats})
    if freq_columns:
        types = dict(windowed.dtypes)
        codes = {c: i for i, c in enumerate(freq_columns)}
        freq = value_frequencies(windowed, group, freq_columns,
                                 first_seen=any(kind == "argmax" for kind, _ in stats))
        summary_aggs = [_stat_agg(kind, c, types[c] in ("tinyint", "smallint", "int", "bigint"), codes[c])
                        for kind, c in stats]
        out = side_by_side(out, freq.groupBy(*group).agg(*summary_aggs), group)
    for other in others:
        out = side_by_side(out, other, group)

    finals = [col for fam in families for col in fam.finals()]
    return out.select("_scale", "k", *keys, *finals)


def with_bounds(df: DataFrame, grid) -> DataFrame:
    """Add ``window``, ``window_start`` and ``window_end`` from the scale position and ``k``."""
    pick = F.col("_scale") + 1
    names = F.element_at(F.array(*[F.lit(s.name) for s in grid.scales]), pick)
    steps = F.element_at(F.array(*[F.lit(s.step_us).cast("bigint") for s in grid.scales]), pick)
    sizes = F.element_at(F.array(*[F.lit(s.size_us).cast("bigint") for s in grid.scales]), pick)
    ws = F.lit(grid.origin_us or 0).cast("bigint") + F.col("k") * steps
    return (df.withColumn("window", names)
            .withColumn("window_start", F.timestamp_micros(ws))
            .withColumn("window_end", F.timestamp_micros(ws + sizes)))


def ratio(num_col: Column, den_col: Column) -> Column:
    """Division that gives null instead of failing on a zero denominator."""
    return F.try_divide(num_col.cast("double"), den_col.cast("double"))


def label_family(label_col: str) -> Family:
    """Most frequent non-null label; ties to the smallest; 'unknown' when all are null."""
    return Family(
        name="label", requires=(label_col,), outputs=("label",),
        stats=(("majority", label_col),),
        finals=lambda: [F.coalesce(F.col(f"_majority_{label_col}").cast("string"),
                                   F.lit("unknown")).alias("label")],
    )
