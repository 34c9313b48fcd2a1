"""Network lens: one row per grid window, empty windows included, with 24 features.

The features describe all traffic of a window: volume each way, durations, how many
distinct addresses and ports appear, connection outcomes, the protocol mix, the fan-out of
the busiest source and the spacing of flows. They expose loud events such as floods and
sweeps.

A window of the network lens is one group holding all its traffic, so most features are
aggregates with map-side partial aggregation. Addresses and ports have too many values for
that: their flows are dealt out by value, and each window counts the values that are new in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.gaps import windows_with_gaps
from flowlens.operators.grid import Grid, assign_windows, dense_grid, floor_div
from flowlens.operators.lens import (
    EPS,
    GROUP,
    ROWS_PER_TASK,
    Family,
    aggregate_lens,
    entity_windows,
    flow_us,
    label_family,
    prepare_flows,
    ratio,
    select_families,
    stack_values,
    usable,
)

# Time salt for the network-wide predecessor search.
NETWORK_BUCKET_US = 100_000


def _stats3(src: str, prefix: str) -> Family:
    return Family(
        f"{prefix}", (src,), (f"{prefix}_sum", f"{prefix}_mean", f"{prefix}_std"),
        aggs=lambda: {f"_{prefix}_sum": F.sum(f"_{'ob' if src == 'orig_bytes' else 'db'}"),
                      f"_{prefix}_mean": F.avg(f"_{'ob' if src == 'orig_bytes' else 'db'}"),
                      f"_{prefix}_std": F.stddev_pop(f"_{'ob' if src == 'orig_bytes' else 'db'}")},
        finals=lambda: [F.col(f"_{prefix}_sum").alias(f"{prefix}_sum"),
                        F.col(f"_{prefix}_mean").alias(f"{prefix}_mean"),
                        F.col(f"_{prefix}_std").alias(f"{prefix}_std")],
    )


def _distinct(column: str, output: str) -> Family:
    return Family(
        f"unique_{column}", (column,), (output,), special=column,
        finals=lambda: [F.coalesce(F.col(f"_distinct_{column}"), F.lit(0)).alias(output)],
    )


NETWORK_FAMILIES: tuple[Family, ...] = (
    Family("conn_count", (), ("conn_count",), finals=lambda: [F.col("_n").alias("conn_count")]),
    _stats3("orig_bytes", "orig_bytes"),
    _stats3("dst_bytes", "dst_bytes"),
    Family("bytes_ratio", ("orig_bytes", "dst_bytes"), ("bytes_ratio",),
           aggs=lambda: {"_orig_bytes_sum": F.sum("_ob"), "_dst_bytes_sum": F.sum("_db")},
           finals=lambda: [(F.col("_orig_bytes_sum") / (F.col("_dst_bytes_sum") + F.lit(EPS))).alias("bytes_ratio")]),
    Family("duration", ("duration",), ("duration_mean", "duration_max", "duration_std"),
           aggs=lambda: {"_dur_mean": F.avg("_dur"), "_dur_max": F.max("_dur"), "_dur_std": F.stddev_pop("_dur")},
           finals=lambda: [F.col("_dur_mean").alias("duration_mean"), F.col("_dur_max").alias("duration_max"),
                           F.col("_dur_std").alias("duration_std")]),
    _distinct("src_ip", "unique_src_ips"),
    _distinct("dst_ip", "unique_dst_ips"),
    _distinct("dst_port", "unique_dst_ports"),
    _distinct("src_port", "unique_src_ports"),
    Family("conn_states", ("conn_state",), ("unique_conn_states", "failed_conn_ratio"),
           stats=(("distinct", "conn_state"),),
           aggs=lambda: {"_fail_n_cnt": F.count_if("_fail_n")},
           finals=lambda: [F.coalesce(F.col("_distinct_conn_state"), F.lit(0)).alias("unique_conn_states"),
                           ratio(F.col("_fail_n_cnt"), F.col("_n")).alias("failed_conn_ratio")]),
    Family("protocol_mix", ("protocol",), ("proto_ratio_tcp", "proto_ratio_udp", "proto_ratio_icmp"),
           aggs=lambda: {"_proto_cnt": F.count("_proto"),
                         **{f"_proto_{p}": F.count_if(F.col("_proto") == p) for p in ("tcp", "udp", "icmp")}},
           finals=lambda: [F.coalesce(ratio(F.col(f"_proto_{p}"), F.col("_proto_cnt")), F.lit(0.0)).alias(f"proto_ratio_{p}")
                           for p in ("tcp", "udp", "icmp")]),
    Family("top_src_fanout", ("src_ip", "dst_ip"), ("top_src_fanout",), special="top_src_fanout",
           finals=lambda: [F.col("_top_src_fanout").alias("top_src_fanout")]),
    Family("inter_arrival", (), ("iat_mean", "iat_std", "iat_min"), gaps=True,
           aggs=lambda: {"_g_sum": F.sum("_gap"), "_g_cnt": F.count("_gap"), "_g_std": F.stddev_pop("_gap"),
                         "_g_min": F.min("_gap")},
           finals=lambda: [(ratio(F.col("_g_sum"), F.col("_g_cnt")) / 1e6).alias("iat_mean"),
                           (F.col("_g_std") / 1e6).alias("iat_std"),
                           (F.col("_g_min") / 1e6).alias("iat_min")]),
)

NETWORK_FAMILY_NAMES = tuple(f.name for f in NETWORK_FAMILIES)


def _distinct_values(flows: DataFrame, grid: Grid, columns: list[str]) -> DataFrame:
    """Distinct non-null values of each column per window.

    A value counts at its first flow in a window, the one without a gap to an earlier flow.
    Times are cut to panes, which lie in the same windows and are shorter to move. Tasks hold
    only a count per window, and few large ones send fewer of these counts.
    """
    if not grid.empty:
        origin, pane = F.lit(grid.origin_us).cast("bigint"), grid.pane_us
        flows = flows.withColumn("timestamp", F.timestamp_micros(origin + floor_div(flow_us(flows) - origin, pane) * pane))
    values = entity_windows(stack_values(flows, ["timestamp"], columns), grid, ["_dim", "_vs", "_vn"], 10 * ROWS_PER_TASK)
    return values.where(F.col("_gap").isNull()).groupBy(*GROUP).agg(
        *[F.count_if(F.col("_dim") == i).alias(f"_distinct_{c}") for i, c in enumerate(columns)])


def _top_source_fanout(flows: DataFrame, grid: Grid) -> DataFrame:
    """Distinct destinations of each window's busiest source.

    Ties go to the source whose first flow is earliest, then to the smallest address.
    """
    known = flows.select("timestamp", "src_ip", "dst_ip").where(F.col("src_ip").isNotNull())
    source = [*GROUP, "_cell", "src_ip"]
    pairs = entity_windows(known, grid, ["src_ip"]).groupBy(*source, "dst_ip").agg(
        F.count(F.lit(1)).alias("_c"), F.min("_us").alias("_f"))
    sources = pairs.groupBy(*source).agg(F.sum("_c").alias("_c"), F.min("_f").alias("_f"), F.count("dst_ip").alias("_fan"))
    order = F.struct((-F.col("_c")).alias("c"), F.col("_f").alias("f"), F.col("src_ip").alias("s"))
    return sources.groupBy(*GROUP).agg(F.min_by("_fan", order).alias("_top_src_fanout"))


def network_windows(spark: SparkSession, flows: DataFrame, grid: Grid, families=None,
                    label_col: str | None = "label") -> DataFrame:
    """Network-lens table: every window of ``grid`` at every scale, empty ones included.

    In an empty window ``conn_count`` is 0 and every other feature (and the label) is null.
    """
    fams = usable(select_families(NETWORK_FAMILIES, families), flows.columns)
    with_label = label_col is not None and label_col in flows.columns
    if with_label:
        fams.append(label_family(label_col))
    prepared = prepare_flows(flows)
    gapped = windows_with_gaps(prepared.select("_us"), grid, [], NETWORK_BUCKET_US) if any(f.gaps for f in fams) else None
    apart = [f.special for f in fams if f.special]
    values = [c for c in apart if c != "top_src_fanout"]
    others = [_distinct_values(flows, grid, values)] if values else []
    if "top_src_fanout" in apart:
        others.append(_top_source_fanout(flows, grid))
    agg = aggregate_lens(assign_windows(prepared, grid), [], fams, gapped, others)
    if grid.empty:
        windows = (agg.select("_scale", "k").withColumn("window", F.lit(None).cast("string"))
                   .withColumn("window_start", F.lit(None).cast("timestamp"))
                   .withColumn("window_end", F.lit(None).cast("timestamp")))
    else:
        windows = dense_grid(spark, grid)
    out = windows.join(agg, ["_scale", "k"], "left")
    outputs = []
    for f in fams:
        if f.name == "label":
            continue
        for o in f.outputs:
            outputs.append(F.coalesce(F.col(o), F.lit(0)).alias(o) if o == "conn_count" else F.col(o))
    cols = ["window", "window_start", "window_end", *outputs, F.lit("network").alias("analysis_type")]
    if with_label:
        cols.append("label")
    return out.select(*cols)
