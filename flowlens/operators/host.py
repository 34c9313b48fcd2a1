"""Host lens: one row per active (source host, window) with 36 behavioural features.

The features profile what one source does inside a window: volume sent and received,
fan-out over destinations and ports, timing regularity of its connections (beaconing),
failures, the mix of outcomes and protocols, where it connects (internal or external,
well-known ports) and how scan-like its port pattern is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.grid import Grid
from flowlens.operators.lens import (
    EPS,
    Family,
    aggregate_lens,
    entity_windows,
    label_family,
    only_needed,
    ratio,
    select_families,
    usable,
    with_bounds,
)

# Time salt for the predecessor search: a busy host is split into one-second groups.
HOST_BUCKET_US = 1_000_000


def _n():
    return F.col("_n")


HOST_FAMILIES: tuple[Family, ...] = (
    Family("conn_count", (), ("host_conn_count",),
           finals=lambda: [_n().alias("host_conn_count")]),
    Family("bytes_sent", ("orig_bytes",),
           ("host_bytes_sent_sum", "host_bytes_sent_mean", "host_bytes_sent_std", "host_bytes_sent_max"),
           aggs=lambda: {"_ob_sum": F.sum("_ob"), "_ob_mean": F.avg("_ob"),
                         "_ob_std": F.stddev_pop("_ob"), "_ob_max": F.max("_ob")},
           finals=lambda: [F.col("_ob_sum").alias("host_bytes_sent_sum"),
                           F.col("_ob_mean").alias("host_bytes_sent_mean"),
                           F.col("_ob_std").alias("host_bytes_sent_std"),
                           F.col("_ob_max").alias("host_bytes_sent_max")]),
    Family("bytes_recv", ("dst_bytes",),
           ("host_bytes_recv_sum", "host_bytes_recv_mean", "host_bytes_recv_std"),
           aggs=lambda: {"_db_sum": F.sum("_db"), "_db_mean": F.avg("_db"), "_db_std": F.stddev_pop("_db")},
           finals=lambda: [F.col("_db_sum").alias("host_bytes_recv_sum"),
                           F.col("_db_mean").alias("host_bytes_recv_mean"),
                           F.col("_db_std").alias("host_bytes_recv_std")]),
    Family("upload_ratio", ("orig_bytes", "dst_bytes"), ("host_upload_download_ratio",),
           aggs=lambda: {"_ob_sum": F.sum("_ob"), "_db_sum": F.sum("_db")},
           finals=lambda: [(F.col("_ob_sum") / (F.col("_db_sum") + F.lit(EPS))).alias("host_upload_download_ratio")]),
    Family("dst_diversity", ("dst_ip",), ("host_unique_destinations", "host_destination_diversity"),
           stats=(("distinct", "dst_ip"),),
           finals=lambda: [F.coalesce(F.col("_distinct_dst_ip"), F.lit(0)).alias("host_unique_destinations"),
                           ratio(F.coalesce(F.col("_distinct_dst_ip"), F.lit(0)), _n()).alias("host_destination_diversity")]),
    Family("port_diversity", ("dst_port",), ("host_unique_dst_ports", "host_port_diversity"),
           stats=(("distinct", "dst_port"),),
           finals=lambda: [F.coalesce(F.col("_distinct_dst_port"), F.lit(0)).alias("host_unique_dst_ports"),
                           ratio(F.coalesce(F.col("_distinct_dst_port"), F.lit(0)), _n()).alias("host_port_diversity")]),
    Family("protocol_count", ("protocol",), ("host_unique_protocols",),
           stats=(("distinct", "protocol"),),
           finals=lambda: [F.coalesce(F.col("_distinct_protocol"), F.lit(0)).alias("host_unique_protocols")]),
    Family("inter_arrival", (), ("host_iat_mean", "host_iat_std", "host_iat_min", "host_iat_max"), gaps=True,
           aggs=lambda: {"_g_sum": F.sum("_gap"), "_g_cnt": F.count("_gap"), "_g_std": F.stddev_pop("_gap"),
                         "_g_min": F.min("_gap"), "_g_max": F.max("_gap")},
           finals=lambda: [(ratio(F.col("_g_sum"), F.col("_g_cnt")) / 1e6).alias("host_iat_mean"),
                           (F.col("_g_std") / 1e6).alias("host_iat_std"),
                           (F.col("_g_min") / 1e6).alias("host_iat_min"),
                           (F.col("_g_max") / 1e6).alias("host_iat_max")]),
    Family("beacon_cv", (), ("host_iat_cv",), gaps=True,
           aggs=lambda: {"_g_sum": F.sum("_gap"), "_g_cnt": F.count("_gap"), "_g_std": F.stddev_pop("_gap")},
           finals=lambda: [F.when(ratio(F.col("_g_sum"), F.col("_g_cnt")) > 0,
                                  F.col("_g_std") / ratio(F.col("_g_sum"), F.col("_g_cnt"))).alias("host_iat_cv")]),
    Family("duration", ("duration",), ("host_duration_mean", "host_duration_std", "host_duration_max"),
           aggs=lambda: {"_dur_mean": F.avg("_dur"), "_dur_std": F.stddev_pop("_dur"), "_dur_max": F.max("_dur")},
           finals=lambda: [F.col("_dur_mean").alias("host_duration_mean"),
                           F.col("_dur_std").alias("host_duration_std"),
                           F.col("_dur_max").alias("host_duration_max")]),
    Family("failed_conns", ("conn_state",), ("host_failed_count", "host_failed_ratio"),
           aggs=lambda: {"_fail_h_cnt": F.count_if("_fail_h")},
           finals=lambda: [F.col("_fail_h_cnt").alias("host_failed_count"),
                           ratio(F.col("_fail_h_cnt"), _n()).alias("host_failed_ratio")]),
    Family("state_entropy", ("conn_state",), ("host_conn_state_entropy",),
           stats=(("entropy", "conn_state"),),
           finals=lambda: [(F.coalesce(F.col("_entropy_conn_state"), F.lit(0.0)) + F.lit(0.0)).alias("host_conn_state_entropy")]),
    Family("protocol_mix", ("protocol",), ("host_proto_ratio_tcp", "host_proto_ratio_udp", "host_proto_ratio_icmp"),
           aggs=lambda: {"_proto_cnt": F.count("_proto"),
                         **{f"_proto_{p}": F.count_if(F.col("_proto") == p) for p in ("tcp", "udp", "icmp")}},
           finals=lambda: [F.coalesce(ratio(F.col(f"_proto_{p}"), F.col("_proto_cnt")), F.lit(0.0)).alias(f"host_proto_ratio_{p}")
                           for p in ("tcp", "udp", "icmp")]),
    Family("top_destination", ("dst_ip",), ("host_top_dst_count", "host_top_dst_ratio"),
           stats=(("top", "dst_ip"),),
           finals=lambda: [F.col("_top_dst_ip").alias("host_top_dst_count"),
                           ratio(F.col("_top_dst_ip"), _n()).alias("host_top_dst_ratio")]),
    Family("internal_external", ("dst_ip",),
           ("host_internal_conn_count", "host_external_conn_count", "host_external_ratio"),
           aggs=lambda: {"_internal_cnt": F.count_if("_internal")},
           finals=lambda: [F.col("_internal_cnt").alias("host_internal_conn_count"),
                           (_n() - F.col("_internal_cnt")).alias("host_external_conn_count"),
                           ratio(_n() - F.col("_internal_cnt"), _n()).alias("host_external_ratio")]),
    Family("common_ports", ("dst_port",), ("host_common_port_ratio", "host_uncommon_port_count"),
           aggs=lambda: {"_common_cnt": F.count_if("_common")},
           finals=lambda: [ratio(F.col("_common_cnt"), _n()).alias("host_common_port_ratio"),
                           (_n() - F.col("_common_cnt")).alias("host_uncommon_port_count")]),
    Family("port_scan_score", ("dst_port",), ("host_port_scan_score",),
           stats=(("distinct", "dst_port"), ("singles", "dst_port")),
           finals=lambda: [F.when(F.col("_distinct_dst_port") > 10,
                                  ratio(F.col("_singles_dst_port"), F.col("_distinct_dst_port"))).alias("host_port_scan_score")]),
)

HOST_FAMILY_NAMES = tuple(f.name for f in HOST_FAMILIES)


def host_windows(flows: DataFrame, grid: Grid, families=None, label_col: str | None = "label",
                 by: tuple[str, ...] = ()) -> DataFrame:
    """Host-lens table: one row per (window, active source host) at every scale of ``grid``.

    ``flows`` has canonical column names. ``families`` picks feature families by name
    (default all); families whose inputs are missing are left out. Flows with a null
    source are in no host row. A ``label`` column (majority label) is added when
    ``label_col`` is a column of ``flows``. ``by`` names non-null columns that split hosts
    further (a sensor feed, a site); they come before ``host_ip`` in the output.
    """
    if "src_ip" not in flows.columns:
        raise ValueError("the host lens needs a src_ip column")
    fams = usable(select_families(HOST_FAMILIES, families), flows.columns)
    with_label = label_col is not None and label_col in flows.columns
    if with_label:
        fams.append(label_family(label_col))
    keys = [*by, "src_ip"]
    windowed = entity_windows(only_needed(flows.where(F.col("src_ip").isNotNull()), keys, fams), grid, keys)
    out = with_bounds(aggregate_lens(windowed, [*keys, "_cell"], fams), grid)
    outputs = [o for f in fams if f.name != "label" for o in f.outputs]
    cols = ["window", "window_start", "window_end", *by, F.col("src_ip").alias("host_ip"), *outputs,
            F.lit("host").alias("analysis_type")]
    if with_label:
        cols.append("label")
    return out.select(*cols)
