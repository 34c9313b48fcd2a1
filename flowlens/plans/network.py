"""Network-lens jobs: traffic features of every window of the grid, empty ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.functions import FAILED_STATES_NETWORK
from flowlens.operators.network import network_windows
from flowlens.plans.common import flows_and_grid
from flowlens.plans.sqltext import bounds_cols, grid_ctes, num_sql

NETWORK_SCALE = "1min"
KEY = ["window", "window_start", "window_end"]


def network_features(spark: SparkSession, data_dir: str, families, columns, scale: str = NETWORK_SCALE,
                     label_col: str | None = None) -> DataFrame:
    """Selected network-lens features of ``flow_log`` at one scale, as ``columns``."""
    flows, grid = flows_and_grid(spark, data_dir, scale)
    return network_windows(spark, flows, grid, families=families, label_col=label_col).select(*columns)


def net_conn_count(spark: SparkSession, data_dir: str, scale: str = NETWORK_SCALE) -> DataFrame:
    """Flows in every window of the grid; 0 for an empty window."""
    return network_features(spark, data_dir, ["conn_count"], [*KEY, "conn_count"], scale)


def net_orig_bytes(spark: SparkSession, data_dir: str, scale: str = NETWORK_SCALE) -> DataFrame:
    """Sum, mean and population deviation of originator bytes per window."""
    return network_features(spark, data_dir, ["orig_bytes"],
                            [*KEY, "orig_bytes_sum", "orig_bytes_mean", "orig_bytes_std"], scale)


def net_dst_bytes(spark: SparkSession, data_dir: str, scale: str = NETWORK_SCALE) -> DataFrame:
    """Sum, mean and population deviation of responder bytes per window."""
    return network_features(spark, data_dir, ["dst_bytes"],
                            [*KEY, "dst_bytes_sum", "dst_bytes_mean", "dst_bytes_std"], scale)


def net_bytes_ratio(spark: SparkSession, data_dir: str, scale: str = NETWORK_SCALE) -> DataFrame:
    """Bytes sent over bytes received across the network per window."""
    return network_features(spark, data_dir, ["bytes_ratio"], [*KEY, "bytes_ratio"], scale)


def net_duration(spark: SparkSession, data_dir: str, scale: str = NETWORK_SCALE) -> DataFrame:
    """Mean, maximum and population deviation of flow durations per window."""
    return network_features(spark, data_dir, ["duration"],
                            [*KEY, "duration_mean", "duration_max", "duration_std"], scale)


def net_diversity(spark: SparkSession, data_dir: str, scale: str = NETWORK_SCALE) -> DataFrame:
    """Distinct source and destination addresses and ports per window."""
    return network_features(spark, data_dir, ["unique_src_ip", "unique_dst_ip", "unique_dst_port", "unique_src_port"],
                            [*KEY, "unique_src_ips", "unique_dst_ips", "unique_dst_ports", "unique_src_ports"], scale)


def net_conn_states(spark: SparkSession, data_dir: str, scale: str = NETWORK_SCALE) -> DataFrame:
    """Distinct connection states and the share of failed connections per window."""
    return network_features(spark, data_dir, ["conn_states"], [*KEY, "unique_conn_states", "failed_conn_ratio"], scale)


def net_protocol_mix(spark: SparkSession, data_dir: str, scale: str = NETWORK_SCALE) -> DataFrame:
    """Shares of TCP, UDP and ICMP among flows with a known protocol per window."""
    return network_features(spark, data_dir, ["protocol_mix"],
                            [*KEY, "proto_ratio_tcp", "proto_ratio_udp", "proto_ratio_icmp"], scale)


def net_top_src_fanout(spark: SparkSession, data_dir: str, scale: str = NETWORK_SCALE) -> DataFrame:
    """Distinct destinations reached by each window's busiest source."""
    return network_features(spark, data_dir, ["top_src_fanout"], [*KEY, "top_src_fanout"], scale)


def net_inter_arrival(spark: SparkSession, data_dir: str, scale: str = NETWORK_SCALE) -> DataFrame:
    """Mean, deviation and minimum gap between consecutive flows network-wide per window."""
    return network_features(spark, data_dir, ["inter_arrival"], [*KEY, "iat_mean", "iat_std", "iat_min"], scale)


def window_majority_label(spark: SparkSession, data_dir: str, scale: str = NETWORK_SCALE,
                          label_col: str = "label") -> DataFrame:
    """Most frequent label of each window's flows ('unknown' if all null, null if empty)."""
    flows, grid = flows_and_grid(spark, data_dir, scale)
    return (network_windows(spark, flows, grid, families=[], label_col=label_col)
            .select("label", "window", "window_start", "window_end"))


def network_windows_table(spark: SparkSession, data_dir: str, scale: str = NETWORK_SCALE,
                          label_col: str = "label") -> DataFrame:
    """The whole network-lens table at one scale: 24 features and the majority label."""
    flows, grid = flows_and_grid(spark, data_dir, scale)
    return network_windows(spark, flows, grid, label_col=label_col)


def _network_sql(scale: str) -> str:
    failed = ", ".join(f"'{s}'" for s in FAILED_STATES_NETWORK)
    ob, db, dur = num_sql("orig_bytes"), num_sql("dst_bytes"), num_sql("duration")
    return f"""WITH {grid_ctes(scale)},
nw AS (SELECT *, us - lag(us) OVER (PARTITION BY "window", k ORDER BY us) AS gap FROM fw),
na AS (
  SELECT "window", k, count(*) AS n,
    sum({ob}) AS orig_bytes_sum, avg({ob}) AS orig_bytes_mean, stddev_pop({ob}) AS orig_bytes_std,
    sum({db}) AS dst_bytes_sum, avg({db}) AS dst_bytes_mean, stddev_pop({db}) AS dst_bytes_std,
    avg({dur}) AS duration_mean, max({dur}) AS duration_max, stddev_pop({dur}) AS duration_std,
    count(DISTINCT src_ip) AS unique_src_ips, count(DISTINCT dst_ip) AS unique_dst_ips,
    count(DISTINCT dst_port) AS unique_dst_ports, count(DISTINCT src_port) AS unique_src_ports,
    count(DISTINCT conn_state) AS unique_conn_states,
    count(*) FILTER (WHERE conn_state IN ({failed})) / count(*) AS failed_conn_ratio,
    coalesce(count(*) FILTER (WHERE lower(protocol) = 'tcp') / nullif(count(protocol), 0), 0.0) AS proto_ratio_tcp,
    coalesce(count(*) FILTER (WHERE lower(protocol) = 'udp') / nullif(count(protocol), 0), 0.0) AS proto_ratio_udp,
    coalesce(count(*) FILTER (WHERE lower(protocol) = 'icmp') / nullif(count(protocol), 0), 0.0) AS proto_ratio_icmp,
    avg(gap) / 1e6 AS iat_mean, stddev_pop(gap) / 1e6 AS iat_std, min(gap) / 1e6 AS iat_min
  FROM nw GROUP BY ALL
),
src AS (SELECT "window", k, src_ip, count(*) AS c, min(us) AS first_us, count(DISTINCT dst_ip) AS fan
        FROM fw WHERE src_ip IS NOT NULL GROUP BY ALL),
top AS (SELECT "window", k, fan FROM (
          SELECT *, row_number() OVER (PARTITION BY "window", k ORDER BY c DESC, first_us, src_ip) AS rn FROM src)
        WHERE rn = 1),
lab AS (SELECT "window", k, label FROM (
          SELECT "window", k, label, row_number() OVER (PARTITION BY "window", k ORDER BY count(*) DESC, label) AS rn
          FROM fw WHERE label IS NOT NULL GROUP BY "window", k, label)
        WHERE rn = 1),
net AS (
  SELECT {bounds_cols()}, coalesce(na.n, 0) AS conn_count,
    orig_bytes_sum, orig_bytes_mean, orig_bytes_std, dst_bytes_sum, dst_bytes_mean, dst_bytes_std,
    orig_bytes_sum / (dst_bytes_sum + 1e-9) AS bytes_ratio,
    duration_mean, duration_max, duration_std,
    unique_src_ips, unique_dst_ips, unique_dst_ports, unique_src_ports, unique_conn_states, failed_conn_ratio,
    proto_ratio_tcp, proto_ratio_udp, proto_ratio_icmp, top.fan AS top_src_fanout, iat_mean, iat_std, iat_min,
    CASE WHEN na.n > 0 THEN coalesce(lab.label, 'unknown') END AS label
  FROM g LEFT JOIN na USING ("window", k) LEFT JOIN top USING ("window", k) LEFT JOIN lab USING ("window", k)
)"""


def _net_select(*cols: str, scale: str = NETWORK_SCALE) -> str:
    return f"{_network_sql(scale)}\nSELECT {', '.join(f'{chr(34)}{c}{chr(34)}' for c in cols)} FROM net"


_K = ("window", "window_start", "window_end")

# Reference SQL (DuckDB) for the network-lens jobs at their default scale.
NET_CONN_COUNT_SQL = _net_select(*_K, "conn_count")
NET_ORIG_BYTES_SQL = _net_select(*_K, "orig_bytes_sum", "orig_bytes_mean", "orig_bytes_std")
NET_DST_BYTES_SQL = _net_select(*_K, "dst_bytes_sum", "dst_bytes_mean", "dst_bytes_std")
NET_BYTES_RATIO_SQL = _net_select(*_K, "bytes_ratio")
NET_DURATION_SQL = _net_select(*_K, "duration_mean", "duration_max", "duration_std")
NET_DIVERSITY_SQL = _net_select(*_K, "unique_src_ips", "unique_dst_ips", "unique_dst_ports", "unique_src_ports")
NET_CONN_STATES_SQL = _net_select(*_K, "unique_conn_states", "failed_conn_ratio")
NET_PROTOCOL_MIX_SQL = _net_select(*_K, "proto_ratio_tcp", "proto_ratio_udp", "proto_ratio_icmp")
NET_TOP_SRC_FANOUT_SQL = _net_select(*_K, "top_src_fanout")
NET_INTER_ARRIVAL_SQL = _net_select(*_K, "iat_mean", "iat_std", "iat_min")
WINDOW_MAJORITY_LABEL_SQL = _net_select("label", *_K)
