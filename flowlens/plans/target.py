"""Target-lens jobs: what happens to each destination per window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.functions import FAILED_STATES_NETWORK
from flowlens.operators.target import target_windows
from flowlens.plans.common import flows_and_grid
from flowlens.plans.sqltext import bounds_cols, grid_ctes, num_sql

TARGET_SCALE = "15min"
KEY = ["window", "window_start", "window_end", "target_ip"]


def target_features(spark: SparkSession, data_dir: str, families, columns, scale: str = TARGET_SCALE) -> DataFrame:
    """Selected target-lens features of ``flow_log`` at one scale, as ``columns``."""
    flows, grid = flows_and_grid(spark, data_dir, scale)
    return target_windows(flows, grid, families=families, label_col=None).select(*columns)


def target_incoming_count(spark: SparkSession, data_dir: str, scale: str = TARGET_SCALE) -> DataFrame:
    """Flows arriving at each destination in every window where it is hit."""
    return target_features(spark, data_dir, ["incoming_count"], [*KEY, "target_incoming_count"], scale)


def target_src_diversity(spark: SparkSession, data_dir: str, scale: str = TARGET_SCALE) -> DataFrame:
    """Distinct sources reaching each destination per window, absolute and per flow (fan-in)."""
    return target_features(spark, data_dir, ["src_diversity"],
                           [*KEY, "target_unique_sources", "target_source_diversity"], scale)


def target_top_source(spark: SparkSession, data_dir: str, scale: str = TARGET_SCALE) -> DataFrame:
    """Share of a destination's flows that come from its busiest source per window."""
    return target_features(spark, data_dir, ["top_source"], [*KEY, "target_top_source_ratio"], scale)


def target_ports_hit(spark: SparkSession, data_dir: str, scale: str = TARGET_SCALE) -> DataFrame:
    """Distinct ports hit on each destination per window."""
    return target_features(spark, data_dir, ["ports_hit"], [*KEY, "target_unique_ports_hit"], scale)


def target_top_port(spark: SparkSession, data_dir: str, scale: str = TARGET_SCALE) -> DataFrame:
    """Busiest port of each destination per window and its share of the destination's flows."""
    return target_features(spark, data_dir, ["top_port"], [*KEY, "target_most_hit_port", "target_top_port_ratio"], scale)


def target_failed_ratio(spark: SparkSession, data_dir: str, scale: str = TARGET_SCALE) -> DataFrame:
    """Share of failed incoming connections per destination and window."""
    return target_features(spark, data_dir, ["failed_ratio"], [*KEY, "target_failed_incoming_ratio"], scale)


def target_bytes_received(spark: SparkSession, data_dir: str, scale: str = TARGET_SCALE) -> DataFrame:
    """Total responder bytes on flows to each destination per window."""
    return target_features(spark, data_dir, ["bytes_received"], [*KEY, "target_bytes_received_sum"], scale)


def target_windows_table(spark: SparkSession, data_dir: str, scale: str = TARGET_SCALE,
                         label_col: str = "label") -> DataFrame:
    """The whole target-lens table at one scale: 9 features and the majority label."""
    flows, grid = flows_and_grid(spark, data_dir, scale)
    return target_windows(flows, grid, label_col=label_col)


def _target_sql(scale: str) -> str:
    failed = ", ".join(f"'{s}'" for s in FAILED_STATES_NETWORK)
    return f"""WITH {grid_ctes(scale)},
tw AS (SELECT * FROM fw WHERE dst_ip IS NOT NULL),
ta AS (
  SELECT "window", k, ws, we, dst_ip, count(*) AS n, count(DISTINCT src_ip) AS u_src,
    count(DISTINCT dst_port) AS u_port,
    count(*) FILTER (WHERE conn_state IN ({failed})) AS failed, sum({num_sql("dst_bytes")}) AS recv
  FROM tw GROUP BY ALL
),
sc AS (SELECT "window", k, dst_ip, max(c) AS top FROM (
         SELECT "window", k, dst_ip, src_ip, count(*) AS c FROM tw WHERE src_ip IS NOT NULL GROUP BY ALL)
       GROUP BY ALL),
pc AS (SELECT "window", k, dst_ip, dst_port, c FROM (
         SELECT "window", k, dst_ip, dst_port, count(*) AS c,
                row_number() OVER (PARTITION BY "window", k, dst_ip ORDER BY count(*) DESC, min(us), dst_port) AS rn
         FROM tw WHERE dst_port IS NOT NULL GROUP BY "window", k, dst_ip, dst_port)
       WHERE rn = 1),
target AS (
  SELECT {bounds_cols()}, ta.dst_ip AS target_ip, n AS target_incoming_count,
    u_src AS target_unique_sources, u_src / n AS target_source_diversity,
    sc.top / n AS target_top_source_ratio, u_port AS target_unique_ports_hit,
    pc.dst_port AS target_most_hit_port, pc.c / n AS target_top_port_ratio,
    failed / n AS target_failed_incoming_ratio, recv AS target_bytes_received_sum
  FROM ta LEFT JOIN sc USING ("window", k, dst_ip) LEFT JOIN pc USING ("window", k, dst_ip)
)"""


def _target_select(*cols: str, scale: str = TARGET_SCALE) -> str:
    return f"{_target_sql(scale)}\nSELECT {', '.join(f'{chr(34)}{c}{chr(34)}' for c in cols)} FROM target"


_K = ("window", "window_start", "window_end", "target_ip")

# Reference SQL (DuckDB) for the target-lens jobs at their default scale.
TARGET_INCOMING_COUNT_SQL = _target_select(*_K, "target_incoming_count")
TARGET_SRC_DIVERSITY_SQL = _target_select(*_K, "target_unique_sources", "target_source_diversity")
TARGET_TOP_SOURCE_SQL = _target_select(*_K, "target_top_source_ratio")
TARGET_PORTS_HIT_SQL = _target_select(*_K, "target_unique_ports_hit")
TARGET_TOP_PORT_SQL = _target_select(*_K, "target_most_hit_port", "target_top_port_ratio")
TARGET_FAILED_RATIO_SQL = _target_select(*_K, "target_failed_incoming_ratio")
TARGET_BYTES_RECEIVED_SQL = _target_select(*_K, "target_bytes_received_sum")
