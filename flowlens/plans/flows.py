"""Flow-level jobs: capture summary, window assignment, the dense grid, export order, measures and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions import (
    COMMON_PORTS,
    FAILED_STATES_HOST,
    FAILED_STATES_NETWORK,
    PRIVATE_IPV4,
    is_common_port,
    is_failed,
    is_internal,
    num,
)
from flowlens.operators.grid import SCALE_NAMES, assign_windows, dense_grid
from flowlens.plans.common import flows_and_grid, load_flows
from flowlens.plans.sqltext import SIZES_S, bounds_cols, grid_ctes, num_sql


def capture_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last flow time (which anchor the grid), flow, host and target counts.

    Hosts and targets are distinct non-null addresses compared as exact text.
    """
    flows = load_flows(spark, data_dir)
    return flows.agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("flow_count"),
        F.count_distinct("src_ip").alias("host_count"), F.count_distinct("dst_ip").alias("target_count"))


def window_assign(spark: SparkSession, data_dir: str, scale: str = "1min") -> DataFrame:
    """Each flow in every window of the data-anchored grid that holds it."""
    flows, grid = flows_and_grid(spark, data_dir, scale)
    prepared = flows.select("flow_id", F.unix_micros("timestamp").alias("_us"))
    return assign_windows(prepared, grid).select("flow_id", "k", "window", "window_start", "window_end")


def window_grid_dense(spark: SparkSession, data_dir: str, scales=SCALE_NAMES) -> DataFrame:
    """Every window of the grid at each scale, with whether any flow lies in it."""
    flows, grid = flows_and_grid(spark, data_dir, scales)
    if grid.empty:
        return spark.createDataFrame([], "k bigint, is_empty boolean, window string, "
                                         "window_start timestamp, window_end timestamp")
    busy = (assign_windows(flows.select(F.unix_micros("timestamp").alias("_us")), grid)
            .select("window", "k").distinct().withColumn("_busy", F.lit(True)))
    return (dense_grid(spark, grid).join(busy, ["window", "k"], "left")
            .select("k", F.col("_busy").isNull().alias("is_empty"), "window", "window_start", "window_end"))


def flows_time_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """All flows in ascending time order, null times last, for replay and inspection.

    Spark range-partitions on the time and sorts each partition, so the export is
    parallel and its order holds across the written files. Equal and missing times are
    ordered by flow id, so that they spread over several partitions too.
    """
    return load_flows(spark, data_dir).orderBy(F.asc_nulls_last("timestamp"), "flow_id")


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte counts and duration as numbers, with null and NaN read as 0."""
    flows = load_flows(spark, data_dir)
    return flows.select("flow_id", num("orig_bytes").alias("orig_bytes"), num("dst_bytes").alias("dst_bytes"),
                        num("duration").alias("duration"))


def flag_failed_conn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each flow failed, under the network (four states) and host (five) definitions."""
    flows = load_flows(spark, data_dir)
    return flows.select("flow_id", "conn_state",
                        is_failed("conn_state", FAILED_STATES_NETWORK).alias("failed_network"),
                        is_failed("conn_state", FAILED_STATES_HOST).alias("failed_host"))


def flag_internal_dst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each flow's destination passes the loose private IPv4 test."""
    flows = load_flows(spark, data_dir)
    return flows.select("flow_id", "dst_ip", is_internal("dst_ip").alias("is_internal"))


def flag_common_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each flow goes to a well-known service port."""
    flows = load_flows(spark, data_dir)
    return flows.select("flow_id", "dst_port", is_common_port("dst_port").alias("is_common"))


# Reference SQL (DuckDB).
CAPTURE_SUMMARY_SQL = """SELECT min("timestamp") AS first_ts, max("timestamp") AS last_ts, count(*) AS flow_count,
  count(DISTINCT src_ip) AS host_count, count(DISTINCT dst_ip) AS target_count FROM flow_log"""
WINDOW_ASSIGN_SQL = f"""WITH {grid_ctes("1min")}
SELECT flow_id, k, {bounds_cols()} FROM fw"""


def _dense_sql() -> str:
    parts = []
    for name in SCALE_NAMES:
        w = SIZES_S[name] * 1_000_000
        s = w // 2
        parts.append(f"""SELECT '{name}' AS "window", k, t0 + k * {s} AS ws, t0 + k * {s} + {w} AS we
  FROM (SELECT t0, unnest(range(0, (t1 - t0 + {s} - {w}) // {s} + 1)) AS k FROM b WHERE t1 - t0 + {s} - {w} >= 0)""")
    grid = "\n  UNION ALL\n  ".join(parts)
    return f"""WITH f AS (SELECT epoch_us("timestamp") AS us FROM flow_log WHERE "timestamp" IS NOT NULL),
b AS (SELECT min(us) AS t0, max(us) AS t1 FROM f),
g AS ({grid})
SELECT k, NOT EXISTS (SELECT 1 FROM f WHERE f.us >= g.ws AND f.us < g.we) AS is_empty, {bounds_cols()} FROM g"""


WINDOW_GRID_DENSE_SQL = _dense_sql()
FLOWS_TIME_ORDERED_SQL = 'SELECT * FROM flow_log ORDER BY "timestamp" NULLS LAST'
COERCE_MEASURES_SQL = f"""SELECT flow_id, {num_sql("orig_bytes")} AS orig_bytes, {num_sql("dst_bytes")} AS dst_bytes,
  {num_sql("duration")} AS duration FROM flow_log"""
FLAG_FAILED_CONN_SQL = f"""SELECT flow_id, conn_state,
  coalesce(conn_state IN ({", ".join(f"'{s}'" for s in FAILED_STATES_NETWORK)}), false) AS failed_network,
  coalesce(conn_state IN ({", ".join(f"'{s}'" for s in FAILED_STATES_HOST)}), false) AS failed_host FROM flow_log"""
FLAG_INTERNAL_DST_SQL = f"""SELECT flow_id, dst_ip, coalesce(regexp_matches(dst_ip, '{PRIVATE_IPV4}'), false) AS is_internal
FROM flow_log"""
FLAG_COMMON_PORT_SQL = f"""SELECT flow_id, dst_port, coalesce(dst_port IN ({", ".join(str(p) for p in COMMON_PORTS)}), false) AS is_common
FROM flow_log"""
