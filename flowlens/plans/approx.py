"""Approximate diversity jobs: cheap distinct counts on very busy windows and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.sketches import approx_distinct
from flowlens.plans.common import flows_and_grid


def _timed(flows: DataFrame) -> DataFrame:
    return flows.withColumn("_us", F.unix_micros("timestamp"))


def approx_net_diversity(spark: SparkSession, data_dir: str, scale: str = "1min") -> DataFrame:
    """Estimated distinct source and destination addresses and ports per network window."""
    flows, grid = flows_and_grid(spark, data_dir, scale)
    if grid.empty:
        return spark.createDataFrame([], "window string, window_start timestamp, window_end timestamp, "
                                         "approx_src_ips bigint, approx_dst_ips bigint, approx_dst_ports bigint, "
                                         "approx_src_ports bigint")
    return approx_distinct(_timed(flows), grid, [], {
        "approx_src_ips": "src_ip", "approx_dst_ips": "dst_ip", "approx_dst_ports": "dst_port",
        "approx_src_ports": "src_port"})


def approx_host_fanout(spark: SparkSession, data_dir: str, scale: str = "1hr") -> DataFrame:
    """Estimated distinct destinations and ports per source host and window (scan screening)."""
    flows, grid = flows_and_grid(spark, data_dir, scale)
    if grid.empty:
        return spark.createDataFrame([], "window string, window_start timestamp, window_end timestamp, "
                                         "host_ip string, approx_unique_destinations bigint, "
                                         "approx_unique_dst_ports bigint")
    hosts = _timed(flows).where(F.col("src_ip").isNotNull()).withColumnRenamed("src_ip", "host_ip")
    return approx_distinct(hosts, grid, ["host_ip"], {
        "approx_unique_destinations": "dst_ip", "approx_unique_dst_ports": "dst_port"})


def approx_target_fan_in(spark: SparkSession, data_dir: str, scale: str = "1min") -> DataFrame:
    """Estimated distinct sources per destination and window, to spot floods on hot targets."""
    flows, grid = flows_and_grid(spark, data_dir, scale)
    if grid.empty:
        return spark.createDataFrame([], "window string, window_start timestamp, window_end timestamp, "
                                         "target_ip string, approx_unique_sources bigint")
    targets = _timed(flows).where(F.col("dst_ip").isNotNull()).withColumnRenamed("dst_ip", "target_ip")
    return approx_distinct(targets, grid, ["target_ip"], {"approx_unique_sources": "src_ip"})
