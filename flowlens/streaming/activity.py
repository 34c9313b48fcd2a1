"""Streaming window aggregates on a fixed origin: host activity and per-minute network volume."""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions import num
from flowlens.io import job_dir
from flowlens.parts import NO_BATCH, add_part, read_parts
from flowlens.plans.sqltext import ts_sql
from flowlens.streaming.source import read_stream

# Grid origin of the site's capture day, 2024-03-05 06:00 UTC.
CAPTURE_ORIGIN = datetime(2024, 3, 5, 6, 0, tzinfo=timezone.utc)


def _window(origin: datetime, size_s: int, step_s: int):
    """Spark's event-time window laid on a grid that starts at ``origin``."""
    offset = int(origin.timestamp()) % step_s
    return F.window("timestamp", f"{size_s} seconds", f"{step_s} seconds", f"{offset} seconds")


@dataclass(frozen=True)
class WindowTable:
    """A window aggregate in three steps: ``first`` over the rows of a batch gives its parts,
    ``folded`` merges parts of several batches, and ``results`` are read off them."""

    keys: tuple[str, ...]
    first: dict[str, Column]
    folded: dict[str, Column]
    results: dict[str, Column]
    size_s: int
    step_s: int
    origin: datetime = CAPTURE_ORIGIN

    def parts(self, flows: DataFrame) -> DataFrame:
        """One row per window and key; rows without a time or key belong to no window."""
        rows = flows.dropna(subset=["timestamp", *self.keys]).withColumn("w", _window(self.origin, self.size_s, self.step_s))
        return (rows.where(F.col("w.start") >= F.lit(self.origin))
                .groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *self.keys)
                .agg(*[value.alias(name) for name, value in self.first.items()]))

    def fold(self, parts: DataFrame) -> DataFrame:
        """The parts of several batches as those of one."""
        return parts.groupBy("window_start", "window_end", *self.keys).agg(
            *[value.alias(name) for name, value in self.folded.items()])

    def merge(self, parts: DataFrame) -> DataFrame:
        """The table that the parts of all batches make up."""
        return self.fold(parts).select("window_start", "window_end", *self.keys,
                                       *[value.alias(name) for name, value in self.results.items()])


def host_activity(size_s: int = 300, step_s: int = 150) -> WindowTable:
    """Per source host and sliding window: flows, bytes sent and distinct destination ports.

    Ports are kept as a set, which the port space bounds.
    """
    return WindowTable(
        ("src_ip",), {"flows": F.count(F.lit(1)), "sent": F.sum(num("orig_bytes")), "ports": F.collect_set("dst_port")},
        {"flows": F.sum("flows"), "sent": F.sum("sent"), "ports": F.array_distinct(F.flatten(F.collect_set("ports")))},
        {"host_conn_count": F.col("flows"), "host_bytes_sent_sum": F.col("sent"),
         "host_unique_dst_ports": F.size("ports").cast("bigint")}, size_s, step_s)


def network_volume_late(size_s: int = 60, late_after_s: int = 600) -> WindowTable:
    """Per tumbling window: on-time flow count and byte sums, and the count of late rows.

    A row is late when it was received (``ingest_ts``) more than ``late_after_s`` after its
    window closed. Late rows are counted apart instead of being dropped.
    """
    late = F.coalesce(F.col("ingest_ts") > F.col("w.end") + F.expr(f"INTERVAL {late_after_s} SECONDS"), F.lit(False))
    names = ("conn_count", "orig_bytes_sum", "dst_bytes_sum", "late_count")
    return WindowTable((), {
        "conn_count": F.count_if(~late), "orig_bytes_sum": F.sum(F.when(~late, num("orig_bytes")).otherwise(0.0)),
        "dst_bytes_sum": F.sum(F.when(~late, num("dst_bytes")).otherwise(0.0)), "late_count": F.count_if(late)},
        {name: F.sum(name) for name in names}, {name: F.col(name) for name in names}, size_s, size_s)


def target_fan_in(size_s: int = 60, lg_k: int = 12) -> WindowTable:
    """Per destination and tumbling window: flows and the estimated number of distinct sources.

    The distinct count is an HLL sketch of a fixed size however many sources a flood brings.
    """
    return WindowTable(
        ("dst_ip",), {"flows": F.count(F.lit(1)), "sources": F.hll_sketch_agg("src_ip", lg_k)},
        {"flows": F.sum("flows"), "sources": F.hll_union_agg("sources")},
        {"target_incoming_count": F.col("flows"), "approx_unique_sources": F.hll_sketch_estimate("sources")},
        size_s, size_s)


def stream_windows(flows: DataFrame, table: WindowTable, base: str) -> DataFrame:
    """Stream flows into the table kept below ``base``, resuming where it stopped; return the table.

    No state is held between micro-batches, so a row counts however late it arrives, and a
    micro-batch that is replayed after a failure replaces itself.
    """
    path, spark = os.path.join(base, "table"), flows.sparkSession
    add_part(table.parts(spark.createDataFrame([], flows.schema)), path, NO_BATCH)
    (flows.writeStream.foreachBatch(lambda batch, number: add_part(table.parts(batch), path, number))
     .option("checkpointLocation", os.path.join(base, "checkpoint")).trigger(availableNow=True).start().awaitTermination())
    return table.merge(read_parts(spark, path))


def streaming_host_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``flow_log`` into a host-activity table of 5-minute windows sliding by 150 s."""
    flows = read_stream(spark, data_dir, "flow_log", max_files_per_trigger)
    return stream_windows(flows, host_activity(), job_dir(spark, "streaming_host_activity", out_dir)).withColumnRenamed("src_ip", "host_ip")


def streaming_network_volume_late(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``flow_log`` into per-minute network volume, counting rows that arrive late."""
    flows = read_stream(spark, data_dir, "flow_log", max_files_per_trigger)
    return stream_windows(flows, network_volume_late(), job_dir(spark, "streaming_network_volume_late", out_dir))


def streaming_target_fan_in(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``flow_log`` into per-minute fan-in of every destination."""
    flows = read_stream(spark, data_dir, "flow_log", max_files_per_trigger)
    return stream_windows(flows, target_fan_in(), job_dir(spark, "streaming_target_fan_in", out_dir)).withColumnRenamed("dst_ip", "target_ip")


_O_US = int(CAPTURE_ORIGIN.timestamp()) * 1_000_000

# Reference SQL (DuckDB) for the two streaming aggregates, computed in batch.
STREAMING_HOST_ACTIVITY_SQL = f"""WITH f AS (
  SELECT *, epoch_us("timestamp") - {_O_US} AS d FROM flow_log WHERE "timestamp" IS NOT NULL AND src_ip IS NOT NULL),
fw AS (SELECT f.*, k FROM f, (SELECT unnest([0, 1]) AS j) AS o, LATERAL (SELECT (d // 150000000) - j AS k) AS kk
       WHERE k >= 0 AND d >= k * 150000000 AND d < k * 150000000 + 300000000)
SELECT {ts_sql(f"{_O_US} + k * 150000000")} AS window_start, {ts_sql(f"{_O_US} + k * 150000000 + 300000000")} AS window_end,
  src_ip AS host_ip, count(*) AS host_conn_count,
  sum(CASE WHEN orig_bytes IS NULL OR isnan(orig_bytes) THEN 0.0 ELSE orig_bytes END) AS host_bytes_sent_sum,
  count(DISTINCT dst_port) AS host_unique_dst_ports
FROM fw GROUP BY k, src_ip"""
STREAMING_NETWORK_VOLUME_LATE_SQL = f"""WITH f AS (
  SELECT *, (epoch_us("timestamp") - {_O_US}) // 60000000 AS k FROM flow_log WHERE "timestamp" IS NOT NULL),
t AS (SELECT *, coalesce(epoch_us(ingest_ts) > {_O_US} + (k + 1) * 60000000 + 600000000, false) AS late
      FROM f WHERE k >= 0)
SELECT {ts_sql(f"{_O_US} + k * 60000000")} AS window_start, {ts_sql(f"{_O_US} + (k + 1) * 60000000")} AS window_end,
  count(*) FILTER (WHERE NOT late) AS conn_count,
  coalesce(sum(CASE WHEN late OR orig_bytes IS NULL OR isnan(orig_bytes) THEN 0.0 ELSE orig_bytes END), 0.0) AS orig_bytes_sum,
  coalesce(sum(CASE WHEN late OR dst_bytes IS NULL OR isnan(dst_bytes) THEN 0.0 ELSE dst_bytes END), 0.0) AS dst_bytes_sum,
  count(*) FILTER (WHERE late) AS late_count
FROM t GROUP BY k"""
