"""Archive delivered flow records into an hour-partitioned table, exactly once."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.io import job_dir
from flowlens.operators.grid import floor_div
from flowlens.streaming.source import read_stream

HOUR_US = 3_600_000_000


def with_event_hour(flows: DataFrame) -> DataFrame:
    """Add ``event_hour``: the flow time truncated to its UTC hour (null when the time is)."""
    us = F.unix_micros(F.col("timestamp"))
    return flows.withColumn("event_hour", F.timestamp_micros(floor_div(us, HOUR_US) * HOUR_US))


def start_archive(flows: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Start the archive stream: Parquet partitioned by ``event_hour``.

    The file sink records each committed batch in its metadata log and the checkpoint
    records the source offsets, so a stopped and restarted job neither loses nor repeats
    rows, and readers of ``table_path`` only see committed files.
    """
    writer = (with_event_hour(flows).writeStream.format("parquet").partitionBy("event_hour")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def read_archive(spark: SparkSession, table_path: str, schema) -> DataFrame:
    """The archived rows, through the sink's log of committed files."""
    return spark.read.schema(schema).parquet(table_path)


def flow_stream_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``flow_log`` into an hour-partitioned archive, then return the archive."""
    base = job_dir(spark, "flow_stream_archive", out_dir)
    flows = read_stream(spark, data_dir, "flow_log", max_files_per_trigger)
    start_archive(flows, os.path.join(base, "table"), os.path.join(base, "checkpoint")).awaitTermination()
    schema = with_event_hour(spark.read.parquet(os.path.join(data_dir, "flow_log.parquet"))).schema
    return read_archive(spark, os.path.join(base, "table"), schema)


# Reference SQL (DuckDB): every row once, with its UTC hour.
FLOW_STREAM_ARCHIVE_SQL = """SELECT *, CASE WHEN "timestamp" IS NOT NULL THEN
  TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us("timestamp") // 3600000000) * 3600000000) END AS event_hour
FROM flow_log"""
