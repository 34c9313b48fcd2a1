"""An incrementally maintained host activity table, merged batch by batch.

Flows arrive in batches (here: one per UTC hour of ``ingest_ts``). Each batch is reduced to
one row per window and host on a grid with a fixed origin, so windows line up across
batches. The table is the merge of all batches: counts and byte sums add up, the last
ingest time is the greatest. A late row simply adds to a window that earlier batches wrote,
and a batch that is applied again replaces what it had given before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions import num
from flowlens.io import job_dir
from flowlens.operators.grid import assign_windows, fixed_grid, floor_div, make_scales
from flowlens.parts import NO_BATCH, add_part, read_parts
from flowlens.plans.common import load_flows
from flowlens.plans.sqltext import ts_sql
from flowlens.streaming.activity import CAPTURE_ORIGIN

HOUR_US = 3_600_000_000


class HostWindowTable:
    """Host activity per window and host, kept at ``path`` with one part per arrival batch of ``flows``' schema."""

    def __init__(self, spark: SparkSession, path: str, origin_us: int, schema, scale: str = "1min"):
        self.spark = spark
        self.path = path
        self.grid = fixed_grid(origin_us, make_scales(scale))
        self.apply(NO_BATCH, spark.createDataFrame([], schema))

    def apply(self, batch: int, rows: DataFrame) -> None:
        """Merge one arrival batch into the table; it replaces what the same batch gave before."""
        timed = (rows.where(F.col("src_ip").isNotNull())
                 .select(F.unix_micros("timestamp").alias("_us"), F.col("src_ip").alias("host_ip"),
                         num("orig_bytes").alias("_ob"), "ingest_ts"))
        add_part(assign_windows(timed, self.grid)
                 .groupBy("window_start", "window_end", "host_ip")
                 .agg(F.count(F.lit(1)).alias("host_conn_count"), F.sum("_ob").alias("host_bytes_sent_sum"),
                      F.max("ingest_ts").alias("last_ingest_ts")), self.path, batch)

    def read(self) -> DataFrame:
        """The table: one row per window and host over all batches."""
        return (read_parts(self.spark, self.path).groupBy("window_start", "window_end", "host_ip")
                .agg(F.sum("host_conn_count").alias("host_conn_count"),
                     F.sum("host_bytes_sent_sum").alias("host_bytes_sent_sum"),
                     F.max("last_ingest_ts").alias("last_ingest_ts")))


def arrival_batches(flows: DataFrame) -> DataFrame:
    """Flows with ``_batch``: the UTC hour of ``ingest_ts`` (hours since the epoch)."""
    return flows.withColumn("_batch", floor_div(F.unix_micros("ingest_ts"), HOUR_US))


def arrival_batch(flows: DataFrame, batch: int) -> DataFrame:
    """The rows of one arrival hour, as a range on ``ingest_ts`` that reaches the scan.

    On a table stored in arrival order, Parquet statistics let the scan skip every row
    group outside the hour.
    """
    start = F.timestamp_micros(F.lit(batch * HOUR_US).cast("bigint"))
    end = F.timestamp_micros(F.lit((batch + 1) * HOUR_US).cast("bigint"))
    return flows.where((F.col("ingest_ts") >= start) & (F.col("ingest_ts") < end))


def host_window_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge ``flow_log`` hour by hour of arrival into the host window table; return the table.

    Each batch is the table's rows of one arrival hour, applied in order. Only the list of
    batch ids (one per arrival hour) comes to Spark's driver.
    """
    flows = load_flows(spark, data_dir)
    table = HostWindowTable(spark, job_dir(spark, "host_window_upsert", out_dir),
                            int(CAPTURE_ORIGIN.timestamp()) * 1_000_000, flows.schema)
    batches = arrival_batches(flows).where("_batch is not null").select("_batch").distinct().collect()
    for (batch,) in sorted(batches):
        table.apply(batch, arrival_batch(flows, batch))
    return table.read()


_O_US = int(CAPTURE_ORIGIN.timestamp()) * 1_000_000
# Reference SQL (DuckDB): the table as one batch over all rows.
HOST_WINDOW_UPSERT_SQL = f"""WITH f AS (
  SELECT *, epoch_us("timestamp") - {_O_US} AS d FROM flow_log WHERE "timestamp" IS NOT NULL AND src_ip IS NOT NULL),
fw AS (SELECT f.*, k FROM f, (SELECT unnest([0, 1]) AS j) AS o, LATERAL (SELECT (d // 30000000) - j AS k) AS kk
       WHERE k >= 0 AND d >= k * 30000000 AND d < k * 30000000 + 60000000)
SELECT {ts_sql(f"{_O_US} + k * 30000000")} AS window_start, {ts_sql(f"{_O_US} + k * 30000000 + 60000000")} AS window_end,
  src_ip AS host_ip, count(*) AS host_conn_count,
  sum(CASE WHEN orig_bytes IS NULL OR isnan(orig_bytes) THEN 0.0 ELSE orig_bytes END) AS host_bytes_sent_sum,
  max(ingest_ts) AS last_ingest_ts
FROM fw GROUP BY k, src_ip"""
