"""Jobs on who talks how much: sessions of host pairs, top talkers, percentiles and address blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions import num
from flowlens.functions.addresses import address_blocks
from flowlens.io import job_dir
from flowlens.operators.grid import US, assign_windows, floor_div
from flowlens.operators.sessions import sessions
from flowlens.plans.clean import written_contacts, written_flows
from flowlens.plans.common import flows_and_grid
from flowlens.plans.sqltext import bounds_cols, grid_ctes, num_sql

HOUR_US = 3600 * US
#: No flow is taken to last longer than this many seconds (about 3,000 years), so that its end is a valid time.
LONGEST_S = 1e11
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def open_us(duration: Column | str) -> Column:
    """How long a flow is open, in whole microseconds; null, NaN, infinite and negative durations are 0."""
    d = num(duration)
    return F.when((d > 0) & (d < float("inf")), F.round(F.least(d, F.lit(LONGEST_S)) * US)).otherwise(0).cast("long")


def host_pair_sessions(spark: SparkSession, data_dir: str, pause_s: float = 300, out_dir: str | None = None) -> DataFrame:
    """Conversations of two hosts, whoever opened the flows: length, flows and bytes each way.

    A time without open flows of the pair separates two sessions if it is longer than ``pause_s``.
    """
    flows = written_contacts(spark, data_dir, job_dir(spark, "host_pair_sessions", out_dir), "duration", "orig_bytes", "dst_bytes").where("src_ip <> dst_ip")
    by_a = F.col("src_ip") < F.col("dst_ip")
    sent, returned = num("orig_bytes"), num("dst_bytes")
    rows = flows.select(
        F.least("src_ip", "dst_ip").alias("host_a"), F.greatest("src_ip", "dst_ip").alias("host_b"), F.col("us").alias("start"),
        (F.col("us") + open_us("duration")).alias("end"), F.lit(1).alias("flow_count"), by_a.cast("int").alias("opened_by_a"),
        F.when(by_a, sent).otherwise(returned).alias("bytes_from_a"), F.when(by_a, returned).otherwise(sent).alias("bytes_from_b"))
    sums = ["flow_count", "opened_by_a", "bytes_from_a", "bytes_from_b"]
    return sessions(rows, ["host_a", "host_b"], sums, round(pause_s * US)).select(
        "host_a", "host_b", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"), *sums)


def top_talkers(spark: SparkSession, data_dir: str, count: int = 10, scale: str = "15min") -> DataFrame:
    """The hosts with the most traffic in each window, by rank, with their share of the window's bytes.

    Volumes are summed per step of the grid and rolled up into windows, which hold two
    steps. Every task then passes on its best ``count`` hosts of a window only, so the ranks
    are exact however many hosts a window has.
    """
    flows, grid = flows_and_grid(spark, data_dir, scale)
    if grid.empty:
        step = F.lit(None).cast("long")
    else:
        step = F.lit(grid.origin_us) + floor_div(F.unix_micros("timestamp") - grid.origin_us, grid.scales[0].step_us) * grid.scales[0].step_us
    steps = flows.where("timestamp is not null").groupBy(step.alias("_us"), F.col("src_ip").alias("host_ip")).agg(
        F.sum(num("orig_bytes") + num("dst_bytes")).alias("bytes"), F.count("*").alias("flows"))
    window = ["window_start", "window_end"]
    hosts = assign_windows(steps, grid).groupBy(*window, "host_ip").agg(F.sum("bytes").alias("host_bytes"), F.sum("flows").alias("host_conn_count"))
    totals = hosts.groupBy(*window).agg(F.sum("host_bytes").alias("total"))
    rank = F.row_number().over(Window.partitionBy(*window).orderBy(F.desc("host_bytes"), "host_ip"))
    best = hosts.where("host_ip is not null").withColumn("rank", rank).where(F.col("rank") <= count)
    return best.join(totals, window).select(*window, "rank", "host_ip", "host_bytes", "host_conn_count", F.try_divide("host_bytes", "total").alias("window_share"))


def window_percentiles(spark: SparkSession, data_dir: str, scale: str = "15min", accuracy: int = 1000) -> DataFrame:
    """Median, 95th and 99th percentile of bytes and duration per window, for each host and for the whole network.

    Each value occurs in its group and is off by at most one in ``accuracy`` of the group's
    flows. The summaries behind them merge, so a window's flows never meet in one task.
    """
    flows, grid = flows_and_grid(spark, data_dir, scale)
    measures = ["orig_bytes", "dst_bytes", "duration"]
    placed = assign_windows(flows.select(F.unix_micros("timestamp").alias("_us"), F.col("src_ip").alias("host_ip"), *(num(m).alias(m) for m in measures)), grid)
    found = [F.percentile_approx(m, list(QUANTILES.values()), accuracy).alias(m) for m in measures]
    window = ["window_start", "window_end"]
    host = placed.where("host_ip is not null").groupBy(*window, "host_ip").agg(F.count("*").alias("conn_count"), *found).withColumn("view", F.lit("host"))
    network = placed.groupBy(*window).agg(F.count("*").alias("conn_count"), *found).withColumns({"view": F.lit("network"), "host_ip": F.lit(None).cast("string")})
    return host.unionByName(network).select(
        "view", *window, "host_ip", "conn_count", *(F.get(m, F.lit(i)).alias(f"{m}_{q}") for m in measures for i, q in enumerate(QUANTILES)))


def traffic_by_subnet(spark: SparkSession, data_dir: str, share: float = 0.05, out_dir: str | None = None) -> DataFrame:
    """The address blocks that explain each hour's traffic: the smallest with a share of at least ``share``.

    Volumes are summed per address, then per block from the smallest to the widest. The volume
    of a listed block does not count for wider ones, so at most ``1 / share`` blocks of an
    hour are listed and carried along.
    """
    flows = written_flows(spark, data_dir, job_dir(spark, "traffic_by_subnet", out_dir), "src_ip", "orig_bytes", "dst_bytes")
    addresses = flows.groupBy(floor_div(F.col("us"), HOUR_US).alias("hour"), "src_ip").agg(F.sum(num("orig_bytes") + num("dst_bytes")).alias("total"))
    hours = addresses.groupBy("hour").agg(F.sum("total").alias("of_hour")).where("of_hour > 0")
    rows = addresses.join(hours, "hour").withColumn("blocks", address_blocks(F.col("src_ip"))).where("blocks is not null").select(
        "hour", "of_hour", "blocks", "total", F.col("total").alias("own"), F.array().cast("array<struct<block:string,total:double,own:double>>").alias("listed"))
    for _ in range(5):
        rows = rows.groupBy("hour", "of_hour", F.get("blocks", F.lit(0)).alias("block")).agg(
            F.any_value("blocks").alias("blocks"), F.sum("total").alias("total"), F.sum("own").alias("own"),
            F.flatten(F.collect_list(F.when(F.size("listed") > 0, F.col("listed")))).alias("listed"))
        large = F.col("own") >= share * F.col("of_hour")
        rows = rows.select("hour", "of_hour", F.slice("blocks", 2, 4).alias("blocks"), "total", F.when(large, 0.0).otherwise(F.col("own")).alias("own"),
                           F.when(large, F.array_append("listed", F.struct("block", "total", "own"))).otherwise(F.col("listed")).alias("listed"))
    return rows.select("hour", "of_hour", F.inline("listed")).select(
        F.timestamp_micros(F.col("hour") * HOUR_US).alias("hour"), "block", F.col("total").alias("total_bytes"), F.col("own").alias("own_bytes"),
        (F.col("own") / F.col("of_hour")).alias("own_share"))


# Reference SQL (DuckDB). Sessions are stated over a view `clean_flows`, the flows as `clean_flow_table` writes them.
HOST_PAIR_SESSIONS_SQL = f"""WITH f AS (SELECT least(src_ip, dst_ip) AS host_a, greatest(src_ip, dst_ip) AS host_b, src_ip < dst_ip AS by_a, epoch_us("timestamp") AS s,
    s + CASE WHEN duration > 0 AND isfinite(duration) THEN round(duration * 1000000) ELSE 0 END::BIGINT AS e, {num_sql("orig_bytes")} AS ob, {num_sql("dst_bytes")} AS db
  FROM clean_flows WHERE "timestamp" IS NOT NULL AND src_ip <> dst_ip),
g AS (SELECT *, coalesce(s - max(e) OVER (PARTITION BY host_a, host_b ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 300000000, true) AS opens FROM f),
n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY host_a, host_b ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT host_a, host_b, make_timestamptz(min(s)) AS session_start, make_timestamptz(max(e)) AS session_end, count(*) AS flow_count, sum(by_a::INT) AS opened_by_a,
  sum(CASE WHEN by_a THEN ob ELSE db END) AS bytes_from_a, sum(CASE WHEN by_a THEN db ELSE ob END) AS bytes_from_b
FROM n GROUP BY host_a, host_b, session"""
TOP_TALKERS_SQL = f"""WITH {grid_ctes("15min")},
h AS (SELECT "window", ws, we, src_ip, sum({num_sql("orig_bytes")} + {num_sql("dst_bytes")}) AS bytes, count(*) AS n FROM fw GROUP BY ALL),
t AS (SELECT *, sum(bytes) OVER (PARTITION BY ws) AS total FROM h)
SELECT * EXCLUDE ("window") FROM (SELECT {bounds_cols()}, row_number() OVER (PARTITION BY ws ORDER BY bytes DESC, src_ip)::INT AS rank, src_ip AS host_ip, bytes AS host_bytes,
  n AS host_conn_count, CASE WHEN total > 0 THEN bytes / total END AS window_share FROM t WHERE src_ip IS NOT NULL) WHERE rank <= 10"""
