"""Jobs that follow an intruder: attack chains, relayed connections and first contacts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions import FAILED_STATES_HOST, FAILED_STATES_NETWORK, is_failed, is_internal, num
from flowlens.functions.classify import PRIVATE_IPV4
from flowlens.io import job_dir
from flowlens.operators.asof import latest_before
from flowlens.operators.grid import US, floor_div
from flowlens.plans.clean import written_contacts

#: A scan hits more than this many ports of a host.
SCAN_PORTS = 10
HOUR_US = 3600 * US


def scan_times(flows: DataFrame, keys: list[str], lookback_us: int, ports: int = SCAN_PORTS, bucket_us: int = 60 * US) -> DataFrame:
    """(keys, us) of all flows at which the key has hit more than ``ports`` distinct ports within the lookback.

    Only as many ports as decide the question are ever kept: a bucket hands on the ports that
    it saw last, and inside a bucket the first ones suffice. So a key with very many flows is
    split by time, and a sweep over all ports takes no more memory than a small one.
    """
    enough = ports + 1
    wide = flows.select(*keys, "dst_port").where("dst_port is not null").distinct().groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > ports)
    flows = flows.select(*keys, "us", "dst_port").join(wide.select(*keys), keys, "left_semi").withColumn("_bucket", floor_div(F.col("us"), bucket_us))

    seen = flows.groupBy(*keys, "_bucket", "dst_port").agg(F.max("us").alias("last"))
    newest = lambda entries: F.slice(F.sort_array(entries, asc=False), 1, enough)
    before = Window.partitionBy(*keys).orderBy("_bucket").rangeBetween(-(-(-lookback_us // bucket_us)), -1)
    handed = seen.groupBy(*keys, "_bucket").agg(
        newest(F.collect_list(F.when(F.col("dst_port").isNotNull(), F.struct("last", "dst_port")))).alias("_seen")).withColumn(
        "_before", F.flatten(F.collect_list("_seen").over(before))).drop("_seen")

    first = F.col("dst_port").isNotNull() & (F.row_number().over(Window.partitionBy(*keys, "_bucket", "dst_port").orderBy("us")) == 1)
    flows = flows.withColumn("_first", first.cast("int"))
    so_far = Window.partitionBy(*keys, "_bucket").orderBy("us")
    flows = flows.withColumn("_nth", F.sum("_first").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    flows = flows.withColumn("_ports", F.collect_list(F.when((F.col("_first") == 1) & (F.col("_nth") <= enough), F.col("dst_port"))).over(
        so_far.rangeBetween(Window.unboundedPreceding, 0)))
    recent = F.filter("_before", lambda e: e["last"] > F.col("us") - lookback_us)
    total = F.size(F.array_union("_ports", F.transform(recent, lambda e: e["dst_port"])))
    return flows.join(handed, [*keys, "_bucket"]).where(total > ports).select(*keys, "us")


def attack_chains(spark: SparkSession, data_dir: str, within_s: float = 6 * 3600, upload_bytes: float = 100_000_000,
                  out_dir: str | None = None) -> DataFrame:
    """Internal hosts that were scanned, and when they were then broken into and sent out large uploads.

    A break-in is a successful connection from a scanner to a port that it had failed to
    enter before. Each step must follow the one before within ``within_s`` seconds; the
    first time of each step is reported, null for steps not reached.
    """
    base, lookback = job_dir(spark, "attack_chains", out_dir), round(within_s * US)

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(os.path.join(base, name))
        return spark.read.parquet(os.path.join(base, name))

    flows = written_contacts(spark, data_dir, os.path.join(base, "flows"), "dst_port", "conn_state", "orig_bytes")
    pair = ["src_ip", "dst_ip"]
    incoming = flows.where(is_internal("dst_ip") & (F.col("src_ip") != F.col("dst_ip")))
    scans = written(scan_times(incoming, pair, lookback), "scans")

    nothing = F.struct(F.lit(0).alias("none")).alias("event")
    suspects = incoming.join(scans.select(*pair).distinct(), pair, "left_semi").where("dst_port is not null")
    entered = suspects.where("conn_state = 'SF'").select(*pair, "dst_port", "us")
    refused = suspects.where(is_failed("conn_state", FAILED_STATES_HOST)).select(*pair, "dst_port", "us", nothing)
    guessed = latest_before(entered, refused, [*pair, "dst_port"], lookback).where("latest is not null").drop("latest")
    break_ins = written(latest_before(guessed, scans.select(*pair, "us", nothing), pair, lookback).where("latest is not null").select(
        F.col("dst_ip").alias("host_ip"), "us"), "break-ins")

    sent = flows.where((F.col("orig_bytes") >= upload_bytes) & ~F.isnan("orig_bytes") & ~is_internal("dst_ip")).select(F.col("src_ip").alias("host_ip"), "us")
    uploads = latest_before(sent, break_ins.select("host_ip", "us", nothing), ["host_ip"], lookback).where("latest is not null")

    first = lambda rows, name: rows.groupBy("host_ip").agg(F.timestamp_micros(F.min("us")).alias(name))
    return first(scans.withColumnRenamed("dst_ip", "host_ip"), "first_scan").join(first(break_ins, "first_break_in"), "host_ip", "left").join(
        first(uploads, "first_upload"), "host_ip", "left")


def stepping_stones(spark: SparkSession, data_dir: str, within_s: float = 60, out_dir: str | None = None) -> DataFrame:
    """Flows that may relay an intruder, each with the latest flow that had reached its source host within ``within_s`` seconds.

    Failed connections bring nobody in, and neither does a host's connection to itself.
    """
    flows = written_contacts(spark, data_dir, job_dir(spark, "stepping_stones", out_dir), "flow_id", "conn_state")
    outgoing = flows.select("flow_id", "timestamp", F.col("src_ip").alias("host_ip"), "dst_ip", "us")
    incoming = flows.where((F.col("src_ip") != F.col("dst_ip")) & ~is_failed("conn_state", FAILED_STATES_NETWORK)).select(
        F.col("dst_ip").alias("host_ip"), "us", F.struct("flow_id", "src_ip").alias("event"))
    return latest_before(outgoing, incoming, ["host_ip"], round(within_s * US)).where("latest is not null").select(
        "flow_id", "timestamp", "host_ip", "dst_ip", F.col("latest.event.flow_id").alias("incoming_flow_id"),
        F.col("latest.event.src_ip").alias("incoming_ip"), ((F.col("us") - F.col("latest.us")) / US).alias("delay"))


def first_contacts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The first hour of every pair of hosts that was not yet in contact in the capture's first hour.

    ``known_destination`` tells whether any host had contacted the destination in an earlier
    hour. A pair's flows are reduced to one row per hour before they move, and later hours
    never change a row.
    """
    flows = written_contacts(spark, data_dir, job_dir(spark, "first_contacts", out_dir), "orig_bytes").withColumn("hour", floor_div(F.col("us"), HOUR_US))
    hours = flows.groupBy("src_ip", "dst_ip", "hour").agg(
        F.min("us").alias("us"), F.count("*").alias("conn_count"), F.sum(num("orig_bytes")).alias("bytes_sent"))
    pairs = hours.groupBy("src_ip", "dst_ip").agg(F.min(F.struct("hour", "us", "conn_count", "bytes_sent")).alias("first")).select("src_ip", "dst_ip", "first.*")
    known = pairs.groupBy("dst_ip").agg(F.min("hour").alias("known_since"))
    start = known.agg(F.min("known_since")).first()[0]
    return pairs.where(F.col("hour") > F.lit(start).cast("long")).join(known, "dst_ip").select(
        "src_ip", "dst_ip", F.timestamp_micros(F.col("hour") * HOUR_US).alias("contact_hour"), F.timestamp_micros("us").alias("first_seen"),
        "conn_count", "bytes_sent", (F.col("known_since") < F.col("hour")).alias("known_destination"))


# Reference SQL (DuckDB) over a view `clean_flows`, the flows as `clean_flow_table` writes them. It compares all flows of a pair or host.
_FLOWS_SQL = """f AS (SELECT *, epoch_us("timestamp") AS us FROM clean_flows
  WHERE "timestamp" IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL)"""
ATTACK_CHAINS_SQL = f"""WITH {_FLOWS_SQL},
i AS (SELECT * FROM f WHERE regexp_matches(dst_ip, '{PRIVATE_IPV4}') AND src_ip <> dst_ip),
s AS (SELECT t.src_ip, t.dst_ip, t.us FROM (SELECT DISTINCT src_ip, dst_ip, us FROM i) t JOIN i USING (src_ip, dst_ip)
  WHERE i.us > t.us - 21600000000 AND i.us <= t.us GROUP BY ALL HAVING count(DISTINCT dst_port) > 10),
b AS (SELECT DISTINCT i.dst_ip AS host_ip, i.us FROM i JOIN s ON s.src_ip = i.src_ip AND s.dst_ip = i.dst_ip AND s.us < i.us AND s.us >= i.us - 21600000000
  JOIN i AS r ON r.src_ip = i.src_ip AND r.dst_ip = i.dst_ip AND r.dst_port = i.dst_port AND r.us < i.us AND r.us >= i.us - 21600000000
  WHERE i.conn_state = 'SF' AND r.conn_state IN ('REJ', 'RSTO', 'RSTOS0', 'S0', 'RSTR')),
u AS (SELECT b.host_ip, f.us FROM f JOIN b ON b.host_ip = f.src_ip AND b.us < f.us AND b.us >= f.us - 21600000000
  WHERE f.orig_bytes >= 100000000 AND NOT isnan(f.orig_bytes) AND NOT regexp_matches(f.dst_ip, '{PRIVATE_IPV4}'))
SELECT s.dst_ip AS host_ip, make_timestamptz(min(s.us)) AS first_scan, make_timestamptz((SELECT min(us) FROM b WHERE host_ip = s.dst_ip)) AS first_break_in,
  make_timestamptz((SELECT min(us) FROM u WHERE host_ip = s.dst_ip)) AS first_upload FROM s GROUP BY s.dst_ip"""
STEPPING_STONES_SQL = f"""WITH {_FLOWS_SQL}
SELECT o.flow_id, o."timestamp", o.src_ip AS host_ip, o.dst_ip, i.flow_id AS incoming_flow_id, i.src_ip AS incoming_ip, (o.us - i.us) / 1000000 AS delay
FROM f AS o JOIN f AS i ON i.dst_ip = o.src_ip AND i.src_ip <> o.src_ip AND i.us < o.us AND i.us >= o.us - 60000000
WHERE coalesce(i.conn_state NOT IN ('REJ', 'RSTO', 'RSTOS0', 'S0'), true)
QUALIFY row_number() OVER (PARTITION BY o.flow_id ORDER BY i.us DESC, i.flow_id) = 1"""
FIRST_CONTACTS_SQL = f"""WITH {_FLOWS_SQL},
h AS (SELECT *, us // 3600000000 AS hour FROM f),
p AS (SELECT *, min(hour) OVER (PARTITION BY src_ip, dst_ip) AS first_hour, min(hour) OVER (PARTITION BY dst_ip) AS known, min(hour) OVER () AS start FROM h)
SELECT src_ip, dst_ip, make_timestamptz(hour * 3600000000) AS contact_hour, make_timestamptz(min(us)) AS first_seen, count(*) AS conn_count,
  sum(CASE WHEN orig_bytes IS NULL OR isnan(orig_bytes) THEN 0 ELSE orig_bytes END) AS bytes_sent, any_value(known) < hour AS known_destination
FROM p WHERE hour = first_hour AND hour > start GROUP BY src_ip, dst_ip, hour"""
