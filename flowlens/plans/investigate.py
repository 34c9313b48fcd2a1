"""Jobs for analysts: hosts against their own past, the spread of a compromise, and the worth of features."""

from __future__ import annotations

import math
import os

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions import FAILED_STATES_NETWORK, is_failed, is_internal
from flowlens.functions.classify import PRIVATE_IPV4
from flowlens.io import job_dir
from flowlens.operators.grid import assign_windows
from flowlens.operators.host import HOST_FAMILIES, host_windows
from flowlens.operators.lens import prepare_flows
from flowlens.plans.common import flows_and_grid, load_flows
from flowlens.plans.sqltext import num_sql, ts_sql

HOSTILE_ADDRESS = "203.0.113.66"
HOST_FEATURES = [o for family in HOST_FAMILIES for o in family.outputs]
#: Benign quantiles that feature values are placed between.
QUANTILES = 400


def _against_past(value: str, name: str) -> list[Column]:
    """Mean and spread of a host's value in all earlier windows, and the present value's distance in spreads.

    Windows without flows count as 0: they add to the spread of the active ones what the
    distance of the two groups' means gives.
    """
    past = Window.partitionBy("host_ip").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    active, own_mean = F.count(value).over(past), F.coalesce(F.avg(value).over(past), F.lit(0.0))
    silent, low, high = F.col("k") - active, F.min(value).over(past), F.max(value).over(past)
    mean = F.try_divide(own_mean * active, F.col("k"))
    squares = F.coalesce(F.var_pop(value).over(past), F.lit(0.0)) * active + own_mean * mean * silent
    std = F.sqrt(F.try_divide(squares, F.col("k")))
    varied = (active > 0) & ((low != high) | ((silent > 0) & (high != 0)))
    return [mean.alias(f"{name}_baseline_mean"), std.alias(f"{name}_baseline_std"),
            F.when(varied, (F.col(value) - mean) / std).alias(f"{name}_deviation")]


def host_baseline_deviation(spark: SparkSession, data_dir: str, scale: str = "15min") -> DataFrame:
    """Each host's flows and bytes sent per window against the host's own earlier windows.

    This exposes slow attacks that stay small next to the network's volume. Windows do not
    overlap, and only windows before the present one count, so later flows change nothing.
    """
    flows, grid = flows_and_grid(spark, data_dir, scale, step_fraction=1.0)
    prepared = prepare_flows(flows).where(F.col("src_ip").isNotNull())
    active = assign_windows(prepared, grid).groupBy("k", "window_start", "window_end", F.col("src_ip").alias("host_ip")).agg(
        F.count("*").alias("host_conn_count"), F.sum("_ob").alias("host_bytes_sent_sum"))
    return active.select("window_start", "window_end", "host_ip", F.col("k").alias("earlier_windows"),
                         "host_conn_count", *_against_past("host_conn_count", "conn"),
                         "host_bytes_sent_sum", *_against_past("host_bytes_sent_sum", "bytes"))


def compromise_spread(spark: SparkSession, data_dir: str, hostile: str = HOSTILE_ADDRESS,
                      out_dir: str | None = None) -> DataFrame:
    """Hosts that an intruder could have reached since others contacted a hostile address, and when.

    A host is reached when it contacts the hostile address, or when an already reached host
    opens a connection to it that does not fail, provided that it is internal. Every pass
    follows the connections of the hosts whose time became known or earlier in the last one.
    """
    base = job_dir(spark, "compromise_spread", out_dir)

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(os.path.join(base, name))
        return spark.read.parquet(os.path.join(base, name))

    flows = load_flows(spark, data_dir).withColumn("at", F.col("timestamp").cast("timestamp")).where(
        "at is not null and src_ip is not null and dst_ip is not null")
    contacts = written(flows.where(F.col("dst_ip") == hostile).groupBy(F.col("src_ip").alias("host_ip")).agg(
        F.min("at").alias("contact")), "contacts")
    hops = written(flows.where(is_internal("dst_ip") & ~is_failed("conn_state", FAILED_STATES_NETWORK)).select(
        "src_ip", "dst_ip", "at").distinct(), "connections")

    reached = contacts.select("host_ip", F.col("contact").alias("first_reached"), F.lit(None).cast("timestamp").alias("before"))
    fresh, passes = reached, 0
    while not fresh.isEmpty():
        found = hops.join(fresh.select(F.col("host_ip").alias("src_ip"), "first_reached"), "src_ip").where(
            "at > first_reached").groupBy(F.col("dst_ip").alias("host_ip")).agg(F.min("at").alias("first_reached"))
        known = reached.select("host_ip", "first_reached", F.col("first_reached").alias("before"))
        passes += 1
        reached = written(known.unionByName(found.withColumn("before", F.lit(None).cast("timestamp"))).groupBy("host_ip").agg(
            F.min("first_reached").alias("first_reached"), F.min("before").alias("before")), f"pass-{passes}")
        fresh = reached.where("before is null or first_reached < before")

    reached = reached.drop("before")
    sources = reached.select(F.col("host_ip").alias("src_ip"), F.col("first_reached").alias("since"))
    by = hops.join(reached, (F.col("dst_ip") == F.col("host_ip")) & (F.col("at") == F.col("first_reached"))).join(
        sources, "src_ip").where("since < at").groupBy("host_ip").agg(F.min("src_ip").alias("reached_by"))
    return reached.join(contacts, "host_ip", "left").join(by, "host_ip", "left").select(
        "host_ip", "first_reached", F.coalesce(F.col("contact") == F.col("first_reached"), F.lit(False)).alias("is_source"), "reached_by")


def attack_auc(rows: DataFrame, features: list[str], quantiles: int = QUANTILES) -> DataFrame:
    """How well each feature alone tells each attack label from benign rows: one row per label and feature.

    Values are placed between quantiles of the benign rows, each of which is a place of its
    own, so frequent values are compared exactly and others to within half a place. What is
    then sorted is bounded by the number of places. ``rows`` should be a stored table.
    """
    benign = F.lower("label") == "benign"
    cuts = rows.where(benign).approxQuantile(features, [i / quantiles for i in range(quantiles + 1)], 0.5 / quantiles)
    places = [[-math.inf, *sorted({0.0, math.nextafter(0.0, 1.0)} | {x for c in found for x in (c, math.nextafter(c, math.inf))}), math.inf]
              for found in cuts]
    placed = Bucketizer(inputCols=features, outputCols=[f"_{c}" for c in features], splitsArray=places, handleInvalid="keep").transform(rows)
    stacked = placed.select("label", F.inline(F.array(*(F.struct(
        F.lit(c).alias("feature"), F.when(F.col(c).isNotNull(), F.col(f"_{c}")).alias("place")) for c in features))))
    counts = stacked.where("place is not null").groupBy("label", "feature", "place").agg(F.count("*").alias("n"))

    whole = Window.partitionBy("feature")
    below = whole.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    rank = counts.groupBy("feature", "place").agg(F.sum(F.when(benign, F.col("n")).otherwise(0)).alias("same")).select(
        "feature", "place", (F.coalesce(F.sum("same").over(below), F.lit(0)) + F.col("same") / 2).alias("passed"), F.sum("same").over(whole).alias("benign_windows"))
    judged = counts.where(~benign).join(rank, ["feature", "place"]).groupBy("label", "feature").agg(
        F.sum("n").alias("attack_windows"), F.sum(F.col("n") * F.col("passed")).alias("wins"))
    sizes = rank.groupBy("feature").agg(F.max("benign_windows").alias("benign_windows"))
    every = rows.where(~benign).select("label").distinct().select("label", F.explode(F.array(*map(F.lit, features))).alias("feature"))
    n = lambda c: F.coalesce(c, F.lit(0))
    return every.join(judged, ["label", "feature"], "left").join(sizes, "feature", "left").select(
        F.col("label").alias("attack_label"), "feature", n("attack_windows").alias("attack_windows"), n("benign_windows").alias("benign_windows"),
        F.try_divide(F.col("wins"), F.col("attack_windows") * F.col("benign_windows")).alias("auc"))


def feature_attack_auc(spark: SparkSession, data_dir: str, scale: str = "15min", out_dir: str | None = None) -> DataFrame:
    """How well each host feature alone tells each attack type from benign traffic, to choose features and thresholds."""
    flows, grid = flows_and_grid(spark, data_dir, scale)
    # The mark before each label tells a host's own labels from the word that stands for missing ones.
    marked = flows.withColumn("label", F.concat(F.lit("="), "label"))
    path = job_dir(spark, "feature_attack_auc", out_dir)
    host_windows(marked, grid).where(F.col("label").startswith("=")).select(
        F.expr("substring(label, 2)").alias("label"), *(F.col(c).cast("double").alias(c) for c in HOST_FEATURES)).write.parquet(path)
    return attack_auc(spark.read.parquet(path), HOST_FEATURES)


def _past_sql(value: str, name: str) -> str:
    return f"""CASE WHEN k > 0 THEN avg({value}) OVER past END AS {name}_baseline_mean,
  CASE WHEN k > 0 THEN stddev_pop({value}) OVER past END AS {name}_baseline_std,
  CASE WHEN min({value}) OVER past < max({value}) OVER past
    THEN ({value} - avg({value}) OVER past) / stddev_pop({value}) OVER past END AS {name}_deviation"""


# Reference SQL (DuckDB). The baseline lays out every window of every host, silent ones included.
HOST_BASELINE_DEVIATION_SQL = f"""WITH f AS (SELECT src_ip, epoch_us("timestamp") AS us, {num_sql("orig_bytes")} AS ob
  FROM flow_log WHERE "timestamp" IS NOT NULL),
b AS (SELECT min(us) AS t0, (max(us) - min(us)) // 900000000 AS last_k FROM f),
a AS (SELECT src_ip, (us - t0) // 900000000 AS k, count(*) AS n, sum(ob) AS bytes FROM f, b WHERE src_ip IS NOT NULL GROUP BY ALL),
g AS (SELECT src_ip, unnest(range(0, last_k + 1)) AS k FROM (SELECT DISTINCT src_ip FROM a), b),
d AS (SELECT g.src_ip, g.k, coalesce(n, 0) AS n, coalesce(bytes, 0) AS bytes FROM g LEFT JOIN a USING (src_ip, k)),
r AS (SELECT src_ip, k, n, bytes, {_past_sql("n", "conn")}, {_past_sql("bytes", "bytes")}
  FROM d WINDOW past AS (PARTITION BY src_ip ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT {ts_sql("t0 + k * 900000000")} AS window_start, {ts_sql("t0 + (k + 1) * 900000000")} AS window_end, src_ip AS host_ip,
  k AS earlier_windows, n AS host_conn_count, conn_baseline_mean, conn_baseline_std, conn_deviation,
  bytes AS host_bytes_sent_sum, bytes_baseline_mean, bytes_baseline_std, bytes_deviation
FROM r, b WHERE n > 0"""
COMPROMISE_SPREAD_SQL = f"""WITH RECURSIVE f AS (SELECT DISTINCT src_ip, dst_ip, epoch_us("timestamp") AS us,
    regexp_matches(dst_ip, '{PRIVATE_IPV4}') AND coalesce(conn_state NOT IN ('REJ', 'RSTO', 'RSTOS0', 'S0'), true) AS hop
  FROM flow_log WHERE "timestamp" IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL),
r AS (SELECT src_ip AS host, us FROM f WHERE dst_ip = '{HOSTILE_ADDRESS}'
  UNION SELECT f.dst_ip, f.us FROM r JOIN f ON f.src_ip = r.host AND f.us > r.us WHERE f.hop),
x AS (SELECT host, min(us) AS us FROM r GROUP BY host),
c AS (SELECT DISTINCT src_ip AS host, us FROM f WHERE dst_ip = '{HOSTILE_ADDRESS}'),
p AS (SELECT x.host, min(f.src_ip) AS reached_by FROM x JOIN f ON f.dst_ip = x.host AND f.us = x.us AND f.hop
  JOIN x AS s ON s.host = f.src_ip AND s.us < f.us GROUP BY x.host)
SELECT x.host AS host_ip, {ts_sql("x.us")} AS first_reached, c.host IS NOT NULL AS is_source, reached_by
FROM x LEFT JOIN c ON c.host = x.host AND c.us = x.us LEFT JOIN p ON p.host = x.host"""
