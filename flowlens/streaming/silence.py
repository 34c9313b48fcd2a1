"""Streaming alarms for regular contacts between two hosts that stop."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.io import job_dir
from flowlens.operators.grid import US, floor_div
from flowlens.parts import NO_BATCH, add_part, read_parts
from flowlens.plans.clean import clean_flows
from flowlens.streaming.source import read_stream

PAIR = ["src_ip", "dst_ip"]
#: A contact is regular if this many gaps in a row average at least `SHORTEST_US` and hardly vary.
GAPS, SHORTEST_US, SPREAD = 7, 60 * US, 0.1
#: A contact is overdue after this many usual gaps.
OVERDUE = 3


def deciding_contacts(flows: DataFrame) -> DataFrame:
    """The flows that silences can depend on: of each pair and three minutes the first and the latest eight.

    A silence lasts longer than three minutes, so it starts after the latest flow of such a
    stretch and ends with the first of another. The same choice from several batches
    together is right for all their flows. Seconds are thinned out first, so that a busy
    pair is not one group.
    """
    rows = clean_flows(flows).where("timestamp is not null and src_ip is not null and dst_ip is not null").select(
        "flow_id", *PAIR, F.unix_micros(F.col("timestamp").cast("timestamp")).alias("us"))
    for length in (US, OVERDUE * SHORTEST_US):
        latest = Window.partitionBy(*PAIR, floor_div(F.col("us"), length)).orderBy(F.desc("us"), "flow_id")
        rows = rows.withColumns({"_nth": F.row_number().over(latest), "_first": F.lead("us").over(latest).isNull()}).where(
            (F.col("_nth") <= GAPS + 1) | F.col("_first")).drop("_nth", "_first")
    return rows.withColumn("window_start", F.timestamp_micros(floor_div(F.col("us"), OVERDUE * SHORTEST_US) * (OVERDUE * SHORTEST_US)))


def silences(contacts: DataFrame) -> DataFrame:
    """Regular contacts that were overdue by the time of the latest flow of any pair."""
    now = contacts.agg(F.max("us")).first()[0]
    pair = Window.partitionBy(*PAIR).orderBy("us")
    timed = contacts.select(*PAIR, "us", (F.col("us") - F.lag("us").over(pair)).alias("gap"), F.lead("us").over(pair).alias("next"),
                            (F.col("us") - F.lag("us", GAPS).over(pair)).alias("span"))
    regular = timed.withColumn("spread", F.stddev_pop("gap").over(pair.rowsBetween(1 - GAPS, 0))).where(
        (F.col("span") >= GAPS * SHORTEST_US) & (F.col("spread") < SPREAD * F.col("span") / GAPS))
    overdue = lambda until: (until - F.col("us")) * GAPS > OVERDUE * F.col("span")
    return regular.where(overdue(F.lit(now).cast("long")) & (F.col("next").isNull() | overdue(F.col("next")))).select(
        *PAIR, F.timestamp_micros("us").alias("last_seen"), (F.col("span") / GAPS / US).alias("usual_gap"), F.timestamp_micros("next").alias("resumed_at"))


def beacon_silence_alarms(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``flow_log`` into a list of regular contacts between two hosts that stopped.

    After every micro-batch the list below ``out_dir`` is brought up to date. An alarm is
    raised as soon as any flow shows that the contact is overdue, gets ``resumed_at`` when
    it returns, and is withdrawn if rows that came late disprove it. Each update reads the
    thinned-out contacts of all batches, since rows may be late by any time.
    """
    base = job_dir(spark, "beacon_silence_alarms", out_dir)
    contacts, alarms = os.path.join(base, "contacts"), os.path.join(base, "alarms")

    def update(batch: DataFrame, number: int) -> None:
        add_part(deciding_contacts(batch), contacts, number)
        found = silences(read_parts(spark, contacts).dropDuplicates(["flow_id"]))
        add_part(found.withColumn("window_start", F.col("last_seen")), alarms, NO_BATCH)

    flows = read_stream(spark, data_dir, "flow_log", max_files_per_trigger)
    update(spark.createDataFrame([], flows.schema), NO_BATCH)
    (flows.writeStream.foreachBatch(update).option("checkpointLocation", os.path.join(base, "checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())
    return read_parts(spark, alarms).drop("window_start")


# Reference SQL (DuckDB) over a view `clean_flows`, the flows as `clean_flow_table` writes them.
BEACON_SILENCE_ALARMS_SQL = """WITH f AS (SELECT src_ip, dst_ip, epoch_us("timestamp") AS us FROM clean_flows
  WHERE "timestamp" IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL),
g AS (SELECT *, us - lag(us) OVER o AS gap, lead(us) OVER o AS next FROM f WINDOW o AS (PARTITION BY src_ip, dst_ip ORDER BY us)),
r AS (SELECT *, avg(gap) OVER o AS m, stddev_pop(gap) OVER o AS spread, count(gap) OVER o AS n FROM g
  WINDOW o AS (PARTITION BY src_ip, dst_ip ORDER BY us ROWS 6 PRECEDING))
SELECT src_ip, dst_ip, make_timestamptz(us) AS last_seen, m / 1000000 AS usual_gap, make_timestamptz(next) AS resumed_at FROM r
WHERE n = 7 AND m >= 60000000 AND spread < 0.1 * m AND coalesce(next > us + 3 * m, true) AND (SELECT max(us) FROM f) > us + 3 * m"""
