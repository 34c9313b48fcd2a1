"""Cleaning of the flow table before hosts are counted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.addresses import short_ipv6
from flowlens.functions.timestamps import CICIDS_PATTERN, parse_timestamp
from flowlens.io import job_dir, read_table
from flowlens.plans.common import load_flows
from flowlens.plans.ingest import write_table
from flowlens.sources.csv import NETFLOW_COLUMNS
from flowlens.sources.formats import normalize_flows

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def clean_address(address: Column | str) -> Column:
    """One spelling for an address: no spaces around it, IPv6 in its short form; spaces only are null."""
    return short_ipv6(F.nullif(F.trim(address), F.lit("")))


def clean_label(label: Column | str) -> Column:
    """The benign label in capitals, whatever its case; other labels as they are."""
    return F.when(F.lower(label) == "benign", "BENIGN").otherwise(F.col(label) if isinstance(label, str) else label)


def clean_flows(flows: DataFrame) -> DataFrame:
    """One row per ``flow_id`` with one spelling for each address, protocol and benign label.

    Cleaning clean flows changes nothing.
    """
    return flows.dropDuplicates(["flow_id"]).withColumns({
        "src_ip": clean_address("src_ip"), "dst_ip": clean_address("dst_ip"), "protocol": F.translate("protocol", UPPER, UPPER.lower()),
        "label": clean_label("label")})


def clean_flow_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The flow table without re-delivered records and with one spelling of hosts, written as a table."""
    path = job_dir(spark, "clean_flow_table", out_dir)
    clean_flows(load_flows(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def written_flows(spark: SparkSession, data_dir: str, path: str, *columns: str) -> DataFrame:
    """Columns of the clean flows that have a time, written once to ``path``; ``us`` is the time in epoch microseconds.

    Jobs that use the flows more than once then read clean ones, instead of cleaning them each time.
    """
    clean_flows(load_flows(spark, data_dir)).select("timestamp", *columns).write.parquet(path)
    return spark.read.parquet(path).where("timestamp is not null").withColumn("us", F.unix_micros(F.col("timestamp").cast("timestamp")))


def written_contacts(spark: SparkSession, data_dir: str, path: str, *columns: str) -> DataFrame:
    """``written_flows`` that have both addresses."""
    return written_flows(spark, data_dir, path, "src_ip", "dst_ip", *columns).where("src_ip is not null and dst_ip is not null")


def clean_cicids_flows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The CIC-IDS export as clean training rows, each once, written as a table.

    Times are parsed, addresses and benign labels get one spelling, and what is no valid
    duration or rate becomes null.
    """
    rate = lambda c: F.when(F.abs(F.col(c).try_cast("double")) < float("inf"), F.col(c).try_cast("double"))
    rows = read_table(spark, data_dir, "cicids_flows").select(
        "flow_id", clean_address("source_ip").alias("source_ip"), "source_port", clean_address("destination_ip").alias("destination_ip"),
        "destination_port", "protocol", parse_timestamp("timestamp", CICIDS_PATTERN).alias("timestamp"),
        F.when(F.col("flow_duration") >= 0, F.col("flow_duration")).alias("flow_duration"), "total_fwd_packets", "total_backward_packets",
        "total_length_of_fwd_packets", "total_length_of_bwd_packets", rate("flow_bytes_per_s").alias("flow_bytes_per_s"),
        rate("flow_packets_per_s").alias("flow_packets_per_s"), clean_label("label").alias("label"))
    return write_table(spark, rows.distinct(), job_dir(spark, "clean_cicids_flows", out_dir))


def merge_router_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """NetFlow records of one flow that several routers exported as one canonical row, written as a table.

    Records belong together if they agree in all but the router, the label and fractions of a
    second, which only some routers write. The latest end and a label that any router knows
    are kept, with the list of routers and the number of records.
    """
    second = lambda c: F.substring(c, 1, 19)
    records = read_table(spark, data_dir, "netflow_records")
    same = [c for c in records.columns if c not in ("ts", "te", "ra", "lbl")]
    merged = records.groupBy(*same, second("ts").alias("start"), second("te").alias("end")).agg(
        F.max("te").alias("te"), F.min("lbl").alias("lbl"), F.sort_array(F.collect_set("ra")).alias("routers"), F.count("*").alias("record_count"))
    flows = normalize_flows(merged, "netflow").select(*NETFLOW_COLUMNS, "routers", "record_count")
    return write_table(spark, flows, job_dir(spark, "merge_router_exports", out_dir))


# Reference SQL (DuckDB).
MERGE_ROUTER_EXPORTS_SQL = """SELECT (max(strptime(te[:19], '%Y-%m-%d %H:%M:%S') + to_milliseconds(coalesce(try_cast(rpad(te[21:], 3, '0') AS INT), 0))))
    AT TIME ZONE 'UTC' AS "timestamp", sa AS src_ip, da AS dst_ip, sp AS src_port, dp AS dst_port, pr AS protocol, td AS duration, CAST(ibyt AS DOUBLE) AS orig_bytes,
  CAST(obyt AS DOUBLE) AS dst_bytes, min(lbl) AS label, list_sort(list(DISTINCT ra)) AS routers, count(*) AS record_count
FROM netflow_records GROUP BY sa, da, sp, dp, pr, flg, ipkt, ibyt, opkt, obyt, td, ts[:19], te[:19]"""
