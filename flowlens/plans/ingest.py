"""Ingest jobs: map each sensor table to canonical flows and write the canonical tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions import epoch_seconds_to_timestamp, parse_timestamp
from flowlens.functions.timestamps import CICIDS_PATTERN, NETFLOW_PATTERN
from flowlens.io import job_dir, read_table
from flowlens.sources.csv import cicids_to_canonical, netflow_to_canonical
from flowlens.sources.formats import detect_format
from flowlens.sources.landing import read_sensor_files
from flowlens.sources.unified import unify_flows
from flowlens.plans.sqltext import ts_sql
from flowlens.sources.zeek import normalize_zeek_conn, parse_zeek_lines

FEEDS = ("flow_log", "zeek_conn", "cicids_flows", "netflow_records")


def write_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def zeek_conn_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed Zeek connection records renamed to canonical flows with exact timestamps."""
    return normalize_zeek_conn(read_table(spark, data_dir, "zeek_conn"))


def timestamps_from_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zeek epoch-second times as exact microsecond timestamps."""
    zeek = read_table(spark, data_dir, "zeek_conn")
    return zeek.select("uid", epoch_seconds_to_timestamp("ts").alias("timestamp"))


def timestamps_from_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Textual times of the CSV sensor formats parsed with their explicit patterns, in UTC."""
    cic = read_table(spark, data_dir, "cicids_flows")
    nf = read_table(spark, data_dir, "netflow_records")
    return (cic.select(F.lit("cicids_flows").alias("source"), F.col("timestamp").alias("raw"),
                       parse_timestamp("timestamp", CICIDS_PATTERN).alias("timestamp"))
            .unionByName(nf.select(F.lit("netflow_records").alias("source"), F.col("te").alias("raw"),
                                   parse_timestamp("te", NETFLOW_PATTERN).alias("timestamp"))))


def cicids_csv_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """CIC-IDS flows mapped to canonical rows and written as the canonical flow table."""
    flows = cicids_to_canonical(read_table(spark, data_dir, "cicids_flows"))
    return write_table(spark, flows, job_dir(spark, "cicids_csv_ingest", out_dir))


def netflow_csv_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """NetFlow records mapped to canonical rows and written as the canonical flow table."""
    flows = netflow_to_canonical(read_table(spark, data_dir, "netflow_records"))
    return write_table(spark, flows, job_dir(spark, "netflow_csv_ingest", out_dir))


def detect_flow_format(spark: SparkSession, data_dir: str, tables=FEEDS) -> DataFrame:
    """The sensor format of each flow table, recognised from its column names."""
    rows = [(t, detect_format(read_table(spark, data_dir, t).columns)) for t in tables]
    return spark.createDataFrame(rows, "table_name string, format string")


def unified_flow_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All four sensor feeds as one canonical flow table tagged by source, written out."""
    feeds = {t: read_table(spark, data_dir, t) for t in FEEDS}
    return write_table(spark, unify_flows(feeds), job_dir(spark, "unified_flow_table", out_dir))


def zeek_conn_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw Zeek log lines parsed by each file's own header into canonical flows.

    Lines that do not parse are written to a quarantine table with their file and line
    number; the canonical flows are written beside it and returned.
    """
    lines = read_table(spark, data_dir, "zeek_conn_lines")
    flows, quarantine = parse_zeek_lines(lines)
    base = job_dir(spark, "zeek_conn_log_ingest", out_dir)
    quarantine.write.mode("errorifexists").parquet(f"{base}/quarantine")
    return write_table(spark, flows, f"{base}/flows")


def sensor_files_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A landing folder of raw Zeek logs, CIC-IDS and nfdump CSV files as one canonical flow table.

    Each file's format is told from its column names. Log lines that do not parse are written
    to a quarantine table beside the flows.
    """
    flows, quarantine = read_sensor_files(spark, data_dir)
    base = job_dir(spark, "sensor_files_ingest", out_dir)
    quarantine.write.mode("errorifexists").parquet(f"{base}/quarantine")
    return write_table(spark, flows, f"{base}/flows")


# Reference SQL (DuckDB).
ZEEK_CONN_NORMALIZE_SQL = f"""SELECT uid, {ts_sql('CAST(ts * 1000000 AS BIGINT)')} AS "timestamp",
  id_orig_h AS src_ip, id_resp_h AS dst_ip, id_orig_p AS src_port, id_resp_p AS dst_port, proto AS protocol,
  duration, CAST(orig_bytes AS DOUBLE) AS orig_bytes, CAST(resp_bytes AS DOUBLE) AS dst_bytes, conn_state, sensor
FROM zeek_conn"""
TIMESTAMPS_FROM_EPOCH_SQL = f"""SELECT uid, {ts_sql('CAST(ts * 1000000 AS BIGINT)')} AS "timestamp"
FROM zeek_conn"""
_CICIDS_TS = "(strptime(timestamp, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M']) AT TIME ZONE 'UTC')"
_NETFLOW_TS = "(strptime(te, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AT TIME ZONE 'UTC')"
TIMESTAMPS_FROM_STRING_SQL = f"""SELECT 'cicids_flows' AS source, timestamp AS raw, {_CICIDS_TS} AS "timestamp"
FROM cicids_flows
UNION ALL
SELECT 'netflow_records' AS source, te AS raw, {_NETFLOW_TS} AS "timestamp" FROM netflow_records"""
_CICIDS_CANONICAL = f"""SELECT {_CICIDS_TS} AS "timestamp", source_ip AS src_ip, destination_ip AS dst_ip,
  source_port AS src_port, destination_port AS dst_port,
  CASE protocol WHEN 6 THEN 'tcp' WHEN 17 THEN 'udp' WHEN 1 THEN 'icmp' ELSE CAST(protocol AS VARCHAR) END AS protocol,
  CAST(flow_duration AS DOUBLE) AS duration, CAST(total_fwd_packets AS DOUBLE) AS orig_bytes,
  CAST(total_backward_packets AS DOUBLE) AS dst_bytes, label
FROM cicids_flows"""
_NETFLOW_CANONICAL = f"""SELECT {_NETFLOW_TS} AS "timestamp", sa AS src_ip, da AS dst_ip, sp AS src_port, dp AS dst_port,
  pr AS protocol, td AS duration, CAST(ibyt AS DOUBLE) AS orig_bytes, CAST(obyt AS DOUBLE) AS dst_bytes, lbl AS label
FROM netflow_records"""
CICIDS_CSV_INGEST_SQL = _CICIDS_CANONICAL
NETFLOW_CSV_INGEST_SQL = _NETFLOW_CANONICAL
DETECT_FLOW_FORMAT_SQL = """SELECT * FROM (VALUES ('flow_log', 'universal'), ('zeek_conn', 'zeek'),
  ('cicids_flows', 'cicids'), ('netflow_records', 'netflow')) AS t(table_name, format)"""
UNIFIED_FLOW_TABLE_SQL = f"""SELECT 'flow_log' AS source, "timestamp", src_ip, dst_ip, src_port, dst_port, protocol, duration,
  orig_bytes, dst_bytes, conn_state, label FROM flow_log
UNION ALL
SELECT 'zeek_conn', {ts_sql('CAST(ts * 1000000 AS BIGINT)')}, id_orig_h, id_resp_h, id_orig_p,
  id_resp_p, proto, duration, CAST(orig_bytes AS DOUBLE), CAST(resp_bytes AS DOUBLE), conn_state, NULL FROM zeek_conn
UNION ALL
SELECT 'cicids_flows', "timestamp", src_ip, dst_ip, src_port, dst_port, protocol, duration, orig_bytes, dst_bytes,
  NULL, label FROM ({_CICIDS_CANONICAL})
UNION ALL
SELECT 'netflow_records', "timestamp", src_ip, dst_ip, src_port, dst_port, protocol, duration, orig_bytes,
  dst_bytes, NULL, label FROM ({_NETFLOW_CANONICAL})"""


def _zeek_field(name: str, dtype: str) -> str:
    return f"TRY_CAST(nullif(vals[list_position(names, '{name}')], '-') AS {dtype})"


ZEEK_CONN_LOG_INGEST_SQL = f"""WITH l AS (
  SELECT log_file, line_no, line,
         CASE WHEN starts_with(line, '#fields') THEN string_split(line, chr(9))[2:] END AS hdr
  FROM zeek_conn_lines),
h AS (SELECT *, last_value(hdr IGNORE NULLS) OVER (PARTITION BY log_file ORDER BY line_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS names FROM l),
d AS (SELECT *, string_split(line, chr(9)) AS vals FROM h WHERE NOT starts_with(line, '#') AND line <> ''),
v AS (SELECT * FROM d WHERE names IS NOT NULL AND len(vals) = len(names)
        AND coalesce(regexp_full_match(vals[list_position(names, 'ts')], '[0-9]+(\\.[0-9]+)?'), false))
SELECT log_file, line_no,
  {ts_sql("CAST(" + _zeek_field("ts", "DECIMAL(20,6)") + " * 1000000 AS BIGINT)")} AS "timestamp",
  {_zeek_field("id.orig_h", "VARCHAR")} AS src_ip, {_zeek_field("id.resp_h", "VARCHAR")} AS dst_ip,
  {_zeek_field("id.orig_p", "INTEGER")} AS src_port, {_zeek_field("id.resp_p", "INTEGER")} AS dst_port,
  {_zeek_field("proto", "VARCHAR")} AS protocol, {_zeek_field("duration", "DOUBLE")} AS duration,
  {_zeek_field("orig_bytes", "DOUBLE")} AS orig_bytes, {_zeek_field("resp_bytes", "DOUBLE")} AS dst_bytes,
  {_zeek_field("conn_state", "VARCHAR")} AS conn_state
FROM v"""
