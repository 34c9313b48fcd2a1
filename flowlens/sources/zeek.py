"""Zeek connection logs: typed records and raw tab-separated log text.

A raw log file starts with ``#`` metadata lines, among them ``#fields`` with the column
names; data lines follow in that order, with ``-`` for an unset value. A file can hold a
second header block (two logs joined), so each data line takes its names from the
nearest ``#fields`` line above it in the same file.

Finding that header is an as-of lookup inside a file. It runs in two levels so that no
task holds a whole file: lines are cut into blocks of consecutive line numbers; a
window inside each block carries headers forward, and a small per-block summary
carries the last header of earlier blocks into blocks that have none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions import epoch_seconds_to_timestamp
from flowlens.operators.grid import floor_div
from flowlens.sources.formats import normalize_flows

# Lines per block of the header lookup.
HEADER_BLOCK_LINES = 100_000

# Zeek fields used by the canonical flow table, with the type each is read as.
ZEEK_CONN_FIELDS = {
    "ts": "decimal(20,6)", "id.orig_h": "string", "id.orig_p": "int", "id.resp_h": "string", "id.resp_p": "int",
    "proto": "string", "duration": "double", "orig_bytes": "double", "resp_bytes": "double",
    "conn_state": "string",
}
# Zeek field name -> canonical flow column.
ZEEK_TO_CANONICAL = {
    "ts": "timestamp", "id.orig_h": "src_ip", "id.resp_h": "dst_ip", "id.orig_p": "src_port",
    "id.resp_p": "dst_port", "proto": "protocol", "duration": "duration", "orig_bytes": "orig_bytes",
    "resp_bytes": "dst_bytes", "conn_state": "conn_state",
}
CANONICAL_ORDER = ("timestamp", "src_ip", "dst_ip", "src_port", "dst_port", "protocol", "duration",
                   "orig_bytes", "dst_bytes", "conn_state")


def normalize_zeek_conn(records: DataFrame) -> DataFrame:
    """Typed Zeek connection records to canonical flows, keeping ``uid`` and ``sensor``.

    Renames only, plus exact epoch-second timestamps and byte counts as doubles.
    """
    flows = normalize_flows(records, "zeek")
    keep = [c for c in ("uid",) if c in flows.columns]
    tail = [c for c in ("sensor",) if c in flows.columns]
    return flows.select(*keep, *[c for c in CANONICAL_ORDER if c in flows.columns], *tail)


def read_zeek_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw Zeek log files as ``log_file``, ``line_no`` (1-based) and ``line``.

    Line numbers come from each file split's start offset and the reading order inside
    the split, so no task reads more than one split of a file. Sub-folders are read too
    (one per sensor, say). Hadoop paths cannot hold ``:``, so rotated logs named like
    ``conn.06:00:00-07:00:00.log`` must be renamed before they are read.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").text(path)
           .select(F.col("_metadata.file_path").alias("log_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("line")))
    in_block = F.row_number().over(Window.partitionBy("log_file", "_block").orderBy("_pos"))
    raw = raw.withColumn("_i", in_block)
    sizes = raw.groupBy("log_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.partitionBy("log_file").orderBy("_block")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (raw.join(offsets.select("log_file", "_block", "_off"), ["log_file", "_block"])
            .select("log_file", (F.col("_off") + F.col("_i")).cast("bigint").alias("line_no"), "line"))


def _with_headers(lines: DataFrame, block_lines: int) -> DataFrame:
    """Add ``_names``: the field names of the nearest ``#fields`` line above, per file."""
    is_fields = F.col("line").startswith("#fields")
    names = F.when(is_fields, F.slice(F.split(F.col("line"), "\t"), 2, 1_000_000))
    blocked = (lines.withColumn("_blk", floor_div(F.col("line_no"), block_lines))
               .withColumn("_hdr", names))
    carry_in = F.last("_hdr", ignorenulls=True).over(
        Window.partitionBy("log_file", "_blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1))
    blocked = blocked.withColumn("_in_block", carry_in)

    last_per_block = (blocked.groupBy("log_file", "_blk")
                      .agg(F.max_by("_hdr", F.when(F.col("_hdr").isNotNull(), F.col("line_no"))).alias("_last_hdr")))
    carried = last_per_block.withColumn(
        "_from_before", F.last("_last_hdr", ignorenulls=True).over(
            Window.partitionBy("log_file").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)))
    return (blocked.join(carried.select("log_file", "_blk", "_from_before"), ["log_file", "_blk"], "left")
            .withColumn("_names", F.coalesce("_in_block", "_from_before"))
            .drop("_blk", "_hdr", "_in_block", "_from_before"))


def _field(values: Column, names: Column, field: str, dtype: str) -> Column:
    pos = F.array_position(names, F.lit(field))
    raw = F.when(pos > 0, F.element_at(values, pos.cast("int")))
    raw = F.when(raw != "-", raw)
    return raw.try_cast(dtype) if dtype != "string" else raw


def parse_zeek_lines(lines: DataFrame, block_lines: int = HEADER_BLOCK_LINES) -> tuple[DataFrame, DataFrame]:
    """Parse raw log lines into canonical flows and quarantined lines.

    Returns ``(flows, quarantine)``. A data line is valid when it splits on tabs into
    exactly as many values as its header has names and its ``ts`` is decimal seconds.
    Metadata lines (``#...``) and empty lines are skipped. A value that does not parse as
    its type is null. Quarantined lines keep ``log_file``, ``line_no``, ``line`` and a
    ``reason``.
    """
    data = _with_headers(lines, block_lines)
    data = data.where(~F.col("line").startswith("#") & (F.col("line") != ""))
    values = F.split(F.col("line"), "\t")
    data = data.withColumn("_values", values)
    ts_text = _field(F.col("_values"), F.col("_names"), "ts", "string")
    reason = (F.when(F.col("_names").isNull(), F.lit("no #fields header above the line"))
              .when(F.size("_values") != F.size("_names"), F.lit("field count differs from the header"))
              .when(~F.coalesce(ts_text.rlike(r"^[0-9]+(\.[0-9]+)?$"), F.lit(False)),
                    F.lit("ts is not decimal seconds")))
    data = data.withColumn("_reason", reason)
    quarantine = (data.where(F.col("_reason").isNotNull())
                  .select("log_file", "line_no", "line", F.col("_reason").alias("reason")))
    valid = data.where(F.col("_reason").isNull())
    cols = []
    for field, canon in ZEEK_TO_CANONICAL.items():
        value = _field(F.col("_values"), F.col("_names"), field, ZEEK_CONN_FIELDS[field])
        if field == "ts":
            value = epoch_seconds_to_timestamp(value)
        cols.append(value.alias(canon))
    flows = valid.select("log_file", "line_no", *cols)
    return flows.select("log_file", "line_no", *CANONICAL_ORDER), quarantine
