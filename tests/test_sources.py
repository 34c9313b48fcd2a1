"""Readers: files written in each sensor's layout read back to the same canonical flows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from frames import assert_same_rows
from flowlens.io import read_table
from flowlens.sources.csv import cicids_to_canonical, netflow_to_canonical, read_cicids_csv, read_netflow_csv
from flowlens.sources.zeek import parse_zeek_lines, read_zeek_lines

# CIC-IDS CSV headers as the exporter writes them, most with a leading space.
CICIDS_HEADERS = {
    "flow_id": "Flow ID", "source_ip": " Source IP", "source_port": " Source Port",
    "destination_ip": " Destination IP", "destination_port": " Destination Port", "protocol": " Protocol",
    "timestamp": " Timestamp", "flow_duration": " Flow Duration", "total_fwd_packets": " Total Fwd Packets",
    "total_backward_packets": " Total Backward Packets", "label": " Label",
}


def test_cicids_csv_round_trip(spark, data_root, tmp_path):
    table = read_table(spark, os.path.join(data_root, "sf0.001"), "cicids_flows")
    pdf = table.select(*CICIDS_HEADERS).toPandas().rename(columns=CICIDS_HEADERS)
    path = tmp_path / "cicids.csv"
    pdf.to_csv(path, index=False)
    got = cicids_to_canonical(read_cicids_csv(spark, str(path))).toPandas()
    assert_same_rows(got, cicids_to_canonical(table).toPandas())


def test_netflow_csv_round_trip(spark, data_root, tmp_path):
    table = read_table(spark, os.path.join(data_root, "sf0.001"), "netflow_records")
    path = tmp_path / "netflow.csv"
    table.toPandas().to_csv(path, index=False)
    got = netflow_to_canonical(read_netflow_csv(spark, str(path))).toPandas()
    assert_same_rows(got, netflow_to_canonical(table).toPandas())


def test_zeek_log_files_round_trip(spark, data_root, tmp_path):
    lines = read_table(spark, os.path.join(data_root, "sf0.01"), "zeek_conn_lines").toPandas()
    folder = tmp_path / "logs"
    lines["log_file"] = lines["log_file"].str.replace(":", "-")
    for name, part in lines.groupby("log_file"):
        target = folder / name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text("\n".join(part.sort_values("line_no")["line"].fillna("")) + "\n", encoding="utf-8")
    read = read_zeek_lines(spark, str(folder)).toPandas()
    read["log_file"] = read["log_file"].str.split("/logs/", n=1).str[1]
    expected = lines
    assert_same_rows(read[["log_file", "line_no", "line"]], expected[["log_file", "line_no", "line"]])
    flows, quarantine = parse_zeek_lines(spark.createDataFrame(read))
    ref_flows, ref_quarantine = parse_zeek_lines(spark.createDataFrame(expected))
    assert_same_rows(flows.toPandas(), ref_flows.toPandas())
    assert quarantine.count() == ref_quarantine.count() > 0


def test_zeek_header_blocks_split_across_line_blocks(spark, data_root):
    lines = read_table(spark, os.path.join(data_root, "sf0.01"), "zeek_conn_lines")
    small, _ = parse_zeek_lines(lines, block_lines=7)
    large, _ = parse_zeek_lines(lines)
    assert_same_rows(small.toPandas(), large.toPandas())


def test_sensor_host_windows_equal_per_feed_runs(spark, data_root):
    from pyspark.sql import functions as F

    from flowlens.operators.grid import data_grid, make_scales
    from flowlens.operators.host import host_windows
    from flowlens.plans.host import sensor_host_windows
    from flowlens.plans.ingest import FEEDS
    from flowlens.sources.unified import unify_flows

    data_dir = os.path.join(data_root, "sf0.001")
    got = sensor_host_windows(spark, data_dir, "1hr")
    unified = unify_flows({t: read_table(spark, data_dir, t) for t in FEEDS})
    grid = data_grid(unified, make_scales("1hr"))
    for feed in FEEDS:
        alone = host_windows(unified.where(F.col("source") == feed), grid).toPandas()
        part = got.where(F.col("source") == feed).drop("source").toPandas()
        assert len(alone) > 0
        assert_same_rows(part, alone)


def test_zeek_line_numbers_across_file_splits(spark, data_root, tmp_path):
    lines = read_table(spark, os.path.join(data_root, "sf0.01"), "zeek_conn_lines").toPandas()
    name, part = max(lines.groupby("log_file"), key=lambda kv: len(kv[1]))
    path = tmp_path / "one.log"
    path.write_text("\n".join(part.sort_values("line_no")["line"].fillna("")) + "\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 3
        got = read_zeek_lines(spark, str(path)).toPandas()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = part.assign(log_file=got["log_file"].iloc[0])[["log_file", "line_no", "line"]]
    assert_same_rows(got[["log_file", "line_no", "line"]], expected.fillna({"line": ""}))
