"""Streams and incremental tables: restarts neither lose nor repeat rows."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from frames import assert_same_rows
from flowlens.io import read_table
from flowlens.plans.upsert import HostWindowTable, arrival_batches
from flowlens.streaming.activity import CAPTURE_ORIGIN, host_activity, network_volume_late, stream_windows, target_fan_in
from flowlens.streaming.archive import read_archive, start_archive, with_event_hour
from flowlens.streaming.source import read_stream_path


def _delivery_files(data_root, parts=5):
    """flow_log cut into Arrow tables in order of arrival, as a collector would deliver them."""
    table = pq.read_table(os.path.join(data_root, "sf0.001", "flow_log.parquet"))
    order = pc.sort_indices(table, sort_keys=[("ingest_ts", "ascending"), ("flow_id", "ascending")])
    table = table.take(order)
    bounds = [round(i * table.num_rows / parts) for i in range(parts + 1)]
    return [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]


def _deliver(chunk, folder, i):
    pq.write_table(chunk, folder / f"part-{i:03d}.parquet", coerce_timestamps="us")


def test_archive_survives_restart(spark, data_root, tmp_path):
    chunks = _delivery_files(data_root)
    source = read_table(spark, os.path.join(data_root, "sf0.001"), "flow_log")
    schema = source.schema
    src = tmp_path / "incoming"
    src.mkdir()
    table, ck = str(tmp_path / "archive"), str(tmp_path / "ck")
    for i, chunk in enumerate(chunks[:3]):
        _deliver(chunk, src, i)
    start_archive(read_stream_path(spark, str(src), schema, 1), table, ck).awaitTermination()
    for i, chunk in enumerate(chunks[3:], start=3):
        _deliver(chunk, src, i)
    start_archive(read_stream_path(spark, str(src), schema, 1), table, ck).awaitTermination()
    start_archive(read_stream_path(spark, str(src), schema, 1), table, ck).awaitTermination()
    full_schema = with_event_hour(spark.createDataFrame([], schema)).schema
    got = read_archive(spark, table, full_schema).drop("event_hour").toPandas()
    assert_same_rows(got, source.toPandas())


def test_streams_count_late_rows_and_survive_a_restart(spark, data_root, tmp_path):
    """The table with the most disorder, in stored order, one file per trigger, stopped half-way."""
    whole = pq.read_table(os.path.join(data_root, "odd", "flow_log.parquet"))
    flows = read_table(spark, os.path.join(data_root, "odd"), "flow_log")
    step = -(-whole.num_rows // 4)
    for build in (host_activity, network_volume_late, target_fan_in):
        table, source = build(), tmp_path / build.__name__
        source.mkdir()
        for i in range(4):
            _deliver(whole.slice(i * step, step), source, i)
            if i % 2:
                got = stream_windows(read_stream_path(spark, str(source), flows.schema, 1), table, str(tmp_path / f"{build.__name__}-out"))
        got, expected = got.toPandas(), table.merge(table.parts(flows)).toPandas()
        assert_same_rows(got, expected[got.columns])


ORIGIN_US = int(CAPTURE_ORIGIN.timestamp()) * 1_000_000


def test_corrected_batches_replace_themselves(spark, data_root, tmp_path):
    flows = read_table(spark, os.path.join(data_root, "sf0.001"), "flow_log").where("flow_id is not null")
    part = lambda k: flows.where(F.col("flow_id") % 3 == k)
    table = HostWindowTable(spark, str(tmp_path / "table"), ORIGIN_US, flows.schema)
    table.apply(7, part(0).where("flow_id % 2 = 0"))
    table.apply(9, part(1).withColumn("orig_bytes", F.lit(1.0)))
    table.apply(10, part(2))
    for batch, rows in ((8, part(2)), (7, part(0)), (9, part(1)), (10, flows.limit(0))):
        table.apply(batch, rows)
    whole = HostWindowTable(spark, str(tmp_path / "whole"), ORIGIN_US, flows.schema)
    assert whole.read().isEmpty()
    whole.apply(0, flows)
    assert_same_rows(table.read().toPandas(), whole.read().toPandas())


def test_host_window_table_laws(spark, data_root, tmp_path):
    flows = arrival_batches(read_table(spark, os.path.join(data_root, "sf0.001"), "flow_log"))
    batches = sorted(r["_batch"] for r in flows.select("_batch").distinct().collect())
    assert len(batches) > 3
    path = str(tmp_path / "table")
    table = HostWindowTable(spark, path, ORIGIN_US, flows.schema)
    for b in batches[:3]:
        table.apply(b, flows.where(F.col("_batch") == b))
    partial = table.read().toPandas()
    table.apply(batches[1], flows.where(F.col("_batch") == batches[1]))
    assert_same_rows(table.read().toPandas(), partial)
    restarted = HostWindowTable(spark, path, ORIGIN_US, flows.schema)
    for b in batches:
        restarted.apply(b, flows.where(F.col("_batch") == b))
    one_batch = HostWindowTable(spark, str(tmp_path / "single"), ORIGIN_US, flows.schema)
    one_batch.apply(0, flows)
    assert_same_rows(restarted.read().toPandas(), one_batch.read().toPandas())
