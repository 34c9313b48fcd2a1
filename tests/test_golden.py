"""A five-flow case worked out by hand from the feature definitions, and edge cases."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F
from flowlens.operators.grid import Grid, data_grid, make_scales
from flowlens.operators.host import host_windows
from flowlens.operators.network import network_windows
from flowlens.operators.grid import assign_windows

ORIGIN = datetime(2024, 1, 1, 0, 0, 1, tzinfo=timezone.utc)
SCHEMA = ("timestamp timestamp, src_ip string, dst_ip string, src_port int, dst_port int, protocol string, "
          "duration string, orig_bytes string, dst_bytes string, conn_state string, label string")
# Seconds after the origin, then the flow fields; measures are text so that '-' reads as 0.
TINY = [
    (0, "10.0.0.1", "203.0.113.7", 40001, 443, "tcp", "1", "100", "50", "SF", "BENIGN"),
    (2, "10.0.0.1", "203.0.113.7", 40002, 443, "TCP", "3", "300", "0", "RSTR", "Scan"),
    (4, "10.0.0.1", "192.168.0.5", 40003, 8080, "udp", "-", "-", None, "REJ", "Scan"),
    (5, "10.0.0.2", "192.168.0.5", 40001, 22, None, "4", "200", "150", "SF", "BENIGN"),
    (22, "10.0.0.2", "172.32.0.1", 40004, None, "icmp", "0", "40", "0", "S0", None),
]


def tiny(spark, rows=TINY):
    data = [(ORIGIN + timedelta(seconds=t), *rest) for t, *rest in rows]
    return spark.createDataFrame(data, SCHEMA)


def approx(a, b, tol=1e-5):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=1e-12)


def by_start(df, key=None):
    rows = df.collect()
    out = {}
    for r in rows:
        sec = round((r["window_start"].replace(tzinfo=timezone.utc) - ORIGIN).total_seconds())
        out[(sec, r[key]) if key else sec] = r.asDict()
    return out


@pytest.fixture(scope="module")
def tiny_grid(spark):
    return data_grid(tiny(spark), make_scales("10s"))


def test_network_windows(spark, tiny_grid):
    rows = by_start(network_windows(spark, tiny(spark), tiny_grid))
    assert sorted(rows) == [0, 5, 10, 15]
    w = rows[0]
    assert w["conn_count"] == 4
    for col, v in [("orig_bytes_sum", 600), ("orig_bytes_mean", 150), ("orig_bytes_std", 111.803399),
                   ("dst_bytes_sum", 200), ("dst_bytes_mean", 50), ("dst_bytes_std", 61.237244),
                   ("bytes_ratio", 2.999999999985), ("duration_mean", 2), ("duration_max", 4),
                   ("duration_std", 1.581139), ("failed_conn_ratio", 0.25), ("proto_ratio_tcp", 2 / 3),
                   ("proto_ratio_udp", 1 / 3), ("proto_ratio_icmp", 0), ("iat_mean", 1.666667),
                   ("iat_std", 0.471405), ("iat_min", 1)]:
        assert approx(w[col], v), (col, w[col], v)
    assert (w["unique_src_ips"], w["unique_dst_ips"], w["unique_dst_ports"], w["unique_src_ports"]) == (2, 2, 3, 3)
    assert (w["unique_conn_states"], w["top_src_fanout"], w["label"]) == (3, 2, "BENIGN")
    w = rows[5]
    assert w["conn_count"] == 1 and (w["orig_bytes_sum"], w["orig_bytes_mean"], w["orig_bytes_std"]) == (200, 200, 0)
    assert (w["proto_ratio_tcp"], w["proto_ratio_udp"], w["proto_ratio_icmp"]) == (0, 0, 0)
    assert w["iat_mean"] is None and w["iat_std"] is None and w["iat_min"] is None and w["label"] == "BENIGN"
    w = rows[10]
    assert w["conn_count"] == 0
    assert all(v is None for k, v in w.items() if k not in ("window", "window_start", "window_end",
                                                           "conn_count", "analysis_type"))
    w = rows[15]
    assert w["conn_count"] == 1 and approx(w["bytes_ratio"], 4e10) and w["label"] == "unknown"
    assert (w["unique_src_ips"], w["unique_dst_ips"], w["unique_dst_ports"], w["unique_src_ports"]) == (1, 1, 0, 1)
    assert (w["unique_conn_states"], w["failed_conn_ratio"]) == (1, 1)


def test_host_windows(spark, tiny_grid):
    rows = by_start(host_windows(tiny(spark), tiny_grid), "host_ip")
    assert len(rows) == 4
    h = rows[(0, "10.0.0.1")]
    expect = {
        "host_conn_count": 3, "host_bytes_sent_sum": 400, "host_bytes_sent_mean": 133.333333,
        "host_bytes_sent_std": 124.721913, "host_bytes_sent_max": 300, "host_bytes_recv_sum": 50,
        "host_bytes_recv_mean": 16.666667, "host_bytes_recv_std": 23.570226,
        "host_upload_download_ratio": 7.99999999984, "host_unique_destinations": 2,
        "host_destination_diversity": 2 / 3, "host_unique_dst_ports": 2, "host_port_diversity": 2 / 3,
        "host_unique_protocols": 3, "host_iat_mean": 2, "host_iat_std": 0, "host_iat_min": 2, "host_iat_max": 2,
        "host_iat_cv": 0, "host_duration_mean": 1.333333, "host_duration_std": 1.247219, "host_duration_max": 3,
        "host_failed_count": 2, "host_failed_ratio": 2 / 3, "host_conn_state_entropy": 1.584962496,
        "host_proto_ratio_tcp": 2 / 3, "host_proto_ratio_udp": 1 / 3, "host_proto_ratio_icmp": 0,
        "host_top_dst_count": 2, "host_top_dst_ratio": 2 / 3, "host_internal_conn_count": 1,
        "host_external_conn_count": 2, "host_external_ratio": 2 / 3, "host_common_port_ratio": 2 / 3,
        "host_uncommon_port_count": 1,
    }
    for col, v in expect.items():
        assert approx(h[col], v), (col, h[col], v)
    assert h["host_port_scan_score"] is None
    h = rows[(15, "10.0.0.2")]
    assert h["host_conn_count"] == 1 and (h["host_unique_dst_ports"], h["host_port_diversity"]) == (0, 0)
    assert h["host_iat_cv"] is None and approx(h["host_conn_state_entropy"], -1.442695e-9)
    assert (h["host_internal_conn_count"], h["host_external_conn_count"], h["host_external_ratio"]) == (0, 1, 1)
    assert (h["host_common_port_ratio"], h["host_uncommon_port_count"]) == (0, 1)
    assert h["label"] == "unknown"


# ---- edge cases ----

def flows_at(spark, seconds, **cols):
    rows = [(ORIGIN + timedelta(seconds=s), cols.get("src", "10.0.0.1"), cols.get("dst", "10.0.0.9"), 1, 80,
             "tcp", "1", "1", "1", "SF", "BENIGN") for s in seconds]
    return spark.createDataFrame(rows, SCHEMA)


def test_no_rows_and_null_times(spark):
    empty = spark.createDataFrame([], SCHEMA)
    grid = data_grid(empty, make_scales())
    assert grid.empty
    assert network_windows(spark, empty, grid).count() == 0
    assert host_windows(empty, grid).count() == 0
    nulls = spark.createDataFrame([(None, "10.0.0.1", "10.0.0.2", 1, 2, "tcp", "1", "1", "1", "SF", "x")], SCHEMA)
    assert data_grid(nulls, make_scales()).empty


def test_one_flow(spark):
    one = flows_at(spark, [0])
    assert network_windows(spark, one, data_grid(one, make_scales("10s"))).count() == 0
    assert network_windows(spark, one, data_grid(one, make_scales("10s", 1.0))).count() == 1


def test_flow_at_window_end_is_outside(spark):
    df = flows_at(spark, [0, 10, 20])
    grid = data_grid(df, make_scales("10s", 1.0))
    counts = {k: r["conn_count"] for k, r in by_start(network_windows(spark, df, grid)).items()}
    assert counts == {0: 1, 10: 1, 20: 1}


def test_step_above_one_leaves_gaps(spark):
    df = flows_at(spark, [0, 11, 30])
    grid = data_grid(df, make_scales("10s", 1.5))
    counts = {k: r["conn_count"] for k, r in by_start(network_windows(spark, df, grid)).items()}
    assert counts == {0: 1, 15: 0, 30: 1}


def test_one_instant(spark):
    df = flows_at(spark, [3, 3, 3, 3, 20])
    grid = data_grid(df, make_scales("10s", 1.0))
    h = by_start(host_windows(df, grid), "host_ip")[(3, "10.0.0.1")]
    assert (h["host_iat_mean"], h["host_iat_std"], h["host_iat_min"], h["host_iat_max"]) == (0, 0, 0, 0)
    assert h["host_iat_cv"] is None


@pytest.mark.parametrize("ports,score", [(10, None), (11, 1.0)])
def test_port_scan_threshold(spark, ports, score):
    rows = [(ORIGIN + timedelta(seconds=i * 0.1), "10.0.0.1", "10.0.0.9", 1, 1000 + i, "tcp", "1", "1", "1",
             "SF", "x") for i in range(ports)]
    rows.append((ORIGIN + timedelta(seconds=30), "10.0.0.7", "10.0.0.9", 1, 1, "tcp", "1", "1", "1", "SF", "x"))
    df = spark.createDataFrame(rows, SCHEMA)
    h = by_start(host_windows(df, data_grid(df, make_scales("10s", 1.0))), "host_ip")[(0, "10.0.0.1")]
    assert h["host_port_scan_score"] == score


def test_internal_addresses(spark):
    from flowlens.functions import is_internal
    inside = ["172.16.0.1", "172.31.9.9", "192.168.1.1", "10.0.x.y", "010.1.1.1", "10.999.0.1"]
    outside = ["172.15.0.1", "172.32.0.1", "192.169.1.1", "127.0.0.1", "fd00::1", "10.x.0.1", "10.0.1", None]
    df = spark.createDataFrame([(a,) for a in inside + outside], "ip string")
    got = [r[0] for r in df.select(is_internal("ip")).collect()]
    assert got == [True] * len(inside) + [False] * len(outside)


def test_unparseable_measures_read_as_zero(spark):
    rows = [(ORIGIN + timedelta(seconds=i), "10.0.0.1", "10.0.0.9", 1, 80, "tcp", "1", v, "1", "SF", "x")
            for i, v in enumerate(["-", "NaN", "1.2 M", None, "8"])]
    df = spark.createDataFrame(rows, SCHEMA)
    net = network_windows(spark, df, data_grid(df, make_scales("10s", 1.0))).first()
    assert net["orig_bytes_sum"] == 8 and net["orig_bytes_mean"] == 8 / 5


def test_grid_matches_interval_definition():
    for size, step, span in [(10, 5, 0), (10, 5, 7), (10, 5, 23), (10, 10, 19), (10, 15, 40), (4, 1, 9)]:
        grid = Grid(0, span, make_scales("10s"))
        scale = type(grid.scales[0])("x", size, step)
        last = grid.last_k(scale)
        brute = -1
        k = 0
        while k * step + size <= span + step:
            brute = k
            k += 1
        assert last == brute, (size, step, span)


@pytest.mark.parametrize("fraction", [0.25, 0.3, 1.0, 1.5])
def test_window_assignment_matches_brute_force(spark, fraction):
    rng = np.random.default_rng(int(fraction * 100))
    offsets = sorted(set(int(x) for x in rng.integers(0, 95_000_000, size=60)))
    offsets += [offsets[0] + 2_500_000, offsets[0] + 10_000_000]
    rows = [(i, ORIGIN + timedelta(microseconds=o)) for i, o in enumerate(offsets)]
    df = spark.createDataFrame(rows, "flow_id bigint, timestamp timestamp").withColumn(
        "_us", F.unix_micros("timestamp"))
    grid = data_grid(df, make_scales("10s", fraction))
    scale = grid.scales[0]
    got = {(r["flow_id"], r["k"]) for r in assign_windows(df, grid).select("flow_id", "k").collect()}
    t0, t1 = min(offsets), max(offsets)
    expected = set()
    k = 0
    while t0 + k * scale.step_us + scale.size_us <= t1 + scale.step_us:
        start = t0 + k * scale.step_us
        expected |= {(i, k) for i, o in enumerate(offsets) if start <= o < start + scale.size_us}
        k += 1
    assert got == expected
