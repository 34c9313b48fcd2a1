"""Hot keys, partitioning independence, sketches, scoring and plan shape."""

from __future__ import annotations

import os
import re
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frames import assert_same_rows, duck
from flowlens.operators.grid import assign_windows, data_grid, make_scales
from flowlens.operators.host import host_windows
from flowlens.operators.lens import prepare_flows
from flowlens.operators.network import network_windows
from flowlens.plans import approx, host, network, target
from flowlens.plans.host import host_windows_table
from flowlens.plans.network import network_windows_table

START = datetime(2024, 3, 5, 6, 0, tzinfo=timezone.utc)
FLOW_SCHEMA = ("flow_id bigint, timestamp timestamp, src_ip string, dst_ip string, src_port int, dst_port int, "
               "protocol string, duration double, orig_bytes double, dst_bytes double, conn_state string, "
               "label string, sensor string, ingest_ts timestamp")


def hot_key_table(spark, path, n=6000, seed=3):
    """Made-up flows where one proxy address sends a third of all rows, in bursts."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        t = START + timedelta(seconds=float(rng.integers(0, 3 * 3600)) + (0 if hot else rng.random()))
        rows.append((i, t, "10.254.0.10" if hot else f"10.0.{rng.integers(0, 4)}.{rng.integers(1, 40)}",
                     f"203.0.113.{rng.integers(1, 30)}", int(rng.integers(30000, 60000)),
                     int(rng.choice([80, 443, 53, 8080, 22])), str(rng.choice(["tcp", "udp", "TCP"])),
                     float(rng.integers(0, 640)) / 64, float(rng.integers(0, 5000)), float(rng.integers(0, 9000)),
                     str(rng.choice(["SF", "S0", "REJ", "RSTR"])), "BENIGN", "tap", t))
    spark.createDataFrame(rows, FLOW_SCHEMA).write.parquet(os.path.join(path, "flow_log.parquet"))
    return path


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    return hot_key_table(spark, str(tmp_path_factory.mktemp("hot")))


@pytest.mark.parametrize("module,name", [(host, "host_inter_arrival"), (host, "host_state_entropy"),
                                         (host, "host_top_destination"), (host, "host_port_scan_score"),
                                         (network, "net_inter_arrival"), (network, "net_top_src_fanout"),
                                         (target, "target_top_port")])
def test_hot_key_matches_reference(spark, hot_dir, module, name):
    got = getattr(module, name)(spark, hot_dir).toPandas()
    assert_same_rows(got, duck(hot_dir).sql(getattr(module, name.upper() + "_SQL")).df())


def test_no_single_partition_steps(spark, hot_dir):
    flows = spark.read.parquet(os.path.join(hot_dir, "flow_log.parquet"))
    grid = data_grid(flows, make_scales())
    for df in (host_windows(flows, grid), network_windows(spark, flows, grid)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan
        assert "EvalPython" not in plan and "MapInPandas" not in plan


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_addresses_and_ports_are_not_counted_per_window_and_value(spark, hot_dir):
    flows = spark.read.parquet(os.path.join(hot_dir, "flow_log.parquet"))
    families = ["unique_src_ip", "unique_dst_ip", "unique_src_port", "unique_dst_port"]
    plan = plan_text(network_windows(spark, flows, data_grid(flows, make_scales()), families, label_col=None))
    assert "_dim" in plan and not re.search(r"hashpartitioning\(_scale[^)]*_dim", plan)


def test_steps_that_do_not_divide_the_window(spark, hot_dir):
    flows = spark.read.parquet(os.path.join(hot_dir, "flow_log.parquet"))
    for fraction in (0.3, 1.5):
        grid = data_grid(flows, make_scales(("1min", "15min"), fraction))
        windowed = assign_windows(prepare_flows(flows), grid)
        expected = windowed.groupBy("window", "window_start", F.col("src_ip").alias("host_ip")).agg(
            F.count("*").alias("host_conn_count"), F.countDistinct("dst_ip").alias("host_unique_destinations"))
        got = host_windows(flows, grid, ["conn_count", "dst_diversity"], label_col=None).select(*expected.columns)
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_distinct_values_when_steps_do_not_divide_the_window(spark, hot_dir):
    flows = spark.read.parquet(os.path.join(hot_dir, "flow_log.parquet"))
    for fraction in (0.3, 1 / 3):
        grid = data_grid(flows, make_scales(("10s", "15min"), fraction))
        expected = assign_windows(prepare_flows(flows), grid).groupBy("window", "window_start").agg(
            F.countDistinct("src_ip").alias("unique_src_ips"), F.countDistinct("dst_port").alias("unique_dst_ports"))
        got = network_windows(spark, flows, grid, ["conn_count", "unique_src_ip", "unique_dst_port"], label_col=None).where("conn_count > 0")
        got = got.select(*expected.columns)
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_scan_reads_only_needed_columns(spark, data_root):
    df = host.host_conn_count(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<timestamp:timestamp,src_ip:string>" in plan or \
        "struct<timestamp:timestamp,src_ip:string>" in plan


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 90), st.sampled_from(["a", "b", None]), st.sampled_from(["x", "y", None])),
                min_size=1, max_size=40),
       st.integers(1, 6))
def test_partitioning_and_count_laws(spark, flows, parts):
    rows = [(START + timedelta(seconds=s / 3), src, dst, 1, 80, "tcp", 1.0, 1.0, 1.0, "SF", "x")
            for s, src, dst in flows]
    schema = ("timestamp timestamp, src_ip string, dst_ip string, src_port int, dst_port int, protocol string, "
              "duration double, orig_bytes double, dst_bytes double, conn_state string, label string")
    df = spark.createDataFrame(rows, schema)
    grid = data_grid(df, make_scales("10s"))
    a = host_windows(df, grid).toPandas()
    b = host_windows(df.repartition(parts).orderBy(F.rand(parts)), grid).toPandas()
    assert_same_rows(a, b)
    net = network_windows(spark, df, grid, families=["conn_count"], label_col=None).toPandas()
    nulls = df.where(F.col("src_ip").isNull())
    null_net = network_windows(spark, nulls, grid, families=["conn_count"], label_col=None).toPandas()
    per_window = a.groupby("window_start")["host_conn_count"].sum()
    merged = net.merge(null_net, on=["window", "window_start", "window_end"], suffixes=("", "_null"))
    for _, r in merged.iterrows():
        assert per_window.get(r["window_start"], 0) + r["conn_count_null"] == r["conn_count"]


def _check_error(got, exact, pairs):
    m = got.merge(exact, on=[c for c in got.columns if c in exact.columns and not c.startswith("approx")])
    assert len(m) == len(got) == len(exact)
    for a, e in pairs:
        err = (m[a] - m[e]).abs() / m[e].clip(lower=1)
        assert (err <= 0.15).all() and (err <= 0.05).mean() >= 0.95
        assert (m.loc[m[e] <= 10, a] == m.loc[m[e] <= 10, e]).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_within_bounds(spark, data_root, folder):
    sf = os.path.join(data_root, folder)
    exact = network.net_diversity(spark, sf).where("unique_src_ips IS NOT NULL").toPandas()
    _check_error(approx.approx_net_diversity(spark, sf).toPandas(), exact,
                 [("approx_src_ips", "unique_src_ips"), ("approx_dst_ips", "unique_dst_ips"),
                  ("approx_dst_ports", "unique_dst_ports"), ("approx_src_ports", "unique_src_ports")])
    exact = host.host_features(spark, sf, ["dst_diversity", "port_diversity"],
                               ["window", "window_start", "window_end", "host_ip", "host_unique_destinations",
                                "host_unique_dst_ports"], "1hr").toPandas()
    _check_error(approx.approx_host_fanout(spark, sf).toPandas(), exact,
                 [("approx_unique_destinations", "host_unique_destinations"),
                  ("approx_unique_dst_ports", "host_unique_dst_ports")])
    exact = target.target_features(spark, sf, ["src_diversity"], ["window", "window_start", "window_end", "target_ip",
                                                                  "target_unique_sources"], "1min").toPandas()
    _check_error(approx.approx_target_fan_in(spark, sf).toPandas(), exact,
                 [("approx_unique_sources", "target_unique_sources")])


def _auc(y, s):
    import pandas as pd

    r = pd.Series(s).rank().to_numpy()
    pos = y.sum()
    neg = len(y) - pos
    return (r[y].sum() - pos * (pos + 1) / 2) / (pos * neg)
