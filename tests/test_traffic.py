"""Sessions, top talkers, percentiles and address blocks against plain versions."""

from __future__ import annotations

import ipaddress
import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from frames import assert_same_rows, duck
from flowlens.plans import host, traffic
from flowlens.plans.clean import clean_flow_table
from test_intrusion import compare, made_up_flows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_sessions_match_reference_sql(spark, data_root, tmp_path, folder):
    compare(spark, os.path.join(data_root, folder), tmp_path, traffic, "host_pair_sessions")


def test_sessions_of_busy_pairs(spark, made_up_flows, tmp_path):
    got = compare(spark, made_up_flows, tmp_path, traffic, "host_pair_sessions")
    assert got["flow_count"].max() > 100


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_talkers_match_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(traffic.top_talkers(spark, data_dir).toPandas(), duck(data_dir).sql(traffic.TOP_TALKERS_SQL).df())


def test_percentiles_are_within_their_error(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = traffic.window_percentiles(spark, data_dir).toPandas()
    counts = host.host_conn_count(spark, data_dir, scale="15min").toPandas()
    assert len(got[got["view"] == "host"]) == len(counts) and got["conn_count"][got["view"] == "host"].sum() == counts["host_conn_count"].sum()
    flows = spark.read.parquet(os.path.join(data_dir, "flow_log.parquet")).toPandas().sort_values("timestamp")
    for r in got.sample(300, random_state=1).itertuples():
        inside = flows[(flows["timestamp"] >= r.window_start) & (flows["timestamp"] < r.window_end)]
        inside = inside if r.view == "network" else inside[inside["src_ip"] == r.host_ip]
        assert len(inside) == r.conn_count
        for measure in ("orig_bytes", "dst_bytes", "duration"):
            values = inside[measure].fillna(0).to_numpy()
            found = [getattr(r, f"{measure}_{q}") for q in traffic.QUANTILES]
            assert found == sorted(found)
            for v, q in zip(found, traffic.QUANTILES.values()):
                assert v in values and np.mean(values < v) <= q + 0.005 and np.mean(values <= v) >= q - 0.005


def plain_blocks(flows: pd.DataFrame, share: float = 0.05) -> list[tuple]:
    """(hour, block, total, own) by walking from the smallest blocks to the widest."""
    out = []
    flows = flows[flows["timestamp"].notna()]
    for hour, part in flows.groupby(flows["timestamp"].dt.floor("h")):
        volume = part["orig_bytes"].fillna(0) + part["dst_bytes"].fillna(0)
        if not volume.sum():
            continue
        rows = []
        for address, v in zip(part["src_ip"], volume):
            try:
                ip = ipaddress.ip_address(address)
            except ValueError:
                continue
            lengths = (32, 24, 16, 8, 0) if ip.version == 4 else (128, 64, 48, 32, 0)
            rows.append([[str(ipaddress.ip_network((ip, n), strict=False)) for n in lengths], v, v])
        for level in range(5):
            blocks = defaultdict(list)
            for row in rows:
                blocks[row[0][level]].append(row)
            for block, inside in blocks.items():
                own = sum(r[2] for r in inside)
                if own >= share * volume.sum():
                    out.append((hour, block, sum(r[1] for r in inside), own, own / volume.sum()))
                    for r in inside:
                        r[2] = 0
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_blocks_equal_a_plain_walk(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = traffic.traffic_by_subnet(spark, data_dir)
    want = plain_blocks(clean_flow_table(spark, data_dir).toPandas())
    assert_same_rows(got.toPandas(), pd.DataFrame(want, columns=got.columns))
    assert len({b for _, b, *_ in want}) > 3
