"""Cleaning, host baselines, the spread of a compromise and the worth of features."""

from __future__ import annotations

import ipaddress
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, duck
from flowlens.functions.addresses import short_ipv6
from flowlens.io import read_table
from flowlens.plans import clean, host, investigate


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["host_baseline_deviation", "compromise_spread"])
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    got = getattr(investigate, name)(spark, data_dir).toPandas()
    assert_same_rows(got, duck(data_dir).sql(getattr(investigate, name.upper() + "_SQL")).df())


def test_ipv6_addresses_get_their_short_form(spark):
    rng = random.Random(4)
    texts = ["::", "::1", "1::", "1:0:0:2:0:0:3:4", "0:0:1:0:0:0:0:0", "FE80::00Ab", "1:2:3:4:5:6:7::", "1:2:3:4:5:6:0:8"]
    texts += [":".join(rng.choice(["0", "0000", "00A0", "f", "0"]) for _ in range(8)) for _ in range(300)]
    junk = ["10.0.0.1", ":::", "1:2", "1::2::3", "1:2:3:4:5:6:7:8:9", "1:2:3:4::5:6:7:8", "12345::", "g::", "", ":1:2:3:4:5:6:7", None]
    rows = spark.createDataFrame([(t,) for t in texts + junk], "t string")
    got = dict(map(tuple, rows.select("t", short_ipv6(F.col("t"))).collect()))
    assert got == {t: str(ipaddress.IPv6Address(t)) for t in texts} | {t: t for t in junk}


def test_clean_flows_stay_clean(spark, data_root):
    flows = read_table(spark, os.path.join(data_root, "odd"), "flow_log")
    once = clean.clean_flow_table(spark, os.path.join(data_root, "odd"))
    assert once.columns == flows.columns and once.count() == flows.select("flow_id").distinct().count()
    assert_same_rows(clean.clean_flows(once).toPandas(), once.toPandas())
    assert not once.where("lower(label) = 'benign' and label <> 'BENIGN' or trim(src_ip) <> src_ip or src_ip = ''").count()


def test_feature_auc_is_close_to_all_pairs(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = investigate.feature_attack_auc(spark, data_dir).toPandas()
    rows = host.host_windows_table(spark, data_dir).where("label <> 'unknown'").toPandas()
    benign = rows["label"].str.lower() == "benign"
    assert set(got["attack_label"]) == set(rows["label"][~benign]) and len(got) == 36 * got["attack_label"].nunique()
    for r in got.itertuples():
        a, b = (rows[r.feature][m].dropna().to_numpy(float) for m in (rows["label"] == r.attack_label, benign))
        assert (r.attack_windows, r.benign_windows) == (len(a), len(b))
        if len(a) and len(b):
            b.sort()
            exact = (np.searchsorted(b, a, "left") + np.searchsorted(b, a, "right")).sum() / 2 / len(a) / len(b)
            assert abs(r.auc - exact) <= 0.005
        else:
            assert np.isnan(r.auc)
