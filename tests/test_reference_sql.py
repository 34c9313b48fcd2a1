"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from frames import assert_same_rows, duck
from flowlens.plans import flows, host, network, target


@pytest.mark.parametrize("module,name", [(host, "host_inter_arrival"), (network, "net_top_src_fanout"),
                                         (target, "target_top_port"), (host, "host_state_entropy")])
def test_matches_reference_sql_larger(spark, data_root, module, name):
    data_dir = os.path.join(data_root, "sf0.01")
    got = getattr(module, name)(spark, data_dir).toPandas()
    expected = duck(data_dir).sql(getattr(module, name.upper() + "_SQL")).df()
    assert_same_rows(got, expected)


def test_time_order(spark, data_root):
    rows = flows.flows_time_ordered(spark, os.path.join(data_root, "sf0.01")).select("timestamp").collect()
    times = [r["timestamp"] for r in rows]
    present = [t for t in times if t is not None]
    assert present == sorted(present)
    first_null = next((i for i, t in enumerate(times) if t is None), len(times))
    assert all(t is None for t in times[first_null:])
