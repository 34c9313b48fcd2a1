"""Cleaned sensor exports against plain versions."""

from __future__ import annotations

import ipaddress
import math
import os
from datetime import datetime

import pandas as pd
import pytest

from frames import assert_same_rows, duck
from flowlens.plans import clean


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_router_exports_match_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got, want = clean.merge_router_exports(spark, data_dir).toPandas(), duck(data_dir).sql(clean.MERGE_ROUTER_EXPORTS_SQL).df()
    assert_same_rows(got, want)
    assert got["record_count"].max() > 1


def plain_row(row: dict) -> tuple:
    """A CIC-IDS row as it should come out."""
    def address(text: str | None) -> str | None:
        text = (text or "").strip(" ")
        try:
            return str(ipaddress.IPv6Address(text))
        except ValueError:
            return text or None

    def rate(text: str | None) -> float | None:
        try:
            return float(text) if math.isfinite(float(text)) else None
        except (TypeError, ValueError):
            return None

    time = next(datetime.strptime(row["timestamp"], p) for p in ("%m/%d/%Y %H:%M:%S", "%m/%d/%Y %H:%M") if row["timestamp"].count(":") == p.count(":"))
    changed = {"source_ip": address(row["source_ip"]), "destination_ip": address(row["destination_ip"]), "timestamp": pd.Timestamp(time, tz="UTC"),
               "flow_duration": row["flow_duration"] if row["flow_duration"] >= 0 else None, "flow_bytes_per_s": rate(row["flow_bytes_per_s"]),
               "flow_packets_per_s": rate(row["flow_packets_per_s"]), "label": "BENIGN" if row["label"].lower() == "benign" else row["label"]}
    return row | changed


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_cicids_rows(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = clean.clean_cicids_flows(spark, data_dir)
    rows = spark.read.parquet(os.path.join(data_dir, "cicids_flows.parquet")).collect()
    want = {tuple(plain_row(r.asDict())[c] for c in got.columns) for r in rows}
    assert_same_rows(got.toPandas(), pd.DataFrame(sorted(want, key=str), columns=got.columns))
    assert len(want) < len(rows)
