"""Attack chains, relayed connections and first contacts against plain comparisons of all flows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, duck
from flowlens.plans import intrusion
from flowlens.plans.clean import clean_flow_table

JOBS = ["attack_chains", "stepping_stones", "first_contacts"]
START = dt.datetime(2024, 3, 5, 6, tzinfo=dt.timezone.utc)


def compare(spark, data_dir: str, tmp_path, module, name: str):
    """Assert that a job equals its reference SQL over the cleaned flows; returns its rows."""
    clean_flow_table(spark, data_dir, out_dir=str(tmp_path / "clean"))
    con = duck(data_dir)
    con.execute(f"CREATE VIEW clean_flows AS SELECT * FROM read_parquet('{tmp_path}/clean/*.parquet')")
    got = getattr(module, name)(spark, data_dir).toPandas()
    assert_same_rows(got, con.sql(getattr(module, name.upper() + "_SQL")).df())
    return got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, data_root, tmp_path, folder, name):
    compare(spark, os.path.join(data_root, folder), tmp_path, intrusion, name)


@pytest.fixture(scope="module")
def made_up_flows(spark, data_root, tmp_path_factory) -> str:
    """Made-up flows among few hosts and ports, with equal times, repeats and nulls, so that every step occurs often."""
    rng = random.Random(8)
    hosts = ["10.0.0.1", "10.0.0.2", "10.0.0.2 ", "192.168.1.9", "203.0.113.5", "2001:db8::1", None]
    rows = []
    for i in range(6000):
        at = START + dt.timedelta(seconds=rng.choice([rng.randrange(200_000), 7200, 7200 + 21_600]), microseconds=rng.choice([0, 0, 1]))
        source = rng.choice(hosts)
        rows.append((rng.choice([i, i, i, i // 2]), at if rng.random() < 0.98 else None, source, rng.choice(hosts), rng.choice([None, 22, 80, *range(100, 115)]),
                     rng.choice(["SF", "SF", "REJ", "RSTR", "S0", None]), rng.choice([None, float("nan"), 10.0, 2e8])))
    made = spark.createDataFrame(rows, "flow_id long, timestamp timestamp, src_ip string, dst_ip string, dst_port int, conn_state string, orig_bytes double")
    whole = spark.read.parquet(os.path.join(data_root, "odd", "flow_log.parquet"))
    folder = tmp_path_factory.mktemp("flows")
    made.dropDuplicates(["flow_id"]).select(*(F.col(c) if c in made.columns else F.lit(None).cast(whole.schema[c].dataType).alias(c) for c in whole.columns)).write.parquet(
        str(folder / "flow_log.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql_on_dense_flows(spark, made_up_flows, tmp_path, name):
    got = compare(spark, made_up_flows, tmp_path, intrusion, name)
    assert len(got) and not got.isna().all().any()
