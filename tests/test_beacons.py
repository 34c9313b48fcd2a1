"""Beacons with varying times, and alarms when a regular contact stops."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.plans.beacons import BIN_S, beat_period, jittered_beacons
from flowlens.streaming import silence
from flowlens.streaming.silence import beacon_silence_alarms
from test_intrusion import START, compare


def found_period(times: np.ndarray) -> float | None:
    places, counts = np.unique(times // BIN_S, return_counts=True)
    return beat_period(places.astype(int), counts, np.ptp(times))


def beats(rng, period: float, count: int, jitter: float) -> np.ndarray:
    """Times of a made-up beacon, a tenth of which is missing."""
    times = 1e6 + period * (np.arange(count) + rng.uniform(-jitter, jitter, count))
    return rng.permutation(times)[: count - count // 10]


@pytest.mark.parametrize("count, jitter, others", [(20, 0.0, 0), (20, 0.05, 0), (300, 0.05, 0), (200, 0.2, 200), (1000, 0.2, 1000)])
def test_beats_are_found_with_their_period(count, jitter, others):
    rng = np.random.default_rng(count + others)
    for period in [60, 3600, *np.exp(rng.uniform(np.log(60), np.log(3600), 60))]:
        times = beats(rng, period, count, jitter)
        found = found_period(np.concatenate([times, rng.uniform(times.min(), times.max(), others)]))
        assert found is not None and abs(found / period - 1) < 0.02, (period, found)


def test_random_times_and_bursts_are_no_beat():
    rng = np.random.default_rng(3)
    found = [found_period(rng.uniform(0, np.exp(rng.uniform(np.log(600), np.log(200_000))), int(np.exp(rng.uniform(np.log(8), np.log(2000)))))) for _ in range(6000)]
    assert sum(f is not None for f in found) <= 6
    bursts = [(rng.uniform(0, 80_000, 12)[:, None] + rng.exponential(20, (12, 50))).ravel() for _ in range(300)]
    assert sum(found_period(times) is not None for times in bursts) <= 1


def write_flows(spark, data_root, folder, rows: list[tuple], mode: str = "append", files: int = 1) -> str:
    """Add made-up flows (flow_id, time in seconds, source, destination) to the flow table in ``folder``."""
    schema = spark.read.parquet(os.path.join(data_root, "odd", "flow_log.parquet")).schema
    made = spark.createDataFrame([(i, None if t is None else START + dt.timedelta(seconds=float(t)), a, b) for i, t, a, b in rows],
                                 "flow_id long, timestamp timestamp, src_ip string, dst_ip string")
    made.repartition(files).select(*(F.col(f.name).cast(f.dataType) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema)).write.mode(
        mode).parquet(os.path.join(str(folder), "flow_log.parquet"))
    return str(folder)


def test_jittered_beacons_among_other_pairs(spark, data_root, tmp_path):
    rng = np.random.default_rng(1)
    times = {"a": beats(rng, 300, 250, 0.2), "b": beats(rng, 900, 20, 0.05), "c": rng.uniform(0, 90_000, 500), "d": np.array([5.0])}
    rows = [(t, source, "server") for source, of in times.items() for t in of]
    rows += [(None, "a", "server"), (7.0, None, "server"), (7.0, "b", None)]
    data_dir = write_flows(spark, data_root, tmp_path, [(i // 2, *row) for i, row in enumerate(r for r in rows for _ in range(2))])
    got = {r.src_ip: (r.period, r.conn_count) for r in jittered_beacons(spark, data_dir).collect()}
    assert got == {"a": (pytest.approx(300, rel=0.02), 225), "b": (pytest.approx(900, rel=0.02), 18)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_silences_match_reference_sql(spark, data_root, tmp_path, folder):
    compare(spark, os.path.join(data_root, folder), tmp_path, silence, "beacon_silence_alarms")


def test_silences_of_scattered_batches_match_reference_sql(spark, data_root, tmp_path):
    rng = np.random.default_rng(2)
    rows = []
    for pair in range(60):
        gap, at = rng.choice([20, 58, 60, 75, 400]), 0.0
        for _ in range(rng.integers(5, 60)):
            at += gap * (1 + rng.uniform(-0.12, 0.12)) if rng.random() < 0.93 else gap * rng.uniform(2.5, 6)
            rows += [(len(rows), round(at, 3), f"s{pair % 7}", f"d{pair}")] * rng.choice([1, 1, 1, 2])
            if rng.random() < 0.05:
                rows += [(len(rows) + i, round(at + i // 9, 3), f"s{pair % 7}", f"d{pair}") for i in range(30)]
    rows = [(i, *r[1:]) for i, r in enumerate(dict.fromkeys(rows))]
    data_dir = write_flows(spark, data_root, tmp_path, rows + rows[::5], files=4)
    streamed = lambda *args: beacon_silence_alarms(*args, max_files_per_trigger=1)
    module = type("", (), {"streamed": staticmethod(streamed), "STREAMED_SQL": silence.BEACON_SILENCE_ALARMS_SQL})
    got = compare(spark, data_dir, tmp_path, module, "streamed")
    assert len(got) > 20 and got["resumed_at"].notna().any() and got["resumed_at"].isna().any()


def test_alarms_are_raised_ended_and_withdrawn(spark, data_root, tmp_path):

    def alarms_after(*rows: tuple) -> list[tuple]:
        write_flows(spark, data_root, tmp_path, list(rows))
        got = beacon_silence_alarms(spark, str(tmp_path), out_dir=str(tmp_path / "out")).toPandas()
        time = lambda t: None if t is None or t != t else (t.tz_localize("UTC") - START).total_seconds()
        return [(time(r.last_seen), r.usual_gap, time(r.resumed_at)) for r in got.itertuples()]

    assert alarms_after(*((i, 100 * i, "a", "b") for i in range(8))) == []
    assert alarms_after((50, 1000, "x", "y")) == []
    assert alarms_after((51, 1001, "x", "y")) == [(700, 100, None)]
    assert alarms_after((52, 1200, "a", "b")) == [(700, 100, 1200)]
    assert alarms_after((53, 900, "a", "b")) == []
