"""Beacons that vary their timing or hide among other traffic of the same two hosts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.grid import US, floor_div
from flowlens.plans.clean import clean_flows
from flowlens.plans.common import load_flows

PAIR = ["src_ip", "dst_ip"]
#: Flows are counted per this many seconds.
BIN_S = 10
#: Periods searched, in seconds, and how often a period must fit into the time that a pair is seen.
SHORTEST_S, LONGEST_S, CYCLES = 60, 3600, 8
#: With fewer flows than this, chance can never be ruled out.
FEWEST = 8
#: How likely a pair whose flows come at random times may pass for a beacon.
CHANCE = 1 / 2000


def _beyond_chance(highest: float, flows: int, span_s: float) -> bool:
    """Whether random times would hardly ever give so high a sum at any of the periods searched."""
    surprise = 2 * flows + 1 - np.sqrt(1 + 4 * flows + 4 * flows * (flows - min(highest, flows)))
    return surprise - np.log(max(surprise, 1)) / 2 >= np.log(span_s / SHORTEST_S / CHANCE)


def beat_period(places: np.ndarray, counts: np.ndarray, span_s: float) -> float | None:
    """The period in seconds that flows keep to, or None if chance or bursts explain their times as well.

    ``counts`` flows lie in the bins ``places`` and span ``span_s`` seconds. Each flow is an
    arrow that turns once per period; arrows of a beacon point the same way, so their sum
    stands out for its period (the Rayleigh test), even if each flow is a little early or
    late. Bursts raise the sums of many neighbouring periods at once and are discounted by
    the usual sum around each. Exact beats also fit a half, a third and so on of their
    period; the longest period that fits about as well is taken.
    """
    flows = int(counts.sum())
    series = np.zeros(int(places.max() - places.min()) + 1)
    series[places - places.min()] = counts
    size = 1 << int(np.ceil(np.log2(4 * len(series))))
    low = int(np.ceil(max(CYCLES / span_s, 0.98 / LONGEST_S) * size * BIN_S))
    high = int(1.02 / SHORTEST_S * size * BIN_S)
    if low > high:
        return None
    sums = np.abs(np.fft.rfft(series, size)[low : high + 1]) ** 2 / flows
    if not _beyond_chance(sums.max(), flows, span_s):
        return None
    around = pd.Series(sums).rolling(40 * size // len(series), center=True, min_periods=1).median().to_numpy()
    sums /= np.maximum(1, around / np.log(2))

    best = int(sums.argmax())
    if not _beyond_chance(sums[best], flows, span_s):
        return None
    for part in range((best + low) // low, 1, -1):
        at = round((best + low) / part) - low
        near = sums[max(at - 1, 0) : at + 2]
        if len(near) and near.max() >= 0.8 * sums[best]:
            best = max(at - 1, 0) + int(near.argmax())
            break
    return size * BIN_S / (best + low)


def jittered_beacons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of hosts in periodic contact, with the period in seconds and the number of all their flows.

    Periods of a minute to an hour are found if 20 contacts are each off by up to 5% of the
    period, or 200 by up to 20% with as many other flows in between, and a tenth is missing.
    Flows are counted per pair and ten seconds before they move, so the series of a pair
    grows with the time covered and not with its flows.
    """
    flows = clean_flows(load_flows(spark, data_dir)).where("timestamp is not null and src_ip is not null and dst_ip is not null").select(
        *PAIR, F.unix_micros(F.col("timestamp").cast("timestamp")).alias("us"))
    bins = flows.groupBy(*PAIR, floor_div(F.col("us"), BIN_S * US).alias("place")).agg(
        F.count("*").alias("flows"), F.min("us").alias("first"), F.max("us").alias("last"))
    series = bins.groupBy(*PAIR).agg(
        F.collect_list("place").alias("places"), F.collect_list("flows").alias("counts"), F.sum("flows").alias("conn_count"),
        ((F.max("last") - F.min("first")) / US).alias("span_s")).where((F.col("conn_count") >= FEWEST) & (F.col("span_s") >= CYCLES * SHORTEST_S))

    def judge(pair: pa.Table) -> pa.Table:
        places, counts = (pair[c].combine_chunks().flatten().to_numpy() for c in ("places", "counts"))
        period = beat_period(places, counts, pair["span_s"][0].as_py())
        return pair.select([*PAIR, "conn_count"]).add_column(2, "period", pa.array([period], pa.float64())).slice(0, int(period is not None))

    return series.groupBy(*PAIR).applyInArrow(judge, "src_ip string, dst_ip string, period double, conn_count bigint")
