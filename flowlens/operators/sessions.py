"""Sessions: intervals of a key joined while the pauses between them stay short."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.grid import US, floor_div


def _join_intervals(rows: DataFrame, keys: list[str], sums: list[str], pause_us: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("start", "end")
    ended = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = (ended.isNull() | (F.col("start") - ended > pause_us)).cast("int")
    numbered = rows.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_session").agg(F.min("start").alias("start"), F.max("end").alias("end"), *(F.sum(c).alias(c) for c in sums)).drop("_session")


def sessions(rows: DataFrame, keys: list[str], sums: list[str], pause_us: int, bucket_us: int = 3600 * US) -> DataFrame:
    """One row per session of the ``keys`` with its ``start`` and ``end`` and the ``sums`` of its rows.

    ``start`` and ``end`` are whole microseconds. A time in which nothing of the key is open
    separates two sessions if it is longer than ``pause_us``. Rows are first joined inside
    buckets of time, then the few sessions of each bucket across them, so a busy key is
    spread over as many groups as it has buckets.
    """
    parts = _join_intervals(rows.withColumn("_bucket", floor_div(F.col("start"), bucket_us)), [*keys, "_bucket"], sums, pause_us)
    return _join_intervals(parts.drop("_bucket"), keys, sums, pause_us)
