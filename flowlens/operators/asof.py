"""As-of joins: for each row, the latest event of the same key shortly before it.

A busy key is split by time. Rows and events are ordered inside short buckets, and a small
table with the last event of each bucket carries it on to the buckets that follow, so no
task has to order all events of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.grid import US, floor_div


def latest_before(rows: DataFrame, events: DataFrame, keys: list[str], lookback_us: int, bucket_us: int = US) -> DataFrame:
    """Rows with ``latest``, the latest event of their key in the ``lookback_us`` before them, or null.

    Both sides have the ``keys`` and a time ``us`` in epoch microseconds, neither ever null.
    Events have a struct ``event``; of several at the same time the smallest counts. An
    event at the row's own time is not before it. ``latest`` holds ``us`` and ``event``.
    """
    single = events.groupBy(*keys, "us").agg(F.struct("us", F.min("event").alias("event")).alias("_event"))
    mixed = rows.withColumn("_row", F.lit(True)).unionByName(single.withColumn("_row", F.lit(False)), allowMissingColumns=True).withColumn(
        "_bucket", floor_div(F.col("us"), bucket_us))
    inside = Window.partitionBy(*keys, "_bucket").orderBy("us", F.desc("_row")).rowsBetween(Window.unboundedPreceding, 0)
    mixed = mixed.withColumn("_near", F.last("_event", ignorenulls=True).over(inside))

    # A bucket sees its own stretch of buckets and the one before, which together span the lookback.
    stretch = floor_div(F.col("_bucket"), -(-lookback_us // bucket_us))
    last = mixed.groupBy(*keys, "_bucket").agg(F.max("_event").alias("_last"))
    both = last.withColumn("_stretch", F.explode(F.array(stretch, stretch + 1))).withColumn("_own", F.col("_stretch") == stretch)
    earlier = Window.partitionBy(*keys, "_stretch").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.withColumn("_far", F.last("_last", ignorenulls=True).over(earlier)).where("_own").select(*keys, "_bucket", "_far")

    latest = F.coalesce("_near", "_far")
    return mixed.where("_row").join(carried, [*keys, "_bucket"]).select(
        *rows.columns, F.when(latest["us"] >= F.col("us") - lookback_us, latest).alias("latest"))
