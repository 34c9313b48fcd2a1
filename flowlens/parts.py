"""Tables that are kept up to date batch by batch, as one plain Parquet table.

Every batch is reduced to rows that merge with those of any other batch, and appended as the
partition of its number. A batch that comes again, because a job was restarted or because it
was corrected, is appended again under a later time, and readers take the latest rows of each
batch only. So nothing written earlier is changed, and no row counts twice.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The number under which an empty table is started.
NO_BATCH = -1


def add_part(rows: DataFrame, path: str, batch: int) -> None:
    """Append the rows of a batch, which then replace any that it had before.

    ``rows`` have a ``window_start`` that is never null. One row without any values goes
    with them, so that a batch which has become empty counts as well.
    """
    mark = rows.sparkSession.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema))
    rows.unionByName(mark).withColumns({"batch": F.lit(batch).cast("long"), "applied": F.lit(time.time_ns())}).write.mode("append").partitionBy(
        "batch", "applied").parquet(path)


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """The latest rows of every batch.

    The list of batches goes to the rows: moved by batch, all rows of one would meet in a single task.
    """
    parts = spark.read.parquet(path)
    latest = parts.groupBy("batch").agg(F.max("applied").alias("applied"))
    return parts.join(F.broadcast(latest), ["batch", "applied"]).where("window_start is not null").drop("batch", "applied")
