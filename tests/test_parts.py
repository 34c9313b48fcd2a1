"""Tables kept up to date batch by batch are read by many tasks, even if one batch holds all rows."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from flowlens.parts import add_part, read_parts
from flowlens.streaming.activity import streaming_host_activity


@pytest.fixture
def without_small_tables(spark):
    """Tables of any size are joined as large ones."""
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_rows_of_one_batch_are_read_by_many_tasks(spark, tmp_path, without_small_tables):
    path = str(tmp_path / "parts")
    add_part(spark.range(800).repartition(8).withColumn("window_start", F.timestamp_seconds("id")), path, 0)
    rows = read_parts(spark, path).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in rows) == 800 and len(rows) > 1


def test_streamed_host_table_is_not_moved_by_batch(spark, data_root, without_small_tables):
    table = streaming_host_activity(spark, os.path.join(data_root, "sf0.001"))
    assert not re.search(r"hashpartitioning\(batch#\d+, applied", table._jdf.queryExecution().executedPlan().toString())
