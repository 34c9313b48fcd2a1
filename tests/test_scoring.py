"""Alert thresholds, forest scores and strict time parsing."""

from __future__ import annotations

import contextlib
import glob
import io
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from flowlens.io import read_table, shuffles_freed
from flowlens.plans.flows import flows_time_ordered


def test_missing_times_do_not_share_one_partition(spark, data_root, tmp_path):
    flows = read_table(spark, os.path.join(data_root, "sf0.01"), "flow_log")
    flows.withColumn("timestamp", F.when(F.col("flow_id") % 2 == 0, F.col("timestamp"))).write.parquet(str(tmp_path / "flow_log.parquet"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        places = flows_time_ordered(spark, str(tmp_path)).select(F.spark_partition_id().alias("p"), "timestamp").where("timestamp is null")
        assert places.select("p").distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_written_tables_leave_no_shuffle_files(spark, tmp_path):
    def shuffle_files():
        folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
        return {f for folder in folders for f in glob.glob(f"{folder}/*/shuffle_*.data")}

    before = shuffle_files()
    with shuffles_freed(spark):
        spark.range(10_000).groupBy((F.col("id") % 5_000).alias("a")).count().write.parquet(str(tmp_path / "t"))
    assert shuffle_files() <= before
    assert spark.read.parquet(str(tmp_path / "t")).count() == 5_000
