"""Table access and output locations shared by the jobs."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder that jobs write below.

    This is the folder named by ``spark.checkpoint.dir``. Tables, stream checkpoints and
    models written there are seen by every executor and survive the loss of one. Only a
    local session, whose executors share the machine, may leave it unset; its table
    warehouse is used then.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir")


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``: ``out_dir`` if given, else a new one below the shared folder."""
    if out_dir:
        return out_dir
    return os.path.join(shared_dir(spark), "flowlens", job, uuid.uuid4().hex)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Tables written within this block leave no shuffle files behind.

    Otherwise these stay until Spark's driver happens to collect its garbage, and a job that
    writes several tables holds the shuffle files of all of them at once.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
