"""Reading the corpus tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.io import job_dir

#: Stands for a null document id inside a job; it sorts before every other id.
NO_ID = -(2**63)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` of a data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the cluster's shared folder and read it back.

    This cuts the lineage: the loss of an executor later costs a read, not a rerun, and
    everything that uses the table reads the same rows.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_id(docs: DataFrame) -> DataFrame:
    """(id, text) of documents, with a null id made `NO_ID` and a null text empty."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))


def original_id(column) -> Column:
    """The document id as it was before `with_id`."""
    return F.when(column != NO_ID, column)


def small_side(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """A stored table for one side of a join, broadcast only if it has at most `rows` rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
