"""Flow tables read as streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_glob(data_dir: str, name: str) -> str:
    """A glob that matches exactly the table ``name`` (a file or a folder) in ``data_dir``.

    A stream source lists a folder or a glob, not a single file, so the last letter of
    the name is written as a one-letter class.
    """
    return os.path.join(data_dir, f"{name[:-1]}[{name[-1]}].parquet")


def read_stream(spark: SparkSession, data_dir: str, name: str = "flow_log",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table ``name`` as a stream, in stored order, with the batch table's schema."""
    schema = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_glob(data_dir, name))


def read_stream_path(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in the folder ``path`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
