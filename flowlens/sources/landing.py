"""A landing folder of raw sensor files in mixed formats, read as canonical flows."""

from __future__ import annotations

import csv
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.sources.csv import CICIDS_TYPES, NETFLOW_TYPES, cicids_to_canonical, netflow_to_canonical
from flowlens.sources.formats import CANONICAL, canonical_only, detect_format
from flowlens.sources.zeek import parse_zeek_lines, read_zeek_lines

#: Sensor columns of the CSV formats with their types, and the mapping to canonical flows.
CSV_FORMATS = {"cicids": (CICIDS_TYPES, cicids_to_canonical), "netflow": (NETFLOW_TYPES, netflow_to_canonical)}


def _names(header: str) -> list[str]:
    return [name.strip() for name in next(csv.reader([header]), [])]


def files_by_header(spark: SparkSession, folder: str) -> dict[tuple[str, str], list[str]]:
    """Paths of all files below a folder by format and first line.

    A file whose first line does not name the columns of a CSV format counts as a Zeek log,
    whose column names may stand anywhere; their first lines are not told apart.
    """
    first = spark.read.option("recursiveFileLookup", "true").text(folder).where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("place"), "value")
    heads = first.groupBy("path").agg(F.min_by("value", "place").alias("head"))
    files = defaultdict(list)
    for path, head in heads.collect():  # one row per file, as many as Spark lists to read them
        try:
            fmt = detect_format(_names(head))
        except ValueError:
            fmt = "zeek"
        files[(fmt, head) if fmt in CSV_FORMATS else ("zeek", "")].append(path)
    return files


def read_csv_flows(spark: SparkSession, paths: list[str], header: str, fmt: str) -> DataFrame:
    """Canonical flows of CSV files that share a header line.

    Quoted text may hold commas, quotes and line breaks, so one task reads a file from start
    to end. Rows with another number of values than the header, such as the totals at the end
    of an nfdump export, are no flows. Empty text is null.
    """
    types, to_canonical = CSV_FORMATS[fmt]
    names = _names(header)
    schema = ", ".join(f"c{i} string" for i in range(len(names))) + ", malformed string"
    rows = spark.read.schema(schema).csv(
        paths, header=True, multiLine=True, quote='"', escape='"', mode="PERMISSIVE", columnNameOfCorruptRecord="malformed")
    value = lambda name: F.nullif(F.col(f"c{names.index(name)}"), F.lit(""))
    return to_canonical(rows.where("malformed is null").select(*(
        (value(name) if kind == "string" else value(name).try_cast(kind)).alias(name) for name, kind in types.items() if name in names)))


def read_sensor_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Canonical flows of all sensor files below a folder, with `source_format`, and the log lines that do not parse."""
    files = files_by_header(spark, folder)
    logs = files.pop(("zeek", ""), [])
    lines = read_zeek_lines(spark, logs) if logs else spark.createDataFrame([], "log_file string, line_no long, line string")
    flows, quarantine = parse_zeek_lines(lines)
    parts = [("zeek", flows)] + [(fmt, read_csv_flows(spark, paths, header, fmt)) for (fmt, header), paths in files.items()]
    tagged = [canonical_only(part).select(F.lit(fmt).alias("source_format"), *CANONICAL) for fmt, part in parts]
    return reduce(DataFrame.unionByName, tagged), quarantine
