"""Readers for CSV flow exports: CIC-IDS labelled flows and nfdump NetFlow records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.sources.formats import CANONICAL, canonical_only, normalize_flows

# CIC-IDS columns the canonical mapping uses, with the type each is read as.
CICIDS_TYPES = {
    "Timestamp": "string", "Source IP": "string", "Destination IP": "string", "Source Port": "int",
    "Destination Port": "int", "Protocol": "int", "Flow Duration": "double", "Total Fwd Packets": "double",
    "Total Backward Packets": "double", "Label": "string",
}
# nfdump CSV columns the canonical mapping uses, with the type each is read as.
NETFLOW_TYPES = {
    "te": "string", "sa": "string", "da": "string", "sp": "int", "dp": "int", "pr": "string", "td": "double",
    "ibyt": "double", "obyt": "double", "lbl": "string",
}


def read_cicids_csv(spark: SparkSession, path: str) -> DataFrame:
    """CIC-IDS CSV files with a header; leading spaces in names and values are trimmed.

    Every column is read as text (no schema inference pass) and the columns the mapping
    uses are cast with ``try_cast``.
    """
    raw = spark.read.csv(path, header=True, ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True)
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    return raw.select(*[F.col(f"`{c}`").try_cast(CICIDS_TYPES[c]).alias(c) if c in CICIDS_TYPES
                        else F.col(f"`{c}`") for c in raw.columns])


def read_netflow_csv(spark: SparkSession, path: str) -> DataFrame:
    """nfdump CSV exports with a header line."""
    raw = spark.read.csv(path, header=True)
    return raw.select(*[F.col(f"`{c}`").try_cast(NETFLOW_TYPES[c]).alias(c) if c in NETFLOW_TYPES
                        else F.col(f"`{c}`") for c in raw.columns])


CICIDS_COLUMNS = tuple(c for c in CANONICAL if c != "conn_state")
NETFLOW_COLUMNS = CICIDS_COLUMNS


def cicids_to_canonical(raw: DataFrame) -> DataFrame:
    """CIC-IDS flows as canonical rows: month-first times, named protocols, no conn_state."""
    return canonical_only(normalize_flows(raw, "cicids"), CICIDS_COLUMNS)


def netflow_to_canonical(raw: DataFrame) -> DataFrame:
    """NetFlow records as canonical rows keyed on the flow end time ``te``."""
    return canonical_only(normalize_flows(raw, "netflow"), NETFLOW_COLUMNS)
