"""Loading the canonical flow table and laying its grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.io import read_table
from flowlens.operators.grid import Grid, data_grid, make_scales

FLOW_TABLE = "flow_log"


def load_flows(spark: SparkSession, data_dir: str, table: str = FLOW_TABLE) -> DataFrame:
    """The canonical flow table stored in ``data_dir``."""
    return read_table(spark, data_dir, table)


def flows_and_grid(spark: SparkSession, data_dir: str, scales, step_fraction: float = 0.5,
                   table: str = FLOW_TABLE) -> tuple[DataFrame, Grid]:
    """The flow table and its data-anchored grid at ``scales``."""
    flows = load_flows(spark, data_dir, table)
    return flows, data_grid(flows, make_scales(scales, step_fraction))
