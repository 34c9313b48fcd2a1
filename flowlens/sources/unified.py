"""One canonical flow table from all sensor feeds, tagged by source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.sources.formats import CANONICAL, canonical_only, normalize_flows


def unify_flows(feeds: dict[str, DataFrame]) -> DataFrame:
    """UNION ALL of every feed mapped to canonical columns, with a ``source`` column.

    Each feed's format is detected from its columns; a column a format lacks is null.
    """
    parts = [canonical_only(normalize_flows(df, "auto")).select(F.lit(name).alias("source"), *CANONICAL)
             for name, df in feeds.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
