"""Numeric measures of a flow: bytes and duration."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def num(col: Column | str) -> Column:
    """The measure as a double, with null, NaN and unparseable text read as 0.

    Such flows still count in means and deviations, so a missing measure pulls the mean
    towards zero instead of being skipped. Works for numeric and string columns alike.
    """
    c = F.col(col) if isinstance(col, str) else col
    as_double = c.try_cast("double")
    return F.coalesce(F.nanvl(as_double, F.lit(0.0)), F.lit(0.0))
