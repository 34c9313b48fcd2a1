"""Building blocks of the reference SQL (DuckDB dialect) that the tests compare jobs with.

The reference SQL states each result independently of the Spark plan: it lays the grid
out with ``range`` and places flows in windows with a range join, then aggregates with
plain SQL, including window functions that Spark would have to run per group.
"""

from __future__ import annotations

SIZES_S = {"10s": 10, "1min": 60, "5min": 300, "15min": 900, "1hr": 3600}


def ts_sql(us: str) -> str:
    """Epoch microseconds to a UTC timestamp with time zone."""
    return f"(TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds({us}))"


def num_sql(c: str) -> str:
    """The measure with null and NaN read as 0."""
    return f"(CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END)"


def grid_ctes(scale: str, table: str = "flow_log") -> str:
    """CTEs ``f`` (flows with ``us``), ``g`` (grid windows) and ``fw`` (flow x window rows)."""
    w = SIZES_S[scale] * 1_000_000
    s = w // 2
    return f"""f AS (SELECT *, epoch_us("timestamp") AS us FROM {table}),
b AS (SELECT min(us) AS t0, max(us) AS t1 FROM f),
g AS (
  SELECT '{scale}' AS "window", k, t0 + k * {s} AS ws, t0 + k * {s} + {w} AS we
  FROM (SELECT t0, unnest(range(0, (t1 - t0 + {s} - {w}) // {s} + 1)) AS k FROM b
        WHERE t1 - t0 + {s} - {w} >= 0)
),
fw AS (SELECT g."window", g.k, g.ws, g.we, f.* FROM g JOIN f ON f.us >= g.ws AND f.us < g.we)"""


def bounds_cols() -> str:
    return f'"window", {ts_sql("ws")} AS window_start, {ts_sql("we")} AS window_end'
