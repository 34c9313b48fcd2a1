"""Run one job from the command line and write its result as Parquet.

    python -m flowlens host_beacon_cv /data/site-a /data/out/beacon_cv --scale 5min
    python -m flowlens --list

Every job reads the Parquet tables in the data folder (``flow_log``, ``zeek_conn``,
``zeek_conn_lines``, ``cicids_flows``, ``netflow_records``, as it needs them).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from flowlens.plans import (approx, beacons, changes, clean, flows, host, ingest, intrusion, investigate, matrix, network, scoring, target,
                            traffic, upsert)
from flowlens.streaming import activity, archive, silence

MODULES = (host, network, target, flows, clean, matrix, approx, ingest, investigate, intrusion, traffic, changes, beacons, scoring, upsert,
           archive, activity, silence)


def jobs() -> dict[str, object]:
    """Every public job: functions of ``(spark, data_dir)`` whose other parameters have defaults."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]):
                out[name] = fn
    return out


def main(argv=None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m flowlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("out", nargs="?", help="where to write the result")
    parser.add_argument("--scale", help="window scale, for jobs that take one (10s, 1min, 5min, 15min, 1hr)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not (args.data_dir and args.out):
        parser.error(f"need a known job, a data folder and an output path (see --list); got {args.job!r}")
    if spark is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"flowlens {args.job}").config(
            "spark.sql.session.timeZone", "UTC").getOrCreate()
    fn = available[args.job]
    kwargs = {}
    if args.scale:
        if "scale" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} takes no scale")
        kwargs["scale"] = args.scale
    fn(spark, args.data_dir, **kwargs).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
