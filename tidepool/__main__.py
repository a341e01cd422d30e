"""Run a job over a folder of input tables and write its result.

    python -m tidepool list
    python -m tidepool run sensor_sessions --input /data/tables --output /data/out/sessions

The result is written as Parquet (or ``--format csv|json``); an existing
output folder is kept unless ``--replace`` is given.
"""

from __future__ import annotations

import argparse
import sys

from tidepool.plans import employees, feeds, gauges, keyvalue, levels, sensors, text, timed
from tidepool.session import use_local_work_dir

JOBS = {
    module.__name__.rsplit(".", 1)[-1] + "." + name: fn
    for module in (text, keyvalue, timed, sensors, levels, gauges, feeds, employees)
    for name, fn in vars(module).items()
    if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_")
    and fn.__code__.co_varnames[:2] == ("spark", "folder")
    and fn.__code__.co_argcount - len(fn.__defaults__ or ()) == 2
}


def _find(name: str):
    if name in JOBS:
        return JOBS[name]
    matches = [k for k in JOBS if k.endswith("." + name)]
    if len(matches) != 1:
        raise SystemExit(f"unknown or ambiguous job {name!r}; see `python -m tidepool list`")
    return JOBS[matches[0]]


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and list or run a job; returns the exit code."""
    parser = argparse.ArgumentParser(prog="tidepool")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--input", required=True, help="folder holding the input tables")
    run.add_argument("--output", required=True)
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--replace", action="store_true", help="replace an existing output folder")
    run.add_argument("--work-dir", help="folder for checkpoints and intermediate tables that all executors share "
                                        "(default: spark.checkpoint.dir, or a temporary folder when Spark runs locally)")
    args = parser.parse_args(argv)
    if args.cmd == "list":
        for name, fn in sorted(JOBS.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return 0
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"tidepool {args.job}").config("spark.ui.enabled", "false")
    if args.work_dir:
        builder = builder.config("spark.checkpoint.dir", args.work_dir)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    use_local_work_dir(spark)
    df = _find(args.job)(spark, args.input)
    df.write.mode("overwrite" if args.replace else "errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
