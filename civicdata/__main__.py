"""Run one pipeline job from the command line and write its result.

    python -m civicdata paid_slips /data/lake --town 6291 --out /data/out/paid_slips
    spark-submit --py-files civicdata.zip civicdata/__main__.py paid_slips /data/lake --town 6291
    python -m civicdata cinema_refresh /landing/zip --rooms /landing/salas --releases /landing/lancamentos --exports /data/csv
    python -m civicdata --list

Jobs are the ``*_job(spark, root, ...)`` functions of the plan modules; extra
``--name value`` options are passed to the job as keyword arguments.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from civicdata.plans import cinema, elections, follow_up, integrity, profile, refresh, registry, slips, tax, towns

MODULES = (tax, follow_up, towns, slips, integrity, cinema, elections, registry, profile, refresh)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return found


def typed(job, name: str, value: str):
    """``value`` as the type of the job's default for option ``name``; other options stay text."""
    found = inspect.signature(job).parameters.get(name)
    default = None if found is None else found.default
    if isinstance(default, bool):
        return value.lower() in ("true", "yes", "1")
    if isinstance(default, dt.date):
        return dt.date.fromisoformat(value)
    if isinstance(default, (list, tuple)):
        return value.split(",")
    return type(default)(value) if isinstance(default, (int, float)) else value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="civicdata", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet, or the landed archives of a refresh")
    parser.add_argument("--out", help="write the result here (Parquet, or CSV with --csv); default: show it")
    parser.add_argument("--csv", action="store_true", help="write ';' CSV with a header instead of Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args, extra = parser.parse_known_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(name)
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root")
    params = {}
    for key, value in zip(extra[::2], extra[1::2]):
        name = key.lstrip("-").replace("-", "_")
        params[name] = typed(available[args.job], name, value)

    from pyspark.sql import SparkSession

    from civicdata.sources.sinks import write_delimited, write_parquet

    spark = SparkSession.builder.appName(f"civicdata-{args.job}").getOrCreate()
    result = available[args.job](spark, args.root, **params)
    if args.out and args.csv:
        write_delimited(result, args.out)
    elif args.out:
        write_parquet(result, args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
