"""Run one job from the command line.

    python -m clickpulse JOB FOLDER [--out PATH] [--show N] [--list]

``JOB`` is the name of a job in ``clickpulse.plans.batch`` or
``clickpulse.plans.streams``; ``FOLDER`` holds the input tables as
``<table>.parquet``.  With ``--out`` the result is written as Parquet (the
folder must not exist); otherwise the first ``--show`` rows are printed.  The
session is built from the usual Spark settings (``spark-submit`` options,
``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clickpulse.plans import batch, streams


def jobs() -> dict:
    """Every job of the plans, by name."""
    found = {}
    for module in (batch, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m clickpulse", description="Run one clickpulse job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.folder:
        parser.error("JOB and FOLDER are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; use --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"clickpulse-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
