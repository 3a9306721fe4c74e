"""Run one job over a tables folder and store its result.

    python -m airq JOB TABLES_DIR OUTPUT [--format parquet|csv] [--master local[8]]

``JOB`` is any job name listed by ``python -m airq --list``.  The result is
written to ``OUTPUT``, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from airq.plans import audits, cleaning, download, outputs, profiles, runs, statistics
from airq.session import build_session
from airq.sources import sinks
from airq.streaming import jobs as streams

MODULES = (cleaning, statistics, profiles, audits, download, runs, outputs, streams)


def available_jobs() -> dict:
    """Public functions of the job modules whose parameters are exactly ``(spark, tables_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m airq", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}" for name, fn in sorted(jobs.items())))
        return 0
    if args.job not in jobs or not (args.tables_dir and args.output):
        parser.error("give a listed job, a tables folder and an output path")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.format == "csv":
        sinks.write_csv(result, args.output)
    else:
        sinks.write_parquet(result, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
