"""Command line: list the jobs, or run one over a folder of tables.

    python -m starmill list
    python -m starmill run most_played_artists --source /data/tables --show
    python -m starmill run customer_balance --source /data/tables --output /data/marts/balance

A job is any ``run_<name>`` function of the plan and streaming modules.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

MODULES = ("music", "music_loads", "listeners", "events", "clickstream", "rental", "rental_history", "olap", "trips",
           "weblog", "text", "quality_reports")


def jobs() -> dict:
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"starmill.plans.{name}")
        found.update(_run_functions(module))
    found.update(_run_functions(importlib.import_module("starmill.streaming.loads")))
    return found


def _run_functions(module) -> dict:
    return {n[len("run_"):]: f for n, f in inspect.getmembers(module, inspect.isfunction)
            if n.startswith("run_") and f.__module__ == module.__name__}


def describe(name: str, job) -> str:
    """First line of the job's docstring, or of the function it runs."""
    module = sys.modules[job.__module__]
    for candidate in (job, getattr(module, name, None)):
        doc = inspect.getdoc(candidate) if candidate is not None else None
        if doc:
            return doc.split("\n")[0]
    return ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmill")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--output", help="write the result as Parquet here")
    run.add_argument("--show", action="store_true", help="print the first rows")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = describe(name, available[name])
            print(f"{name}{': ' + doc if doc else ''}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; run 'python -m starmill list'", file=sys.stderr)
        return 2

    from starmill.session import build_session
    spark = build_session(f"starmill-{args.job}")
    result = available[args.job](spark, args.source)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
