"""Command line: list the jobs, or run one over a folder of tables.

    python -m ledgerline list
    python -m ledgerline run monthly_sales /data/sales --show 20
    python -m ledgerline run revenue_yoy /data/sales --out /data/reports/revenue_yoy
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = ["silver", "medallion", "reports", "loads", "monitoring", "telemetry", "layout", "maintenance"]


def jobs() -> dict:
    """Every public function of the job modules that takes `(spark, data_dir)`."""
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"ledgerline.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[fname] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding one Parquet folder per table")
    run.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    run.add_argument("--out", help="write the result as Parquet to this folder instead of printing it")
    run.add_argument("--master", default=None, help="Spark master, for example local[8]")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see `python -m ledgerline list`", file=sys.stderr)
        return 2
    from ledgerline.session import build_session

    spark = build_session(args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
