"""Run one tillbook job over a data folder from the command line.

    python -m tillbook list
    python -m tillbook run customer_debt --data /data/till --out /data/reports/debt
    python -m tillbook run debt_aging --data /data/till --param at="2025-01-01 00:00:00" --show 20

A job's result is written as Parquet to ``--out`` (a new folder) or shown.
Extra job parameters are passed as ``--param name=value``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillbook.plans import carts, catalog, checkout, customers, receivables, reports, streams

JOB_MODULES = [customers, catalog, carts, checkout, receivables, reports, streams]


def available_jobs() -> dict:
    """Every public function of the plan modules whose first two parameters
    are (spark, data_dir)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def typed_params(job, given: dict[str, str]) -> dict:
    """Parameters as the types that ``job`` declares for them, such as ``bool`` for ``false``."""
    declared = {n: str(p.annotation) for n, p in inspect.signature(job).parameters.items()}
    kinds = {"bool": lambda v: {"true": True, "false": False}[v.lower()], "int": int, "float": float}
    return {n: kinds.get(declared.get(n, ""), str)(v) for n, v in given.items()}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillbook")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the till's tables")
    run.add_argument("--out", help="new folder to write the result to, as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--param", action="append", default=[], help="job parameter name=value")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(name)
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    params = typed_params(jobs[args.job], dict(p.split("=", 1) for p in args.param))

    from tillbook.session import build_session
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
