"""Command line: list the queries or run one over a folder of tables.

    python -m searchscope list
    python -m searchscope run user_profiles --root /data/tables --out /data/out/profiles
    python -m searchscope run daily_active_users --root /data/tables --show 20
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

MODULES = ["profile", "activity", "cursor", "history", "accounts", "catalog", "sketches",
           "models", "jobs", "streams"]


def registry() -> dict:
    """Every ``(spark, root)`` query in ``searchscope.plans``, by name."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"searchscope.plans.{name}")
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if (fn.__module__ == module.__name__ and not attr.startswith("_")
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]):
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m searchscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries with what they return")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("--root", required=True, help="folder with <table>.parquet files")
    run.add_argument("--out", help="write the result here (must not exist yet)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    queries = registry()
    if args.command == "list":
        for name, fn in sorted(queries.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see 'list'")

    from searchscope.session import build_session

    spark = build_session(args.master) if args.master else build_session()
    df = queries[args.query](spark, args.root)
    if args.out:
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            from searchscope.sinks.files import CSV_WRITE_OPTIONS
            writer.options(**CSV_WRITE_OPTIONS).csv(args.out)
        else:
            writer.parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
