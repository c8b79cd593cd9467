"""Command line: run one named query over a folder of line tables.

    python -m batchlens list
    python -m batchlens run bigram_report --tables /data/tables --out /data/out/bigrams
    python -m batchlens run log_traffic --tables /data/tables --show 20
    python -m batchlens run top_successors --tables /data/tables --explain

``--out`` writes the result as Parquet into a new folder (the run fails if it
exists); ``--show`` prints rows instead. ``--master`` is only needed outside
``spark-submit``.
"""

from __future__ import annotations

import argparse
import sys

from batchlens.plans.registry import named_queries
from batchlens.session import build_session
from batchlens.sources.sinks import write_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="batchlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet line tables")
    run.add_argument("--out", help="new folder for the result (Parquet)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    run.add_argument("--explain", action="store_true", help="print the formatted physical plan first")
    args = parser.parse_args(argv)

    registry = named_queries()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.query not in registry:
        parser.error(f"unknown query {args.query!r}; see `python -m batchlens list`")
    spark = build_session(args.master)
    df = registry[args.query](spark, args.tables)
    if args.explain:
        df.explain("formatted")
    if args.out:
        write_table(df, args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
