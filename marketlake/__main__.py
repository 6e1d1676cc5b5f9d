"""Command line: run one job over a tables folder and write or show its result.

    python -m marketlake list
    python -m marketlake sector_performance /data/warehouse --show 20
    python -m marketlake ingest_price_feed /data/warehouse --out /data/out/inserted

Jobs come from the ``plans`` modules; each takes the tables folder and
returns a DataFrame. ``--out`` writes Parquet (or ``--format csv``/``json``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marketlake.plans import feed_reports, market_reports, price_load, warehouse_jobs

MODULES = [market_reports, feed_reports, price_load, warehouse_jobs]


def jobs() -> dict[str, object]:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlake", description="Run a marketlake job over a tables folder.")
    parser.add_argument("job", help="job name, or 'list' to print the available jobs")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder; try 'list'")

    from marketlake.session import build_session

    spark = build_session(args.master)
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
