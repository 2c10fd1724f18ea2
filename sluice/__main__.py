"""Run one ready-made report over a folder of tables and save the result.

    python -m sluice top_error_lines /data/tables /data/out/top_error_lines
    python -m sluice --list

The result is written as parquet (``--format`` picks another writer format).
Reports are the functions of ``sluice.plans``; streaming jobs are started
from ``sluice.streaming`` in code, since they run until stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from sluice.plans import cache, corpus, logs, topics


def reports() -> dict:
    found = {}
    for module in (logs, corpus, topics, cache):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sluice", description="Run a report over a folder of tables.")
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="writer format of the result (default parquet)")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    known = reports()
    if args.list:
        for name, fn in sorted(known.items()):
            first = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name}: {first}")
        return 0
    if not (args.report and args.folder and args.output) or args.report not in known:
        parser.print_help()
        return 2
    spark = SparkSession.builder.appName(f"sluice {args.report}").getOrCreate()
    known[args.report](spark, args.folder).write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
