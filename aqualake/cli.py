"""Command line: run one job over an extract and show or save its result.

    python -m aqualake consumption_by_neighborhood /data/extract --show 20
    python -m aqualake fact_consumption /data/extract --out /data/out/fact
    python -m aqualake --list
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aqualake.jobs import analytics, anomalies, checks, pipelines, reports, warehouse
from aqualake.session import build_session

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job that runs from the extract alone, by name."""
    out: dict[str, Job] = {}
    for module in (reports, warehouse, anomalies, analytics, checks, pipelines):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "root"):
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aqualake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet for the five tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead of printing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        width = max(len(n) for n in registry)
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:<{width}}  {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root")
    spark = build_session(master=args.master)
    df = registry[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
