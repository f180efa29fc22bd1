"""Run one job from the command line.

    python -m viewlens <job> <dataset-folder> [--param value ...] [--show N] [--out PATH]

``<job>`` is any job of ``viewlens.plans`` (``python -m viewlens --list`` lists
them). Parameters are passed by name; values are given as text (dates as
YYYY-MM-DD). The result is shown, or written as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = (
    "approx",
    "audience",
    "backfill",
    "catalogue",
    "channels",
    "cohorts",
    "daily",
    "dashboard",
    "discovery",
    "lookup",
    "merged",
    "overviews",
    "packages",
    "patterns",
    "reports",
    "risk",
    "scans",
    "streams",
    "viewing",
    "weekly",
)


def jobs() -> dict:
    """Every public function of the plan modules whose first parameters are (spark, root)."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"viewlens.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[fname] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m viewlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    args, rest = parser.parse_known_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing dataset folder")
    params = {}
    for i in range(0, len(rest), 2):
        key = rest[i].lstrip("-").replace("-", "_")
        params[key] = _value(rest[i + 1])

    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.appName(f"viewlens-{args.job}")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    result = registry[args.job](spark, args.root, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
