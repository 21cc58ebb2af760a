"""Run one job from the command line.

    python -m upkeep report_by_team /data/maintenance --show 20
    python -m upkeep request_board /data/maintenance --out /data/reports/board

The job runs on the session the environment provides (`spark-defaults.conf`).
Its result is shown (`--show N`) or written as Parquet to a new folder (`--out`).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from upkeep.plans import change_log, changes, enrich, history, pages, quality, reports, sources, streams, views

MODULES = (views, reports, enrich, quality, sources, changes, streams, pages, change_log, history)


def jobs() -> dict[str, object]:
    """Every runnable job, by name: the public functions of the plan modules taking (spark, path)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and code is not None and code.co_varnames[:2] == ("spark", "path")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m upkeep", description="Run one maintenance job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("path", help="folder holding <table>.parquet for each table and feed")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"upkeep-{args.job}").getOrCreate()
    result = known[args.job](spark, args.path)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
