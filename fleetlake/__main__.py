"""Run one job from the command line:

    python -m fleetlake gold_operational_stats /data/landing --day 2025-11-20 --show 10
    spark-submit --py-files fleetlake.zip fleetlake/__main__.py silver_rebuild \
        s3a://lake/landing --out-dir s3a://lake/silver

The job's result is written to ``--write`` (Parquet) or its first rows are
printed with ``--show``; by default only its row count is printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from fleetlake.plans import dashboards, gold, ingest, refresh, service, streams, training
from fleetlake.plans.common import run_clock

MODULES = [ingest, streams, gold, dashboards, service, training, refresh]


def jobs() -> dict:
    """Every job: public functions of the plan modules from (spark, tables_dir) to a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "tables_dir"] and signature.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and print or write its result."""
    available = jobs()
    parser = argparse.ArgumentParser(prog="fleetlake", description="Run one fleetlake job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--day", help="UTC day of gold and model jobs, YYYY-MM-DD or 'today'")
    parser.add_argument("--as-of", help="freshness clock of silver jobs, 'YYYY-MM-DD HH:MM:SS' UTC or 'now'")
    parser.add_argument("--out-dir", help="folder for the tables the job stores")
    parser.add_argument("--model-path", help="saved model that forecasts use")
    parser.add_argument("--write", help="write the job's result to this Parquet folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows of the result")
    args = parser.parse_args(argv)

    fn = available[args.job]
    accepted = inspect.signature(fn).parameters
    now = run_clock()
    day = f"{now:%Y-%m-%d}" if args.day == "today" else args.day
    options = {"day": day, "as_of": now if args.as_of == "now" else args.as_of, "out_dir": args.out_dir, "model_path": args.model_path}
    kwargs = {k: v for k, v in options.items() if v is not None and k in accepted}
    spark = SparkSession.builder.appName(f"fleetlake-{args.job}").getOrCreate()
    result = fn(spark, args.tables_dir, **kwargs)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.write and not args.show:
        print(result.count())


if __name__ == "__main__":
    main()
