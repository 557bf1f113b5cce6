"""Command line: run mercato jobs with spark-submit or `python -m mercato`.

    python -m mercato report monthly_revenue_trend --raw /data/raw [--out /data/out/trend]
    python -m mercato rebuild --raw /data/raw --target /data/warehouse
    python -m mercato stage --csv /data/extracts --target /data/staging
    python -m mercato refresh --csv /data/extracts --root /data/refresh

A report prints its rows, or with --out writes them as Parquet. The session comes from
spark-submit (or a local one when run directly); stored outputs of report jobs go below
spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from mercato.plans import jobs, publish, refresh, runs
from mercato.plans.warehouse import Warehouse
from mercato.sources.staging import load_staging

# Report jobs taking (spark, raw_dir).
REPORTS = {name: getattr(module, name) for module in (jobs, runs) for name in dir(module)
           if not name.startswith("_") and callable(getattr(module, name))
           and getattr(getattr(module, name), "__module__", "") == module.__name__
           and name not in ("heaviest_person",)}


def _emit(df, out: str | None, rows: int) -> None:
    if out:
        df.write.mode("error").parquet(out)
    else:
        df.show(rows, truncate=False)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one command; returns the exit code."""
    parser = argparse.ArgumentParser(prog="mercato", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one report job over a folder of raw extracts")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--raw", required=True)
    rep.add_argument("--out")
    rep.add_argument("--rows", type=int, default=50)
    reb = sub.add_parser("rebuild", help="rebuild, validate and publish the warehouse")
    reb.add_argument("--raw", required=True)
    reb.add_argument("--target", required=True)
    stg = sub.add_parser("stage", help="load CSV extracts into staging tables")
    stg.add_argument("--csv", required=True)
    stg.add_argument("--target", required=True)
    ref = sub.add_parser("refresh", help="stage, rebuild, report quality and refresh the snapshot")
    ref.add_argument("--csv", required=True)
    ref.add_argument("--root", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"mercato-{args.command}").getOrCreate()
    if args.command == "report":
        _emit(REPORTS[args.name](spark, args.raw), args.out, args.rows)
    elif args.command == "rebuild":
        publish.rebuild_warehouse(Warehouse(spark, args.raw), args.target).show()
    elif args.command == "stage":
        load_staging(spark, args.csv, args.target).show()
    else:
        refresh.full_refresh(spark, args.csv, args.root).show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
