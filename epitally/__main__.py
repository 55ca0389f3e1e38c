"""Command line: run a monthly job over a folder of input tables.

    python -m epitally report   --tables DIR --profile pool --month 2024-03
    python -m epitally series   --tables DIR --profile shelter --first 2023-07 --last 2024-06 [--out DIR]
    python -m epitally snapshot --tables DIR --profile shelter --month 2024-03 --out DIR
    python -m epitally validate --tables DIR --ruleset pool [--out DIR]

Reports are printed (or written as CSV with ``--out``); snapshots are always
exported as CSV.  Started with ``spark-submit`` the job uses the cluster it was
submitted to; started with plain ``python`` it runs on all local cores.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from epitally.plans import jobs
from epitally.profiles import REPORTING_PROFILES
from epitally.session import RECOMMENDED_CONF
from epitally.sources.sinks import write_snapshot_csv


def _month(text: str) -> tuple[int, int]:
    try:
        year, month = (int(x) for x in text.split("-"))
    except ValueError:
        raise argparse.ArgumentTypeError(f"expected YYYY-MM, got {text!r}") from None
    if not 1 <= month <= 12:
        raise argparse.ArgumentTypeError(f"month must be 01-12, got {text!r}")
    return year, month


def _parser() -> argparse.ArgumentParser:
    ap = argparse.ArgumentParser(prog="python -m epitally", description=__doc__.split("\n")[0])
    sub = ap.add_subparsers(dest="command", required=True)
    for name in ("report", "series", "snapshot", "validate"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder holding the input tables")
        p.add_argument("--out", help="output folder")
        if name == "validate":
            p.add_argument("--ruleset", default="pool", choices=("pool", "pool_alt", "shelter"))
        else:
            p.add_argument("--profile", default="pool", choices=REPORTING_PROFILES)
        if name in ("report", "snapshot"):
            p.add_argument("--month", type=_month, required=True, help="YYYY-MM")
        if name == "series":
            p.add_argument("--first", type=_month, required=True, help="YYYY-MM")
            p.add_argument("--last", type=_month, required=True, help="YYYY-MM")
    return ap


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("epitally")
    # Under spark-submit the gateway is already running with the cluster's master.
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        builder = builder.master("local[*]").config("spark.ui.enabled", "false")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and print or write its result."""
    args = _parser().parse_args(argv)
    if args.command == "snapshot" and not args.out:
        print("snapshot needs --out", file=sys.stderr)
        return 2
    spark = _session()
    if args.command == "report":
        df = jobs.monthly_report(spark, args.tables, args.profile, *args.month)
    elif args.command == "series":
        df = jobs.monthly_series_report(spark, args.tables, args.profile, args.first, args.last)
    elif args.command == "validate":
        df = jobs.validate_enrollments(spark, args.tables, args.ruleset)
    else:
        fn = getattr(jobs, f"{args.profile}_monthly_snapshot")
        df = fn(spark, args.tables, *args.month, out_dir=args.out)
        if args.profile in ("pool_alt", "composition"):
            write_snapshot_csv(df, os.path.join(args.out, "snapshot"))
        print(f"snapshot written to {os.path.join(args.out, 'snapshot')}: {df.count()} rows")
        return 0
    if args.out:
        write_snapshot_csv(df, args.out)
    else:
        print("\t".join(df.columns))
        for row in df.toLocalIterator():
            print("\t".join("" if value is None else str(value) for value in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
