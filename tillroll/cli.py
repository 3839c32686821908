"""Command line entry point for ``spark-submit``.

    spark-submit --py-files tillroll.zip tillroll/cli.py weekly \\
        --run-date 2024-08-06 --staging PATH --clean PATH --summary PATH --history PATH

Sub-commands:

- ``weekly``: clean staging, replace the summary and publish it to the history.
- ``generate``: fill a staging folder with N generated sales from a catalog (or P generated
  products when no catalog is given), in committed batches; ``--resume`` finishes a stopped load.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tillroll")
    sub = p.add_subparsers(dest="command", required=True)
    w = sub.add_parser("weekly")
    w.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date.today())
    for name in ("staging", "clean", "summary", "history"):
        w.add_argument(f"--{name}", required=True)
    g = sub.add_parser("generate")
    g.add_argument("--staging", required=True)
    g.add_argument("--num-sales", type=int, default=1_000_000)
    g.add_argument("--seed", type=int, default=42)
    g.add_argument("--products", help="Parquet catalog; default: generate --num-products products")
    g.add_argument("--num-products", type=int, default=10)
    g.add_argument("--resume", action="store_true")
    return p


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tillroll-{args.command}").getOrCreate()
    if args.command == "weekly":
        from tillroll.plans import weekly

        where = weekly.WeeklyLocations(args.staging, args.clean, args.summary, args.history)
        weekly.weekly_run(spark, args.run_date, where)
    else:
        from tillroll.sources import generate, tables

        products = (
            tables.read_products(spark, args.products)
            if args.products
            else generate.generate_products(spark, args.num_products, args.seed)
        )
        if args.resume:
            generate.resume_staging_load(spark, products, args.staging, args.num_sales, args.seed)
        else:
            generate.reset_staging(spark, args.staging)
            generate.load_staging_batches(spark, products, args.staging, args.num_sales, args.seed)
    return 0


if __name__ == "__main__":
    sys.exit(main())
