"""Run one job from the command line.

    python -m spokewise reports.sales_by_store /data/retail --show 20
    spark-submit --py-files spokewise.zip spokewise/__main__.py portfolio.reorder_priority /data/retail \
        --out /data/out/reorder

JOB is ``module.function`` of `spokewise.plans`, a function of (spark, data_dir).
With ``--out`` the result is written as a new version under that folder
(Parquet, or CSV with ``--format csv``); otherwise ``--show`` rows are printed.
The session comes from ``SparkSession.builder`` (spark-submit's settings) with
the recommended adaptive-execution settings added where they are unset.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from spokewise.session import RECOMMENDED_CONF
from spokewise.sources.files import write_csv, write_version


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module:
        raise SystemExit(f"job must be module.function, got {job!r}")
    return getattr(importlib.import_module(f"spokewise.plans.{module}"), name)


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="spokewise", description="Run one spokewise job.")
    p.add_argument("job", help="module.function of spokewise.plans, e.g. reports.sales_by_store")
    p.add_argument("data_dir", help="folder holding <table>.parquet for the store tables")
    p.add_argument("--out", help="write the result as a new version under this folder")
    p.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    p.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"spokewise {args.job}").getOrCreate()
    for k, v in RECOMMENDED_CONF.items():
        if spark.conf.get(k, None) is None:
            spark.conf.set(k, v)
    result = resolve(args.job)(spark, args.data_dir)
    if args.out:
        path = write_csv(result, args.out) if args.format == "csv" else write_version(result, args.out)
        print(path)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
