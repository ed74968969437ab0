"""Run one job from the command line.

    python -m eventlake JOB TABLES [--out PATH] [--show N]

JOB is a job name (for example ``top_songs_daily`` or ``listen_ingest``), TABLES
the folder holding the input ``<table>.parquet`` files. The result is written as
Parquet to PATH when given, else its first N rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = ["decoding", "streams", "tables", "windows", "quality", "lake", "reports", "models"]


def find_job(name: str):
    for m in MODULES:
        mod = importlib.import_module(f"eventlake.jobs.{m}")
        job = getattr(mod, name, None)
        if callable(job) and getattr(job, "__module__", "") == mod.__name__:
            return job
    raise SystemExit(f"unknown job: {name}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m eventlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("tables")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"eventlake-{args.job}").getOrCreate()
    df = find_job(args.job)(spark, args.tables)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
