"""Run one gamefold job from the command line.

    python -m gamefold JOB FOLDER [--out PATH]

``FOLDER`` holds the tables as ``<name>.parquet``.  With ``--out`` the job's
result is written there as parquet (replacing it); otherwise its row count is
printed.  The session comes from the launcher (``spark-submit``) or, if none,
a default one; ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from gamefold.plans import archives, audits, estimates, loading, merge_jobs, models, reports
from gamefold.streaming import jobs as streams

MODULES = [merge_jobs, reports, audits, loading, archives, estimates, models, streams]


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gamefold", description="Run one gamefold job.")
    parser.add_argument("job", help="job name, for example run_merge_and_reports")
    parser.add_argument("folder", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as parquet")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"gamefold-{args.job}").getOrCreate()
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
