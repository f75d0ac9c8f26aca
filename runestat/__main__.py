"""Run one job from the command line and store or show its result.

    python -m runestat keyword_jobs.count_record_keywords /data/scrape --output /out/counts
    spark-submit --py-files runestat.zip -m runestat model_jobs.train_classifier /data/passengers --show 5

The job is ``<module>.<function>`` under :mod:`runestat.plans`, a function of
(spark, data_dir).  Without ``--output`` the first rows are printed.  The
session comes from the usual Spark configuration (``spark-submit`` options or
``spark-defaults.conf``); ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def find_job(name: str):
    module_name, _, function_name = name.rpartition(".")
    if not module_name or not function_name:
        raise SystemExit(f"job must be <module>.<function>, got {name!r}")
    module = importlib.import_module(f"runestat.plans.{module_name}")
    job = getattr(module, function_name, None)
    if job is None or function_name.startswith("_"):
        raise SystemExit(f"no job {function_name!r} in runestat.plans.{module_name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="runestat", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> under runestat.plans")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when there is no --output")
    args = parser.parse_args(argv)

    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"runestat {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.csv(args.output, header=True)
        else:
            writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
