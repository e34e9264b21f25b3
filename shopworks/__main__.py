"""Run one job and store its result.

    spark-submit --py-files shopworks.zip shopworks/__main__.py JOB ROOT [--table NAME | --path PATH]

or ``python -m shopworks JOB ROOT ...`` with a configured ``SparkSession``.
``JOB`` is any job name of ``shopworks.jobs`` (for example ``build_marts`` or
``metric_revenue``) and ``ROOT`` the folder holding the raw tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shopworks.jobs import build, io, landing, loads, metrics, models, quality, streams

MODULES = [build, io, landing, loads, metrics, models, quality, streams]


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shopworks", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("root", help="folder holding the raw tables")
    target = parser.add_mutually_exclusive_group()
    target.add_argument("--table", help="store the result as this catalog table")
    target.add_argument("--path", help="write the result as Parquet to this folder")
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "errorifexists"])
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"shopworks-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.root)
    if args.table:
        result.write.mode(args.mode).saveAsTable(args.table)
    elif args.path:
        result.write.mode(args.mode).parquet(args.path)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
