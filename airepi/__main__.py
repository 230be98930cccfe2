"""Run one named job and save its result: ``python -m airepi JOB DATA_DIR OUTPUT [--format parquet|csv]``.

JOB is a function name from ``airepi.jobs`` (for example ``build_warehouse``
or ``country_arrivals``); DATA_DIR holds the landed tables as
``<name>.parquet``; OUTPUT is replaced with the job's result. Spark settings
come from ``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from airepi.jobs import analyses, inspection, model, steps

MODULES = (model, analyses, inspection, steps)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="airepi", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"airepi-{args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).option("escape", '"').csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
