"""Run one job from the command line and write its result as Parquet.

    python -m valuator JOB DATA_FOLDER OUTPUT_FOLDER [--folder FOLDER]
    python -m valuator --list

JOB is the name of a job function in ``valuator.plans`` or ``valuator.streaming.jobs``.
The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings
apply; set ``spark.checkpoint.dir`` to a shared folder on a cluster.  FOLDER is where a streaming job
keeps its state, to go on from there next time, or where a model job saves its models.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from valuator.plans import exploration, featurize, ingest, market, models, requests, scoring, training
from valuator.streaming import jobs as streaming_jobs

MODULES = [exploration, featurize, ingest, market, models, requests, scoring, training, streaming_jobs]


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public functions of the job modules whose parameters start with (spark, base_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"] and name not in {"sales", "requests"}:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="valuator", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_folder", nargs="?")
    parser.add_argument("output_folder", nargs="?")
    parser.add_argument("--folder")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.data_folder or not args.output_folder:
        parser.error("give a known JOB, a DATA_FOLDER and an OUTPUT_FOLDER (see --list)")
    options = {"folder": args.folder} if args.folder else {}
    if not set(options) <= set(inspect.signature(jobs[args.job]).parameters):
        parser.error(f"{args.job} keeps nothing in a folder")
    spark = SparkSession.builder.appName(f"valuator-{args.job}").getOrCreate()
    jobs[args.job](spark, args.data_folder, **options).write.parquet(args.output_folder)
    return 0


if __name__ == "__main__":
    sys.exit(main())
