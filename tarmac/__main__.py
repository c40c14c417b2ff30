"""Run one job from the command line.

    python -m tarmac origin_delay_report /data/ontime --show 20
    python -m tarmac all_delay_reports /data/ontime --out /data/results/all --format parquet
    python -m tarmac reports_from_files /data/flight-files /data/results/2008
    python -m tarmac nightly_refresh /data/dropped /data/published

The tables folder holds ``flights.parquet``, ``flight_lines.parquet``, ``airports.parquet``,
``carriers.parquet``, ``lookup_requests.parquet`` and ``route_docs.parquet``.  Jobs write their own
outputs under the session's ``spark.checkpoint.dir``; ``--out`` also saves the returned result.

Jobs on files take the folder of files and a folder for what they write and remember between runs.  The
streams handle what is there and stop; run them again for what arrives later.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans import audits, landing, network, publishing, punctuality, refresh, reports, schedules, serving
from tarmac.streaming.landing import land_new_files, read_landed, watch_directory
from tarmac.streaming.lookups import answer_from_collection
from tarmac.streaming.reports import current_reports, maintain_reports

_MODULES = (reports, audits, network, serving, publishing, landing, punctuality, schedules)


def land_flight_files(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Land the lines of newly dropped files under ``<work>/landed``; returns all landed lines."""
    land_new_files(spark, source, f"{work}/landed", f"{work}/landing-checkpoint")
    return read_landed(spark, f"{work}/landed")


def update_reports(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Add newly dropped files to the six reports under ``<work>/results``; returns the reports."""
    for query in maintain_reports(watch_directory(spark, source), work):
        query.awaitTermination()
    return current_reports(spark, work)


def answer_lookups(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Answer new lookup requests from what ``nightly_refresh`` published under ``work``; returns all answers."""
    answer_from_collection(spark, source, work).awaitTermination()
    return spark.read.parquet(f"{work}/answers")


#: Jobs ``job(spark, source, work)`` on a folder of files.
FILE_JOBS = {
    "reports_from_files": reports.reports_from_files,
    "nightly_refresh": refresh.nightly_refresh,
    "land_flight_files": land_flight_files,
    "update_reports": update_reports,
    "answer_lookups": answer_lookups,
}


def available_jobs() -> dict:
    """Every public ``job(spark, tables_dir)`` function of the plan modules, by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "sf_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m tarmac", description="Run one tarmac job.")
    parser.add_argument("job", choices=sorted(jobs | FILE_JOBS))
    parser.add_argument("source", help="folder holding the input tables or files")
    parser.add_argument("work", nargs="?", help="for jobs on files: folder for what the job writes")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--out", help="also save the returned result here")
    parser.add_argument("--format", default="parquet", help="format for --out (parquet, csv, json)")
    args = parser.parse_args(argv)
    if (args.job in FILE_JOBS) != (args.work is not None):
        parser.error(f"{args.job} needs a work folder" if args.job in FILE_JOBS else f"{args.job} takes no work folder")
    spark = SparkSession.builder.appName(f"tarmac {args.job}").getOrCreate()
    result = (FILE_JOBS[args.job](spark, args.source, args.work) if args.job in FILE_JOBS
              else jobs[args.job](spark, args.source))
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
