"""The nightly refresh: land new files, recompute the published results, republish.

One run lands every file dropped since the last run (exactly once, resuming from the
landing checkpoint), recomputes the four published results over everything landed so far,
saves them as headerless CSV, and replaces the four document collections.  However the files
are spread over runs, and however often a run is repeated, the published documents end up
the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tarmac.functions.lines import bad_reason, record_fields, rows_of_kind
from tarmac.operators import landing, reports as R
from tarmac.plans.publishing import PUBLISHED, publish_results
from tarmac.plans.reports import REPORT_TABLES
from tarmac.sources.results import read_result, write_result
from tarmac.streaming.landing import land_new_files, read_landed


def nightly_refresh(spark: SparkSession, drop_dir: str, work: str, archive: str | None = None) -> DataFrame:
    """Run one refresh over ``drop_dir``; ``work`` keeps the landing area, results and collections."""
    land_new_files(spark, drop_dir, f"{work}/landed", f"{work}/landing-checkpoint", archive)
    classified = landing.classify_lines(read_landed(spark, f"{work}/landed"))
    (rows_of_kind(classified, ["bad"], [F.col("value"), bad_reason(F.col("fields")).alias("reason")])
     .write.mode("overwrite").parquet(f"{work}/quarantine"))
    records = rows_of_kind(classified, ["record"], record_fields(F.col("fields")))
    stacked = R.stacked_reports(records, PUBLISHED)
    stacked.write.mode("overwrite").parquet(f"{work}/staged")
    staged = spark.read.parquet(f"{work}/staged")
    loaded = {}
    for report in PUBLISHED:
        path = f"{work}/results/{REPORT_TABLES[report]}"
        write_result(R.unstack(staged, report, ordered=False), path, R.report_columns(report), mode="overwrite")
        loaded[report] = read_result(spark, path, REPORT_TABLES[report])
    return publish_results(spark, loaded, f"{work}/collections")

