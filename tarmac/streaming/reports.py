"""Keep delay reports current while flight files keep landing.

Two streams read the landed lines.  One sums the records up per report key in Spark's state store, whose
size follows the number of keys, and writes the finished results after every batch, one CSV folder per report.  The other
appends malformed lines with their reason to the quarantine folder.  Both resume from their checkpoints, so a
restart counts and quarantines no line twice.

The result after all files equals the batch reports over the same records, whatever the
batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.lines import bad_reason, record_fields, rows_of_kind
from tarmac.operators import reports as R
from tarmac.operators.landing import classify_lines
from tarmac.sources.results import write_result
from tarmac.sources.tables import read_if_written

# Saved result folder of each report.
RESULT_FOLDERS = {
    "origin": "airline_dep_delay",
    "month": "monthly_avg_delay",
    "weekday": "weekly_dep_delay",
    "airline": "airline_year_delay",
    "year": "airline_year_by_year_delay",
    "route": "avg_flight_delay",
}

_STACKED = "report string, airline string, k1 string, k2 string, delay int"


def current_reports(spark: SparkSession, work: str) -> DataFrame:
    """Stacked ``(report, airline, k1, k2, delay)`` as of the last batch; no rows before the first file has landed."""
    return read_if_written(spark, f"{work}/current", _STACKED)


def publish_reports(sums: DataFrame, work: str, reports) -> None:
    """Finish the reports from their per-key sums and write them all, replacing those of the batch before."""
    R.finish_delays(R.rolled_up(sums, reports)).write.mode("overwrite").parquet(f"{work}/current")
    stacked = current_reports(sums.sparkSession, work)
    for report in reports:
        write_result(R.unstack(stacked, report, ordered=False), f"{work}/results/{RESULT_FOLDERS[report]}",
                     R.report_columns(report), mode="overwrite")


def maintain_reports(lines: DataFrame, work: str, reports=R.REPORT_NAMES,
                     available_now: bool = True) -> list[StreamingQuery]:
    """Start the two streams that keep ``reports`` current from a stream of landed lines (``value``).

    ``work`` holds the results, the quarantine and the checkpoints.
    """
    classified = classify_lines(lines)
    records = rows_of_kind(classified, ["record"], record_fields(F.col("fields")))
    bad = rows_of_kind(classified, ["bad"], [F.col("value"), bad_reason(F.col("fields")).alias("reason")])
    writers = [
        R.delay_sums(records, reports).writeStream.outputMode("complete")
        .foreachBatch(lambda sums, _: publish_reports(sums, work, reports))
        .option("checkpointLocation", f"{work}/checkpoint"),
        bad.writeStream.format("json").option("path", f"{work}/quarantine")
        .option("checkpointLocation", f"{work}/quarantine-checkpoint"),
    ]
    return [(w.trigger(availableNow=True) if available_now else w).start() for w in writers]
