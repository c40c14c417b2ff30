"""Hourly departure delays at each airport, kept current while flight files land.

Each micro-batch adds up its own records into a folder named after the batch, and reading adds up the folders.  So no state has
to be kept for every hour ever flown, a batch that a stop cut off is written again in place, and how files fall into batches makes
no difference.  Records that land long after their flight are summed apart and never change a settled hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.lines import bad_reason, record_fields, rows_of_kind
from tarmac.operators.landing import classify_lines
from tarmac.operators.schedules import hourly_sums
from tarmac.sources.tables import read_if_written

HOURS = ["airport", "flight_date", "hour", "late"]
_SUMS = "airport string, flight_date date, hour int, late boolean, flights bigint, delay_sum bigint"


def maintain_hourly_delays(lines: DataFrame, work: str, late_after: int = 60, available_now: bool = True) -> StreamingQuery:
    """Start the stream that sums up landed lines (``value``, ``landed_at``) under ``work``; bad lines are quarantined there."""
    def add(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch)
        records = rows_of_kind(classified, ["record"], [F.col("landed_at"), *record_fields(F.col("fields"))])
        bad = rows_of_kind(classified, ["bad"], [F.col("value"), bad_reason(F.col("fields")).alias("reason")])
        hourly_sums(records, late_after).write.mode("overwrite").parquet(f"{work}/sums/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{work}/quarantine/batch={batch_id}")

    writer = lines.writeStream.foreachBatch(add).option("checkpointLocation", f"{work}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def hourly_delays(spark: SparkSession, work: str) -> DataFrame:
    """``(airport, flight_date, hour, late, flights, mean_delay)`` as of the last batch; no rows before the first file."""
    return (read_if_written(spark, f"{work}/sums", _SUMS).groupBy(*HOURS)
            .agg(F.sum("flights").alias("flights"), F.sum("delay_sum").alias("delay_sum"))
            .select(*HOURS, "flights", (F.col("delay_sum") / F.col("flights")).alias("mean_delay")))
