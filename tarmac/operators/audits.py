"""Row-level audits of the flights table: what the delay jobs keep, drop and double count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tarmac.functions import composite_delay, departure_measure
from tarmac.operators.cleaning import has_fields, is_cancelled, is_header
from tarmac.operators.reports import REPORT_NAMES, report_specs
from tarmac.schema import FLIGHT_FIELDS


def valid_row_counts(flights: DataFrame) -> DataFrame:
    """Per delay job: total rows and how many are header, incomplete, cancelled or kept.

    Classes are tested in that order, so every row falls in exactly one.  All five jobs are
    counted in one scan with one global aggregation.
    """
    specs = report_specs()
    jobs = [j for j in REPORT_NAMES if j != "airline"]  # airline and year share one job
    cols = [F.count(F.lit(1)).alias("total_rows"), F.count(F.when(is_header(), 1)).alias("header_rows")]
    for j in jobs:
        complete = has_fields(list(specs[j].required))
        cols += [
            F.count(F.when(~is_header() & ~complete, 1)).alias(f"{j}_incomplete"),
            F.count(F.when(~is_header() & complete & is_cancelled(), 1)).alias(f"{j}_cancelled"),
            F.count(F.when(~is_header() & complete & ~is_cancelled(), 1)).alias(f"{j}_kept"),
        ]
    wide = flights.agg(*cols)
    rows = [F.struct(F.lit(j).alias("job"), F.col("total_rows"), F.col("header_rows"),
                     F.col(f"{j}_incomplete").alias("incomplete_rows"),
                     F.col(f"{j}_cancelled").alias("cancelled_rows"),
                     F.col(f"{j}_kept").alias("kept_rows")) for j in jobs]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def cancellation_audit(flights: DataFrame) -> DataFrame:
    """Per airline: rows dropped by the cancellation-code test versus rows flagged cancelled."""
    code = F.col("cancellation_code").eqNullSafe("1")
    flag = F.col("cancelled").eqNullSafe("1")
    return (flights.filter(~is_header())
            .groupBy("airline")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count(F.when(code, 1)).alias("code_one"),
                 F.count(F.when(flag, 1)).alias("flagged"),
                 F.count(F.when(code & flag, 1)).alias("code_and_flag"))
            .orderBy("airline"))


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's fields, each led by its length, so that only equal rows share it; null and empty differ."""
    fields = [F.coalesce(F.concat(F.length(c), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def repeated_record_audit(flights: DataFrame) -> DataFrame:
    """Per airline: rows, distinct rows (all 29 fields equal, null equal to null) and extra copies.

    Rows are counted by airline and digest, so that no row is shuffled whole, however many are copies.  A hot group of
    copies collapses inside each task.
    """
    return (flights.groupBy("airline", row_digest(FLIGHT_FIELDS).alias("digest")).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("airline").agg(F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("extra_copies", F.col("total_rows") - F.col("distinct_rows"))
            .orderBy("airline"))


def delay_terms(flights: DataFrame) -> DataFrame:
    """Per counted flight: the departure measure and the composite score the reports average."""
    keep = ~is_header() & has_fields(["year"]) & ~is_cancelled()
    return flights.filter(keep).select(
        "airline", "origin", "destination", "year", "month",
        departure_measure("dep_delay").alias("departure"),
        composite_delay().cast("int").alias("composite"))
