"""Batch work over the raw lines of landed flight files.

Input is a table of lines ``(file_name, line_no, landed_at, value)``; one file is all rows
sharing a ``file_name``.  Every line is judged on its own, so all of these are narrow
transformations followed by at most one aggregation keyed by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tarmac.functions.lines import bad_reason, line_kind, record_fields, rows_of_kind, split_fields, strip_cr
from tarmac.functions.text import trim_key


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``line`` (carriage return removed), ``fields`` (array) and ``kind``."""
    with_line = lines.withColumn("line", strip_cr("value"))
    with_fields = with_line.withColumn("fields", split_fields(F.col("line")))
    return with_fields.withColumn("kind", line_kind(F.col("line"), F.col("fields")))


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line split into the 29 named text fields, keeping its file position."""
    c = classify_lines(lines)
    return rows_of_kind(c, ["header", "bad", "record"],
                        [F.col("file_name"), F.col("line_no"), *record_fields(F.col("fields"))])


def quarantine_flight_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines with their reason (``short`` or ``bad_number``), as stored."""
    c = classify_lines(lines)
    return rows_of_kind(c, ["bad"], [F.col("file_name"), F.col("line_no"), F.col("value"),
                                     bad_reason(F.col("fields")).alias("reason")])


def flight_records(lines: DataFrame, keep=("file_name", "line_no")) -> DataFrame:
    """Well-formed records (not blank, header or bad) as flight rows of 29 text fields."""
    c = classify_lines(lines)
    return rows_of_kind(c, ["record"], [F.col(k) for k in keep] + record_fields(F.col("fields")))


def ingest_quality_report(lines: DataFrame) -> DataFrame:
    """Per landed file: its landing time and line counts by kind."""
    c = classify_lines(lines)

    def count_kind(kind: str, name: str):
        return F.count(F.when(F.col("kind") == kind, 1)).alias(name)

    return (c.groupBy("file_name")
            .agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines"),
                 count_kind("blank", "blank_lines"), count_kind("header", "header_lines"),
                 count_kind("bad", "bad_lines"), count_kind("record", "records"))
            .orderBy("file_name"))


def repeated_file_audit(lines: DataFrame) -> DataFrame:
    """Files whose whole content repeats an earlier file (by landing time, then name).

    Each file is reduced to a fingerprint: its line count and two independent 64-bit hashes
    of every ``(line_no, value)`` pair, summed over the file.  A later file is compared
    exactly, line by line, with the first file of its fingerprint group; only a file that
    fails that comparison (a hash collision) is compared with the other earlier files of its
    group.  So copies are confirmed exactly, a hot group of many copies costs one comparison
    per copy rather than one per pair, and no file's lines are ever gathered in one place.
    """
    keyed = lines.select("file_name", "line_no", "landed_at", "value")
    per_file = (keyed.groupBy("file_name")
                .agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines"),
                     F.sum(F.xxhash64("line_no", "value").cast("decimal(20,0)")).alias("h1"),
                     F.sum(F.hash("value", "line_no").cast("bigint")).alias("h2")))
    group = ["lines", "h1", "h2"]
    placed = per_file.select("file_name", F.struct("landed_at", "file_name").alias("place"), *group)
    firsts = placed.groupBy(*group).agg(F.min("place").alias("original"))
    later = placed.join(firsts, group).filter(F.col("place") > F.col("original"))

    def confirm(pairs: DataFrame) -> DataFrame:
        a = keyed.select("file_name", "line_no", F.col("value").alias("v"))
        b = keyed.select(F.col("file_name").alias("original_file"), "line_no", F.col("value").alias("ov"))
        return (pairs.select("file_name", "original", F.col("original.file_name").alias("original_file"), "lines")
                .join(a, "file_name").join(b, ["original_file", "line_no"], "left")
                .groupBy("file_name", "original", "lines")
                .agg(F.count(F.when(F.col("v") == F.col("ov"), 1)).alias("same"))
                .filter(F.col("same") == F.col("lines"))
                .select("file_name", "original", "lines"))

    first_hits = confirm(later)
    missed = later.join(first_hits.select("file_name"), "file_name", "left_anti")
    rest = (missed.join(placed.select(F.col("place").alias("other"), *group), group)
            .filter((F.col("other") > F.col("original")) & (F.col("other") < F.col("place")))
            .select("file_name", F.col("other").alias("original"), "lines"))
    return (first_hits.unionByName(confirm(rest))
            .groupBy("file_name", "lines").agg(F.min("original").alias("original"))
            .select("file_name", F.col("original.file_name").alias("original_file"), "lines")
            .orderBy("file_name"))


def flight_date(year: str = "year", month: str = "month", day: str = "day_of_month"):
    """The calendar date of trimmed year, month and day, or null when they form none."""
    return date_of(*(trim_key(c).try_cast("int") for c in (year, month, day)))


def date_of(y: Column, m: Column, d: Column) -> Column:
    """The calendar date of a year, month and day given as integers, or null when they form none."""
    month_ok = y.between(1, 9999) & m.between(1, 12)
    days_in_month = F.when(month_ok, F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1)))))
    return F.when(month_ok & d.between(1, days_in_month), F.make_date(y, m, d))


def utc_date(ts: str):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def typed_flights(lines: DataFrame) -> DataFrame:
    """Well-formed records as typed flights, keeping their file position; files that repeat an earlier one are left out.

    Text fields are trimmed and null if empty; a number or flag that is none (``NA``) is null, never 0.
    """
    def text(name: str):
        return F.nullif(trim_key(name), F.lit("")).alias(name)

    def whole(name: str):
        return trim_key(name).try_cast("int").alias(name)

    def flag(name: str):
        return F.when(trim_key(name) == "1", True).when(trim_key(name) == "0", False).alias(name)

    repeats = repeated_file_audit(lines).select("file_name")
    return (flight_records(lines).join(repeats, "file_name", "left_anti")
            .select("file_name", "line_no", flight_date().alias("flight_date"),
                    *map(text, ("airline", "flight_num", "tail_num", "origin", "destination")),
                    *map(whole, ("crs_dep_time", "dep_delay", "arr_delay", "distance")),
                    *map(flag, ("cancelled", "diverted")),
                    *map(whole, ("carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"))))


def landing_lag_report(lines: DataFrame) -> DataFrame:
    """Per landed file: latest flight date among its records and days until it landed."""
    c = classify_lines(lines)
    dated = (c.select("file_name", "landed_at", "kind", *record_fields(F.col("fields")))
             .select("file_name", "landed_at", F.when(F.col("kind") == "record", flight_date()).alias("d")))
    return (dated.groupBy("file_name")
            .agg(F.max("d").alias("last_flight"), F.min("landed_at").alias("landed_at"),
                 F.count("d").alias("dated_records"))
            .filter(F.col("last_flight").isNotNull())
            .select("file_name", "last_flight", "landed_at",
                    F.datediff(utc_date("landed_at"), F.col("last_flight")).alias("lag_days"),
                    "dated_records")
            .orderBy("file_name"))
