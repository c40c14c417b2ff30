"""Audit and statistics jobs over the flights table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import audits, model, stats
from tarmac.sources.tables import read_table


def valid_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per delay job: header, incomplete, cancelled and kept row counts."""
    return audits.valid_row_counts(read_table(spark, sf_dir, "flights"))


def cancellation_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per airline: cancellation-code drops versus cancelled flags."""
    return audits.cancellation_audit(read_table(spark, sf_dir, "flights"))


def repeated_record_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per airline: rows delivered more than once."""
    return audits.repeated_record_audit(read_table(spark, sf_dir, "flights"))


def delay_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per counted flight: departure measure and composite score."""
    return audits.delay_terms(read_table(spark, sf_dir, "flights"))


def approx_delay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per airline: approximate median and 90th percentile departure delay."""
    return stats.approx_delay_quantiles(read_table(spark, sf_dir, "flights"))


def approx_distinct_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per airline: approximate count of distinct directed routes."""
    return stats.approx_distinct_routes(read_table(spark, sf_dir, "flights"))


def arrival_delay_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per airline: least-squares fit of arrival delay on departure delay."""
    return stats.arrival_delay_fit(read_table(spark, sf_dir, "flights"))


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same audits over a ``flights`` view, used as test oracles.

def _filled(*cols: str) -> str:
    return " AND ".join(f"coalesce({c}, '') <> ''" for c in cols)


_JOBS = {
    "origin": _filled("year", "day_of_month", "destination"),
    "month": _filled("year", "day_of_month", "destination"),
    "weekday": _filled("year", "day_of_week", "arr_delay", "dep_delay", "carrier_delay", "weather_delay",
                       "nas_delay", "security_delay", "late_aircraft_delay"),
    "year": _filled("year"),
    "route": _filled("year", "day_of_month", "airline", "origin", "destination"),
}
_HEADER = "year IS NOT DISTINCT FROM 'Year'"
_CODE_ONE = "cancellation_code IS NOT DISTINCT FROM '1'"

VALID_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{job}' AS job, count(*) AS total_rows, count(*) FILTER ({_HEADER}) AS header_rows,"
    f" count(*) FILTER (NOT ({_HEADER}) AND NOT ({ok})) AS incomplete_rows,"
    f" count(*) FILTER (NOT ({_HEADER}) AND ({ok}) AND {_CODE_ONE}) AS cancelled_rows,"
    f" count(*) FILTER (NOT ({_HEADER}) AND ({ok}) AND NOT ({_CODE_ONE})) AS kept_rows FROM flights"
    for job, ok in _JOBS.items())

CANCELLATION_AUDIT_SQL = (
    "SELECT airline, count(*) AS total_rows,"
    " count(*) FILTER (cancellation_code IS NOT DISTINCT FROM '1') AS code_one,"
    " count(*) FILTER (cancelled IS NOT DISTINCT FROM '1') AS flagged,"
    " count(*) FILTER (cancellation_code IS NOT DISTINCT FROM '1' AND cancelled IS NOT DISTINCT FROM '1')"
    " AS code_and_flag FROM flights WHERE year IS DISTINCT FROM 'Year' GROUP BY airline")

REPEATED_RECORD_AUDIT_SQL = (
    "SELECT airline, sum(n)::BIGINT AS total_rows, count(*) AS distinct_rows,"
    " (sum(n) - count(*))::BIGINT AS extra_copies FROM ("
    " SELECT airline, count(*) AS n FROM flights GROUP BY ALL_COLUMNS) GROUP BY airline"
).replace("GROUP BY ALL_COLUMNS", "GROUP BY " + ", ".join([
    "year", "month", "day_of_month", "day_of_week", "dep_time", "crs_dep_time", "arr_time", "crs_arr_time",
    "airline", "flight_num", "tail_num", "actual_elapsed_time", "crs_elapsed_time", "air_time", "arr_delay",
    "dep_delay", "origin", "destination", "distance", "taxi_in", "taxi_out", "cancelled", "cancellation_code",
    "diverted", "carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]))

ARRIVAL_DELAY_FIT_SQL = (
    "SELECT airline, count(*) AS flights,"
    " CASE WHEN min(x) = max(x) THEN NULL ELSE regr_slope(y, x) END AS slope,"
    " CASE WHEN min(x) = max(x) THEN avg(y) ELSE regr_intercept(y, x) END AS intercept FROM ("
    r" SELECT airline, TRY_CAST(regexp_replace(dep_delay, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) AS x,"
    r" TRY_CAST(regexp_replace(arr_delay, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) AS y"
    " FROM flights WHERE year IS DISTINCT FROM 'Year' AND cancellation_code IS DISTINCT FROM '1'"
    " AND regexp_matches(dep_delay, '^[\\x00-\\x20]*[+-]?[0-9]+[\\x00-\\x20]*$')"
    " AND regexp_matches(arr_delay, '^[\\x00-\\x20]*[+-]?[0-9]+[\\x00-\\x20]*$')"
    ") GROUP BY airline")


def predict_departure_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on flights before the latest year, score the latest year's flights; without earlier flights there are no scores."""
    examples = model.delay_examples(read_table(spark, sf_dir, "flights"))
    train, test = model.split_by_latest_year(examples)
    if train.isEmpty():
        return model.no_scores(test)
    fitted = model.fit_delay_model(train)
    return model.score_flights(fitted, test)
