"""Jobs on how delays travel through the timetable: rotations of aircraft, missed connections, unusual days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import schedules
from tarmac.plans.landing import CLASSIFIED_LINES_SQL, DATE_SQL, INTEGER_SQL, RECORDS_SQL, TRIMMED_SQL
from tarmac.sources.tables import read_table


def aircraft_rotations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often an aircraft that arrives late leaves late again, per aircraft, day and chain of flights."""
    return schedules.aircraft_rotations(read_table(spark, sf_dir, "flights"))


def timed_connections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many connections each airline's timetable offers at each airport, and how many of them are missed."""
    return schedules.timed_connections(read_table(spark, sf_dir, "flights"))


def unusual_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days on which departures from an airport were far later than lately usual there."""
    return schedules.unusual_days(read_table(spark, sf_dir, "flights"))


# ---------------------------------------------------------------------------------------
# DuckDB statements over ``flights`` and ``flight_lines`` views, used as test oracles.


def _text(name: str) -> str:
    return TRIMMED_SQL.format(c=name)


def _whole(name: str) -> str:
    return f"CASE WHEN {INTEGER_SQL.format(x=name)} THEN CAST({_text(name)} AS INTEGER) END"


def _clock(name: str) -> str:
    return (f"CASE WHEN {_whole(name)} BETWEEN 0 AND 2400 AND {_whole(name)} % 100 < 60"
            f" THEN {_whole(name)} // 100 * 60 + {_whole(name)} % 100 END")


AIRCRAFT_ROTATIONS_SQL = (
    f"WITH f AS (SELECT {_text('tail_num')} AS tail_num, {DATE_SQL} AS flight_date, {_whole('crs_dep_time')} AS start,"
    f" {_text('origin')} AS origin, {_text('destination')} AS destination, {_whole('arr_delay')} AS arrival,"
    f" {_whole('dep_delay')} AS departure FROM (SELECT DISTINCT * FROM flights)"
    f" WHERE {_text('cancelled')} <> '1' AND {_text('diverted')} <> '1'),\n"
    "g AS (SELECT *, count(*) OVER (PARTITION BY tail_num, flight_date, start) AS n FROM f WHERE tail_num NOT IN ('', 'NA', '0')"
    " AND origin <> '' AND destination <> '' AND flight_date IS NOT NULL AND start IS NOT NULL),\n"
    "h AS (SELECT *, origin IS DISTINCT FROM lag(destination) OVER w AS opens,"
    " coalesce(arrival >= 15 AND lead(origin) OVER w = destination, false) AS late,"
    " coalesce(lead(departure) OVER w >= 15, false) AS next_late"
    " FROM g WHERE n = 1 WINDOW w AS (PARTITION BY tail_num, flight_date ORDER BY start)),\n"
    "r AS (SELECT *, sum(opens::INT) OVER (PARTITION BY tail_num, flight_date ORDER BY start) AS rotation FROM h)\n"
    "SELECT tail_num, flight_date, min(start), arg_min(origin, start), arg_max(destination, start), count(*),"
    " count(*) FILTER (late), count(*) FILTER (late AND next_late) FROM r GROUP BY tail_num, flight_date, rotation")

TIMED_CONNECTIONS_SQL = (
    f"WITH f AS (SELECT {_text('airline')} AS airline, {_text('origin')} AS origin, {_text('destination')} AS destination,"
    f" date_diff('day', DATE '1970-01-01', {DATE_SQL}) * 1440 AS day, {_clock('crs_dep_time')} AS leaves,"
    f" {_clock('crs_arr_time')} AS lands, {_whole('arr_delay')} AS arrival, {_whole('dep_delay')} AS departure"
    " FROM (SELECT DISTINCT * FROM flights)),\n"
    "g AS (SELECT * REPLACE (day + leaves AS leaves, day + lands + CASE WHEN lands < leaves THEN 1440 ELSE 0 END AS lands)"
    " FROM f WHERE airline <> '' AND origin <> '' AND destination <> '' AND day + leaves + lands IS NOT NULL),\n"
    "p AS (SELECT a.airline, a.destination AS airport, d.leaves - a.lands - a.arrival + d.departure >= 30 AS made"
    " FROM g a JOIN g d ON a.airline = d.airline AND a.destination = d.origin AND a.origin <> d.destination"
    " AND d.leaves BETWEEN a.lands + 30 AND a.lands + 180)\n"
    "SELECT airline, airport, count(*), count(*) FILTER (made IS NOT true), count(*) FILTER (made IS NOT true) / count(*)"
    " FROM p GROUP BY airline, airport")

UNUSUAL_DAYS_SQL = (
    "WITH d AS (SELECT airport, flight_date, count(*) AS flights, CAST(sum(late) // count(*) AS INTEGER) AS delay FROM"
    f" (SELECT {_text('origin')} AS airport, {DATE_SQL} AS flight_date, {_whole('dep_delay')} AS late FROM flights)"
    " WHERE airport <> '' AND flight_date IS NOT NULL AND late IS NOT NULL GROUP BY airport, flight_date),\n"
    "u AS (SELECT a.airport, a.flight_date, a.flights, a.delay, list(b.delay) AS recent, median(b.delay) AS usual_delay"
    " FROM d a JOIN d b ON a.airport = b.airport AND b.flight_date BETWEEN a.flight_date - 28 AND a.flight_date - 1"
    " GROUP BY ALL HAVING count(*) >= 14),\n"
    "s AS (SELECT * EXCLUDE (recent), list_aggregate(list_transform(recent, lambda x: abs(x - usual_delay)), 'median') AS spread FROM u)\n"
    "SELECT * FROM s WHERE delay > usual_delay + 5 * spread")

HOURLY_DELAYS_SQL = (
    f"WITH c AS ({CLASSIFIED_LINES_SQL}), r AS ({RECORDS_SQL.format(keep='landed_at, ')}),\n"
    f"f AS (SELECT {_text('origin')} AS airport, {DATE_SQL} AS flight_date, {_clock('crs_dep_time')} // 60 AS hour,"
    f" {_whole('dep_delay')} AS delay, date_diff('day', {DATE_SQL}, CAST(timezone('UTC', landed_at) AS DATE)) > 60 AS late FROM r)\n"
    "SELECT airport, flight_date, hour, late, count(*), avg(delay) FROM f WHERE airport <> '' AND flight_date IS NOT NULL"
    " AND hour < 24 AND delay IS NOT NULL GROUP BY ALL")
