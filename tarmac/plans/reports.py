"""The delay report jobs over the flights table.

Each job computes its result once, stages it as Parquet in a fresh run folder, saves the
headerless CSV result beside it (refusing to overwrite) and returns the staged result in key
order.  Staging means the scan and aggregation run once even though the result is both
saved and returned.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tarmac.operators import reports as R
from tarmac.session import run_folder, stage_sorted
from tarmac.sources.flights import read_flights
from tarmac.sources.results import read_result, write_result
from tarmac.sources.tables import read_table

# Result file names of the six reports, as the publisher loads them.
REPORT_TABLES = {
    "origin": "airline_dep_delay",
    "month": "monthly_avg_delay",
    "weekday": "weekly_dep_delay",
    "airline": "airline_year_delay",
    "year": "airline_year_by_year_delay",
    "route": "avg_flight_delay",
}


def save_report(spark: SparkSession, job: str, result: DataFrame, keys: list[str], table: str) -> DataFrame:
    """Sort and checkpoint ``result``, save it as headerless CSV ``<run>/<table>``, return it.

    The aggregation runs once; the saved part files and the returned rows are in key order.
    """
    out = run_folder(spark, job)
    staged = stage_sorted(result, keys)
    write_result(staged, f"{out}/{table}", keys, presorted=True)
    return staged


def _report_job(spark: SparkSession, sf_dir: str, job: str, report: str, **opts) -> DataFrame:
    flights = read_table(spark, sf_dir, "flights")
    result = R.delay_report(flights, report, ordered=False, **opts)
    return save_report(spark, job, result, R.report_columns(report), REPORT_TABLES[report])


def origin_delay_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean departure delay per airline and origin airport, saved as the origin result."""
    return _report_job(spark, sf_dir, "origin_delay_report", "origin")


def monthly_delay_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean composite delay score per airline and month name, pooled over years."""
    return _report_job(spark, sf_dir, "monthly_delay_report", "month")


def weekday_delay_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean composite delay score per airline and weekday name (the weekly result)."""
    return _report_job(spark, sf_dir, "weekday_delay_report", "weekday")


def airline_delay_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All-years mean composite delay per airline, labelled with its latest year."""
    return _report_job(spark, sf_dir, "airline_delay_report", "airline")


def yearly_delay_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean composite delay score per airline and year."""
    return _report_job(spark, sf_dir, "yearly_delay_report", "year")


def route_delay_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean composite delay score per airline and directed route."""
    return _report_job(spark, sf_dir, "route_delay_report", "route")


def delay_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total composite delay and flight count over the route report's counted rows."""
    return R.delay_totals(read_table(spark, sf_dir, "flights"))


def save_stacked(staged: DataFrame, out: str, reports=R.REPORT_NAMES, presorted: bool = False,
                 header: bool = False) -> dict[str, str]:
    """Save each report of a staged stacked result to ``<out>/<table>`` as CSV, without a header unless asked for.

    With ``presorted`` the stacked rows are already globally sorted by report and keys, so
    each report's rows keep their order across part files and are written without a sort.

    The writes are independent small jobs, so they are submitted together from a few
    threads and run concurrently in the session.
    """
    paths = {r: f"{out}/{REPORT_TABLES[r]}" for r in reports}

    def save(report: str) -> None:
        write_result(R.unstack(staged, report, ordered=False), paths[report], R.report_columns(report),
                     presorted=presorted, header=header)

    with ThreadPoolExecutor(max_workers=len(paths)) as pool:
        list(pool.map(save, reports))
    return paths


def save_all_reports(spark: SparkSession, job: str, stacked: DataFrame) -> DataFrame:
    """Stage a stacked six-report result, save each report to its own CSV folder, return it."""
    out = run_folder(spark, job)
    staged = stage_sorted(stacked, ["report", "airline", "k1", "k2"])
    save_stacked(staged, out, presorted=True)
    return staged


def all_delay_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All six delay reports from one scan, stacked as (report, airline, k1, k2, delay)."""
    flights = read_table(spark, sf_dir, "flights")
    return save_all_reports(spark, "all_delay_reports", R.stacked_reports(flights))


def reports_from_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Run the six reports on the flight files in ``source`` and save each under ``output``, with a header row.

    Returns the saved results read back, stacked as in ``all_delay_reports``.  A result that exists already makes the
    job fail and stays as it was.
    """
    staged = stage_sorted(R.stacked_reports(read_flights(spark, source)), ["report", "airline", "k1", "k2"])
    save_stacked(staged, output, presorted=True, header=True)
    stacked = []
    for report, table in REPORT_TABLES.items():
        saved = read_result(spark, f"{output}/{table}", table, header=True)
        k1, k2 = [*saved.columns[1:-1], None][:2]
        stacked.append(saved.select(F.lit(report).alias("report"), "airline", F.col(k1).alias("k1"),
                                    (F.col(k2) if k2 else F.lit(None).cast("string")).alias("k2"), "delay"))
    return reduce(DataFrame.unionByName, stacked)


def origin_delay_ceiling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Origin delay result with the mean rounded up instead of truncated."""
    flights = read_table(spark, sf_dir, "flights")
    return R.delay_report(flights, "origin", rounding="ceil")


def weekday_delay_declared(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekday result as declared: cancelled by flag, every cause guarded by itself and added."""
    flights = read_table(spark, sf_dir, "flights")
    return R.delay_report(flights, "weekday", cancel_col="cancelled", aligned=True)


def route_delay_flag_cancelled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route result that drops flights by their cancelled flag, not the cancellation code."""
    flights = read_table(spark, sf_dir, "flights")
    return R.delay_report(flights, "route", cancel_col="cancelled")


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same reports over a ``flights`` view, used as test oracles.

# n(x): NA reads as 0, anything else must be an integer.
_N = "CASE WHEN {x} = 'NA' THEN 0 ELSE CAST({x} AS INTEGER) END"
# m(g, x): the shifted guard, x is read unless g is NA.
_M = "CASE WHEN {g} = 'NA' THEN 0 ELSE CAST({x} AS INTEGER) END"
# Java-style trim: characters U+0000..U+0020 at both ends.
_TRIM = r"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

_COMPOSITE = " + ".join([
    _N.format(x="arr_delay"), _N.format(x="dep_delay"), _N.format(x="carrier_delay"),
    _M.format(g="nas_delay", x="weather_delay"), _M.format(g="security_delay", x="nas_delay"),
    _M.format(g="late_aircraft_delay", x="security_delay")])
_DECLARED = " + ".join(_N.format(x=c) for c in (
    "arr_delay", "dep_delay", "carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"))
_DEPARTURE = ("CASE WHEN {t} = 'NA' THEN 0 ELSE CAST({t} AS INTEGER) END").format(t=_TRIM.format(c="dep_delay"))
_MONTHS = "['January','February','March','April','May','June','July','August','September','October','November','December']"
_DAYS = "['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday']"


def _filled(*cols: str) -> str:
    return " AND ".join(f"coalesce({c}, '') <> ''" for c in cols)


def _kept(*cols: str, cancel: str = "cancellation_code") -> str:
    return f"year IS DISTINCT FROM 'Year' AND {cancel} IS DISTINCT FROM '1' AND {_filled(*cols)}"


def _name(col: str, names: str, n: int) -> str:
    v = f"CAST({_TRIM.format(c=col)} AS INTEGER)"
    return f"CASE WHEN {v} BETWEEN 1 AND {n} THEN {names}[{v}] ELSE '' END"


def _report_sql(keys: list[tuple[str, str]], measure: str, where: str, mean: str = "trunc",
                extra: str = "") -> str:
    select = ", ".join(f"{expr} AS {name}" for name, expr in keys)
    if mean == "ceil":
        delay = "CAST(ceil(sum(m)::DOUBLE / count(*)) AS INTEGER)"
    else:
        delay = "CAST(sum(m) // count(*) AS INTEGER)"
    names = ", ".join(name for name, _ in keys)
    return (f"SELECT {names}{extra}, {delay} AS delay FROM (\n"
            f"  SELECT {select}, year AS _year, CAST({measure} AS BIGINT) AS m FROM flights WHERE {where}\n"
            f") GROUP BY {names}")


_ORIGIN_KEYS = [("airline", "airline"), ("origin", _TRIM.format(c="origin"))]
_ORIGIN_WHERE = _kept("year", "day_of_month", "destination")
_WEEKDAY_WHERE_COLS = ("year", "day_of_week", "arr_delay", "dep_delay", "carrier_delay", "weather_delay",
                       "nas_delay", "security_delay", "late_aircraft_delay")

ORIGIN_DELAY_SQL = _report_sql(_ORIGIN_KEYS, _DEPARTURE, _ORIGIN_WHERE)
DELAY_TERMS_SQL = (
    f"SELECT airline, origin, destination, year, month, CAST({_DEPARTURE} AS INTEGER) AS departure,"
    f" CAST({_COMPOSITE} AS INTEGER) AS composite FROM flights WHERE {_kept('year')}")
ORIGIN_DELAY_SUMS_SQL = (
    "SELECT airline, origin, CAST(sum(m) AS BIGINT) AS delay_sum, count(*) AS flights,"
    " CAST(sum(m) // count(*) AS INTEGER) AS delay FROM (\n"
    f"  SELECT airline, {_TRIM.format(c='origin')} AS origin, CAST({_DEPARTURE} AS BIGINT) AS m"
    f" FROM flights WHERE {_ORIGIN_WHERE}\n) GROUP BY airline, origin")
ORIGIN_DELAY_CEILING_SQL = _report_sql(_ORIGIN_KEYS, _DEPARTURE, _ORIGIN_WHERE, mean="ceil")
MONTHLY_DELAY_SQL = _report_sql([("airline", "airline"), ("month", _name("month", _MONTHS, 12))], _COMPOSITE,
                                _kept("year", "day_of_month", "destination"))
WEEKDAY_DELAY_SQL = _report_sql([("airline", "airline"), ("week", _name("day_of_week", _DAYS, 7))], _COMPOSITE,
                                _kept(*_WEEKDAY_WHERE_COLS))
WEEKDAY_DELAY_DECLARED_SQL = _report_sql([("airline", "airline"), ("week", _name("day_of_week", _DAYS, 7))],
                                         _DECLARED, _kept(*_WEEKDAY_WHERE_COLS, cancel="cancelled"))
AIRLINE_DELAY_SQL = (
    "SELECT airline, max(_year) AS year, CAST(sum(m) // count(*) AS INTEGER) AS delay FROM (\n"
    f"  SELECT {_TRIM.format(c='airline')} AS airline, {_TRIM.format(c='year')} AS _year,"
    f" CAST({_COMPOSITE} AS BIGINT) AS m FROM flights WHERE {_kept('year')}\n"
    ") GROUP BY airline")
YEARLY_DELAY_SQL = _report_sql([("airline", _TRIM.format(c="airline")), ("year", _TRIM.format(c="year"))],
                               _COMPOSITE, _kept("year"))
_ROUTE_KEYS = [("airline", "airline"), ("origin", "origin"), ("destination", "destination")]
_ROUTE_COLS = ("year", "day_of_month", "airline", "origin", "destination")
ROUTE_DELAY_SQL = _report_sql(_ROUTE_KEYS, _COMPOSITE, _kept(*_ROUTE_COLS))
ROUTE_DELAY_FLAG_CANCELLED_SQL = _report_sql(_ROUTE_KEYS, _COMPOSITE, _kept(*_ROUTE_COLS, cancel="cancelled"))
DELAY_TOTALS_SQL = (
    f"SELECT CAST(coalesce(sum(CAST({_COMPOSITE} AS BIGINT)), 0) AS BIGINT) AS total_delay,"
    f" CAST(count(*) AS BIGINT) AS total_flights FROM flights WHERE {_kept(*_ROUTE_COLS)}")
ALL_DELAY_REPORTS_SQL = "\nUNION ALL\n".join([
    f"SELECT 'origin' AS report, airline, origin AS k1, NULL::VARCHAR AS k2, delay FROM ({ORIGIN_DELAY_SQL})",
    f"SELECT 'month', airline, month, NULL, delay FROM ({MONTHLY_DELAY_SQL})",
    f"SELECT 'weekday', airline, week, NULL, delay FROM ({WEEKDAY_DELAY_SQL})",
    f"SELECT 'airline', airline, year, NULL, delay FROM ({AIRLINE_DELAY_SQL})",
    f"SELECT 'year', airline, year, NULL, delay FROM ({YEARLY_DELAY_SQL})",
    f"SELECT 'route', airline, origin, destination, delay FROM ({ROUTE_DELAY_SQL})",
])
