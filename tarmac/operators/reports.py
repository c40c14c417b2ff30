"""The delay reports: one aggregation driven by a table of job definitions.

Six reports average a per-flight measure over different keys and row tests:

========  =====================================  ============================  ===========
report    keys                                   rows must have                measure
========  =====================================  ============================  ===========
origin    airline, trimmed origin                year, day_of_month, dest.     departure
month     airline, month name                    year, day_of_month, dest.     composite
weekday   airline, weekday name                  year, day_of_week, 7 delays   composite
airline   trimmed airline (+ latest year label)  year                          composite
year      trimmed airline, trimmed year          year                          composite
route     airline, origin, destination           year, day_of_month, 3 keys    composite
========  =====================================  ============================  ===========

Header rows and rows whose cancellation code is ``1`` are dropped by every report.  The mean
is the 64-bit sum divided by the row count, truncated toward zero (``-7/2 = -3``).

Every report is computed from *partial* aggregates ``(delay_sum, flights, label)`` per key.
Partials merge by addition (and ``max`` for the label), so the same code serves a one-shot
batch, a file-by-file upsert and a streaming micro-batch merge.  When several reports are
requested together the flights are scanned once: each row is expanded into one entry per
report it counts for, and a single hash aggregation (with map-side partial aggregation, so
hot keys are combined before the shuffle) produces all of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, functions as F

from tarmac.functions import composite_delay, departure_measure, month_name, trim_key, weekday_name
from tarmac.operators.cleaning import counted

WEEKDAY_REQUIRED = ("year", "day_of_week", "arr_delay", "dep_delay", "carrier_delay", "weather_delay",
                    "nas_delay", "security_delay", "late_aircraft_delay")


@dataclass(frozen=True)
class ReportSpec:
    """How one delay report selects rows, keys its groups and measures a flight."""

    name: str
    columns: tuple[str, ...]                 # output key column names, airline first
    required: tuple[str, ...]                # fields that must be non-empty
    airline: Callable[[], Column]
    k1: Callable[[], Column] | None          # second key (None when the key is a label)
    k2: Callable[[], Column] | None
    measure: str                             # "departure" or "composite"
    rollup: bool = False                     # regroup by airline alone, k1 becoming max(k1)


def report_specs(cancel_col: str = "cancellation_code", aligned: bool = False) -> dict[str, ReportSpec]:
    """Definitions of the six reports.

    ``cancel_col`` picks the field tested for ``1`` (the published jobs test the cancellation
    code); ``aligned`` switches the composite measure to its declared form.
    """
    measure = "declared" if aligned else "composite"
    def raw(c):
        return lambda: F.col(c)

    def trimmed(c):
        return lambda: trim_key(c)

    specs = [
        ReportSpec("origin", ("airline", "origin"), ("year", "day_of_month", "destination"),
                   raw("airline"), trimmed("origin"), None, "departure"),
        ReportSpec("month", ("airline", "month"), ("year", "day_of_month", "destination"),
                   raw("airline"), lambda: month_name("month"), None, measure),
        ReportSpec("weekday", ("airline", "week"), WEEKDAY_REQUIRED,
                   raw("airline"), lambda: weekday_name("day_of_week"), None, measure),
        ReportSpec("airline", ("airline", "year"), ("year",),
                   trimmed("airline"), trimmed("year"), None, measure, rollup=True),
        ReportSpec("year", ("airline", "year"), ("year",),
                   trimmed("airline"), trimmed("year"), None, measure),
        ReportSpec("route", ("airline", "origin", "destination"),
                   ("year", "day_of_month", "airline", "origin", "destination"),
                   raw("airline"), raw("origin"), raw("destination"), measure),
    ]
    return {s.name: s for s in specs}


REPORT_NAMES = ("origin", "month", "weekday", "airline", "year", "route")

_PARTIAL_KEYS = ["report", "airline", "k1", "k2"]


def delay_sums(flights: DataFrame, reports=REPORT_NAMES, cancel_col: str = "cancellation_code",
               aligned: bool = False) -> DataFrame:
    """Per-key sums ``(report, airline, k1, k2, delay_sum, flights)`` by one aggregation; also works on a stream.

    One projection computes, once per flight, each report's row test, its keys and the
    measures (a measure only where some report counts the row, so a value that no report
    reads can never fail the job).  Each flight is then expanded into one entry per report
    that counts it, and a single aggregation of fixed-width sums and counts (a hash
    aggregation with map-side partial aggregation) produces every report.  The airline
    report is keyed by (airline, year) like the year report, so beside that one it has no rows
    of its own here; ``rolled_up`` adds and regroups them.
    """
    specs = report_specs(cancel_col, aligned)
    chosen = [specs[r] for r in reports if not (r == "airline" and "year" in reports)]
    tests = {s.name: counted(list(s.required), cancel_col) for s in chosen}
    cols = [tests[s.name].alias(f"_ok_{s.name}") for s in chosen]
    for kind in sorted({s.measure for s in chosen}):
        users = [F.col(f"_ok_{s.name}") for s in chosen if s.measure == kind]
        any_user = users[0]
        for u in users[1:]:
            any_user = any_user | u
        cols.append(F.when(any_user, _measure(kind)).alias(f"_m_{kind}"))
    for s in chosen:
        ok = F.col(f"_ok_{s.name}")
        cols.append(F.when(ok, s.airline()).alias(f"_a_{s.name}"))
        cols.append(F.when(ok, s.k1()).alias(f"_k1_{s.name}") if s.k1 else F.lit(None).cast("string").alias(f"_k1_{s.name}"))
        cols.append(F.when(ok, s.k2()).alias(f"_k2_{s.name}") if s.k2 else F.lit(None).cast("string").alias(f"_k2_{s.name}"))
    prepared = flights.filter(reduce(lambda a, b: a | b, tests.values())).select(*cols)
    entries = [F.when(F.col(f"_ok_{s.name}"), F.struct(
        F.lit(s.name).alias("report"), F.col(f"_a_{s.name}").alias("airline"),
        F.col(f"_k1_{s.name}").alias("k1"), F.col(f"_k2_{s.name}").alias("k2"),
        F.col(f"_m_{s.measure}").alias("m"))) for s in chosen]
    if len(entries) == 1:
        rows = prepared.select(entries[0].alias("e")).select("e.*")
    else:
        rows = prepared.select(F.explode(F.array(*entries)).alias("e")).filter(F.col("e").isNotNull()).select("e.*")
    return (rows.groupBy(*_PARTIAL_KEYS)
            .agg(F.sum("m").cast("bigint").alias("delay_sum"), F.count(F.lit(1)).alias("flights")))


def rolled_up(sums: DataFrame, reports=REPORT_NAMES) -> DataFrame:
    """Partial aggregates ``(report, airline, k1, k2, delay_sum, flights, label)`` from per-key sums.

    The airline report is regrouped by airline here, on few rows, where its latest-year label (a text
    ``max``) is cheap.
    """
    specs = report_specs()
    rolled = [r for r in reports if specs[r].rollup]
    if not rolled:
        return sums.withColumn("label", F.lit(None).cast("string"))
    if "year" in reports:
        both = F.when(F.col("report") == "year", F.array(F.lit("year"), F.lit("airline"))).otherwise(F.array("report"))
        sums = sums.withColumn("report", F.explode(both))
    # One more aggregation, over the per-key sums (bounded by the number of keys, not of
    # flights): rolled reports lose their k1 key and keep its greatest value as the label;
    # the other reports pass through unchanged.  Selecting the rolled rows with a filter
    # instead would be pushed below the first aggregation and scan the flights twice.
    is_rolled = F.col("report").isin(rolled)
    return (sums.groupBy("report", "airline", F.when(~is_rolled, F.col("k1")).alias("k1"), "k2")
            .agg(F.sum("delay_sum").cast("bigint").alias("delay_sum"),
                 F.sum("flights").cast("bigint").alias("flights"),
                 F.max(F.when(is_rolled, F.col("k1"))).alias("label")))


def partial_delays(flights: DataFrame, reports=REPORT_NAMES, cancel_col: str = "cancellation_code",
                   aligned: bool = False) -> DataFrame:
    """Partial aggregates of ``reports`` over ``flights``, which add up across disjoint sets of flights."""
    return rolled_up(delay_sums(flights, reports, cancel_col, aligned), reports)


def _measure(kind: str) -> Column:
    if kind == "departure":
        return departure_measure("dep_delay").cast("bigint")
    return composite_delay(aligned=(kind == "declared"))


def merge_partials(*partials: DataFrame) -> DataFrame:
    """Combine partial aggregates of disjoint row sets (sums add, labels take the max)."""
    union = partials[0]
    for p in partials[1:]:
        union = union.unionByName(p)
    return (union.groupBy(*_PARTIAL_KEYS)
            .agg(F.sum("delay_sum").cast("bigint").alias("delay_sum"),
                 F.sum("flights").cast("bigint").alias("flights"),
                 F.max("label").alias("label")))


def _div(t: Column, n: Column) -> Column:
    """64-bit integral division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", t.cast("bigint"), n.cast("bigint"))


def truncated_mean(total: Column | str, count: Column | str) -> Column:
    """64-bit sum over count, truncated toward zero (``-7/2 = -3``), as int."""
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    return _div(t, n).cast("int")


def ceiling_mean(total: Column | str, count: Column | str) -> Column:
    """Smallest integer not below sum / count (the rounding the origin job declares)."""
    t = (F.col(total) if isinstance(total, str) else total).cast("bigint")
    n = (F.col(count) if isinstance(count, str) else count).cast("bigint")
    q = _div(t, n)  # truncation already rounds negative means up
    return (q + F.when(t - q * n > 0, F.lit(1)).otherwise(F.lit(0))).cast("int")


def finish_delays(partials: DataFrame, rounding: str = "truncate") -> DataFrame:
    """Stacked results ``(report, airline, k1, k2, delay)`` from partial aggregates."""
    mean = ceiling_mean("delay_sum", "flights") if rounding == "ceil" else truncated_mean("delay_sum", "flights")
    return partials.select(
        "report", "airline",
        F.when(F.col("report") == "airline", F.col("label")).otherwise(F.col("k1")).alias("k1"),
        "k2", mean.alias("delay"))


def stacked_reports(flights: DataFrame, reports=REPORT_NAMES, cancel_col: str = "cancellation_code",
                    aligned: bool = False, rounding: str = "truncate") -> DataFrame:
    """All requested reports in one scan, stacked as ``(report, airline, k1, k2, delay)``."""
    return finish_delays(partial_delays(flights, reports, cancel_col, aligned), rounding)


def project_keys(flights: DataFrame, report: str, cancel_col: str = "cancellation_code",
                 aligned: bool = False) -> DataFrame:
    """The rows one report counts, projected to its key columns and its per-flight ``measure``."""
    spec = report_specs(cancel_col, aligned)[report]
    keys = [spec.airline().alias("airline")]
    for fn, name in zip((spec.k1, spec.k2), spec.columns[1:]):
        if fn is not None:
            keys.append(fn().alias(name))
    return flights.filter(counted(list(spec.required), cancel_col)).select(*keys, _measure(spec.measure).alias("measure"))


def order_result(result: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """A result in key order (byte order of the text keys), airline first."""
    return result.orderBy(*(keys or [c for c in result.columns if c != "delay"]))


def report_columns(report: str) -> list[str]:
    """Key column names of one report, airline first."""
    return list(report_specs()[report].columns)


def unstack(stacked: DataFrame, report: str, ordered: bool = True) -> DataFrame:
    """Select one report from a stacked result, with its own column names (in key order)."""
    spec = report_specs()[report]
    cols = [F.col("airline")] + [F.col(k).alias(name) for k, name in zip(("k1", "k2"), spec.columns[1:])]
    out = stacked.filter(F.col("report") == report).select(*cols, "delay")
    return out.orderBy(*spec.columns) if ordered else out


def delay_report(flights: DataFrame, report: str, cancel_col: str = "cancellation_code",
                 aligned: bool = False, rounding: str = "truncate", ordered: bool = True) -> DataFrame:
    """One report with its own columns (e.g. ``airline, origin, delay``), ordered by its keys."""
    return unstack(stacked_reports(flights, (report,), cancel_col, aligned, rounding), report, ordered)


def delay_by_origin(flights: DataFrame, rounding: str = "truncate") -> DataFrame:
    """Mean departure delay per airline and (trimmed) origin airport."""
    return delay_report(flights, "origin", rounding=rounding)


def delay_by_month(flights: DataFrame) -> DataFrame:
    """Mean composite delay score per airline and month name, pooled over years."""
    return delay_report(flights, "month")


def delay_by_weekday(flights: DataFrame, cancel_col: str = "cancellation_code", aligned: bool = False) -> DataFrame:
    """Mean composite delay score per airline and weekday name."""
    return delay_report(flights, "weekday", cancel_col=cancel_col, aligned=aligned)


def delay_by_airline(flights: DataFrame) -> DataFrame:
    """All-years mean composite delay per trimmed airline, labelled with its latest year."""
    return delay_report(flights, "airline")


def delay_by_year(flights: DataFrame) -> DataFrame:
    """Mean composite delay score per trimmed airline and trimmed year."""
    return delay_report(flights, "year")


def delay_by_route(flights: DataFrame, cancel_col: str = "cancellation_code") -> DataFrame:
    """Mean composite delay score per airline and directed route, keyed as stored."""
    return delay_report(flights, "route", cancel_col=cancel_col)


def delay_totals(flights: DataFrame) -> DataFrame:
    """Total composite delay and flight count over the route report's counted rows."""
    spec = report_specs()["route"]
    return (flights.filter(counted(list(spec.required)))
            .agg(F.coalesce(F.sum(composite_delay()), F.lit(0)).cast("bigint").alias("total_delay"),
                 F.count(F.lit(1)).cast("bigint").alias("total_flights")))
