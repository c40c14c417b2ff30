"""Hand-worked cases (made up) for rotations, connections, unusual days, lookups without an origin, and empty tables."""

import datetime as dt
import random

import numpy as np
import pytest

from tarmac.operators import schedules
from tarmac.plans import audits
from tarmac.schema import FLIGHT_FIELDS

SCHEMA = ", ".join(f"{c} string" for c in FLIGHT_FIELDS)
USUAL = dict.fromkeys(FLIGHT_FIELDS, "") | {
    "year": "2008", "month": "1", "day_of_month": "1", "day_of_week": "2", "airline": "XA", "tail_num": "N1", "cancelled": "0",
    "diverted": "0", "arr_delay": "0", "dep_delay": "0", "origin": "AAA", "destination": "BBB", "late_aircraft_delay": "NA"}


@pytest.fixture(scope="module")
def flights(spark):
    return lambda *rows: spark.createDataFrame([tuple((USUAL | r).values()) for r in rows], SCHEMA)


def leg(way, leaves, lands="", arrival="0", departure="0", **more):
    return {"origin": way[:3], "destination": way[3:], "crs_dep_time": leaves, "crs_arr_time": lands, "arr_delay": arrival,
            "dep_delay": departure} | more


def test_rotations(flights):
    day = [leg("AAABBB", "600", arrival="20"), leg("BBBCCC", "900", arrival="15", departure="16"), leg("CCCAAA", " 1200 ", departure="3"),
           leg("DDDAAA", "1500", arrival="90"), leg("AAABBB", "1700", cancelled="1"), leg("AAABBB", "NA"), leg("AAABBB", "1900"),
           leg("AAACCC", "1900"), leg("AAABBB", "500", tail_num="0")]
    got = sorted(tuple(r)[2:] for r in schedules.aircraft_rotations(flights(*day, day[0], day[0])).collect())
    assert got == [(600, "AAA", "AAA", 3, 2, 1), (1500, "DDD", "AAA", 1, 0, 0)]


def test_connections(flights):
    rows = [leg("AAABBB", "2200", "2330", arrival="10"),
            *(leg("BBBCCC", t, "300", departure=d, day_of_month="2") for t, d in [("0", "0"), ("0", "15"), ("230", "NA"), ("231", "0")]),
            leg("BBBAAA", "100", "300", day_of_month="2"), leg("BBBCCC", "100", "300", day_of_month="2", airline="XB"),
            leg("BBBCCC", "1261", "300", day_of_month="2"), leg("BBBCCC", "100", "NA", day_of_month="2"),
            leg("AAABBB", "NA", "2330"), leg("AAABBB", "2200", "2330", month="13")]
    got = [tuple(r) for r in schedules.timed_connections(flights(*rows, rows[0], rows[1])).collect()]
    assert got == [("XA", "BBB", 3, 2, 2 / 3)]


def test_counts_from_equal_brute_force():
    rng = np.random.default_rng(4)
    values, (a, b), least = rng.integers(-9, 9, 200), rng.integers(0, 201, (2, 500)), rng.integers(-12, 12, 500)
    first, last = np.minimum(a, b), np.maximum(a, b)
    expected = [int((values[i:j] >= t).sum()) for i, j, t in zip(first, last, least, strict=True)]
    assert schedules.counts_from(values, first, last, least).tolist() == expected


def test_connections_of_a_dense_timetable(spark, flights):
    """Made up: two airports with flights each minute around midnight, to each other and to a third; counted, not listed."""
    rng = random.Random(2)
    rows = [leg(rng.choice(["AAABBB", "BBBAAA", "CCCAAA", "BBBCCC", "AAACCC"]), f"{h}{m:02}", f"{(h + 1) % 24}{m:02}",
                rng.choice(["NA", "-5", "0", "40", "90"]), rng.choice(["NA", "0", "30"]), day_of_month=str(d), flight_num=str(n))
            for d in (1, 2) for h in (0, 1, 21, 22, 23) for m in range(60) for n in range(2)]
    flown = [((int(r["day_of_month"]) * 24 + int(r["crs_dep_time"][:-2])) * 60 + int(r["crs_dep_time"][-2:]), r) for r in rows]
    expected = {}
    for start, one in flown:
        for leaves, two in flown:
            if one["destination"] == two["origin"] and two["destination"] != one["origin"] and 30 <= leaves - start - 60 <= 180:
                delays = one["arr_delay"], two["dep_delay"]
                made = "NA" not in delays and leaves - start - 60 - int(delays[0]) + int(delays[1]) >= 30
                total = expected.setdefault(two["origin"], [0, 0])
                total[0], total[1] = total[0] + 1, total[1] + (not made)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = schedules.timed_connections(flights(*rows))
        assert {r.airport: [r.connections, r.missed] for r in found.collect()} == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_unusual_days(flights):
    days = [{"day_of_month": str(d), "dep_delay": str(d % 3)} for d in range(1, 31)]
    late = [{"day_of_month": "15", "dep_delay": "30"}, {"day_of_month": "10", "dep_delay": "90"}]
    got = [tuple(r) for r in schedules.unusual_days(flights(*days, *late)).collect()]
    assert got == [("AAA", dt.date(2008, 1, 15), 2, 15, 1.0, 1.0)]


def test_no_flights(spark, flights, tmp_dir):
    for rows in (flights().limit(0), flights({})):
        path = f"{tmp_dir}/{rows.count()}"
        rows.write.parquet(f"{path}/flights.parquet")
        scores = audits.predict_departure_delay(spark, path)
        assert scores.count() == 0 and scores.columns[-1] == "predicted"
    for job in (schedules.aircraft_rotations, schedules.timed_connections, schedules.unusual_days):
        assert job(flights().limit(0)).count() == 0
