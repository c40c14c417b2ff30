"""Approximate statistics within their stated bounds, and the linear fit against numpy."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tarmac.functions import departure_measure
from tarmac.operators import model, stats
from tarmac.operators.cleaning import counted
from tarmac.sources.tables import read_table


@pytest.fixture(scope="module")
def flights(spark, data_dir):
    df = read_table(spark, f"{data_dir}/sf0.01", "flights").cache()
    yield df
    df.unpersist()


def test_quantiles_within_one_percent_rank(flights):
    rows = (flights.filter(counted(["year", "day_of_month", "destination"]))
            .select("airline", departure_measure().alias("m")).collect())
    groups = defaultdict(list)
    for r in rows:
        groups[r.airline].append(r.m)
    got = {r.airline: r for r in stats.approx_delay_quantiles(flights).collect()}
    assert set(got) == set(groups)
    for airline, values in groups.items():
        values.sort()
        n = len(values)
        assert got[airline].flights == n
        for q, field in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            v = got[airline][field]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_distinct_routes_within_five_percent(flights):
    rows = (flights.filter(counted(["year", "day_of_month", "airline", "origin", "destination"]))
            .select("airline", "origin", "destination").collect())
    exact, count = defaultdict(set), defaultdict(int)
    for r in rows:
        exact[r.airline].add((r.origin, r.destination))
        count[r.airline] += 1
    for r in stats.approx_distinct_routes(flights).collect():
        e = len(exact[r.airline])
        assert r.flights == count[r.airline]
        assert abs(r.routes - e) <= math.ceil(0.05 * e)


def test_fit_matches_numpy(spark):
    rows = [("A", "10", "12"), ("A", "20", "25"), ("A", "-5", "-9"), ("A", " 7", "8 "), ("A", "NA", "3"),
            ("B", "4", "1"), ("B", "4", "3"), ("C", "1", "")]
    cols = ["airline", "dep_delay", "arr_delay"]
    df = spark.createDataFrame([r + ("2007", "") for r in rows], cols + ["year", "cancellation_code"])
    got = {r.airline: r for r in stats.arrival_delay_fit(df).collect()}
    slope, intercept = np.polyfit([10, 20, -5, 7], [12, 25, -9, 8], 1)
    assert got["A"].flights == 4
    assert got["A"].slope == pytest.approx(slope) and got["A"].intercept == pytest.approx(intercept)
    assert got["B"].slope is None and got["B"].intercept == pytest.approx(2.0)
    assert "C" not in got


def test_model_beats_the_mean_on_held_out_flights(spark):
    # Made-up flights whose delay depends on airline and month, with some noise.
    rng = np.random.default_rng(7)
    rows = []
    for year in ("2006", "2007", "2008"):
        for i in range(1500):
            airline = ["AA", "BB", "CC"][i % 3]
            month = str(1 + i % 12)
            base = {"AA": 5, "BB": 25, "CC": -3}[airline] + (10 if month in ("12", "1") else 0)
            dep = int(base + rng.normal(0, 3))
            rows.append((year, month, "1", "1", airline, str(dep), "OOO", "DDD", "", str(i)))
    df = spark.createDataFrame(rows, ["year", "month", "day_of_month", "day_of_week", "airline", "dep_delay",
                                      "origin", "destination", "cancellation_code", "flight_num"])
    examples = model.delay_examples(df)
    train, test = model.split_by_latest_year(examples)
    scored = model.score_flights(model.fit_delay_model(train), test).collect()
    assert len(scored) == 1500
    mean = np.mean([r.departure for r in train.collect()])
    model_err = np.mean([abs(r.departure - r.predicted) for r in scored])
    base_err = np.mean([abs(r.departure - mean) for r in scored])
    assert model_err < 0.5 * base_err
