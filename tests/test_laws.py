"""Laws the delay results obey, checked on the sf0.01 flights and on shuffled copies."""

from collections import Counter

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tarmac.functions import trim_key
from tarmac.operators import reports as R
from tarmac.sources.tables import read_table


@pytest.fixture(scope="module")
def flights(spark, data_dir):
    df = read_table(spark, f"{data_dir}/sf0.01", "flights").cache()
    yield df
    df.unpersist()


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_results_ignore_row_order_and_partitioning(flights):
    base = bag(R.stacked_reports(flights))
    shuffled = flights.withColumn("_k", F.rand(11)).orderBy("_k").drop("_k").repartition(5)
    assert bag(R.stacked_reports(shuffled)) == base


def test_airline_report_equals_year_report_on_one_year(flights):
    one_year = flights.filter(trim_key("year") == "2005")
    airline = bag(R.delay_report(one_year, "airline"))
    year = bag(R.delay_report(one_year, "year"))
    assert airline == year and airline


def test_totals_count_the_route_rows(flights):
    totals = R.delay_totals(flights).first()
    partials = R.partial_delays(flights, ("route",)).agg(F.sum("flights"), F.sum("delay_sum")).first()
    assert (totals.total_flights, totals.total_delay) == (partials[0], partials[1])


def test_ceiling_differs_from_truncation_by_at_most_one(flights):
    trunc = {(r.airline, r.origin): r.delay for r in R.delay_report(flights, "origin").collect()}
    ceil = {(r.airline, r.origin): r.delay for r in R.delay_report(flights, "origin", rounding="ceil").collect()}
    assert trunc.keys() == ceil.keys()
    assert all(ceil[k] - trunc[k] in (0, 1) for k in trunc)


def test_each_mean_lies_within_its_group(flights):
    from tarmac.functions import departure_measure
    from tarmac.operators.cleaning import counted
    rows = flights.filter(counted(["year", "day_of_month", "destination"]))
    bounds = {(r.airline, r.origin): (r.lo, r.hi) for r in rows.groupBy("airline", trim_key("origin").alias("origin"))
              .agg(F.min(departure_measure()).alias("lo"), F.max(departure_measure()).alias("hi")).collect()}
    for r in R.delay_report(flights, "origin").collect():
        lo, hi = bounds[(r.airline, r.origin)]
        assert lo <= r.delay <= hi


_delay = st.one_of(st.just("NA"), st.integers(-60, 600).map(str))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["XA", "XB", " XA", ""]), st.sampled_from(["AAA", "BBB", "AAA "]),
                          _delay, _delay, st.sampled_from(["", "1", "B"])), min_size=1, max_size=25))
def test_origin_report_matches_a_direct_computation(spark, rows):
    # Made-up flights: airline, origin, arrival and departure delay, cancellation code.
    data = [("2007", "1", "1", "1", a, o, arr, dep, "DDD", code) for a, o, arr, dep, code in rows]
    df = spark.createDataFrame(data, ["year", "month", "day_of_month", "day_of_week", "airline", "origin",
                                      "arr_delay", "dep_delay", "destination", "cancellation_code"])
    want = {}
    for a, o, _, dep, code in rows:
        if code == "1":
            continue
        want.setdefault((a, o.strip()), []).append(0 if dep == "NA" else int(dep))
    expected = {k: int(sum(v) / len(v)) for k, v in want.items()}
    got = {(r.airline, r.origin): r.delay for r in R.delay_report(df, "origin").collect()}
    assert got == expected
