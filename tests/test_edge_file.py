import pytest
from pyspark.errors import PySparkException

from tarmac.operators import reports as R
from tarmac.sources.flights import read_flights
from edge_cases import EDGE_LINES, EXPECTED, FLIGHT_1, write_lines, with_field


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def edge_flights(spark, tmp_dir):
    return read_flights(spark, write_lines(tmp_dir, EDGE_LINES))


@pytest.mark.parametrize("report", list(EXPECTED))
def test_each_report_matches_hand_worked_rows(edge_flights, report):
    assert rows(R.delay_report(edge_flights, report)) == EXPECTED[report]


def test_all_reports_in_one_scan_equal_the_single_reports(edge_flights):
    stacked = R.stacked_reports(edge_flights).collect()
    for report, expected in EXPECTED.items():
        got = sorted((r.airline, r.k1, r.k2, r.delay) for r in stacked if r.report == report)
        want = sorted(tuple(e[:2]) + ((e[2],) if len(e) == 4 else (None,)) + (e[-1],) for e in expected)
        assert got == want


def test_totals_count_the_route_rows(edge_flights):
    assert rows(R.delay_totals(edge_flights)) == [(55, 7)]


def test_reader_keeps_na_and_empty_apart_and_skips_blank_lines(edge_flights):
    got = edge_flights.collect()
    assert len(got) == len(EDGE_LINES) - 1
    assert got[2].tail_num == "N,2"
    assert got[9].late_aircraft_delay == ""
    assert got[2].carrier_delay == "NA"


def _run(spark, tmp_dir, line, report):
    flights = read_flights(spark, write_lines(tmp_dir, [FLIGHT_1, line]))
    return R.delay_report(flights, report).collect()


@pytest.mark.parametrize("report", ["origin", "month", "weekday", "airline", "year", "route"])
def test_decimal_delay_fails_every_job(spark, tmp_dir, report):
    with pytest.raises(PySparkException):
        _run(spark, tmp_dir, with_field(FLIGHT_1, 15, "5.0"), report)


@pytest.mark.parametrize("report", ["origin", "month", "airline", "year", "route"])
def test_empty_departure_delay_fails_jobs_that_read_it(spark, tmp_dir, report):
    with pytest.raises(PySparkException):
        _run(spark, tmp_dir, with_field(FLIGHT_1, 15, ""), report)


def test_empty_departure_delay_is_dropped_by_the_weekday_job(spark, tmp_dir):
    assert [tuple(r) for r in _run(spark, tmp_dir, with_field(FLIGHT_1, 15, ""), "weekday")] == [("XA", "Monday", 40)]


@pytest.mark.parametrize("report", ["month", "weekday", "airline", "year", "route"])
def test_shifted_guard_reads_an_na_weather_delay_and_fails(spark, tmp_dir, report):
    with pytest.raises(PySparkException):
        _run(spark, tmp_dir, with_field(FLIGHT_1, 25, "NA"), report)


def test_shifted_guard_does_not_touch_the_origin_job(spark, tmp_dir):
    assert len(_run(spark, tmp_dir, with_field(FLIGHT_1, 25, "NA"), "origin")) == 1


def test_empty_month_fails_only_the_month_job(spark, tmp_dir):
    line = with_field(FLIGHT_1, 1, "")
    with pytest.raises(PySparkException):
        _run(spark, tmp_dir, line, "month")
    for report in ["origin", "weekday", "airline", "year", "route"]:
        assert _run(spark, tmp_dir, line, report)


def test_strict_reader_fails_on_a_cut_row(spark, tmp_dir):
    cut = ",".join(FLIGHT_1.split(",")[:20])
    path = write_lines(tmp_dir, [FLIGHT_1, cut])
    assert read_flights(spark, path).count() == 2
    with pytest.raises(PySparkException):
        read_flights(spark, path, strict=True).collect()


def test_declared_variants_differ_as_documented(edge_flights):
    ceil = dict(((r.airline, r.origin), r.delay) for r in R.delay_report(edge_flights, "origin", rounding="ceil").collect())
    # XB departures -3 and -4 average -3.5: truncation and ceiling both give -3.
    assert ceil[("XB", "BBB")] == -3
    # XA departures 10, 1, 0 average 11/3: ceiling gives 4 where truncation gives 3.
    assert ceil[("XA", "AAA")] == 4
    declared = rows(R.delay_report(edge_flights, "weekday", cancel_col="cancelled", aligned=True))
    # Flight 1 scores 50 with all five causes, flight 2 scores 3; flights 3 and 4 are dropped by their flag.
    assert ("XA", "Monday", 26) in declared and not any(r[1] == "Friday" for r in declared)


def test_projected_keys_and_measures(edge_flights):
    rows = [tuple(r) for r in R.project_keys(edge_flights, "origin").collect()]
    assert ("XA", "AAA", 10) in rows and len(rows) == 7
    assert R.project_keys(edge_flights, "airline").columns == ["airline", "year", "measure"]
    ordered = R.order_result(R.delay_report(edge_flights, "route", ordered=False)).collect()
    assert [tuple(r) for r in ordered] == EXPECTED["route"]


def test_row_filters_one_at_a_time(edge_flights):
    from tarmac.operators.cleaning import drop_cancelled, drop_headers, require_fields
    no_headers = drop_headers(edge_flights)
    assert no_headers.count() == 9
    assert require_fields(no_headers, ["destination"]).count() == 8
    assert drop_cancelled(no_headers).count() == 8
    assert drop_cancelled(no_headers, cancel_col="cancelled").count() == 7
