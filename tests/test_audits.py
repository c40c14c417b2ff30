"""Audits and named results, worked out by hand for the small invented flight file."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame, functions as F

from tarmac.operators import audits
from tarmac.sources.flights import read_flights

from edge_cases import EDGE_LINES, write_lines


@pytest.fixture()
def flights(spark, tmp_dir):
    return read_flights(spark, write_lines(tmp_dir, EDGE_LINES))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_every_row_is_header_incomplete_cancelled_or_kept(flights):
    assert rows(audits.valid_row_counts(flights)) == [
        ("origin", 11, 2, 1, 1, 7), ("month", 11, 2, 1, 1, 7), ("weekday", 11, 2, 1, 1, 7),
        ("year", 11, 2, 0, 1, 8), ("route", 11, 2, 1, 1, 7)]


def test_cancellation_code_misses_flagged_flights(flights):
    assert rows(audits.cancellation_audit(flights)) == [("XA", 4, 1, 2, 1), ("XB", 2, 0, 0, 0), ("XC", 3, 0, 0, 0)]


def test_delay_terms(flights):
    got = [(r.airline, r.departure, r.composite) for r in audits.delay_terms(flights).collect()]
    assert got == [("XA", 10, 40), ("XA", 1, 3), ("XA", 0, 0), ("XB", -3, -4), ("XB", -4, -3), ("XC", 5, 11),
                   ("XC", 2, 8), ("XC", 30, 60)]


def test_repeated_records_count_once_as_distinct(flights):
    repeated = flights.unionByName(flights.where("airline = 'XB'"))
    got = {r.airline: (r.total_rows, r.distinct_rows, r.extra_copies)
           for r in audits.repeated_record_audit(repeated).collect()}
    assert (got["XA"], got["XB"], got["XC"]) == ((4, 4, 0), (4, 2, 2), (3, 3, 0))


def test_repeated_records_are_found_without_shuffling_whole_rows(flights):
    """Null and empty fields differ, as do fields with the same text parted elsewhere."""
    row = flights.where("airline = 'XB'").limit(1)
    changes = [{"origin": None}, {"origin": ""}, {"origin": "AB", "destination": "C"}, {"origin": "A", "destination": "BC"}]
    rows_of_one = reduce(DataFrame.unionByName, [row.withColumns({k: F.lit(v).cast("string") for k, v in c.items()})
                                                 for c in [*changes, changes[0]]])
    found = audits.repeated_record_audit(rows_of_one)
    assert rows(found) == [("XB", 5, 4, 1)]
    plan = audits.repeated_record_audit(flights)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
