"""Splitting and judging raw landed lines.  Every line below is made up for the test."""

import datetime as dt

import pytest

from tarmac.operators import landing
from tarmac.schema import FLIGHT_FIELDS

GOOD = "2007,1,1,1,1000,1000,1200,1200,XA,1,N1,120,120,100,5,3,AAA,BBB,500,5,10,0,,0,NA,NA,NA,NA,NA"


def lines_df(spark, values, name="f1.csv"):
    ts = dt.datetime(2008, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(name, i + 1, ts, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no long, landed_at timestamp, value string")


def parsed(spark, values):
    return landing.parse_flight_lines(lines_df(spark, values)).orderBy("line_no").collect()


def test_plain_line_splits_into_29_fields(spark):
    row = parsed(spark, [GOOD])[0]
    assert [row[f] for f in FLIGHT_FIELDS] == GOOD.split(",")


def test_quoted_fields(spark):
    values = [
        GOOD.replace(",N1,", ',"N,1",'),            # comma inside quotes
        GOOD.replace(",N1,", ',"N""1",'),           # doubled quote stands for one quote
        GOOD.replace(",N1,", ',N"1,'),              # quote not at the start is ordinary
    ]
    rows = parsed(spark, values)
    assert [r.tail_num for r in rows] == ["N,1", 'N"1', 'N"1']
    assert all(r.late_aircraft_delay == "NA" for r in rows)


def test_unclosed_quote_runs_to_end_of_line(spark):
    row = parsed(spark, ['2007,1,"open, never closed'])[0]
    assert row.month == "1" and row.day_of_month == "open, never closed"
    assert row.day_of_week == "" and row.late_aircraft_delay == ""


def test_one_trailing_carriage_return_is_removed(spark):
    rows = parsed(spark, [GOOD + "\r", GOOD + "\r\r"])
    assert rows[0].late_aircraft_delay == "NA"
    assert rows[1].late_aircraft_delay == "NA\r"


def test_short_and_long_lines(spark):
    short = ",".join(GOOD.split(",")[:20])
    rows = parsed(spark, [short, GOOD + ",extra,fields"])
    assert rows[0].taxi_in == "5" and rows[0].taxi_out == "" and rows[0].late_aircraft_delay == ""
    assert rows[1].late_aircraft_delay == "NA"


def test_blank_lines_give_no_row_but_bom_stays(spark):
    rows = parsed(spark, ["", "\r", "﻿Year,Month"])
    assert len(rows) == 1 and rows[0].year == "﻿Year" and rows[0].line_no == 3


@pytest.mark.parametrize("value,kind,reason", [
    (GOOD, "record", None),
    ("", "blank", None),
    ("\r", "blank", None),
    ("Year,Month,DayofMonth", "header", None),
    ("﻿Year,Month,DayofMonth", "header", None),
    (",".join(GOOD.split(",")[:20]), "bad", "short"),
    (GOOD.replace(",5,3,AAA", ",5.0,3,AAA"), "bad", "bad_number"),
    (GOOD.replace(",5,3,AAA", ",,3,AAA"), "bad", "bad_number"),
    (GOOD.replace(",5,3,AAA", ", 5,3,AAA"), "record", None),
    (GOOD[: -len("NA")], "record", None),                      # empty late-aircraft delay is allowed
    (GOOD[: -len("NA")] + "x", "bad", "bad_number"),
    ("junk text \u0000 with a NUL", "bad", "short"),
    (GOOD + ",more", "record", None),
])
def test_line_kinds(spark, value, kind, reason):
    c = landing.classify_lines(lines_df(spark, [value])).collect()[0]
    assert c.kind == kind
    bad = landing.quarantine_flight_lines(lines_df(spark, [value])).collect()
    assert [r.reason for r in bad] == ([reason] if reason else [])


def test_quality_counts_add_up(spark):
    values = [GOOD, "", "Year,Month", ",".join(GOOD.split(",")[:3]), GOOD]
    row = landing.ingest_quality_report(lines_df(spark, values)).collect()[0]
    assert (row.lines, row.blank_lines, row.header_lines, row.bad_lines, row.records) == (5, 1, 1, 1, 2)


def test_repeated_files_point_to_the_first_copy(spark):
    ts = dt.datetime(2008, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for name, day, content in [("a.csv", 1, ["x", "y"]), ("b.csv", 2, ["x", "y"]), ("c.csv", 3, ["x", "z"]),
                               ("d.csv", 4, ["x", "y"]), ("e.csv", 2, ["y", "x"]), ("f.csv", 1, ["x", "y", ""])]:
        for i, v in enumerate(content):
            rows.append((name, i + 1, ts + dt.timedelta(days=day), v))
    df = spark.createDataFrame(rows, "file_name string, line_no long, landed_at timestamp, value string")
    got = [tuple(r) for r in landing.repeated_file_audit(df).collect()]
    assert got == [("b.csv", "a.csv", 2), ("d.csv", "a.csv", 2)]


def test_landing_lag_uses_the_latest_valid_flight_date(spark):
    values = [GOOD, GOOD.replace("2007,1,1,", "2007,2,30,"), GOOD.replace("2007,1,1,", "2007,3,5,")]
    row = landing.landing_lag_report(lines_df(spark, values)).collect()[0]
    assert row.last_flight == dt.date(2007, 3, 5) and row.dated_records == 2
    assert row.lag_days == (dt.date(2008, 1, 1) - dt.date(2007, 3, 5)).days
