"""The typed flight table made from landed lines."""

import datetime

from tarmac.operators.landing import typed_flights

# Made-up records: a delayed flight, a cancelled one with odd spaces, and one without a valid date.
DELAYED = "2008,2,29,5,900,855,1000,950,XA,12,N1,60,55,50,15,5,AAA,BBB,300,4,6,0,,0,15,0,0,0,0"
CANCELLED = " 2008,3,1,6,NA,855,NA,950,XA\t,13,,NA,55,NA,NA,NA, AAA,BBB,300,NA,NA,1,A,0,NA,NA,NA,NA,NA"
UNDATED = "2007,2,29,5,900,855,1000,950,XB,14,N2,60,55,50,-3,-5,BBB,AAA,far,4,6,0,,1,NA,NA,NA,NA,NA"
SCHEMA = "file_name string, line_no long, landed_at timestamp, value string"


def lines_of(spark, **files):
    landed = datetime.datetime(2008, 4, 1)
    return spark.createDataFrame([(name, i, landed, value) for name, values in files.items()
                                  for i, value in enumerate(values, 1)], SCHEMA)


def test_records_become_typed_flights_and_repeated_files_are_left_out(spark):
    first = ["Year,Month", DELAYED, "", CANCELLED, "2008,1,short", UNDATED]
    rows = {r.line_no: r for r in typed_flights(lines_of(spark, a=first, b=first)).collect()}
    assert sorted(rows) == [2, 4, 6] and {r.file_name for r in rows.values()} == {"a"}
    assert rows[2].flight_date == datetime.date(2008, 2, 29)
    assert (rows[2].dep_delay, rows[2].arr_delay, rows[2].cancelled, rows[2].carrier_delay) == (5, 15, False, 15)
    assert (rows[4].airline, rows[4].origin, rows[4].tail_num, rows[4].dep_delay) == ("XA", "AAA", None, None)
    assert rows[4].cancelled is True
    assert (rows[6].flight_date, rows[6].distance, rows[6].diverted) == (None, None, True)
