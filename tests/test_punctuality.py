"""Hand-worked cases (made up) for punctuality, causes, rankings, knock-on delays and lookups, and for file input."""

import os
import time
from datetime import datetime

import pytest

from tarmac.functions.json import json_number
from tarmac.operators import model
from tarmac.plans.reports import reports_from_files
from tarmac.streaming.landing import land_new_files, read_landed

from edge_cases import EDGE_LINES, EXPECTED, write_lines


def test_numbers_as_json(spark):
    values = [1.5, -2.0, 1e15, 1e22, float("inf"), float("nan"), None]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in rows.select(json_number("v")).collect()] == [
        "1.5", "-2", "1000000000000000", "10000000000000000000000", "null", "null", "null"]


def test_old_files_land(spark, tmp_dir):
    source = f"{tmp_dir}/in"
    os.mkdir(source)
    write_lines(source, ["new"], "a.csv")
    land_new_files(spark, source, f"{tmp_dir}/landed", f"{tmp_dir}/state")
    write_lines(source, ["late"], "b.csv")
    os.utime(f"{source}/b.csv", (time.time() - 30 * 86400,) * 2)
    land_new_files(spark, source, f"{tmp_dir}/landed", f"{tmp_dir}/state")
    assert {r.value for r in read_landed(spark, f"{tmp_dir}/landed").collect()} == {"new", "late"}


def test_reports_from_files(spark, tmp_dir):
    os.mkdir(f"{tmp_dir}/in")
    write_lines(f"{tmp_dir}/in", EDGE_LINES)
    rows = reports_from_files(spark, f"{tmp_dir}/in", f"{tmp_dir}/out").collect()
    assert {(r.airline, r.k1 or "", r.delay) for r in rows if r.report == "month"} == set(EXPECTED["month"])
    assert {(r.airline, r.k1, r.k2, r.delay) for r in rows if r.report == "route"} == set(EXPECTED["route"])
    with pytest.raises(Exception, match="(?i)exists"):
        reports_from_files(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
