"""Landing and report streams over a folder of made-up flight files, with restarts."""

import os
from collections import Counter

from pyspark.sql import functions as F

from tarmac import __main__ as cli
from tarmac.operators import landing, reports as R
from tarmac.plans.refresh import nightly_refresh
from tarmac.schema import FLIGHT_FIELDS
from tarmac.streaming.hourly import hourly_delays, maintain_hourly_delays
from tarmac.streaming.landing import land_new_files, read_landed, watch_directory
from tarmac.streaming.lookups import REQUEST_SCHEMA, answer_lookups
from tarmac.streaming.reports import current_reports, maintain_reports

from edge_cases import EDGE_LINES

# Three made-up dropped files: the hand-made edge file split in two (one part with carriage
# returns), plus a copy of the first part under another name.
FILES = {
    "part1.csv": [line + "\r" for line in EDGE_LINES[:6]],
    "part2.csv": EDGE_LINES[6:] + ["2008,1,1,2,,,,,XA,1,,,,,1,oops,AAA,BBB"],
    "again.csv": [line + "\r" for line in EDGE_LINES[:6]],
}


def drop(folder, name):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(FILES[name]) + "\n")


def all_lines():
    return Counter(line.removesuffix("\r") for lines in FILES.values() for line in lines)


def test_landing_lands_every_line_once_across_restarts(spark, tmp_dir):
    src, landed, ckpt, archive = (f"{tmp_dir}/{x}" for x in ("src", "landed", "ckpt", "archive"))
    drop(src, "part1.csv")
    land_new_files(spark, src, landed, ckpt, archive)
    drop(src, "part2.csv")
    drop(src, "again.csv")
    land_new_files(spark, src, landed, ckpt, archive, max_files_per_trigger=1)
    land_new_files(spark, src, landed, ckpt, archive)
    got = Counter(r.value for r in read_landed(spark, landed).collect())
    assert got == all_lines()
    archived = [f for _, _, files in os.walk(archive) for f in files]
    assert sorted(f for f in archived if f.endswith(".csv")) == sorted(FILES)
    assert [f for f in os.listdir(src) if not f.startswith(".")] == []


def test_landing_keeps_byte_order_marks_wherever_a_file_is_cut(spark, tmp_dir):
    """Made-up files with and without a mark and a last line break, read in parts of a few bytes."""
    src, landed, ckpt = (f"{tmp_dir}/{x}" for x in ("src", "landed", "ckpt"))
    os.makedirs(src)
    files = ["\ufeffYear,é\n1\n", "\ufeffYear\n\n2", "Year\n3\r\n", "4\n\ufeffx\n", "", "5" * 200 + "\n" + "6\n" * 50]
    for i, text in enumerate(files):
        with open(f"{src}/{i}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        land_new_files(spark, src, landed, ckpt)
        got = Counter(r.value for r in read_landed(spark, landed).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got == Counter(line.removesuffix("\r") for text in files if text for line in text.removesuffix("\n").split("\n"))


def test_a_batch_that_was_cut_off_lands_once(spark, tmp_dir):
    src, landed, ckpt = (f"{tmp_dir}/{x}" for x in ("src", "landed", "ckpt"))
    drop(src, "part1.csv")
    land_new_files(spark, src, landed, ckpt)
    for name in ("0", ".0.crc"):  # as if the job had stopped after writing and before committing
        os.remove(f"{ckpt}/commits/{name}")
    land_new_files(spark, src, landed, ckpt)
    assert Counter(r.value for r in read_landed(spark, landed).collect()) == Counter(EDGE_LINES[:6])


def test_hourly_delays_keep_late_records_apart(spark, tmp_dir):
    """Made-up records of one flight day: two hours in time, one record months late, and one malformed line."""
    def record(time, delay):
        fields = dict.fromkeys(FLIGHT_FIELDS, "NA") | {"year": "2008", "month": "1", "day_of_month": "2", "origin": " AAA",
                                                       "crs_dep_time": time, "dep_delay": delay, "cancellation_code": ""}
        return ",".join(fields.values())

    waves = {"2008-01-03": [record("905", "4"), record("959", "7"), record("5", "1"), record("2400", "9"), record("900", "NA")],
             "2008-06-01": [record("900", "100"), "2008,1"]}
    for day, lines in waves.items():
        os.makedirs(f"{tmp_dir}/src/landed={day}")
        with open(f"{tmp_dir}/src/landed={day}/f.csv", "w") as f:
            f.write("\n".join(lines))
        for _ in range(2):
            stream = watch_directory(spark, f"{tmp_dir}/src", schema="value string, landed date")
            maintain_hourly_delays(stream.select("value", F.col("landed").cast("timestamp").alias("landed_at")),
                                   f"{tmp_dir}/work").awaitTermination()
    rows = sorted((r.airport, r.hour, r.late, r.flights, r.mean_delay) for r in hourly_delays(spark, f"{tmp_dir}/work").collect())
    assert rows == [("AAA", 0, False, 1, 1.0), ("AAA", 9, False, 2, 5.5), ("AAA", 9, True, 1, 100.0)]
    assert spark.read.parquet(f"{tmp_dir}/work/quarantine").count() == 1


def test_streams_have_no_rows_before_the_first_file(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/src")
    _run_report_streams(spark, f"{tmp_dir}/src", f"{tmp_dir}/work")
    assert current_reports(spark, f"{tmp_dir}/work").count() == 0
    assert hourly_delays(spark, f"{tmp_dir}/none").count() == 0


def _batch_reports(spark):
    values = [line for lines in FILES.values() for line in lines]
    rows = [("f", i, None, v) for i, v in enumerate(values)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, landed_at timestamp, value string")
    return R.stacked_reports(landing.flight_records(lines, keep=()))


def _run_report_streams(spark, src, work, **options):
    for query in maintain_reports(watch_directory(spark, src, **options), work):
        query.awaitTermination()


def test_report_stream_equals_the_batch_reports(spark, tmp_dir):
    src, work = f"{tmp_dir}/src", f"{tmp_dir}/work"
    drop(src, "part1.csv")
    _run_report_streams(spark, src, work)
    drop(src, "part2.csv")
    drop(src, "again.csv")
    _run_report_streams(spark, src, work, max_files_per_trigger=1)
    _run_report_streams(spark, src, work)
    got = Counter(tuple(r) for r in current_reports(spark, work).collect())
    want = Counter(tuple(r) for r in _batch_reports(spark).collect())
    assert got == want
    bad = spark.read.json(f"{work}/quarantine").collect()
    assert [r.reason for r in bad] == ["short"]


def test_refresh_runs_give_the_same_documents(spark, tmp_dir):
    src, work = f"{tmp_dir}/src", f"{tmp_dir}/work"
    drop(src, "part1.csv")
    nightly_refresh(spark, src, work)
    drop(src, "part2.csv")
    drop(src, "again.csv")
    first = Counter(tuple(r) for r in nightly_refresh(spark, src, work).collect())
    again = Counter(tuple(r) for r in nightly_refresh(spark, src, work).collect())
    assert first == again
    batch = _batch_reports(spark).filter(F.col("report").isin("origin", "month", "weekday", "route")).count()
    assert sum(first.values()) == batch


def test_command_line_refreshes_and_answers_lookups_from_the_collection(spark, tmp_dir):
    src, work, reqs = f"{tmp_dir}/src", f"{tmp_dir}/work", f"{tmp_dir}/requests"
    drop(src, "part1.csv")
    drop(src, "part2.csv")
    cli.main(["nightly_refresh", src, work, "--show", "0"])
    published = {(r.airline, r.origin, r.delay) for r in spark.read.json(f"{work}/collections/airline_dep_delay").collect()}
    # Made-up requests: one for each published airline, and one that nobody can answer.
    airlines = sorted({a for a, _, _ in published if a})
    spark.createDataFrame([(i, None, a) for i, a in enumerate([*airlines, "??"])], REQUEST_SCHEMA).write.parquet(reqs)
    for _ in range(2):
        cli.main(["answer_lookups", reqs, work, "--show", "0"])
    got = spark.read.parquet(f"{work}/answers").collect()
    assert sorted(r.airlineid for r in got) == airlines
    assert {(r.airlineid, r.origin, r.delay) for r in got} <= published


def test_command_line_keeps_reports_current(spark, tmp_dir):
    src, work = f"{tmp_dir}/src", f"{tmp_dir}/work"
    for name in FILES:
        drop(src, name)
        cli.main(["update_reports", src, work, "--show", "0"])
    got = Counter(tuple(r) for r in current_reports(spark, work).collect())
    assert got == Counter(tuple(r) for r in _batch_reports(spark).collect())
