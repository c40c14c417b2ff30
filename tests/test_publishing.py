"""Saving, reloading, publishing and laying out results; serving payloads."""

import glob
import json
import os

from pyspark.sql import functions as F

from tarmac.operators import layout
from tarmac.plans import publishing
from tarmac.schema import result_schema
from tarmac.sources.collections import publish_collection, read_collection
from tarmac.sources.results import read_result, write_result

# Made-up keys that are awkward for CSV: commas, quotes, spaces, empty, non-ASCII.
TRICKY = [("XA", "A,B", 1), ("XA", 'say "hi"', -2), ("XA", " padded ", 3), ("", "EMP", 4),
          ("XB", "", 5), ("XB", "Zürich", 6), ("XB", "tab\there", 7)]


def _result(spark):
    return spark.createDataFrame(TRICKY, "airline string, origin string, delay int")


def test_csv_round_trip_keeps_values_and_nulls_empty_keys(spark, tmp_dir):
    path = f"{tmp_dir}/res"
    write_result(_result(spark), path)
    back = {(r.airline, r.origin): r.delay for r in read_result(spark, path, "airline_dep_delay").collect()}
    want = {(a or None, o or None): d for a, o, d in TRICKY}
    assert back == want


def test_csv_is_headerless_and_in_key_order(spark, tmp_dir):
    path = f"{tmp_dir}/res"
    write_result(_result(spark), path)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{path}/part-*")))
    lines = text.splitlines()
    assert lines[0] == ",EMP,4" and not lines[0].startswith("airline")
    assert '"A,B"' in text and '"say ""hi"""' in text and " padded " in text


def test_write_refuses_an_existing_path(spark, tmp_dir):
    path = f"{tmp_dir}/res"
    write_result(_result(spark), path)
    try:
        write_result(_result(spark), path)
        raise AssertionError("second write should fail")
    except Exception as e:
        assert "already exists" in str(e).lower() or "PATH_ALREADY_EXISTS" in str(e)


def test_publishing_twice_leaves_the_same_documents(spark, tmp_dir):
    schema = result_schema("airline", "origin")
    publish_collection(_result(spark), tmp_dir, "airline_dep_delay")
    publish_collection(_result(spark), tmp_dir, "airline_dep_delay")
    docs = read_collection(spark, tmp_dir, "airline_dep_delay", schema).collect()
    assert sorted(tuple(d) for d in docs) == sorted(TRICKY)


def test_render_lines_are_bare_and_numbered(spark, tmp_dir):
    got = [tuple(r) for r in layout.result_lines(_result(spark), ["airline", "origin"], tmp_dir).collect()]
    ordered = sorted(TRICKY, key=lambda t: (t[0].encode(), t[1].encode()))
    assert got == [(i + 1, f"{a},{o},{d}") for i, (a, o, d) in enumerate(ordered)]


def test_number_rows_is_consecutive_over_many_partitions(spark, tmp_dir):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("k"))
    got = layout.number_rows(df, ["k"], tmp_dir).collect()
    assert sorted((r.line_no, r.k) for r in got) == [(i + 1, i) for i in range(5000)]


def test_merge_by_key_updates_inserts_and_is_idempotent(spark):
    old = spark.createDataFrame([("A", "X", 1, "old"), ("A", "Y", 2, "old"), ("", "Z", 3, "old")],
                                "airline string, origin string, delay int, source string")
    new = spark.createDataFrame([("A", "Y", 20), ("B", "Q", 5), ("", "Z", 30)],
                                "airline string, origin string, delay int")
    once = layout.merge_by_key(old, new, ["airline", "origin"])
    twice = layout.merge_by_key(once, new, ["airline", "origin"])
    want = {("A", "X", 1, "old"), ("A", "Y", 20, "new"), ("B", "Q", 5, "new"), ("", "Z", 30, "new")}
    assert {tuple(r) for r in once.collect()} == want
    assert {tuple(r) for r in twice.collect()} == want


def test_upsert_changes_the_published_collection_itself(spark, data_dir):
    returned = {tuple(r) for r in publishing.upsert_collections(spark, f"{data_dir}/sf0.001").collect()}
    runs = glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/tarmac/upsert_collections-*")
    stored = glob.glob(f"{max(runs, key=os.path.getmtime)}/*/airline_dep_delay")
    assert len(stored) == 1
    docs = spark.read.json(stored[0]).select("airline", "origin", "delay", "source").collect()
    assert {tuple(r) for r in docs} == returned and len(docs) == len(returned)


def test_clustered_export_puts_each_airline_in_one_sorted_file(spark, data_dir):
    rows = publishing.export_clustered_by_airline(spark, f"{data_dir}/sf0.01").collect()
    files = {}
    for r in rows:
        files.setdefault(r.airline, set()).add(r.file_no)
    assert all(len(v) == 1 for v in files.values())
    assert {r.file_no for r in rows} <= set(range(7))
    out = glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/tarmac/export_clustered_by_airline-*/export")
    newest = max(out, key=os.path.getmtime)
    for path in glob.glob(f"{newest}/part-*"):
        number = int(os.path.basename(path).split("-")[1])
        lines = [line for line in open(path, encoding="utf-8").read().splitlines()]
        expected = [r for r in rows if r.file_no == number]
        assert len(lines) == len(expected)
        keys = [(r.airline.encode(), r.origin.encode()) for r in expected]
        assert keys == sorted(keys)


def test_loading_a_result_turns_bad_integers_and_empty_fields_into_nulls(spark, tmp_dir):
    # A made-up saved result with a damaged delay and an empty key.
    path = f"{tmp_dir}/hand"
    import os
    os.makedirs(path)
    with open(f"{path}/part-00000.csv", "w", encoding="utf-8") as f:
        f.write('XA,AAA,5\nXA,BBB,oops\n,CCC,7\n"X,Y",DDD,-1\n')
    rows = {(r.airline, r.origin): r.delay for r in read_result(spark, path, "airline_dep_delay").collect()}
    assert rows == {("XA", "AAA"): 5, ("XA", "BBB"): None, (None, "CCC"): 7, ("X,Y", "DDD"): -1}
