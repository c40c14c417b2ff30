"""Saving, reloading and publishing delay results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tarmac.functions.text import trim_key
from tarmac.operators import layout, reports as R
from tarmac.plans.reports import REPORT_TABLES, save_stacked
from tarmac.plans.reports import (
    MONTHLY_DELAY_SQL as _MONTH, ORIGIN_DELAY_SQL as _ORIGIN, ROUTE_DELAY_SQL as _ROUTE, WEEKDAY_DELAY_SQL as _WEEK,
)
from tarmac.session import run_folder, stage
from tarmac.sources.collections import publish_collections as publish, read_collection
from tarmac.sources.results import RESULT_KEYS, read_result, write_result
from tarmac.sources.tables import read_table
from tarmac.schema import result_schema

# The four results the publisher loads, by report name.
PUBLISHED = ("origin", "month", "weekday", "route")

# Output layout shared by the collection jobs.
DOCUMENT_COLUMNS = ["collection", "airline", "origin", "destination", "month", "week", "delay"]


def save_published_results(spark: SparkSession, flights: DataFrame, out: str) -> dict[str, str]:
    """Compute the four published results in one scan and save each as headerless CSV."""
    staged = stage(R.stacked_reports(flights, PUBLISHED), f"{out}/staged")
    return save_stacked(staged, f"{out}/results", PUBLISHED)


def load_published_results(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Load saved results (every part file) with their declared names and types."""
    return {report: read_result(spark, path, REPORT_TABLES[report]) for report, path in paths.items()}


def result_csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the four published results as headerless CSV and read them back, stacked."""
    out = run_folder(spark, "result_csv_round_trip")
    loaded = load_published_results(spark, save_published_results(spark, read_table(spark, sf_dir, "flights"), out))
    parts = []
    for report, df in loaded.items():
        cols = R.report_columns(report)
        k2 = F.col(cols[2]) if len(cols) > 2 else F.lit(None).cast("string")
        parts.append(df.select(F.lit(report).alias("report"), "airline", F.col(cols[1]).alias("k1"),
                               k2.alias("k2"), "delay"))
    return reduce(DataFrame.unionByName, parts).orderBy("report", "airline", "k1", "k2")


def _as_documents(name: str, df: DataFrame) -> DataFrame:
    cols = [F.lit(name).alias("collection")]
    for c in DOCUMENT_COLUMNS[1:-1]:
        cols.append(F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c))
    return df.select(*cols, F.col("delay").cast("int").alias("delay"))


def publish_results(spark: SparkSession, loaded: dict[str, DataFrame], target: str) -> DataFrame:
    """Publish loaded results as four collections (replacing them) and read every document back."""
    publish({REPORT_TABLES[r]: df for r, df in loaded.items()}, target)
    docs = []
    for report in loaded:
        table = REPORT_TABLES[report]
        docs.append(_as_documents(table, read_collection(spark, target, table, result_schema(*RESULT_KEYS[table]))))
    return reduce(DataFrame.unionByName, docs)


def publish_collections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the four saved results and publish each as a document collection."""
    out = run_folder(spark, "publish_collections")
    paths = save_published_results(spark, read_table(spark, sf_dir, "flights"), out)
    docs = publish_results(spark, load_published_results(spark, paths), f"{out}/collections")
    return docs.orderBy(*DOCUMENT_COLUMNS[:-1])


def render_result_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The origin result as the exact headerless lines of its saved file, numbered."""
    out = run_folder(spark, "render_result_lines")
    result = R.delay_report(read_table(spark, sf_dir, "flights"), "origin", ordered=False)
    return layout.result_lines(stage(result, f"{out}/staged"), ["airline", "origin"], out)


def export_clustered_by_airline(spark: SparkSession, sf_dir: str, files: int = 7) -> DataFrame:
    """Export the origin result in ``files`` sorted files, each airline wholly in one file.

    Returns every row with ``file_no``, the number of the part file that holds it.
    """
    out = run_folder(spark, "export_clustered_by_airline")
    keys = ["airline", "origin"]
    result = stage(R.delay_report(read_table(spark, sf_dir, "flights"), "origin", ordered=False), f"{out}/staged")
    placed = layout.cluster_by_airline(result, files, keys)
    write_result(placed, f"{out}/export", presorted=True)
    # The same hash placement numbers the files: part-0000k holds partition k.
    numbered = placed.withColumn("file_no", F.spark_partition_id())
    return numbered.select(*keys, "delay", "file_no").orderBy("file_no", *keys)


def upsert_collections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the origin result of flights before 2006, then merge the later result in by key."""
    out = run_folder(spark, "upsert_collections")
    flights = read_table(spark, sf_dir, "flights")
    early = trim_key("year") < F.lit("2006")
    old = R.delay_report(flights.filter(early), "origin", ordered=False).withColumn("source", F.lit("old"))
    new = R.delay_report(flights.filter(~early), "origin", ordered=False)
    schema = T.StructType(result_schema("airline", "origin").fields + [T.StructField("source", T.StringType())])
    target = f"{out}/collections"
    publish({"airline_dep_delay": old}, target)
    current = read_collection(spark, target, "airline_dep_delay", schema)
    merged = layout.merge_by_key(current, stage(new, f"{out}/new"), ["airline", "origin"])
    # Written aside first: the merge reads the collection that it replaces.
    publish({"airline_dep_delay": stage(merged, f"{out}/merged")}, target)
    return read_collection(spark, target, "airline_dep_delay", schema).orderBy("airline", "origin")


# ---------------------------------------------------------------------------------------
# DuckDB statements over a ``flights`` view, used as test oracles.

RESULT_CSV_ROUND_TRIP_SQL = "\nUNION ALL\n".join([
    f"SELECT 'origin' AS report, nullif(airline, '') AS airline, nullif(origin, '') AS k1, NULL::VARCHAR AS k2, delay FROM ({_ORIGIN})",
    f"SELECT 'month', nullif(airline, ''), nullif(month, ''), NULL, delay FROM ({_MONTH})",
    f"SELECT 'weekday', nullif(airline, ''), nullif(week, ''), NULL, delay FROM ({_WEEK})",
    f"SELECT 'route', nullif(airline, ''), nullif(origin, ''), nullif(destination, ''), delay FROM ({_ROUTE})",
])

PUBLISH_COLLECTIONS_SQL = "\nUNION ALL\n".join([
    "SELECT 'airline_dep_delay' AS collection, nullif(airline, '') AS airline, nullif(origin, '') AS origin,"
    f" NULL::VARCHAR AS destination, NULL::VARCHAR AS month, NULL::VARCHAR AS week, delay FROM ({_ORIGIN})",
    f"SELECT 'monthly_avg_delay', nullif(airline, ''), NULL, NULL, nullif(month, ''), NULL, delay FROM ({_MONTH})",
    f"SELECT 'weekly_dep_delay', nullif(airline, ''), NULL, NULL, NULL, nullif(week, ''), delay FROM ({_WEEK})",
    "SELECT 'avg_flight_delay', nullif(airline, ''), nullif(origin, ''), nullif(destination, ''), NULL, NULL,"
    f" delay FROM ({_ROUTE})",
])

RENDER_RESULT_LINES_SQL = (
    "SELECT row_number() OVER (ORDER BY airline, origin) AS line_no,"
    " airline || ',' || origin || ',' || CAST(delay AS VARCHAR) AS line FROM (" + _ORIGIN + ")")

_EARLY = r"regexp_replace(year, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') < '2006'"
UPSERT_COLLECTIONS_SQL = (
    "WITH old AS (" + _ORIGIN.replace("FROM flights WHERE", f"FROM flights WHERE {_EARLY} AND") + "),\n"
    "new AS (" + _ORIGIN.replace("FROM flights WHERE", f"FROM flights WHERE NOT ({_EARLY}) AND") + ")\n"
    "SELECT coalesce(n.airline, o.airline) AS airline, coalesce(n.origin, o.origin) AS origin,"
    " CASE WHEN n.airline IS NOT NULL THEN n.delay ELSE o.delay END AS delay,"
    " CASE WHEN n.airline IS NOT NULL THEN 'new' ELSE 'old' END AS source"
    " FROM old o FULL OUTER JOIN new n ON o.airline = n.airline AND o.origin = n.origin")
