"""Headerless CSV results: the files the delay jobs save and the publisher loads.

Results are written as ``key,...,delay`` lines without a header, in key order across part
files.  Values are written as they are: no trimming, empty strings as empty fields, and
Spark quotes a field only when it holds a comma, quote or line break.  Writing refuses an
existing path.  Reading takes every part file and applies the declared names and types; an
empty field reads back as null and a bad integer becomes null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.schema import result_schema

# Declared key columns of each saved result.
RESULT_KEYS = {
    "airline_dep_delay": ("airline", "origin"),
    "monthly_avg_delay": ("airline", "month"),
    "weekly_dep_delay": ("airline", "week"),
    "avg_flight_delay": ("airline", "origin", "destination"),
    "airline_year_delay": ("airline", "year"),
    "airline_year_by_year_delay": ("airline", "year"),
}

_CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_result(df: DataFrame, path: str, order_by: list[str] | None = None,
                 mode: str = "errorifexists", presorted: bool = False, header: bool = False) -> None:
    """Save a result as CSV in key order, without a header unless asked for; by default fails if ``path`` exists.

    ``presorted=True`` writes ``df`` as it is partitioned and ordered (for a result that is
    already globally sorted, part files then follow key order).  ``mode="overwrite"`` is for
    results that are republished in place (refresh, streaming).
    """
    keys = order_by if order_by is not None else [c for c in df.columns if c != "delay"]
    out = df.orderBy(*keys) if keys and not presorted else df
    out.write.mode(mode).options(**_CSV_OPTIONS | {"header": str(header).lower()}).csv(path)


def read_result(spark: SparkSession, path: str, table: str, header: bool = False) -> DataFrame:
    """Load a saved result (all part files) with its declared names and types."""
    schema = result_schema(*RESULT_KEYS[table])
    options = _CSV_OPTIONS | {"header": str(header).lower()}
    return (spark.read.schema(schema).options(**options).option("mode", "PERMISSIVE")
            .csv(path))
