"""Reading flight records from comma-separated files.

A file or folder of landed flight files is read line by line (split on ``\\n`` only) and
each line is split into the 29 named text fields with the same rules as landed lines (see
:mod:`tarmac.functions.lines`).  Nothing is typed or trimmed, so ``NA`` stays distinct from
the empty string and repeated header rows are kept for the jobs to skip.

``strict=True`` fails the read on the first malformed record (fewer than 29 fields or a
delay that is neither ``NA`` nor an integer) instead of passing it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tarmac.functions.lines import line_kind, record_fields, rows_of_kind, split_fields, strip_cr


def read_flights(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Flight records (29 text fields) from the files at ``path``; blank lines are skipped."""
    text = spark.read.format("text").option("lineSep", "\n").load(path)
    lines = text.select(strip_cr("value").alias("line"))
    lines = lines.select("line", split_fields(F.col("line")).alias("fields"))
    kind = line_kind(F.col("line"), F.col("fields"))
    lines = lines.select("line", "fields", kind.alias("kind"))
    if strict:
        lines = lines.select("line", "fields", F.when(F.col("kind") == "bad", F.raise_error(
            F.concat(F.lit("malformed flight record: "), F.col("line")))).otherwise(F.col("kind")).alias("kind"))
    return rows_of_kind(lines, ["header", "bad", "record"], record_fields(F.col("fields")))
