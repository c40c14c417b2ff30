"""Output layout: numbered result lines, airline-clustered exports and keyed merges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from tarmac.functions.text import render_key


def number_rows(df: DataFrame, order: list[str], work: str, column: str = "line_no") -> DataFrame:
    """``df`` with consecutive 1-based numbers in ``order``, computed without a single-task window.

    The sorted rows are staged with their partition and in-partition position; a table of
    per-partition counts (one row per partition) turns those into global offsets.
    """
    spark = df.sparkSession
    ordered = df.orderBy(*order).select("*", F.spark_partition_id().alias("_p"),
                                        F.monotonically_increasing_id().alias("_m"))
    ordered.write.parquet(f"{work}/numbered")
    staged = spark.read.parquet(f"{work}/numbered")
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (staged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
               .select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")))
    pos = F.col("_m") - F.shiftleft(F.col("_p").cast("bigint"), 33)
    return (staged.join(F.broadcast(offsets), "_p")
            .select((F.col("_off") + pos + 1).cast("bigint").alias(column),
                    *[c for c in df.columns]))


def result_lines(result: DataFrame, keys: list[str], work: str) -> DataFrame:
    """A result as its exact saved text lines ``key,...,delay`` numbered in key order."""
    lines = result.select(*keys, render_key(*keys, F.col("delay").cast("string")).alias("line"))
    return number_rows(lines, keys, work).select("line_no", "line").orderBy("line_no")


def cluster_by_airline(result: DataFrame, n: int, keys: list[str]) -> DataFrame:
    """Hash-place each airline in one of ``n`` partitions, each sorted by ``keys``."""
    return result.repartition(n, "airline").sortWithinPartitions(*keys)


def merge_by_key(existing: DataFrame, updates: DataFrame, keys: list[str], value: str = "delay") -> DataFrame:
    """Upsert ``updates`` into ``existing`` by key (null-safe): update, insert, keep the rest.

    ``existing`` carries a ``source`` column; merged rows taken from ``updates`` get
    ``source = 'new'``.  Merging the same updates twice gives the same table.
    """
    e = existing.select(*[F.col(k).alias(f"_e_{k}") for k in keys], F.col(value).alias("_e_v"),
                        F.col("source").alias("_e_s"))
    u = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys], F.col(value).alias("_u_v"),
                       F.lit(True).alias("_u_hit"))
    cond = reduce(lambda a, b: a & b, [F.col(f"_e_{k}").eqNullSafe(F.col(f"_u_{k}")) for k in keys])
    j = e.join(u, cond, "full_outer")
    hit = F.col("_u_hit").isNotNull()
    return j.select(*[F.when(hit, F.col(f"_u_{k}")).otherwise(F.col(f"_e_{k}")).alias(k) for k in keys],
                    F.when(hit, F.col("_u_v")).otherwise(F.col("_e_v")).alias(value),
                    F.when(hit, F.lit("new")).otherwise(F.col("_e_s")).alias("source"))
