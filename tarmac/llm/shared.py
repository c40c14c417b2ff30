"""Small helpers that several corpus operators use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tarmac.session import run_folder, stage

#: What parts words: space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\f\r"
#: A pattern for a word.
WORD = r"[^\x20\x09-\x0D]+"

#: A side of at most so many values (rows, and entries of their lists, each an id or a few numbers) may be broadcast.
BROADCAST_VALUES = 1_000_000


def word_count(text: Column) -> Column:
    """Number of words in a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the session's shared folder and return it read back."""
    return stage(df, run_folder(df.sparkSession, name))


def staged_alone(df: DataFrame, name: str) -> DataFrame:
    """As ``staged``, and frees the shuffle files of ``df`` once it is written.

    For the large steps of a job that follow one another, so that their shuffles don't add up on disk.
    """
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return staged(df, name)
    finally:
        conf.set(key, before)


def small_or_not(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if it holds few enough values; else as it is, for a shuffled join.

    Only for narrow tables that are already written, as their rows and the entries of their lists are counted here.
    """
    lists = [F.coalesce(F.size(f"`{f.name}`"), F.lit(0)) for f in df.schema if isinstance(f.dataType, ArrayType)]
    values = df.agg(F.sum(sum(lists, F.lit(1)).cast("long"))).first()[0] or 0
    return F.broadcast(df) if values <= BROADCAST_VALUES else df


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def own_columns(df: DataFrame) -> list[Column]:
    """All columns of ``df`` in their order, whatever characters their names hold."""
    return [F.col(f"`{c}`") for c in df.columns]
