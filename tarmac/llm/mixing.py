"""Mixing sources to target weights: whole epochs plus a random share of each source, cut at its budget."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.shared import WORD, small_or_not, staged, word_count

#: Rows that one task orders; larger sources are split into more ranges of the random key.
RANGE_ROWS = 50_000


def source_targets(sources: DataFrame, weights: Sequence[int] = (5, 2, 1), most_epochs: int = 3) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size, ...)``: words that the mix takes from each source.

    Sources in code-point order, null last, have the given weights, repeating, and share the size of all.
    No target exceeds ``most_epochs`` times its source; what is left over is shared by weight again.  So each
    target is its weight times one common level, or the source's limit where that is lower; the level
    is the highest that leaves no source over its limit, found in order of limit per weight.  One row per source is all that meets here.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    everything = Window.partitionBy()
    level = (F.col("total") - F.col("limits_before")) / F.col("weights_left")
    return (sources.withColumn("place", F.row_number().over(by_name))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                               (F.col("place") - 1) % len(weights) + 1))
            .withColumn("limit", F.col("source_size") * most_epochs)
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("limits_before", F.sum("limit").over(by_limit) - F.col("limit"))
            .withColumn("weights_left", F.sum("weight").over(everything)
                        - F.sum("weight").over(by_limit) + F.col("weight"))
            .withColumn("level", F.when(level * F.col("weight") <= F.col("limit"), level))
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("limit").cast("double"),
                                          F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))))
            .select(*sources.columns, "target"))


def mix(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most_epochs: int = 3, seed: int = 7) -> DataFrame:
    """How many words the mix takes from each row of ``docs(doc_id, text, source)``.

    Returns ``doc_id, source, size, source_size, target, taken``.  A source gives whole epochs while its target
    allows, then documents in the order of a random key until the rest is used up; the last one gives
    only the words still needed.  The order depends on ids and ``seed`` alone, so reruns agree.  A source
    is ordered in ranges of the key, whose sums make the running total across ranges.  Null texts have size 0
    and null sources form one source; equal ids are ordered by size.  No rows give no rows.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)
    sizes = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place.alias("place")),
                   "mix-sizes")
    sources = source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                    F.ceil(F.count("*") / RANGE_ROWS).alias("ranges")), weights, most_epochs)
    range_no = F.floor(F.col("place") / F.lit(2.0 ** 63) * F.col("ranges"))
    ranged = (sizes.withColumnRenamed("source", "own_source")
              .join(sources, F.col("own_source").eqNullSafe(F.col("source"))).drop("own_source")
              .withColumn("range", F.least(range_no, F.col("ranges") - 1)))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
              .select(F.col("source").alias("range_source"), F.col("range").alias("range_no"),
                      F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("range_start")))
    in_range = Window.partitionBy("source", "range").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    budget = F.round("target").cast("long")
    rest = F.col("budget") - F.col("epochs") * F.col("source_size")
    before = F.col("range_start") + F.sum("size").over(in_range) - F.col("size")
    return (ranged.join(starts, F.col("source").eqNullSafe(F.col("range_source")) & (F.col("range") == F.col("range_no")))
            .withColumn("budget", budget)
            .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size")))
                        .otherwise(0))
            .withColumn("cut", F.greatest(F.lit(0), F.least(F.col("size"), rest - before)))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + F.col("cut")).alias("taken")))


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most_epochs: int = 3,
                    seed: int = 7) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated for each epoch; the row that a budget cuts ends early.

    Documents that the mix leaves out are absent, and so are texts without a word.  Rows that repeat one
    ``doc_id`` are treated alike.
    """
    shares = staged(mix(docs, weights, most_epochs, seed).where("taken > 0").groupBy("doc_id")
                    .agg(F.max("taken").alias("taken"), F.max("size").alias("size")), "mix")
    # Words with the white space after them; at least the first word of a cut text stays.
    pieces = F.split(F.ltrim("doc.text"), rf"(?<=[\x20\x09-\x0D])(?={WORD[:-1]})")
    epoch = F.explode(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size")))).alias("epoch")
    part = F.least(F.col("size"), F.col("taken") - F.col("epoch") * F.col("size"))
    text = F.when(part == F.col("size"), F.col("doc.text")).otherwise(
        F.array_join(F.slice(pieces, 1, part.cast("int")), ""))
    return (docs.select("doc_id", F.struct("*").alias("doc")).join(small_or_not(shares), "doc_id")
            .select("doc", "taken", "size", epoch)
            .select(*[(text if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]))
