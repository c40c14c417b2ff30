"""Near-duplicate vectors: balanced binary codes, tables of code parts, and exact cosines."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components, local_roots
from tarmac.llm.shared import small_or_not, staged

#: Vectors that the rotations are learnt from, those with the smallest hashes.
SAMPLE = 10_000
#: Rows of one bucket that meet at a time; larger buckets are dealt out in pairs of such blocks.
BLOCK_ROWS = 2048
#: Wanted number of vectors in a bucket, and the share of links right at the threshold that may be missed.
BUCKET_ROWS, MISSED = 32, 0.005


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """A rotation whose signs give balanced codes with little quantisation error.

    Starts from a random rotation of the principal axes; then codes and rotation are fitted to each other in turn.
    """
    axes = np.linalg.svd(sample, full_matrices=False)[2].T
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
    reduced = sample @ axes
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(reduced @ turn >= 0, 1.0, -1.0).T @ reduced)
        turn = (u @ v).T
    return axes @ turn


def plan_tables(n: int, bits: int, cosine: float) -> tuple[int, int]:
    """``(width, tables)``: bits of a code part, and parts that find nearly all links at the threshold.

    Two vectors at an angle differ in each bit with the angle's share of a half turn.  Parts get wider with the
    logarithm of the number of vectors, so buckets stay small, and there are as many as the wider parts need.
    """
    width = min(bits, 24, max(4, math.ceil(math.log2(max(n, 1) / BUCKET_ROWS + 1))))
    same = (1 - math.acos(cosine) / math.pi) ** width
    return width, math.ceil(math.log(MISSED) / math.log(1 - same))


def cosine_from(centre: np.ndarray, unit: np.ndarray, cosine: float) -> float:
    """The cosine at which vectors linked at ``cosine`` are seen from ``centre``.

    Moving the origin towards the vectors widens the angle between them, most for those close to it; so the widest angle but
    for a tenth of the sample counts.
    """
    apart = 1 - 2 * unit @ centre + centre @ centre  # squared distance from the centre, alike for close vectors
    seen = 1 - (1 - cosine) / np.maximum(apart, 1e-12)
    return float(np.clip(np.quantile(seen, 0.1), 0.0, cosine))


def bucket_codes(unit: np.ndarray, centre: np.ndarray, rotations: list[np.ndarray], width: int, tables: int) -> np.ndarray:
    """The code part of each vector for each table."""
    whole = [(unit - centre) @ r >= 0 for r in rotations]
    per_code = whole[0].shape[1] // width
    powers = 1 << np.arange(width)
    return np.stack([whole[t // per_code][:, t % per_code * width:(t % per_code + 1) * width] @ powers
                     for t in range(tables)], axis=1).astype(np.int32)


def as_units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # else squares of extreme components leave the range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_links(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links within one bucket, or between two blocks of it: ``(a, b, n)``.

    ``n`` adds up the copies of the vectors that ``a`` links with here and in no earlier table; ``b`` is the first of
    its group here.
    """
    unit, codes = as_units(rows["embedding"]), np.stack(rows["codes"].to_numpy())
    table, block = int(rows["table"].iloc[0]), rows["block"].to_numpy()
    i, j = np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
    if rows["low"].iloc[0] != rows["high"].iloc[0]:
        apart = block[i] != block[j]
        i, j = i[apart], j[apart]
    new = np.ones(len(i), bool)
    for t in range(table):
        new &= codes[i, t] != codes[j, t]
    i, j = i[new], j[new]
    copies, ids = rows["copies"].to_numpy(), rows["first_id"].to_numpy()
    n = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    root = local_roots(np.arange(len(ids)), i, j)
    linked = n > 0
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]], "n": n[linked].astype(np.int64)})


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors(vec_id, embedding)``.

    Vectors link at a cosine of at least ``cosine``, computed in double precision.  ``n_links``: other vectors linked
    directly; ``component_id``: the smallest ``vec_id`` reachable, the row's own included; ``kept``: the row has that
    id.  Null and zero vectors, and those with null or non-finite components, link with nothing.  Equal vectors are
    compared once and counted as often as they come.  All vectors must have one length.  Candidates share a
    code part in one of several tables (see ``plan_tables``); no other link is missed.  Labels and other columns are ignored.
    """
    usable = (F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    distinct = staged(rows.where("embedding IS NOT NULL").groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vectors")
    n = distinct.count()
    sample = distinct.orderBy(F.xxhash64("embedding"), "first_id").limit(SAMPLE).select("embedding").toPandas()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    unit = as_units(sample["embedding"])
    centre = unit.mean(axis=0) if len(unit) > 1 else np.zeros(unit.shape[1])
    width, tables = plan_tables(n, min(unit.shape), cosine_from(centre, unit, cosine))
    rotations = [learn_rotation(unit - centre, seed) for seed in range(-(-tables // (min(unit.shape) // width)))]

    @F.pandas_udf("array<int>")
    def codes(embeddings: pd.Series) -> pd.Series:
        return pd.Series(list(bucket_codes(as_units(embeddings), centre, rotations, width, tables)))

    coded = staged(distinct.withColumn("codes", codes("embedding")), "vector-codes")
    slots = coded.select("*", F.posexplode("codes").alias("table", "bucket"))
    crowded = staged(slots.groupBy("table", "bucket").count().where(F.col("count") > BLOCK_ROWS)
                     .withColumn("blocks", F.ceil(F.col("count") * 2 / BLOCK_ROWS)).drop("count"), "crowded-buckets")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (slots.join(small_or_not(crowded), ["table", "bucket"], "left")
             .withColumn("block", F.pmod(F.xxhash64("first_id"), blocks))
             .withColumn("mate", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .withColumn("low", F.least("block", "mate")).withColumn("high", F.greatest("block", "mate")))
    keys = ["table", "bucket", "low", "high"]

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            for key, group in batch.groupby(keys, sort=False):
                if held and held[0][keys].iloc[0].tolist() != list(key):
                    yield bucket_links(pd.concat(held), cosine)
                    held = []
                held.append(group)
        if held:
            yield bucket_links(pd.concat(held), cosine)

    found = staged(dealt.select(*keys, "block", "first_id", "copies", "codes", "embedding").repartition(*keys)
                   .sortWithinPartitions(*keys).mapInPandas(links, "a long, b long, n long"), "vector-links")
    parts = connected_components(found.select("a", "b"))
    linked = (found.groupBy("a").agg(F.sum("n").alias("n")).join(parts, F.col("a") == F.col("node"), "left")
              .select("a", "n", "component"))
    named = (distinct.join(linked, F.col("first_id") == F.col("a"), "left")
             .select(F.col("embedding").alias("same"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
                     F.coalesce("component", "first_id").alias("component")))
    component = F.coalesce("component", "vec_id")
    return (rows.join(named, F.col("embedding") == F.col("same"), "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
