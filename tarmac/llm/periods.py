"""Periodic runs: stretches of text that repeat a unit of any length over and over, found in tiles of every scale."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarmac.llm.shared import BLANKS, small_or_not, staged
from tarmac.session import work_root

#: Words that are cut into tiles at a time; a longer text is taken whole.
BLOCK_WORDS = 1 << 20
#: At most so many words after a boundary must recur for its tile to be solved.
PROBE = 8
#: An odd factor that mixes the words of a probe.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: A run repeats its unit at least so often, and has at least so many words.
LEAST_REPEATS, LEAST_WORDS = 4, 6

TILE = pa.schema([("text", pa.int64()), ("octave", pa.int32()), ("start", pa.int64()), ("boundary", pa.int32()),
                  ("words", pa.list_(pa.int32()))])


def z_values(words: list[int]) -> list[int]:
    """For each place, how many words from there on equal the words at the beginning (the Z-function; 0 for place 0)."""
    z, left, right = [0] * len(words), 0, 0
    for i in range(1, len(words)):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < len(words) and words[k] == words[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def periods_at(words: list[int], boundary: int, octave: int) -> Iterator[tuple[int, int, int]]:
    """``(period, start, end)`` of the stretches around ``boundary`` with a period from ``octave`` to below twice that.

    The words after the boundary are compared with those one period on, forwards by one Z-function and backwards by another.
    A stretch is given if it is a run by its length, or if the tile's edge may cut it off.
    """
    ahead = z_values(words[boundary:])
    before, last = words[:boundary][::-1], min(len(words), boundary + 2 * octave - 1)
    behind = z_values([*before, -1, *words[:last][::-1]])
    for period in range(octave, min(2 * octave, len(words) - boundary)):
        start = boundary - behind[len(before) + 1 + last - boundary - period]
        end = boundary + period + ahead[period]
        if end - start >= max(LEAST_WORDS, LEAST_REPEATS * period) or (end - start > period and (start == 0 or end == len(words))):
            yield period, start, end


def tiles(words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(octave, text, lo, boundary, hi)`` of the tiles worth solving, for texts that lie one after another in ``words``.

    Octave u stands for the periods from u to below 2u.  It has a boundary every 2u words, and a tile reaches over 2u words
    before it and 4u after it.  A run of at least four periods holds a boundary whose next words recur one period on; so tiles
    without such a recurrence are left out, and tiles of one run overlap by more than its period.
    """
    sizes = np.diff(ends, prepend=0)
    octave, probe, held = 1, words.astype(np.uint64) * FACTOR, 1
    while LEAST_REPEATS * octave <= sizes.max(initial=0):
        while held < min(octave + 1, PROBE):
            probe = probe * FACTOR + np.append(words[held:], np.zeros(min(held, len(words)), words.dtype)).astype(np.uint64)
            held += 1
        rows = np.append(probe, np.zeros(-len(probe) % (2 * octave), np.uint64)).reshape(-1, 2 * octave)
        boundary = np.flatnonzero((rows[:, octave:] == rows[:, :1]).any(axis=1)) * 2 * octave
        text = np.searchsorted(ends, boundary, side="right")
        long = sizes[text] >= max(LEAST_WORDS, LEAST_REPEATS * octave)
        boundary, text = boundary[long], text[long]
        reach = 2 * octave + held
        yield (octave, text, np.maximum(ends[text] - sizes[text], boundary - reach), boundary,
               np.minimum(ends[text], boundary + 2 * octave + reach))
        octave *= 2


def _tile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tiles of all texts, their words numbered, from batches of ``(text, body)``."""
    def cut(keys: list[int], texts: list[list[bytes]]) -> Iterator[pa.RecordBatch]:
        words = pd.factorize(np.array([w for t in texts for w in t], dtype=object))[0].astype(np.int32)
        ends = np.cumsum([len(t) for t in texts])
        starts, names = ends - np.diff(ends, prepend=0), np.array(keys, np.int64)
        for octave, text, lo, boundary, hi in tiles(words, ends):
            # A few tiles at a time, so that a batch stays small whatever the octave.
            step = max(1, BLOCK_WORDS // (6 * octave + 2 * PROBE))
            for k in range(0, len(text), step):
                t, a, b, c = (x[k:k + step] for x in (text, lo, boundary, hi))
                offsets = np.r_[0, np.cumsum(c - a)]
                places = np.arange(offsets[-1]) + np.repeat(a - offsets[:-1], c - a)
                yield pa.RecordBatch.from_arrays([
                    pa.array(names[t]), pa.array(np.full(len(t), octave, np.int32)), pa.array(a - starts[t]),
                    pa.array((b - a).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(words[places]))], schema=TILE)

    keys, texts, held = [], [], 0
    for batch in batches:
        for key, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            words = body.as_buffer().to_pybytes().split() if body.is_valid else []
            if len(words) < LEAST_WORDS:
                continue
            keys.append(key)
            texts.append(words)
            held += len(words)
            if held > BLOCK_WORDS:
                yield from cut(keys, texts)
                keys, texts, held = [], [], 0
    if keys:
        yield from cut(keys, texts)


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(text, period, start, end)``: the periodic stretches of each tile, in word numbers of the text."""
    for batch in batches:
        found = [(text, period, start + lo, start + hi)
                 for text, octave, start, boundary, words in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                 for period, lo, hi in periods_at(words, boundary, octave)]
        yield pa.RecordBatch.from_arrays([pa.array(np.array(found, np.int64).reshape(-1, 4)[:, k]) for k in range(4)],
                                         names=["text", "period", "start", "end"])


def periodic_runs(texts: DataFrame) -> DataFrame:
    """``(text, start, length, period)``: the periodic runs of ``texts(text long, body string)``, in words from 0.

    A run is a stretch with smallest period ``period`` that repeats it at least four times, has at least six words, and can't
    be extended on either side.  Words are parted by ASCII white space and compared exactly.  ``text`` names the text;
    rows that repeat both columns count once.  Null and short texts have no runs.

    Each text is cut into overlapping tiles for every octave of periods.  Any task can solve any tile, so a long text is
    spread like many short ones.  The stretches found are joined by text and period where they overlap by a period.
    """
    cut = texts.select("text", "body").mapInArrow(
        _tile_rows, "text long, octave int, start long, boundary int, words array<int>")
    found = (cut.repartition("text", "octave", "start")
             .mapInArrow(_fragments, "text long, period long, start long, end long"))
    in_order = Window.partitionBy("text", "period").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") + F.col("period") > reached, F.lit(True)).cast("int")
    return (found.withColumn("opens", opens)
            .withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("text", "period", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
            .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_REPEATS * F.col("period")))
            # A run also has the multiples of its period.
            .groupBy("text", "start", "length").agg(F.min("period").alias("period")))


@F.pandas_udf(StringType())
def _without_repeats(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """The words of each text, joined by one space, without those that a run repeats; null for a null text."""
    def left(text: str, found: np.ndarray) -> str:
        words = text.encode("utf-8", "surrogatepass").split()
        depth = np.zeros(len(words) + 1, np.int64)
        for run in found:
            depth[run["start"] + run["period"]] += 1
            depth[run["start"] + run["length"]] -= 1
        return b" ".join(w for w, d in zip(words, np.cumsum(depth), strict=False) if not d).decode("utf-8", "surrogatepass")

    return pd.Series([None if t is None else left(t, r) for t, r in zip(texts, runs, strict=True)], dtype=object)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for each row of ``docs(doc_id, text)``.

    ``runs`` lists the text's periodic runs as ``(start, length, period)`` in that order; ``collapsed`` holds the text's words,
    joined by one space, without those that lie in a run after its first period.  Null and blank texts give no runs and an empty
    text.  Rows that repeat a ``doc_id`` are texts of their own.  Other columns are ignored; no rows give no rows.
    """
    work_root(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    runs = staged(periodic_runs(texts.select(F.col("key").alias("text"), F.col("text").alias("body")))
                  .groupBy(F.col("text").alias("run_key"))
                  .agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs")), "periodic-runs")
    plain = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), f"[{BLANKS}]+", " "), F.lit(" "))
    return (texts.join(small_or_not(runs), F.col("key") == F.col("run_key"), "left")
            .withColumn("cut", _without_repeats(F.when(F.col("runs").isNotNull(), F.col("text")), "runs"))
            .select("doc_id", F.coalesce("runs", F.array().cast("array<struct<start:long,length:long,period:long>>")).alias("runs"),
                    F.coalesce("cut", plain).alias("collapsed")))


def run_report(docs: DataFrame) -> DataFrame:
    """The longest run and digests of all runs and of the collapsed text, for each row of ``docs(doc_id, text)``.

    Returns ``doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256``.  Of runs of equal length the
    first counts, then the one of smallest period; without a run its columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapse_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    "longest.length", (-F.col("longest.period")).alias("period"),
                    F.floor(F.lit(-1000) * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
