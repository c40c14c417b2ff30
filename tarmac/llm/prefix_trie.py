"""The prefix trie of conversations: which openings conversations share, and what storing each once would save."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.shared import staged
from tarmac.session import work_root

#: Least height of a band of depths.  Deeper tries take the root of their depth, so rounds and copies of a row stay few.
BAND = 16
#: Conversation ids are joined to texts in ranges of 2**12 ids before they are hashed.
RANGE_BITS = 12


def turns_on_path(turns: DataFrame, conversations: DataFrame, band: int) -> DataFrame:
    """``(conv_id, depth, node, path, bytes, ends)``: each conversation's way from the root, one row per depth.

    ``node`` is a 128-bit hash of the first ``depth`` turns, ``path`` the nodes of the last ``band`` depths and this one.
    """
    content = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    root = conversations.select("conv_id", F.lit(0).alias("order"), F.lit(None).cast("long").alias("turn"),
                                F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).alias("bytes"))
    rows = root.unionByName(turns.select(
        "conv_id", F.lit(1).alias("order"), F.col("turn").cast("long"), F.xxhash64(F.lit(1), *content).alias("a"),
        F.xxhash64(F.lit(2), *content).alias("b"), F.octet_length(content[1]).alias("bytes")))
    in_turn = Window.partitionBy("conv_id").orderBy("order", F.col("turn").asc_nulls_first(), "a", "b")
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("depth", F.row_number().over(in_turn) - 1)
            .withColumn("node", F.struct(*(F.bit_xor(F.xxhash64("depth", c)).over(so_far).alias(c) for c in "ab")))
            .select("conv_id", "depth", "node", F.collect_list("node").over(in_turn.rowsBetween(-band, 0)).alias("path"),
                    "bytes", F.lead("depth").over(in_turn).isNull().alias("ends")))


def _rolled_up(nodes: DataFrame, above: bool) -> DataFrame:
    """``(node, n_leaves, saved_tokens, n_children)``: sums over the nodes of each band, or what a band root gives the band above.

    Each node's figures go to its ancestors down from the root of its band, which are never more than a band is high.
    """
    up = F.expr("slice(path, 1, size(path) - 1)") if above else F.expr("slice(path, -least(size(path), steps + 2), steps + 2)")
    near = nodes.select("node", "depth", "steps", "n_leaves", "saved_tokens", F.posexplode(F.reverse(up)).alias("up", "at"))
    inside = F.lit(True) if above else F.col("up") <= F.col("steps")
    return near.groupBy(F.col("at").alias("node")).agg(
        F.sum(F.when(inside, F.col("n_leaves")).otherwise(0)).alias("n_leaves"),
        F.sum(F.when(inside, F.col("saved_tokens")).otherwise(0)).alias("saved_tokens"),
        F.sum(F.lit(0) if above else (F.col("up") == 1).cast("long")).alias("n_children"))


def subtree_sums(nodes: DataFrame, band: int) -> DataFrame:
    """``(node, n_leaves, saved_tokens, n_children)`` of each node's whole subtree, from each node's own figures.

    First every band of ``band`` depths is summed for itself.  Then, from the deepest band up, its roots hold their final
    sums and hand them to their ancestors in the band above: one round for each band but the first.
    """
    nodes = nodes.withColumn("steps", F.col("depth") % band)
    sums = _rolled_up(nodes, above=False).checkpoint()
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    parts, handed = [sums], None
    for depth in range(deepest // band * band, 0, -band):
        roots = nodes.where(F.col("depth") == depth).select("node", "depth", "steps", "path")
        known = sums if handed is None else sums.unionByName(handed)
        own = known.join(roots.select("node"), "node", "left_semi").groupBy("node").agg(
            F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
        handed = _rolled_up(roots.join(own, "node"), above=True).checkpoint()
        parts.append(handed)
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    return total if len(parts) == 1 else total.groupBy("node").agg(
        *(F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens", "n_children")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                band: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns(conv_id, turn, role, text)`` as its nodes and the node where each conversation ends.

    A node stands for a distinct sequence of opening turns, compared by role and text; the root for the empty one.
    Nodes: ``node`` (its key), ``conv_id`` (the smallest conversation through it), ``depth``, ``parent_conv_id`` (null for
    the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes at or below it) and ``saved_tokens`` (bytes of text
    that need no copy at or below it if shared turns are stored once).  Ends: ``conv_id, node``.

    Turns follow their number, null first; equal numbers follow a hash of their content.  A null role or text counts as
    empty.  Repeated rows are turns of their own.  ``conversations(conv_id)`` may add conversations without turns, which end
    at the root.  Rows without a ``conv_id`` are left out.  Other columns are ignored.  No conversations give no nodes.
    """
    work_root(turns.sparkSession)
    turns = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", "role", "text")
    sizes = turns.groupBy("conv_id").agg(F.count("*").alias("n"))
    if conversations is not None:
        sizes = (sizes.unionByName(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long"), F.lit(0).cast("long").alias("n"))).groupBy("conv_id").agg(F.sum("n").alias("n")))
    sizes = sizes.checkpoint()
    band = band or max(BAND, isqrt(sizes.agg(F.max("n")).first()[0] or 0) + 1)
    rows = staged(turns_on_path(turns, sizes, band), "conversation-paths")
    leaf, saved = F.col("n_convs") == F.col("n_ends"), (F.col("n_convs") - 1) * F.col("first.bytes")
    nodes = (rows.groupBy("node").agg(
        F.count("*").alias("n_convs"), F.sum(F.col("ends").cast("long")).alias("n_ends"),
        F.min(F.struct("conv_id", "depth", "bytes", "path")).alias("first"))
        .select("node", "first.conv_id", "first.depth", "first.path", "n_convs", leaf.cast("long").alias("n_leaves"),
                saved.alias("saved_tokens")).checkpoint())
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = (nodes.select("node", "conv_id", F.col("depth").cast("long"), "n_convs", F.get("path", F.size("path") - 2).alias("parent"))
             .join(subtree_sums(nodes, band), "node").join(parents, "parent", "left"))
    return (named.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"),
            rows.where("ends").select("conv_id", "node"))


def digests_of_ids(ends: DataFrame) -> DataFrame:
    """``(node, ids_sha256)``: SHA-256 of each node's conversation ids in ascending order, joined by commas.

    Ranges of ids are joined first, in any task; only these texts meet, one after another, so a node where a third of all
    conversations end needs no more memory than any other.
    """
    ranges = (ends.groupBy("node", F.shiftright("conv_id", RANGE_BITS).alias("range"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
              .select("node.a", "node.b", "range", "ids"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"], strict=True):
                if (a, b) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ids_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "ids_sha256"])

    return (ranges.repartition("a", "b").sortWithinPartitions("a", "b", "range")
            .mapInPandas(hashed, "a long, b long, ids_sha256 string").select(F.struct("a", "b").alias("node"), "ids_sha256"))


def trie_report(turns: DataFrame, conversations: DataFrame | None = None, band: int | None = None) -> DataFrame:
    """The nodes of ``prefix_trie`` without their keys, each with ``ends_sha256``, a digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, conversations, band)
    return (nodes.join(digests_of_ids(ends), "node", "left").drop("node")
            .withColumn("ends_sha256", F.coalesce("ids_sha256", F.sha2(F.lit(""), 256))).drop("ids_sha256"))
