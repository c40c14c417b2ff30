"""Near-duplicate documents by SimHash fingerprints, joined through a binary trie."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components, local_roots
from tarmac.llm.shared import own_columns, small_or_not, staged

#: Shingles hashed and counted at a time, and node pairs followed at a time: both bound a task's memory.
BLOCK = 1 << 16
PAIRS = 1 << 20


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash as a signed integer: a bit is set if over half of the shingles' XXH64 hashes set it.

    ASCII letters are lower-cased; words are split at ASCII white space.  A text with fewer words than a
    shingle is one shingle; a null or blank text gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total, votes = len(words) - size + 1, np.zeros(64, np.int64)
    for at in range(0, total, BLOCK):
        part = words[at:at + BLOCK + size - 1]
        joined = map(b" ".join, zip(*(part[k:] for k in range(size)), strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(42)), ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > total).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)``, one row per input row."""
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", of_texts("text").alias("fingerprint"))


def trie_roots(keys: np.ndarray, shared_bits: int, budget: int) -> np.ndarray:
    """Group sorted distinct 64-bit keys that links of at most ``budget`` differing bits connect.

    Only keys with the same first ``shared_bits`` bits are compared.  The sorted array is the trie: a node
    is a range of keys with a common prefix.  Pairs of nodes go down together, one bit at a time, adding
    up the bits in which they differ; a pair is dropped when it exceeds the budget, or when all keys
    below it are in one group already.  Returns for each key the first key of its group.
    """
    root = np.arange(len(keys))
    if not len(keys):
        return root
    lead = keys >> np.uint64(64 - shared_bits)
    first = np.flatnonzero(np.r_[True, lead[1:] != lead[:-1]])
    last = np.r_[first[1:], len(keys)]
    wide = last - first > 1
    first, last = first[wide], last[wide]
    # Work of (depth, ranges of both nodes, differing bits); pairs of a node with itself come first.
    work = [(shared_bits, first, last, first, last, np.zeros(len(first), np.int8))]
    while work:
        depth, a0, a1, b0, b1, apart = work.pop()
        changes = np.cumsum(np.r_[0, root[1:] != root[:-1]])
        done = (changes[a0] == changes[a1 - 1]) & (changes[b0] == changes[b1 - 1]) & (root[a0] == root[b0])
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        leaf = single & ~done
        if leaf.any():
            i, j = a0[leaf], b0[leaf]
            near = np.bitwise_count(keys[i] ^ keys[j]) <= budget
            root = local_roots(root, i[near], j[near])
        a0, a1, b0, b1, apart = (x[~done & ~single] for x in (a0, a1, b0, b1, apart))
        if not len(a0):
            continue
        if len(a0) > PAIRS:
            half = len(a0) // 2
            work += [(depth, *(x[half:] for x in (a0, a1, b0, b1, apart))),
                     (depth, *(x[:half] for x in (a0, a1, b0, b1, apart)))]
            continue
        bit = np.uint64(63 - depth)
        a_mid, b_mid = (np.searchsorted(keys, ((keys[lo] >> bit) | np.uint64(1)) << bit) for lo in (a0, b0))
        same = a0 == b0
        crossed = [(a0, a_mid, b_mid, b1, apart + 1)]
        other = ~same
        crossed += [tuple(x[other] for x in pair) for pair in (
            (a_mid, a1, b0, b_mid, apart + 1), (a0, a_mid, b0, b_mid, apart), (a_mid, a1, b_mid, b1, apart))]
        inner = [tuple(x[same] for x in pair) for pair in (
            (a0, a_mid, a0, a_mid, apart), (a_mid, a1, a_mid, a1, apart))]
        for pairs in (crossed, inner):
            x0, x1, y0, y1, bits = (np.concatenate(x) for x in zip(*pairs, strict=True))
            keep = (x1 > x0) & (y1 > y0) & (bits <= budget) & ((x0 != y0) | (x1 - x0 > 1))
            if keep.any():
                work.append((depth + 1, *(x[keep] for x in (x0, x1, y0, y1, bits))))
    return root


def fingerprint_links(distinct: DataFrame, budget: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect distinct fingerprints of at most ``budget`` differing bits.

    Two such fingerprints agree in at least one of ``budget + 1`` equal blocks of bits, so each is dealt to
    one trie for each block.  A trie returns a spanning forest of its links, never all pairs: at most one
    link for each fingerprint and block.
    """
    width = 64 // (budget + 1)
    turned = [F.struct(F.lit(k).alias("block"),
                       (F.col("fingerprint") if k == 0 else F.shiftleft("fingerprint", k * width).bitwiseOR(
                           F.shiftrightunsigned("fingerprint", 64 - k * width))).alias("key"))
              for k in range(budget + 1)]

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"block": [], "key": []}, dtype="int64"), *batches])
        for block, keys in rows.groupby("block")["key"]:
            keys = np.unique(keys.to_numpy().astype(np.int64).view(np.uint64))
            root = trie_roots(keys, width, budget)
            moved = np.flatnonzero(root != np.arange(len(keys)))
            turn = int(block) * width
            a, b = (((x >> np.uint64(turn)) | (x << np.uint64(64 - turn)) if turn else x).view(np.int64)
                    for x in (keys[moved], keys[root[moved]]))
            yield pd.DataFrame({"a": a, "b": b})

    return (distinct.select(F.explode(F.array(*turned)).alias("x")).select("x.block", "x.key")
            .repartition("block", F.shiftrightunsigned("key", 64 - width))
            .mapInPandas(links, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, budget: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per input row of ``docs(doc_id, text)``.

    ``fingerprint`` is 16 lower-case hexadecimal digits.  Fingerprints link at ``budget`` or fewer differing
    bits; ``component_id`` is the smallest ``doc_id`` reachable through links, the row's own included.
    Null and blank texts share the zero fingerprint and link like any other.  Null ids never become a
    component id unless nothing else is linked.  Other columns are ignored; no rows give no rows.
    """
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    parts = connected_components(fingerprint_links(firsts.select("fingerprint"), budget))
    joined = (firsts.join(parts, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("part")).checkpoint())
    lowest = joined.groupBy("part").agg(F.min("first_id").alias("component_id"))
    named = joined.join(lowest, "part").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, budget: int = 2) -> DataFrame:
    """``docs`` without the documents that have a near duplicate of smaller id.

    Rows that repeat one ``doc_id`` stay or go together.
    """
    later = staged(near_duplicates(docs, shingle, budget).where("doc_id != component_id")
                   .select("doc_id").distinct(), "near-duplicates")
    return docs.join(small_or_not(later), "doc_id", "left_anti").select(*own_columns(docs))
