"""The conversation trie against nested dictionaries of every opening."""

import hashlib
import random
from collections import defaultdict

import pytest

from tarmac.llm.prefix_trie import prefix_trie, trie_report

TURNS = "conv_id long, turn long, role string, text string, node string"


def plain_trie(conversations):
    members, below = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        children = below[path]
        leaves[path] = sum(leaves[x] for x in children) or 1
        saved[path] = sum(saved[x] for x in children) + (len(path[-1][1].encode()) * (len(members[path]) - 1) if path else 0)
        if path:
            below[path[:-1]].append(path)
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(below[p]), leaves[p], saved[p],
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)).encode()).hexdigest())
                  for p, m in members.items())


@pytest.mark.parametrize("band", [None, 1, 3])
def test_trie_equals_every_opening(spark, band):
    """Conversations made up for the test, from few different turns, so that most openings are shared."""
    rng = random.Random(band or 0)
    made = {c: [(rng.choice(["user", "assistant"]), rng.choice(["", "hé", "why?"])) for _ in range(rng.randrange(9))]
            for c in range(-5, 90)} | {5000 + c: [("user", "hé")] * 7 for c in range(40)}
    rows = [(c, k if k else None, role, text or None, "own") for c, turns in made.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows += [(None, 1, "user", "lost", "own")]
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    out = trie_report(spark.createDataFrame(rows, TURNS), ids, band)
    assert out.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted((r[0], r[1], -1 if r[2] is None and r[1] == 0 else r[2], *r[3:]) for r in out.collect()) == plain_trie(made)


def test_ends_name_every_conversation(spark):
    turns = spark.createDataFrame([(7, 1, "user", "a", ""), (7, 1, "user", "a", ""), (8, 1, "user", "a", "")], TURNS)
    nodes, ends = prefix_trie(turns)
    assert sorted((r.conv_id, r.depth) for r in nodes.join(ends.withColumnRenamed("conv_id", "own"), "node").collect()) == [(7, 1), (7, 2)]


def test_no_conversations(spark):
    assert trie_report(spark.createDataFrame([], TURNS)).count() == 0
