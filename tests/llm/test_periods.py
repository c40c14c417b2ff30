"""Periodic runs against a plain search of every period."""

import random

import pytest

from tarmac.llm import periods

from .conftest import ODD_TEXTS


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i < len(words) - q and words[i] == words[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i - start + q >= max(6, 4 * q):
                    found.setdefault((start, i - start + q), q)
                start = None
    return sorted((start, length, q) for (start, length), q in found.items())


def plain_collapse(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def texts():
    """Texts made up of units that come again and again, with a changed word here and there."""
    rng, made = random.Random(4), []
    for _ in range(150):
        words = []
        while len(words) < rng.choice([10, 60, 400]):
            unit = [rng.choice("abcdefghij"[:rng.choice([1, 2, 10])]) for _ in range(rng.choice([1, 2, 3, 7, 16, 33]))]
            words += (unit * rng.randrange(1, 9))[:rng.randrange(1, 9 * len(unit))]
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = "X"
        made.append(" \n"[rng.random() < 0.2].join(words))
    return made


def test_runs_equal_a_plain_search(make_docs, texts, monkeypatch):
    monkeypatch.setattr(periods, "BLOCK_WORDS", 3000)
    some = 0
    for r in periods.collapse_runs(make_docs(texts + ODD_TEXTS)).collect():
        words = ((texts + ODD_TEXTS)[r.doc_id] or "").encode().split()
        runs = plain_runs(words)
        some += len(runs)
        assert [tuple(x) for x in r.runs] == runs, r.doc_id
        assert r.collapsed == plain_collapse([w.decode() for w in words], runs)
    assert some > 200


def test_report_names_the_longest_run(make_docs):
    docs = make_docs(["a b " * 4 + "c " * 8 + "end", "x y z", None])
    rows = sorted(periods.run_report(docs.unionByName(docs.where("doc_id = 0"))).collect())
    assert [tuple(r)[:6] for r in rows] == [(0, 2, 0, 8, 2, 4000)] * 2 + [(i, 0, *[None] * 4) for i in (1, 2)]


def test_no_documents(odd_docs):
    assert periods.run_report(odd_docs.limit(0)).count() == 0
