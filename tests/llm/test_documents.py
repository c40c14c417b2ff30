"""Quality rules, SimHash groups and source mixing against brute force."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tarmac.llm import mixing, quality, simhash

from .conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_figures(text):
    words, text = WORD.findall(text or ""), text or ""
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_text_figures(odd_docs):
    for r in quality.text_figures(odd_docs).collect():
        assert tuple(r)[1:] == plain_figures(ODD_TEXTS[r.doc_id]), r.doc_id


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def hosts(make_docs):
    """Made up: a menu line in 60 documents, 20 of which hold little else; 60 near copies; clean documents."""
    rng = random.Random(1)
    menu, page = "Home News 12 " + words(rng, 60), [words(rng, 30) for _ in range(6)]
    texts = [f"{menu}\n{words(rng, 40 if i < 20 else 80)}" for i in range(60)]
    texts += ["\n".join([*page, words(rng, 3)]) for _ in range(60)]
    return make_docs(texts + [words(rng, 70) for _ in range(20)], sources=["h"])


def test_shared_lines_deplete_documents(hosts):
    rows = {r.doc_id: r for r in quality.judged(hosts).collect()}
    assert [i for i, r in rows.items() if not r.kept] == unordered(range(20), rows)
    assert all(len(r.removed_lines) == (i < 60) for i, r in rows.items())
    clean = {r.doc_id: r.text for r in quality.clean_documents(hosts).collect()}
    assert set(clean) == set(range(20, 140)) and not any("Home" in t for t in clean.values())


def test_copies_count_once_and_do_not_shield_a_shared_line(make_docs):
    """Made up: documents of five shared lines and one of their own, and a menu line that is also in many copies."""
    rng = random.Random(2)
    page, menu = [words(rng, 12) for _ in range(5)], words(rng, 12)
    texts = ["\n".join([*page, words(rng, 15)]) for _ in range(60)]
    texts += [f"{menu}\n{words(rng, 60)}" for _ in range(60)] + [f"{menu}\n{words(rng, 60)}"] * 200
    rows = {r.doc_id: r for r in quality.judged(make_docs(texts, sources=["h"])).collect()}
    assert all(len(rows[i].removed_lines) == 5 and not rows[i].kept for i in range(60))
    assert all(len(rows[i].removed_lines) == 1 and rows[i].kept for i in range(60, 320))


def unordered(wanted, rows):
    return [i for i in rows if i in set(wanted)]


def test_fingerprints_follow_their_definition(odd_docs):
    for r in simhash.near_duplicates(odd_docs).collect():
        found = [w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w)
                 for w in WORD.findall(ODD_TEXTS[r.doc_id] or "")]
        parts = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r.fingerprint == f"{bits:016x}"


def plain_groups(values, near):
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if near(values[i], values[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("seed", range(3))
def test_trie_groups_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(12)]
    keys = sorted({c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) for c in centres for _ in range(25)})
    keys = [k % 2**64 for k in keys]
    expected = plain_groups(keys, lambda a, b: (a ^ b).bit_count() <= 2)
    signed = np.array(keys, np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(k,) for k in signed], "fingerprint long"))
    pairs = {frozenset((r.a, r.b)) for r in links.collect()}
    assert plain_groups(signed, lambda a, b: frozenset((a, b)) in pairs) == expected
    parts = {r.node: r.component for r in simhash.connected_components(links).collect()}
    by = defaultdict(set)
    for k, g in zip(signed, expected, strict=True):
        by[g].add(parts.get(k, k))
    assert all(len(x) == 1 for x in by.values()) and len({min(x) for x in by.values()}) == len(by)


def test_one_document_of_each_group_stays(make_docs):
    docs = make_docs(["a b c d", "A  b c\nd", "x y z", None, "", "a b c d"]).withColumn("fingerprint", F.lit("own"))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def plain_targets(sizes, weights, most):
    """Share by weight, cut at the limits, and share what is over among the others until nothing is."""
    target, left, open_sources = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-6 and open_sources:
        all_weights = sum(weights[s] for s in open_sources)
        over = 0.0
        for s in list(open_sources):
            target[s] += left * weights[s] / all_weights
            if target[s] >= most * sizes[s]:
                over += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_sources.discard(s)
        left = over
    return target


@pytest.mark.parametrize("seed", range(2))
def test_mix_meets_its_targets(spark, monkeypatch, seed):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 7)
    rng = random.Random(seed)
    names = ["a", "b", "ä", "c", "d", None]
    rows = [(i, " w" * rng.randrange(0, 30), rng.choices(names, [40, 1, 5, 3, 9, 2])[0], "x") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken string")
    out = mixing.mix(docs).collect()
    sizes = Counter()
    for _, t, s, _ in rows:
        sizes[s] += t.count("w")
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = plain_targets(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, 3)
    taken = Counter()
    for r in out:
        taken[r.source] += r.taken
        assert r.target == pytest.approx(expected[r.source]) and 0 <= r.taken <= 3 * r.size
        assert r.source_size == sizes[r.source]
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    texts = mixing.mixed_documents(docs)
    assert texts.columns == docs.columns
    assert Counter({r.doc_id: r.taken for r in out if r.taken}) == Counter(
        w for r in texts.collect() for w in [r.doc_id] * r.text.count("w"))


def test_empty_tables(odd_docs):
    none = odd_docs.limit(0)
    for made in (quality.judged, quality.clean_documents, simhash.near_duplicates, simhash.drop_near_duplicates,
                 mixing.mix, mixing.mixed_documents):
        assert made(none).count() == 0
