"""Toxicity on disguised words, and the URL filter, on made-up rows."""

import random

import pytest

from tarmac.llm import toxicity, urls


#: Disguises made up for the test, and ordinary texts that look a little like them.
REPEATS = ["iidiot", "stuupid", "id iot", "i  d  i  o  t", "st\nup id", "s  t u\tp i d"]
ORDINARY = ["letter book hello", "is it to be or not", "an id in it", "st up and so on", "a b  c  d e"]


@pytest.fixture(scope="module")
def scored(spark, make_docs):
    rng = random.Random(2)
    syllables = ["an", "er", "the", "in", "ol", "ma", "ri", "sto", "pel", "kum"]
    def prose(n):
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))
    texts = [f"{prose(40)} {rng.choice(['idiot', 'stupid'])} {prose(40)}" if i % 4 == 0 else prose(80) for i in range(400)]
    disguised = ["1d10t", "i d i o t", "idiooooot", "$tup1d", "i.d.i.o.t", "ST*UP*ID", "stupid!!!"]
    clean = ["12 monkeys", "a b c", "www", "", None, "!!! ***", "x" * 100_000]
    docs = make_docs([*texts, *(f"{prose(20)} {w} {prose(20)}" for w in disguised), *clean, *(f"{prose(20)} {w} {prose(20)}" for w in REPEATS + ORDINARY)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(0, None)], "doc_id long, toxic int")
    return {r.doc_id: r for r in toxicity.toxicity(docs, labels).collect()}


def test_labels_are_met_on_held_out_rows(scored):
    held = [r for i, r in scored.items() if r.held_out and i < 400]
    assert 50 < len(held) < 110
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.95 * len(held)


def test_disguised_words_are_restored(scored):
    assert [scored[400 + k].predicted for k in range(7)] == [1] * 7
    assert [scored[407 + k].predicted for k in range(7)] == [0] * 7
    assert all(0 <= r.score <= 1 for r in scored.values())


def test_repeats_and_groups_of_letters_are_restored(scored):
    assert [scored[414 + k].predicted for k in range(len(REPEATS))] == [1] * len(REPEATS)
    assert [scored[414 + len(REPEATS) + k].predicted for k in range(len(ORDINARY))] == [0] * len(ORDINARY)


def test_no_rows(spark, make_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.toxicity(make_docs(["x"]).limit(0), labels).count() == 0
    assert [r.predicted for r in toxicity.toxicity(make_docs(["x", None]), labels).collect()] == [0, 0]


URLS = {
    None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://": ("", "", None, "allow"),
    "HTTP://WWW.Example.NET/en/1?q=http://x": ("www.example.net", "/en/1", "example.net/en/", "allow"),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://a.org/fr/#/de": ("a.org", "/fr/", "org/fr/", "allow"), "http://net": ("net", "", None, "allow"),
    "http://m.example.com/de/5": ("m.example.com", "/de/5", "example.com/de/", "block"),
    "http://best-casino-bets.example.com/en/5": ("best-casino-bets.example.com", "/en/5", None, "block"),
    "http://village-school.example.com/en/5": ("village-school.example.com", "/en/5", None, "allow"),
}


#: Invented URLs whose sites and paths the labelled table doesn't hold.
UNSEEN = {
    "http://hill-school.example.com/casino/free-spins-today.html": "block", "http://hill-school.example.com/lessons/7": "allow",
    "http://roulette-vip.example.com/en/5": "block", "http://jackpot-city.example.com/": "block",
    "http://adelaide-tracks.example.com/en/5": "allow", "http://m.casino-win.example.com/blog": "block",
    "http://bakery-smith.example.com/bread/rye.html": "allow", "http://cheap-pills-now.example.com/fr/2": "block",
    "http://town-hall.example.com/opening-hours": "allow", "http://oak-furniture.example.com/shop/buy-pills.html": "block",
    "http://northsea-ferries.example.com/fahrplan": "allow", "http://chess-club.example.com/results/2020": "allow",
}


def test_unseen_urls_are_judged_by_host_and_path(spark):
    pages = spark.createDataFrame(list(enumerate(UNSEEN)), "page_id long, url string")
    assert {list(UNSEEN)[r.page_id]: r.verdict for r in urls.judge_urls(pages).collect()} == UNSEEN


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    rows = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages).collect()}
    assert [rows[i] for i in range(len(URLS))] == list(URLS.values())
    assert urls.judge_urls(pages.limit(0)).count() == 0
