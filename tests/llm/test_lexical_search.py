"""Ranked search against scoring every document for every query; the texts are made up for the test."""

import math
import random
import re

from callmart.llm import lexical_search
from callmart.llm.lexical_search import plan_queries, search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(docs, queries, top=10):
    held = [(i, plain_terms(t)) for i, t in docs if i is not None and plain_terms(t)]
    n_docs, n_terms = len(held), sum(len(t) for _, t in held)
    found = {}
    for query in {q for q, _ in queries if q is not None}:
        words = {w for q, t in queries if q == query for w in plain_terms(t)}
        weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(w in t for _, t in held) + 1))) for w in words}
        scores = []
        for i, t in held:
            m = 10 + 90 * len(t) * n_docs // n_terms
            scores.append((-sum(weight[w] * (10**9 * t.count(w) // (1000 * t.count(w) + 8 * m)) for w in words), i))
        found |= {(query, rank): (i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:top], 1)}
    return found


def made_up(draw, n):
    vocabulary = ["the", "of", "Die", "Über", "naïve", "x1"] * 8 + [f"w{i}" for i in range(120)]
    return [draw.choice([" ", "-", "\x7f", "\n"]).join(draw.choices(vocabulary, k=draw.randint(1, 40))) for _ in range(n)]


def test_matches_scoring_every_pair(spark, monkeypatch):
    draw = random.Random(8)
    texts = made_up(draw, 150)
    docs = [*enumerate(texts + texts[:20] + [None, "", "?!", "THE " * 2000]), (None, texts[0]), (5, texts[5])]
    items = made_up(draw, 30)
    queries = [*enumerate(items + [None, "", "of the", "nowhere"]), (3, items[3]), (4, "w1 w2 w3"), (None, "the")]
    want = plain_search(docs, queries)
    spread = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for block_terms, cells in ((50_000, 4_000_000), (60, 5000)):
        monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
        monkeypatch.setattr(lexical_search, "CELLS", cells)
        found = search(spark, spread, asked).collect()
        assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found} == want and len(found) == len(want) > 250


def test_shared_terms_are_summed_once():
    shared = {b"a", b"b", b"c", b"d"}
    plan = plan_queries([(1, shared | {b"x"}), (2, shared | {b"y"}), (3, shared), (4, {b"a", b"z"})])
    additions = sum(len(parts) - len(targets) for targets, parts, _ in plan.steps)
    assert additions <= 6  # one by one they would be 12


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert search(spark, docs, queries).count() == 0
    assert search(spark, docs, queries.limit(0)).count() == 0
