"""Periodic runs against a search of all stretches; the texts are made up for the test."""

import random

import pytest

from callmart.llm.periodic_runs import RunSettings, periodic_runs


def plain_runs(words, settings):
    """Every stretch that fits the definition, found by trying all starts and periods."""
    found, n = set(), len(words)
    for q in range(1, n // settings.times + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            if length >= max(settings.length, settings.times * q):
                shortest = next(p for p in range(1, q + 1)
                                if all(words[i] == words[i + p] for i in range(start, start + length - p)))
                if shortest == q:
                    found.add((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts():
    draw = random.Random(4)
    texts = [None, "", " \t\n", "one", "a " * 5, "a " * 6, "a b " * 4, "x " * 3000, "é É " * 9, "a b c d e " * 3]
    for _ in range(250):
        text = []
        while len(text) < draw.randint(1, 90):
            part = draw.choices("ab" if draw.random() < 0.5 else "abcdefgh", k=draw.randint(1, 7))
            text += part * draw.choice([1, 1, 2, 4, 5, 9])
            if draw.random() < 0.2:
                text += text[-40:]
        texts.append(draw.choice([" ", "\n", " \t "]).join(text))
    return texts


@pytest.mark.parametrize("settings", [RunSettings(), RunSettings(length=3, times=3), RunSettings(length=20, times=5)])
def test_matches_a_search_of_all_stretches(spark, settings):
    texts = made_up_texts()
    rows = [*enumerate(texts), (3, texts[3]), (None, "a b " * 5), (2**60 + 1, "z " * 7)]
    docs = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id long, text string, runs string")
    found = periodic_runs(docs, settings).collect()
    assert len(found) == len(rows) and {2**60 + 1, None} <= {r.doc_id for r in found}
    by_id, with_runs = dict(rows), 0
    for row in found:
        words = (by_id[row.doc_id] or "").split()
        runs = plain_runs(words, settings)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert [(r.start, r.length, r.period) for r in row.runs] == runs, words
        assert row.kept == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row.n_words == len(words)
        with_runs += bool(runs)
    assert with_runs > 50


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
