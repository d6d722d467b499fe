"""The n-gram model: exact base counts, probabilities that sum to one, and held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from callmart.llm.language_model import Tokens, fit_language_model, pair_halves, pair_keys

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or "")) + ["\n"]


def cuts(counts):
    """The discounts for counts of 1, 2 and more."""
    n = Counter(counts.values())
    y = n[1] / (n[1] + 2 * n[2])
    return [min(max(k - (k + 1) * y * (n[k + 1] / n[k] if n[k] else 0.5), 0.1), k - 0.1) for k in (1, 2, 3)]


def plain_score(train, text):
    """The log10 probability by the formula of interpolated modified Kneser-Ney, with plain counters."""
    couples = lambda t: list(zip(["^", *tokens(t)], tokens(t)))
    pairs = Counter(p for t in train for p in couples(t))
    firsts, seconds = Counter(), Counter(b for _, b in pairs)
    for (a, _), n in pairs.items():
        firsts[a] += n
    cut, low = cuts(pairs), cuts(seconds)
    taken = lambda n, by: by[min(n, 3) - 1] if n else 0
    rest = sum(taken(n, low) for n in seconds.values()) / len(pairs)
    total = 0
    for a, b in couples(text):
        single = (seconds[b] - taken(seconds[b], low)) / len(pairs) + rest / (len(seconds) + 1)
        left = sum(taken(n, cut) for (x, _), n in pairs.items() if x == a) / firsts[a] if firsts[a] else 1
        total += math.log10((pairs[a, b] - taken(pairs[a, b], cut)) / max(firsts[a], 1) + left * single)
    return total


def test_pairs_of_a_frequent_word_spread():
    words = np.random.default_rng(3).integers(3, 2**64, 4000, np.uint64)
    keys = pair_keys(np.full(4000, words[0]), words)
    assert np.bincount((keys >> np.uint64(60)).astype(int), minlength=16).max() < 400
    first, second = pair_halves(keys)
    assert set(first >> np.uint64(32)) == {words[0] >> np.uint64(32)}
    assert (second >> np.uint64(32) == words >> np.uint64(32)).all()


def test_scores(spark, monkeypatch):
    monkeypatch.setattr("callmart.llm.language_model.SHARD_BYTES", 1000)  # several shards
    draw = random.Random(1)
    phrases = ["ba ko réba", "THE lim", "ko ba lim the", "x", "réba ko ko"]
    make = lambda: " ".join(draw.choices(phrases, k=draw.randint(1, 20)))
    train = [make() for _ in range(80)] + [None, "", " \n", "x" * 3000, "É é"]
    train += [" ".join(f"n{int(draw.paretovariate(0.8))}" for _ in range(20)) for _ in range(30)]  # many rare words
    test = [make() for _ in range(20)] + [None, "", "zzz\x85q 日本"]
    model = fit_language_model(spark, spark.createDataFrame([(t,) for t in train], "text string").repartition(3))
    counts = Counter(w for t in train for w in tokens(t))
    assert (model.tokens, model.distinct) == (sum(counts.values()), len(counts))
    rows = spark.createDataFrame(list(enumerate(test)), "i int, text string")
    found = {r.i: r.s for r in rows.select("i", model.score("text").alias("s")).collect()}
    whole = model.tokens + 0.5 * (model.distinct + 1)
    for i, text in enumerate(test):
        words = tokens(text)
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(w in counts for w in words))
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / whole) for w in words))
        assert found[i].score == pytest.approx(plain_score(train, text), rel=1e-6)
    own, other = (sum(getattr(found[i], k) for i in range(20)) for k in ("score", "base_score"))
    assert own > other
    arrays = model.arrays()
    for before in ("ba", "ko"):  # after any word, the known tokens and one unknown have probability one together
        logs = [model.log_tokens(Tokens([f"{before} {w}"]), arrays)[1][1] for w in counts if w != "\n"]
        logs += [model.log_tokens(Tokens([before]), arrays)[1][1], model.log_tokens(Tokens([f"{before} qqq"]), arrays)[1][1]]
        assert sum(10**x for x in logs) == pytest.approx(1, abs=1e-6)


def test_empty_table(spark):
    model = fit_language_model(spark, spark.createDataFrame([], "text string"))
    row = spark.createDataFrame([("ab",)], "text string").select(model.score("text").alias("s")).first().s
    assert row.n_known == 0 and row.score == row.base_score == 0
