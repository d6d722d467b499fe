"""Repeat removal against a plain search that remembers every window."""

import random
from collections import Counter, defaultdict

import pytest

from callmart.llm.repeats import PIECE, WORDS, RepeatSettings, remove_repeats, split_crowded


def plain(rows, unit, window):
    seen, out = {}, {}
    for doc, text in sorted({r for r in rows if r[0] is not None}, key=lambda r: r[0]):
        data = (text or "").encode()
        symbols = data.split() if unit == "word" else [data[i:i + 1] for i in range(len(data))]
        gone = set()
        for i in range(len(symbols) - window + 1):
            if tuple(symbols[i:i + window]) in seen:
                gone.update(range(i, i + window))
            seen[tuple(symbols[i:i + window])] = True
        kept = [s for i, s in enumerate(symbols) if i not in gone]
        out[doc] = (len(symbols), len(gone), (b" " if unit == "word" else b"").join(kept))
    return out


def corpus(seed):
    """Made-up texts: random words, shared passages, copies with an edit, periodic and odd ones."""
    draw = random.Random(seed)
    words = ["a", "b", "é", "cd", "日本", "the", "of"]
    passages = [" ".join(draw.choices(words, k=30)) for _ in range(4)]
    rows = [(i, " ".join([*draw.choices(words, k=draw.randint(0, 25)), draw.choice(passages),
                          *draw.choices(words, k=draw.randint(0, 25))])) for i in range(40)]
    rows += [(100 + i, rows[i][1]) for i in range(5)]
    rows += [(200 + i, rows[3][1][:50 + i] + "x" + rows[3][1][50 + i:]) for i in range(6)]
    rows += [(300, "the " * 400), (301, "the " * 90), (302, None), (303, ""), (304, "\t \n"), (305, "ab" * 900),
             (306, "a\x00b\x85c " * 20), (-5, rows[2][1]), (307, rows[2][1]), (307, rows[2][1]), (None, rows[1][1])]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("unit,window,gram", [("word", 6, 3), ("byte", 20, 7), ("byte", 5, 2), ("word", 20, 8)])
def test_matches_plain_search(spark, unit, window, gram):
    rows = corpus(window)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = remove_repeats(spark, docs, RepeatSettings(unit, window, gram)).collect()
    assert len(found) == len([r for r in rows if r[0] is not None])
    want = plain(rows, unit, window)
    for r in found:
        assert (r.n_symbols, r.n_removed, bytes(r.kept)) == want[r.doc_id], r.doc_id
        assert sum(b - a for a, b in r.spans) == r.n_removed


@pytest.mark.parametrize("unit,window,gram", [("word", 6, 3), ("byte", 20, 7)])
def test_small_groups_find_the_same(spark, unit, window, gram):
    rows = corpus(window)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = plain(rows, unit, window)
    for r in remove_repeats(spark, docs, RepeatSettings(unit, window, gram), group_symbols=100).collect():
        assert (r.n_symbols, r.n_removed, bytes(r.kept)) == want[r.doc_id], r.doc_id


def test_a_phrase_in_every_text_is_split(spark, tmp_path):
    draw, phrase = random.Random(5), [f"p{i}" for i in range(8)]
    texts = [draw.choices("abcdefgh", k=12) + phrase + draw.choices("abcdefgh", k=12) for _ in range(300)]
    texts += [texts[0][:12] + phrase + ["x"] * 12 for _ in range(40)]  # windows that are equal throughout
    rows = [(1, i, 0, 13, 12, " ".join(t).encode()) for i, t in enumerate(texts)]
    limit = 800
    pieces, copies = split_crowded(spark, spark.createDataFrame(rows, PIECE), WORDS, limit, str(tmp_path))
    sizes, places, seen = Counter(), defaultdict(set), defaultdict(set)
    for r in pieces.collect():
        sizes[r.key] += r["count"] + 20
        for i in range(r["count"]):
            places[r.doc_id, r["first"] + i].add(r.key)
    assert 1 < len(sizes) and max(sizes.values()) <= limit
    for doc, text in enumerate(texts):
        for i in range(13):
            seen[tuple(text[i:i + 20])].add((doc, i))
    gone = {(r.doc_id, r["first"]) for r in copies.collect()}
    assert gone
    for same in seen.values():  # equal windows meet in one group, or all but the first are known to be repeats
        keys = {k for place in same for k in places[place]}
        assert len(keys) == 1 and not same & gone or not keys and same & gone == same - {min(same)}


@pytest.mark.parametrize("near", [False, True])
def test_first_occurrence_stays_when_a_row_is_there_twice(spark, near):
    words = [f"w{i}" for i in range(90)]  # a made-up text that repeats a passage of its own
    passage = [f"p{i}" for i in range(45)]
    text = " ".join(words[:10] + passage + words[10:60] + passage + words[60:])
    rows = [(7, text), (7, text)] + [(9, " ".join(["x", *passage[:12], "y"]))] * near
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    want = plain(rows, "word", 20)
    for r in remove_repeats(spark, docs, RepeatSettings("word", 20, 8)).collect():
        assert (r.n_symbols, r.n_removed, bytes(r.kept)) == want[r.doc_id]


def test_null_text_beside_another_of_the_same_id(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text + " end"), (2, "start " + text), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = remove_repeats(spark, docs, RepeatSettings("word", 20, 8)).collect()
    assert sorted((r.doc_id, r.n_symbols, r.n_removed) for r in found) == [(1, 41, 0), (2, 0, 0), (2, 41, 40)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, kept string")
    assert remove_repeats(spark, docs, RepeatSettings("word", 20, 8)).count() == 0
