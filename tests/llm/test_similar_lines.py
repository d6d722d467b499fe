"""The line join against a comparison of all pairs."""

import random

from callmart.llm import similar_lines
from callmart.llm.similar_lines import line_links, repeated_lines, without_repeated_lines


def test_matches_all_pairs(spark):
    draw = random.Random(3)
    vocabulary = ["the", "of"] * 20 + [f"w{i}" for i in range(60)]
    base = [draw.choices(vocabulary, k=draw.randint(1, 25)) for _ in range(40)]
    make = lambda: " ".join(w for w in draw.choice(base) if draw.random() > 0.05) + draw.choice(["", " New", "  "])
    rows = [(i, "\n".join(make() for _ in range(draw.randint(0, 6)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n \t"), (5, rows[5][1]), (None, rows[6][1]), (103, "x " * 4000)]
    lines = sorted({(d, k, frozenset(x.lower().split())) for d, t in rows if d is not None
                    for k, x in enumerate((t or "").split("\n")) if x.split()}, key=lambda x: x[:2])
    want = {}
    for i, (doc, k, words) in enumerate(lines):
        near = [(-len(words & w) / len(words | w), d, n) for d, n, w in lines[:i] if len(words & w) >= 0.8 * len(words | w)]
        if near:
            want[doc, k] = min(near)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.line): (-r.similarity, r.first_doc_id, r.first_line) for r in repeated_lines(spark, docs).collect()}
    assert found == want and len(want) > 50
    clean = {(r.doc_id, r.text) for r in without_repeated_lines(spark, docs).collect() if r.doc_id is not None}
    assert clean == {(d, t if d is None or not t else "\n".join(x for k, x in enumerate(t.split("\n")) if (d, k) not in want))
                     for d, t in rows if d is not None}


def test_all_links_between_wordings_are_kept(spark):
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(words), " ".join(words[1:]), " ".join(words[:-1]), " ".join(words), "alone"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.first_doc_id, round(r.similarity, 3)) for r in line_links(spark, docs).collect()}
    same = {(0, 0, 1), (1, 1, 1), (2, 2, 1), (3, 0, 1), (4, 4, 1)}
    assert found == same | {(1, 0, 0.95), (2, 0, 0.95), (2, 1, 0.9)}


def test_a_wording_is_sent_once_to_its_family(spark, tmp_path, monkeypatch):
    sets = [(i, (i, 0), [w for w in range(30) if w != i]) for i in range(12)]
    full = spark.createDataFrame(sets, "id long, at struct<doc_id: long, line: int>, words array<long>")
    pairs = spark.createDataFrame([(i, j) for i in range(12) for j in range(i + 1, 12)], "x long, y long")
    found = lambda folder: sorted((r["at"].doc_id, r["first"].doc_id, round(r.similarity, 3)) for r in
                                  similar_lines._verified(pairs, full, 0.8, f"{tmp_path}/{folder}").collect())
    want = sorted((j, i, 0.933) for i in range(12) for j in range(i + 1, 12))
    assert found("one") == want and spark.read.parquet(f"{tmp_path}/one/members").count() == len(sets)
    monkeypatch.setattr(similar_lines, "PLACE_PAIRS", 5)  # now the family is dealt out to several places
    assert found("grid") == want and spark.read.parquet(f"{tmp_path}/grid/met").select("meet").distinct().count() > 1


def test_empty_table(spark):
    assert repeated_lines(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
