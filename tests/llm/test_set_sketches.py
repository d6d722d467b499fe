"""Near copies by shared shingles against a comparison of all pairs; the texts are made up for the test."""

import random

import numpy as np
import pytest

from callmart.llm import set_sketches
from callmart.llm.set_sketches import NearCopySettings, keep_first_copies, merged, near_copy_groups, plausible, registers


def plain_set(text, width=4):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def plain_groups(sets, percent=80):
    group = list(range(len(sets)))
    near = [[j for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= percent * len(a | b)] for a in sets]
    while True:
        best = [min([group[i], *(group[j] for j in near[i])]) for i in range(len(sets))]
        if best == group:
            return group
        group = best


def made_up_texts():
    draw = random.Random(12)
    texts = [None, "", " \t\n", "a", "A", "a b", "b a", "a b c", "a b c d", "É é É é", "é é é é", "x " * 3000]
    for _ in range(12):
        base = [f"w{draw.randrange(4000)}" for _ in range(draw.choice([8, 40, 200]))]
        for _ in range(draw.choice([1, 4, 25])):  # edits add up, so that only chains link the first and the last
            texts.append(" ".join(base))
            base = base.copy()
            for _ in range(draw.choice([0, 1, len(base) // 50])):
                base[draw.randrange(len(base))] = f"n{draw.randrange(4000)}"
            base += draw.choice([[], [], ["End"]])
    return texts


@pytest.mark.parametrize("rounds, block", [(0, 2_000_000), (0, 400), (2, 2_000_000)])
def test_groups_match_all_pairs(spark, monkeypatch, rounds, block):
    monkeypatch.setattr(set_sketches, "ROUNDS", rounds)
    monkeypatch.setattr(set_sketches, "BLOCK_SHINGLES", block)
    texts = made_up_texts()
    sets = [plain_set(t) for t in texts]
    want = plain_groups(sets)
    rows = [*enumerate(texts), (20, texts[20]), (None, texts[20]), (None, "nowhere else to be seen")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")
    found = near_copy_groups(spark, docs).collect()
    assert len(found) == len(rows) and len(set(want)) < len(texts) - 40
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found if r.doc_id is not None} \
        == {(i, len(s), want[i]) for i, s in enumerate(sets)}
    assert {r.component_id for r in found if r.doc_id is None} == {want[20], None}
    kept = keep_first_copies(spark, docs)
    assert {r.doc_id for r in kept.collect()} - {None} == set(want) and kept.columns == docs.columns


def test_sketches_estimate_similarity_and_merge():
    draw = np.random.default_rng(2)
    shared, a, b = (draw.integers(0, 2**63, n).astype(np.uint64) for n in (6000, 1500, 1500))
    left, right = np.concatenate([shared, a]), np.concatenate([shared[:3000], b])
    sketches = registers([left, right, np.concatenate([left, right]), left[:10]])
    assert (merged(sketches[0], sketches[1]) == sketches[2]).all()
    size = np.array([len(left)])
    assert plausible(sketches[:1], sketches[2:3], size, np.array([9000]), 0.8)[0]
    assert not plausible(sketches[:1], sketches[1:2], size, size, 0.8)[0]


def test_empty_table(spark):
    assert near_copy_groups(spark, spark.createDataFrame([], "doc_id long, text string"), NearCopySettings()).count() == 0
