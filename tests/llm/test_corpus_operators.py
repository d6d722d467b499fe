"""Near copies, leaks, mixing, token files and toxicity on small made-up texts, against plain Python."""

import os
import random
import zlib
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from callmart.llm import decontamination, mixing, near_duplicates, token_files, toxicity
from callmart.session import work_folder

ODD = [None, "", " \t\n", "a", "a b", "É é", "x " * 3000]


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(spark):
    draw = random.Random(5)
    base = [" ".join(f"w{draw.randrange(500)}" for _ in range(150)) for _ in range(12)]
    texts = ODD + base + base[:3] + [t + " End" for t in base for _ in range(2)] + [t[:-6] for t in base]
    prints = [plain_simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    docs = spark.createDataFrame([*enumerate(texts), (9, texts[9])], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(spark, docs).collect()
    assert len(found) == len(texts) + 1 and len(set(group)) < len(texts) - 4
    assert all((r.fingerprint % 2**64, r.component_id) == (prints[r.doc_id], group[r.doc_id]) for r in found)
    kept = near_duplicates.keep_one_per_group(spark, docs)
    assert {r.doc_id for r in kept.collect()} == set(group) and kept.columns == docs.columns


def test_leaks_are_found_and_clean_texts_left(spark):
    draw = random.Random(6)
    some = lambda n: [f"v{draw.randrange(3000)}" for _ in range(n)]
    items = [some(40) for _ in range(5)]
    edited = items[1][:20] + ["new"] + items[1][21:]
    texts = ODD + [" ".join(some(30) + items[0] + some(30)), " ".join(some(5) + edited), " ".join(items[2][:20] + some(50))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(map(" ".join, items)), (8, None), (9, "a b")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start_word) for r in decontamination.find_leaks(
        spark, docs, bench, decontamination.LeakSettings(similarity=0.7)).collect()}
    assert found == {(4, 9, 0), (7, 0, 30), (8, 1, 5)}  # the item of two words stands in the text of two words
    assert decontamination.find_leaks(spark, docs.limit(0), bench).count() == 0


@pytest.mark.parametrize("weights", [{"a": 5.0, "b": 3.3, None: 0.4, "c": 0.01}, {"a": 0.9} | {f"s{i}": 0.1 / 19 for i in range(19)}])
def test_schedule_stays_within_a_block_of_the_weights(weights):
    exact, done = {s: Fraction(w) for s, w in weights.items()}, dict.fromkeys(weights, 0)
    total = sum(exact.values())
    slots = mixing.pfair_slots(weights, dict.fromkeys(weights, 5000))
    for slot, (source, block, at) in enumerate(slots):
        assert (block, at) == (done[source], slot)
        done[source] += 1
        assert all(abs(done[s] - (slot + 1) * w / total) < 1 for s, w in exact.items())
        if done[source] == 5000:
            break


def test_blocks_keep_their_windows_after_a_source_runs_out():
    weights, blocks = {"a": 0.7, "b": 0.2, "c": 0.1}, {"a": 3, "b": 50, "c": 40}
    found = list(mixing.pfair_slots(weights, blocks))
    assert len({slot for _, _, slot in found}) == len(found) == 93
    assert all(j / weights[s] - 1.001 < slot < (j + 1) / weights[s] + 0.001 for s, j, slot in found)


def test_mix_keeps_every_row(spark):
    rows = [(i, "a" if i % 3 else None, f"t{i}", i) for i in range(300)] + [(7, "a", "t7", 7), (None, "b", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, slot int")
    assert sorted(map(str, mixing.mix(spark, docs, block_rows=4).collect())) == sorted(map(str, docs.collect()))
    assert mixing.mix(spark, docs.limit(0)).columns == docs.columns


@pytest.mark.parametrize("width", [5, 8, 16, 17])
def test_packed_ids_are_read_from_the_middle(width):
    ids = token_files.np.random.default_rng(1).integers(0, 2**width, 1000)
    assert (token_files.unpack(token_files.pack(ids, width), width, 13, 900) == ids[13:900]).all()


def test_token_file_round_trip(spark):
    texts = ODD + ["a  b", " a\n\nb ", "x<|endoftext|> y", "it's 12a b12, ¿que? 日本 🙂\tq", "don't.stop --- a_b __\x00 ²³"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)][::-1], "doc_id long, text string").repartition(3)
    blocks = token_files.write_token_file(spark, docs, work_folder(spark, "test_tokens"))
    found, start = sorted(token_files.token_documents(blocks).collect()), 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids)))
        start += len(ids)


def test_automaton_accepts_one_edit_and_stems():
    automaton = toxicity.LexiconAutomaton(["blorp", "zud*", "kim"], 5)
    kinds = {w: automaton.kind(w) for w in ("blorp", "blrp", "bloorp", "blarp", "lborp", "kim", "kem", "zudding", "zu", "", "q")}
    assert kinds == {"blorp": 2, "blrp": 1, "bloorp": 1, "blarp": 1, "lborp": 0, "kim": 2, "kem": 0, "zudding": 2, "zu": 0, "": 0, "q": 0}


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(8)  # the insults are made up for the test
    rows = []
    for i in range(600):
        words = [f"u{draw.randrange(200)}" for _ in range(40)]
        if i % 4 == 0:
            words[draw.randrange(40)] = draw.choice(["blorpy", "zudding", "krimble"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.filter("doc_id < 400").select("doc_id", "toxic"))
    scored = table.filter("doc_id >= 400").withColumn("hit", model.score("text") >= 0.7)
    assert scored.filter((F.col("toxic") == 1) != F.col("hit")).count() <= 4
    odd = spark.createDataFrame([(t,) for t in ODD], "text string").select(model.score("text").alias("s")).collect()
    assert all(0 <= r.s < 0.7 for r in odd)
    assert toxicity.fit_toxicity(table.limit(0), table.limit(0)).terms == ()


def test_misspelled_insults_are_found_in_held_out_texts(spark):
    draw = random.Random(9)  # the insults and their misspellings are made up for the test
    insults = {"blorp": "blrp", "zudding": "zuddung", "krimb": "krrimb"}
    rows = []
    for i in range(600):
        words = [f"u{draw.randrange(200)}" for _ in range(40)]
        if i % 4 == 0:
            insult = draw.choice(list(insults))
            words[draw.randrange(40)] = insult if i < 400 else insults[insult]
        elif i % 4 == 1:
            words[draw.randrange(40)] = "lorp"  # an ordinary word, one edit from an insult
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.filter("doc_id < 400").select("doc_id", "toxic"))
    scored = table.filter("doc_id >= 400").withColumn("hit", model.score("text") >= 0.7)
    assert scored.filter((F.col("toxic") == 1) != F.col("hit")).count() == 0


def test_toxicity_terms_of_a_batch_with_one_class(spark):
    texts = spark.createDataFrame([("Blorp, blorp kim", 1)], "text string, toxic int")
    found = texts.mapInPandas(toxicity._candidate_terms, "term string, toxic int, texts long").collect()
    assert {tuple(r) for r in found} == {("blorp", 1, 1), ("blor*", 1, 1), ("blorp*", 1, 1), ("kim", 1, 1)}


@pytest.mark.parametrize("size", [65_535, 65_600])
def test_long_items_get_their_true_fingerprint(spark, size):
    hashes = spark.range(size).select(F.xxhash64("id").alias("h")).agg(F.collect_list("h").alias("s"))
    row = decontamination._with_simhash(hashes.withColumn("s", F.concat("s", F.array_repeat(F.col("s")[0], 40_000))), "s", "p").first()
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in row.s) > len(row.s))
    assert row.p % 2**64 == want


@pytest.mark.parametrize("text, quoted", [('"blorp is bad"', 1), ('"you blorp there"', 1), ('"you are a blorp"', 1),
                                          ('"fine" you blorp', 0), ('you blorp "fine"', 0), ('"one" blorp "two"', 0)])
def test_quoted_words_are_told_from_direct_ones(text, quoted):
    exact, misspelled, found, _ = toxicity.TextMatcher(["blorp"], toxicity.ToxicitySettings()).counts(text)
    assert (found, exact + misspelled) == (quoted, 1 - quoted)
