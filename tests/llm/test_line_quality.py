"""Quality measures against plain Python over small made-up texts."""

import re
from collections import Counter

from callmart.llm.line_quality import LineSettings, line_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_counts(spark):
    texts = [None, "", " \t\r\n\x0b\x0c ", "a", "a b", "a b c a b c", "the the the the", "x\n x\nx\n\nx \n é🙂 é🙂\n é🙂 é🙂",
             "#1 *2 $3 %4 &5 |6 <7 >8 a\x85b\xa0c", "a b c d e " * 30, " ".join(map(str, range(200))), "a  b\tc\na b c"]
    rows = [(i, "h", t, i) for i, t in enumerate(texts)] + [(4, "h", texts[4], 0), (None, None, "a b c", 1)]
    found = line_quality(spark, spark.createDataFrame(rows, "doc_id long, host string, text string, kept int")).collect()
    assert len(found) == len(rows)
    for r in found:
        want = plain("a b c" if r.doc_id is None else texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 2 * want[4] > want[0])


def test_documents_of_host_boilerplate_are_rejected(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    shared = " ".join(f"s{k}" for k in range(80))
    rows = [(i, "a", own(i) + "\n" + " ".join(shared.split()[:20])) for i in range(20)]
    rows += [(100 + i, "a", own(i + 500) + "\n" + shared + " ") for i in range(12)]
    rows += [(200, "b", own(900) + "\n" + shared)]
    docs = spark.createDataFrame(rows, "doc_id long, host string, text string")
    kept = {r.doc_id: r.kept for r in line_quality(spark, docs, LineSettings(documents=10)).collect()}
    assert all(kept[i] for i in range(20)) and kept[200] and not any(kept[100 + i] for i in range(12))


def test_boilerplate_lines_are_cut_out(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    rows = [(i, "a", f"Menu  Home\n{own(i)}\n\n menu  home\t\nlast {i}") for i in range(10)] + [(10, "b", "Menu  Home\n" + own(10))]
    docs = spark.createDataFrame(rows, "doc_id long, host string, text string")
    found = {r.doc_id: (r.clean_text, r.n_boilerplate, r.kept) for r in line_quality(spark, docs).collect()}
    assert found == {i: (f"{own(i)}\n\nlast {i}", 4, True) for i in range(10)} | {10: (rows[10][2], 0, True)}


def test_boilerplate_does_not_depend_on_the_size_of_the_host(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    shared = " ".join(f"s{k}" for k in range(80))
    rows = [(i, "a", own(i) + ("\n" + shared if i < 12 else "")) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, host string, text string")
    assert {r.doc_id for r in line_quality(spark, docs).collect() if not r.kept} == set(range(12))


def test_copies_of_a_text_are_not_boilerplate(spark):
    text = "\n".join(" ".join(f"w{i}x{k}" for k in range(20)) for i in range(4))
    docs = spark.createDataFrame([(i, "a", text) for i in range(15)], "doc_id long, host string, text string")
    assert all(r.kept and r.clean_text == text for r in line_quality(spark, docs).collect())


def test_empty_table(spark):
    assert line_quality(spark, spark.createDataFrame([], "doc_id long, host string, text string")).count() == 0
