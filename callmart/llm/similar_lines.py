"""Near-duplicate lines by an exact set-similarity join.

A line is the set of its words. The words of all lines are counted, and each
line's words are ordered by rarity. Two lines of Jaccard similarity t or more
must share a word among the first few of each, the prefix; so lines meet under
words that are rare and form small groups. A pair is left out at once if

- the lengths differ too much,
- the words that follow the shared one are too few to reach the similarity, or
- the parity maps differ in too many bits. A map has one bit for each of 64
  classes of words, set if the line has an odd number of them, so two maps never
  differ in more bits than the lines differ in words.

What remains is held against finer parity maps, and then verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.llm.components import connected_components
from callmart.session import work_folder

SPACES = "[ \\t\\x0B\\f\\r]+"
STORING = {
    # What was shuffled for a table is deleted once it is written, not when Spark next collects its garbage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows dealt out by one column stay where they are when joined by that column and another.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}
CLASSES = 1 << 16  # words are counted in this many classes of their hash, a table of fixed size
MAPS = 4  # parity maps of a line that is in a pair, a power of two
PLACE_PAIRS = 200_000  # about as many pairs of a family are verified in one place
MAP_WORDS = 1 << 14  # 64-bit words of the map that picks the lines to verify


def _constants(values: list[int], kind: str) -> Column:
    """A constant array of numbers."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _bit(value: Column, place: int) -> Column:
    """A long with one bit set, told by six bits of value from this place on."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(value, place).bitwiseAND(63).cast("int"))


def _word_class(word: Column) -> Column:
    return word.bitwiseAND(CLASSES - 1).cast("int")


def _lines(docs: DataFrame) -> DataFrame:
    """Each line with words: its place, the hashes of its distinct words, and a hash of them all."""
    words = F.transform(F.split(F.lower("text"), "\n", -1), lambda x: F.sort_array(F.array_distinct(F.transform(
        F.filter(F.split(x, SPACES), lambda w: w != ""), lambda w: F.xxhash64(w)))))
    parity = F.aggregate("words", F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(_bit(w, 58)))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(words).alias("line", "words"))
            .filter(F.size("words") > 0)
            .select(F.xxhash64("words").alias("id"), "doc_id", "line", F.size("words").alias("size"), parity.alias("parity"), "words"))


def _rarity(lines: DataFrame) -> Column:
    """The rarity rank of each word class, 0 for the rarest, as a constant array."""
    counts = {r[0]: r[1] for r in lines.select(F.explode("words").alias("w")).groupBy(_word_class(F.col("w")).alias("c"))
              .count().collect()}
    order = sorted(range(CLASSES), key=lambda c: (counts.get(c, 0), c))
    ranks = [0] * CLASSES
    for rank, c in enumerate(order):
        ranks[c] = rank
    return _constants(ranks, "int")


def _marked(lines: DataFrame, asked: DataFrame) -> DataFrame:
    """lines without most of those whose id isn't asked, by a map of hashed ids of fixed size."""
    slot, bit = F.col("id").bitwiseAND(MAP_WORDS - 1), _bit(F.col("id"), 40)
    bits = {r[0]: r[1] for r in asked.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).collect()}
    table = _constants([bits.get(k, 0) for k in range(MAP_WORDS)], "long")
    return lines.filter(F.get(table, slot.cast("int")).bitwiseAND(bit) != 0)


@contextmanager
def _storing(spark: SparkSession) -> Iterator[None]:
    """The settings of STORING hold inside."""
    before = {k: spark.conf.get(k) for k in STORING}
    try:
        for k, v in STORING.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as a table and read it."""
    spark = rows.sparkSession
    with _storing(spark):
        # A larger dictionary lets Parquet store most words as short numbers.
        rows.write.option("parquet.dictionary.page.size", 8 << 20).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _likely(pairs: DataFrame, full: DataFrame, similarity: float) -> DataFrame:
    """pairs without most of those that aren't similar, by parity maps of 64 bits for each of MAPS classes of words."""
    word = F.col("word")
    own = word.bitwiseAND(MAPS - 1)
    maps = (full.select("id", F.size("words").alias("size"), F.explode("words").alias("word")).groupBy("id", "size")
            .agg(*[F.bit_xor(F.when(own == k, _bit(word, 58)).otherwise(F.lit(0).cast("long"))).alias(f"m{k}") for k in range(MAPS)]))
    of = lambda end: maps.select(F.col("id").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in maps.columns[1:]])
    total = F.col("size_x") + F.col("size_y")
    differ = sum((F.bit_count(F.col(f"m{k}_x").bitwiseXOR(F.col(f"m{k}_y"))) for k in range(MAPS)), F.lit(0))
    return (pairs.join(of("x"), "x").join(of("y"), "y")
            .filter(differ <= total - 2 * F.ceil(total * similarity / (1 + similarity) - 1e-9)).select("x", "y"))


def _verified(pairs: DataFrame, full: DataFrame, similarity: float, folder: str) -> DataFrame:
    """(at, first, similarity) of the pairs that are similar on their full sets.

    Lines that are alike come as families, the connected components of the pairs.
    All pairs of a family meet in one place, so each set is sent there once and not
    for each of its pairs. A family of many pairs is dealt out to a grid of places.
    """
    with _storing(pairs.sparkSession):
        families = _stored(connected_components(pairs.sparkSession, pairs.select(F.col("x").alias("a"), F.col("y").alias("b")),
                                                f"{folder}/families"), f"{folder}/family")
    placed = pairs.join(families.select(F.col("node").alias("x"), "component"), "x")
    side = F.ceil(F.sqrt(F.count(F.lit(1)) / PLACE_PAIRS)).alias("side")
    cell = lambda end: F.pmod(F.xxhash64(end), F.col("side"))
    met = _stored(placed.join(placed.groupBy("component").agg(side), "component")
                  .select(F.xxhash64("component", cell("x"), cell("y")).alias("meet"), "x", "y"), f"{folder}/met")
    guests = met.select("meet", F.explode(F.array("x", "y")).alias("id")).distinct()
    members = _stored(guests.join(full, "id"), f"{folder}/members").repartition("meet")
    end = lambda x, n: members.select("meet", F.col("id").alias(x), F.col("at").alias(f"a{n}"), F.col("words").alias(f"w{n}"))
    total, same = F.size("w1") + F.size("w2"), F.size(F.array_intersect("w1", "w2"))
    return (met.repartition("meet").join(end("x", 1), ["meet", "x"]).join(end("y", 2), ["meet", "y"])
            .filter(same >= F.ceil(total * similarity / (1 + similarity) - 1e-9))
            .select(F.greatest("a1", "a2").alias("at"), F.least("a1", "a2").alias("first"), (same / (total - same)).alias("similarity")))


def line_links(spark: SparkSession, docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, line, first_doc_id, first_line, similarity): every line, and every pair of similar wordings.

    line numbers the \\n-separated lines of docs(doc_id, text) from 0. Earlier
    means a smaller doc_id, or further up in the same text. Each line has one row
    of similarity 1 with the first line of the same words, which may be itself.
    Such first lines also have a row for each earlier first line that is similar,
    so no pair is lost and copies don't multiply the rows. Words are compared as
    sets, in lower case; lines without words, NULL texts and rows without doc_id
    take no part. Rows that repeat a doc_id and its text count once.
    """
    folder = work_folder(spark, "similar_lines")
    lines = _stored(_lines(docs.filter("doc_id is not null and text is not null")), f"{folder}/lines")
    rank = _rarity(lines)
    # A word is written as its class's rank before its hash, so that plain numbers sort by rarity.
    ranked = lambda w: F.shiftleft(F.get(rank, _word_class(w)).cast("long"), 47).bitwiseOR(F.shiftrightunsigned(w, 17))
    at, size = F.struct("doc_id", "line"), F.col("size")
    prefix = F.slice(F.sort_array(F.transform("words", ranked)), F.lit(1), (size - F.ceil(size * similarity - 1e-9) + 1).cast("int"))
    # Half of each number is enough to meet by, since pairs are verified.
    prefix = F.transform(prefix, lambda w: F.shiftright(w, 32).cast("int"))
    # Lines with the same words are one entry, under its first place.
    sets = _stored(lines.select("id", at.alias("at"), "size", "parity", prefix.alias("prefix")).groupBy("id")
                   .agg(F.min("at").alias("at"), *[F.first(c).alias(c) for c in ("size", "parity", "prefix")]), f"{folder}/sets")
    index = sets.select("id", "size", "parity", F.posexplode("prefix").alias("place", "word"))
    both = F.col("a.size") + F.col("b.size")
    shared = F.ceil(both * similarity / (1 + similarity) - 1e-9)
    possible = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    ordered = (F.col("a.size") < F.col("b.size")) | ((F.col("a.size") == F.col("b.size")) & (F.col("a.id") < F.col("b.id")))
    pairs = (index.alias("a").join(index.alias("b"), (F.col("a.word") == F.col("b.word")) & ordered
                                     & (F.col("a.size") >= F.col("b.size") * similarity - 1e-9) & (possible >= shared)
                                     & (F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity"))) <= both - 2 * shared))
             .select(F.col("a.id").alias("x"), F.col("b.id").alias("y")).distinct())
    pairs = _stored(pairs, f"{folder}/pairs")
    asked = pairs.select(F.explode(F.array("x", "y")).alias("id")).distinct()
    full = _stored(_marked(lines, asked).join(asked, "id", "left_semi").groupBy("id")
                   .agg(F.min(at).alias("at"), F.first("words").alias("words")), f"{folder}/words")
    likely = _stored(_likely(pairs, full, similarity), f"{folder}/likely")
    close = _stored(_verified(likely, full, similarity, folder), f"{folder}/close")
    same_words = (lines.select("id", at.alias("at")).distinct().join(sets.select("id", F.col("at").alias("first")), "id")
                  .select("at", "first", F.lit(1.0).alias("similarity")))
    return same_words.union(close).select(
        "at.doc_id", "at.line", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line").alias("first_line"), "similarity")


def repeated_lines(spark: SparkSession, docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, line, first_doc_id, first_line, similarity): lines to remove, each with an earlier line like it.

    Derived from `line_links`. Of several earlier lines the most similar counts,
    and the first of these.
    """
    links = line_links(spark, docs, similarity).filter("doc_id != first_doc_id or line != first_line")
    nearest = F.min(F.struct((-F.col("similarity")).alias("far"), "first_doc_id", "first_line")).alias("near")
    return (links.groupBy("doc_id", "line").agg(nearest)
            .select("doc_id", "line", "near.first_doc_id", "near.first_line", (-F.col("near.far")).alias("similarity")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """docs, with all columns, without the lines that are like an earlier one. Line breaks and other lines stay as they are."""
    later = (repeated_lines(spark, docs, similarity).groupBy(F.col("doc_id").alias("_id"))
             .agg(F.collect_set("line").alias("_lines")))
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda x, i: ~F.array_contains("_lines", i)), "\n")
    marked = docs.join(later, docs["doc_id"] == F.col("_id"), "left")
    return marked.withColumn("text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(kept)).select(*docs.columns)
