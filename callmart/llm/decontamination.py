"""Benchmark decontamination: find documents that hold a benchmark item, word for word or nearly.

A document is read in windows as long as the item they are compared with.
Windows stand where the document shares a shingle with the item, in line with
it; a window without any shared shingle can't resemble the item. Each window
and each item has a SimHash fingerprint cut into one block more than the bits
that may differ, so every fingerprint within the radius agrees in some block
with the item's. Those windows are verified by their exact similarity, the
weighted Jaccard measure of the two shingle multisets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.session import work_folder

SPACE = "[ \\t\\n\\x0B\\f\\r]+"
LANE = 0x0001000100010001  # four 16-bit counters in one long


@dataclass(frozen=True)
class LeakSettings:
    """width: words in a shingle; similarity: least similarity of a leak;
    radius: most differing fingerprint bits (texts of similarity 0.8 differ in about 10 of 64)."""

    width: int = 5
    similarity: float = 0.8
    radius: int = 20


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), SPACE), lambda w: w != "")


def _shingles(hashes: Column, width: int) -> Column:
    """The hash of every run of `width` word hashes; none for shorter texts."""
    n = F.size(hashes) - width
    return F.when(n >= 0, F.transform(F.sequence(F.lit(0), F.greatest(n, F.lit(0))),
                                      lambda i: F.xxhash64(*[hashes[i + k] for k in range(width)])))


def _with_simhash(df: DataFrame, shingles: str, name: str) -> DataFrame:
    """Add the fingerprint whose bits are set in more than half of the shingles."""

    def counts(start: int, mask: int) -> Column:
        return F.aggregate(shingles, F.lit(0).cast("long"),
                           lambda total, h: total + F.shiftrightunsigned(h, start).bitwiseAND(mask))

    def majority(count_of) -> Column:
        values = [(1 << bit) - (2**64 if bit == 63 else 0) for bit in range(64)]
        return reduce(lambda a, b: a.bitwiseOR(b), [
            F.when(2 * count_of(bit) > F.size(shingles), F.lit(value)).otherwise(F.lit(0)) for bit, value in enumerate(values)])

    # Four counters of 16 bits share a long; more shingles than they can count are counted bit by bit.
    fits = F.size(shingles) <= 0xFFFF
    lane = lambda bit: F.shiftrightunsigned(F.col("_lanes")[bit % 16], bit // 16 * 16).bitwiseAND(0xFFFF)
    return (df.withColumn("_lanes", F.when(fits, F.array(*[counts(k, LANE) for k in range(16)])))
            .withColumn(name, F.when(fits, majority(lane)).otherwise(majority(lambda bit: counts(bit, 1)))).drop("_lanes"))


def _some_block_equal(a: Column, b: Column, radius: int) -> Column:
    """Whether two fingerprints agree in one of radius + 1 blocks, as all within the radius do."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    differ = a.bitwiseXOR(b)
    return reduce(lambda x, y: x | y, [F.shiftrightunsigned(differ, lo).bitwiseAND((1 << (hi - lo)) - 1) == 0
                                       for lo, hi in zip(cuts, cuts[1:])])


def _numbered(shingles: Column) -> Column:
    """Shingles told apart by how often they came before, so sets of them compare as multisets."""
    ordered = F.array_sort(shingles)
    return F.transform(ordered, lambda h, i: F.struct(h.alias("h"), (i - F.array_position(ordered, h)).alias("n")))


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
               settings: LeakSettings = LeakSettings()) -> DataFrame:
    """(doc_id, item_id, start_word, n_words, similarity): each document's best window for each item it leaks.

    docs has doc_id and text, benchmark item_id and text. Text is compared in
    lower case, words are split at ASCII white space. Items of fewer than
    `width` words are found where they stand word for word. NULL and empty texts
    match nothing. Equal items are each reported. Repeated documents are reported once; without doc_id, never.
    """
    width = settings.width
    folder = work_folder(spark, "leaks")
    hashed = (benchmark.select("item_id", _words(F.col("text")).alias("w")).distinct()
              .select("item_id", F.size("w").alias("n_words"), F.transform("w", lambda w: F.xxhash64(w)).alias("h")))
    items = hashed.select("item_id", "n_words", _shingles(F.col("h"), width).alias("s")).filter("s is not null")
    items = _with_simhash(items, "s", "item_print")
    items.write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    # Written first, so that Spark knows its size and sends it to all tasks only if it is small.
    items.select("item_id", "n_words", F.posexplode("s").alias("at", "shingle")).write.parquet(f"{folder}/shingles")
    places = spark.read.parquet(f"{folder}/shingles")

    texts = docs.select(F.col("doc_id").alias("doc_id"), "text").filter("doc_id is not null and text is not null")
    hashes = F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)).alias("h")
    hits = (texts.select("doc_id", hashes).select("doc_id", F.posexplode(_shingles(F.col("h"), width)).alias("pos", "shingle"))
            .join(places, "shingle")
            .select("doc_id", "item_id", "n_words", F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("start"))
            .distinct())
    hits.write.parquet(f"{folder}/windows")
    # Written before the join as well: with its size known, few windows go to the texts, not all texts to them.
    (spark.read.parquet(f"{folder}/windows").groupBy("doc_id")
     .agg(F.collect_list(F.struct("item_id", "n_words", "start")).alias("windows")).write.parquet(f"{folder}/by_document"))
    windows = spark.read.parquet(f"{folder}/by_document")
    read = (texts.join(windows, "doc_id").select("doc_id", hashes, "windows")
            .select("doc_id", "h", F.explode("windows").alias("v"))
            .select("doc_id", "v.*", F.slice("h", F.col("v.start") + 1, F.col("v.n_words")).alias("h"))
            .select("doc_id", "item_id", "start", F.size("h").alias("n"), _shingles(F.col("h"), width).alias("c"))
            .filter("c is not null"))
    compared = (_with_simhash(read, "c", "print")
                .join(items.select("item_id", "s", "item_print"), "item_id")
                .filter(_some_block_equal(F.col("print"), F.col("item_print"), settings.radius))
                .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= settings.radius)
                .withColumn("shared", F.size(F.array_intersect(_numbered(F.col("c")), _numbered(F.col("s")))))
                .withColumn("similarity", F.col("shared") / (F.size("c") + F.size("s") - F.col("shared")))
                .filter(F.col("similarity") >= settings.similarity))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n"))
    found = (compared.groupBy("doc_id", "item_id").agg(best.alias("b"))
             .select("doc_id", "item_id", (-F.col("b.before")).cast("long").alias("start_word"),
                     F.col("b.n").cast("long").alias("n_words"), F.col("b.similarity").alias("similarity")))
    short = hashed.filter((F.col("n_words") > 0) & (F.col("n_words") < width))
    for (n,) in short.select("n_words").distinct().collect():  # at most width - 1 lengths
        items = short.filter(F.col("n_words") == n).select("item_id", _shingles(F.col("h"), n)[0].alias("shingle"))
        places = texts.select("doc_id", hashes).select("doc_id", F.posexplode(_shingles(F.col("h"), n)).alias("pos", "shingle"))
        found = found.union(places.join(items, "shingle").groupBy("doc_id", "item_id").agg(F.min("pos").cast("long"))
                            .select("*", F.lit(n).cast("long"), F.lit(1.0)))
    return found


def drop_leaking(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
                 settings: LeakSettings = LeakSettings()) -> DataFrame:
    """docs, all columns, without the documents that hold a benchmark item."""
    leaking = find_leaks(spark, docs, benchmark, settings).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaking, docs["doc_id"] == F.col("_leak"), "left_anti")
