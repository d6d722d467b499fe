"""Document quality by repetition inside a text, and removal of lines that a host repeats across documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.session import work_folder

SPACE = " \t\n\x0b\f\r"
SPACES = "[ \\t\\n\\x0B\\f\\r]+"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class LineSettings:
    """A line is boilerplate if it stands in `documents` different texts of its host or more, however large the host.
    A document is depleted if it loses more than `depleted` of its words with its boilerplate."""

    documents: int = 10
    depleted: float = 0.5


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def text_measures(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the column text.

    n_repeat_words counts the words in three-word windows that stand twice or
    more in the text. Windows are hashed and sorted, so equal ones are
    neighbours; their places, in order, give the words they cover.
    """
    lines = F.filter(F.split("text", "\n", -1), lambda x: F.translate(x, SPACE, "") != "")
    measured = (docs
                .withColumn("_words", F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)))
                .withColumn("_lines", F.transform(lines, lambda x: F.struct(F.xxhash64(x), F.crc32(x.cast("binary"))))))
    last = F.size("_words") - 3
    windows = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.struct(
        F.xxhash64(*[F.get("_words", i + k) for k in range(3)]).alias("h"), i.alias("i")))
    measured = measured.withColumn("_windows", F.when(last >= 0, F.array_sort(windows)))
    twice = F.filter("_windows", lambda x, i: F.coalesce(F.get("_windows", i - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get("_windows", i + 1)["h"] == x["h"], F.lit(False)))
    covered = F.aggregate(F.sort_array(F.transform(twice, lambda x: x["i"])),
                          F.struct(F.lit(0).alias("n"), F.lit(-3).alias("at")),
                          lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["at"])).alias("n"), i.alias("at")),
                          lambda a: a["n"])
    return (measured
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.length(F.translate("text", SPACE, "")).cast("long"))
            .withColumn("n_symbols", (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("_words", "_lines", "_windows"))


def _line_key(line: Column) -> Column:
    """Hash of a line in lower case, without white space at its ends; NULL for an empty line."""
    bare = F.trim(F.translate(F.lower(line), "\t\x0b\f\r", "    "))
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(spark: SparkSession, docs: DataFrame, settings: LineSettings = LineSettings()) -> DataFrame:
    """(doc_id, host, boilerplate): keys of the lines of docs(doc_id, host, text) that the host repeats across documents.

    Copies of a text count once, or else all of them would be lost. Documents
    without such lines have no row. NULL is a host of its own.
    """
    keys = F.array_distinct(F.transform(F.split("text", "\n", -1), _line_key))
    lines = docs.select("doc_id", "host", F.xxhash64("text").alias("copy"), F.explode(keys).alias("line")).filter("line is not null")
    common = lines.groupBy("host", "line").agg(F.count_distinct("copy").alias("n")).filter(F.col("n") >= settings.documents)
    # Written first, so that Spark knows its size and sends it to all tasks only if it is small.
    folder = work_folder(spark, "lines")
    common.select("host", "line").write.parquet(f"{folder}/common")
    common = spark.read.schema("host string, line long").parquet(f"{folder}/common").alias("c")
    return (lines.alias("p").join(common, (F.col("p.line") == F.col("c.line")) & F.col("p.host").eqNullSafe(F.col("c.host")))
            .groupBy("p.doc_id", "p.host").agg(F.collect_set("p.line").alias("boilerplate")))


def line_quality(spark: SparkSession, docs: DataFrame, settings: LineSettings = LineSettings()) -> DataFrame:
    """Measures, verdict and clean_text, the text without boilerplate lines, for each row of docs(doc_id, host, text).

    base_failed marks texts of fewer than 50 words or with more than half of
    their words in repeated windows; kept is false for these and for depleted
    documents. n_boilerplate counts the words that clean_text lacks. NULL texts
    count as empty.
    """
    rows = docs.select("doc_id", F.col("host").cast("string").alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    found = boilerplate_lines(spark, rows, settings).select(F.col("doc_id").alias("_id"), F.col("host").alias("_host"), "boilerplate")
    left = F.filter(F.split("text", "\n", -1),
                    lambda x: ~F.coalesce(F.array_contains("boilerplate", _line_key(x)), F.lit(False)))
    clean = F.when(F.col("boilerplate").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    cleaned = (rows.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("host").eqNullSafe(F.col("_host")), "left")
               .withColumn("clean_text", clean))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    n_left = F.when(F.col("boilerplate").isNull(), F.col("n_words")).otherwise(F.size(_words(F.col("clean_text"))))
    return (text_measures(cleaned).withColumn("base_failed", failed)
            .withColumn("n_boilerplate", (F.col("n_words") - n_left).cast("long"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("n_boilerplate") <= settings.depleted * F.col("n_words")))
            .drop("text", "host", "_id", "_host", "boilerplate"))
