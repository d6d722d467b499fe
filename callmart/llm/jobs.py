"""Jobs of the corpus operators: each takes (spark, root) and reads <root>/<table>.parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.llm import (decontamination, language_model, lexical_search, line_quality, mixing, near_duplicates, repeats,
                          set_sketches, token_files, toxicity)
from callmart.llm.periodic_runs import periodic_runs
from callmart.llm.similar_lines import line_links
from callmart.session import work_folder

TOXIC_SCORE = 0.7


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(parts: int) -> Column:
    """Whether a document belongs to the part that models don't learn from: one in `parts`, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 1


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> toxicity.ToxicityModel:
    """The toxicity model learned from the labelled documents that aren't held out."""
    return toxicity.fit_toxicity(docs, _table(spark, root, "labels").filter(~held_out(3)))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = _table(spark, root, "documents")
    score = toxicity_model(spark, docs, root).score("text")
    return (docs.select("doc_id", held_out(3).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(spark, _table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or nearly."""
    return decontamination.find_leaks(spark, _table(spark, root, "documents"), _table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place when sources are mixed to the square root of their sizes."""
    docs = _table(spark, root, "documents").select("doc_id", "source")
    return (mixing.mixed_positions(spark, docs)
            .select(F.col("row.doc_id").alias("doc_id"), "source", "block", "slot", "place"))


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into a packed token file; return where each lies in it and the checksum of its ids."""
    path = f"{work_folder(spark, 'tokens')}/file"
    return token_files.token_documents(token_files.write_token_file(spark, _table(spark, root, "documents"), path))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the passages of 20 words or more that appeared before: word counts and checksum."""
    kept = repeats.remove_repeats(spark, _table(spark, root, "documents"), repeats.WORDS)
    return kept.select("doc_id", F.col("n_symbols").alias("n_words"), "n_removed",
                       F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the strings of 100 bytes or more that appeared before: byte counts and checksum."""
    kept = repeats.remove_repeats(spark, _table(spark, root, "documents"), repeats.BYTES)
    return kept.select("doc_id", F.col("n_symbols").alias("n_bytes"), "n_removed",
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures, the verdict and the text without boilerplate of every document, with its source as host."""
    docs = _table(spark, root, "documents").select("doc_id", F.col("source").alias("host"), "text")
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
               "n_boilerplate", "clean_text")
    return line_quality.line_quality(spark, docs).select(*columns)


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model learned from those that aren't held out."""
    docs = _table(spark, root, "documents")
    model = language_model.fit_language_model(spark, docs.filter(~held_out(5)))
    return (docs.select("doc_id", held_out(5).alias("held_out"), model.score("text").alias("s"))
            .select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).alias("train_tokens"),
                    "s.base_score", "s.score"))


def similar_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line with the first of the same words, and all pairs of lines with nearly the same words."""
    return line_links(spark, _table(spark, root, "documents"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies of every document, by shared runs of four words, and whether it is the one to keep."""
    groups = set_sketches.near_copy_groups(spark, _table(spark, root, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(spark, _table(spark, root, "documents"), _table(spark, root, "benchmark"))


def run_report(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of each text, the longest of them, and checksums of all runs and of the text without them."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return (periodic_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.*",
                    F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
                    F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
                    F.sha2("kept", 256).alias("collapsed_sha256")))
