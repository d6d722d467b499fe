"""From raw documents to a training file of token ids, in five stages.

Each stage is a function of (spark, docs, root), where root holds the input
tables. run() writes the result of each stage and reads it again. Given the
folder of a run that stopped, it goes on after the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.llm import decontamination, jobs, mixing, near_duplicates, token_files
from callmart.session import work_folder
from callmart.sources.fact import path_exists


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out the documents whose toxicity score reaches the limit."""
    score = jobs.toxicity_model(spark, docs, root).score("text")
    return docs.filter(score < jobs.TOXIC_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one_per_group(spark, docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out the documents that hold an item of the benchmark."""
    return decontamination.drop_leaking(spark, docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sort the documents so that sources interleave by their target weights."""
    return mixing.mix(spark, docs)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token file in the order of the stored mix; return each document's place in it."""
    part = F.regexp_extract("_metadata.file_name", "part-([0-9]+)", 1).cast("long")
    stored = docs.select("doc_id", "text", part.alias("_file"),
                         F.col("_metadata.row_index").alias("_row"))
    path = f"{work_folder(spark, 'corpus')}/tokens"
    return token_files.token_documents(token_files.write_token_file(spark, stored, path, order=("_file", "_row")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_sources),
    ("token file", write_tokens),
]


def run(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents table; return the last stage's result.

    Each stage's result stays in folder, by default a new one. Stages that have
    finished there are not run again.
    """
    folder = folder or work_folder(spark, "corpus_stages")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        if not path_exists(spark, path):
            stage(spark, docs, root).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
