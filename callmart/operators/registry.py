"""Job registry operators: freshness, registration, id lookups, run marks.

The registry tables are small, but every operator is still written as joins
and aggregates so it runs wherever the registry lives (Parquet or JDBC).
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callmart import config as C
from callmart.functions.timefns import ntz
from callmart.sources.tables import write_parquet


def stale_sources(tables: DataFrame, links: DataFrame, jobs: DataFrame,
                  table_name: str | None = None, script_name: str | None = None) -> DataFrame:
    """Job-table pairs whose source was updated after the job last ran.

    Links to a missing table or job drop out; a NULL date on either side drops
    the pair; repeated links collapse to one row per (id_table, id_script).
    """
    t = tables.select(F.col("id").alias("id_table"), "table_name", "day_count", "last_date_update")
    j = jobs.select(F.col("id").alias("id_script"), "script_name", "last_date_run")
    pairs = (links.select("id_table", "id_script")
             .join(t, "id_table", "inner").join(j, "id_script", "inner")
             .filter(F.col("last_date_update") > F.col("last_date_run")))
    if table_name is not None:
        pairs = pairs.filter(F.col("table_name") == table_name)
    if script_name is not None:
        pairs = pairs.filter(F.col("script_name") == script_name)
    return pairs.select("id_table", "id_script", "table_name", "script_name", "day_count").distinct()


def written_tables(log: DataFrame) -> DataFrame:
    """(id_script, id_table): the tables that each job's latest completed run wrote."""
    latest = (log.filter((F.col("log_type") == "script") & (F.col("id_status_process") == C.STATUS_DONE)
                         & F.col("id_script").isNotNull())
              .groupBy("id_script").agg(F.max_by("process_key", F.struct("date_start", "log_id")).alias("process_key")))
    steps = log.filter((F.col("log_type") == "table") & F.col("id_table").isNotNull()).select("process_key", "id_table")
    return latest.join(steps, "process_key").select("id_script", "id_table").distinct()


def stale_downstream(spark: SparkSession, tables: DataFrame, links: DataFrame, jobs: DataFrame, log: DataFrame,
                     folder: str) -> DataFrame:
    """(id_table, table_name, id_script, script_name, distance): every job that each changed table makes stale.

    A job that reads the table and last ran before its update is at distance 1.
    A stale job will write its tables anew, which makes the jobs that read them
    stale one step further. Each step is a written table in folder with the jobs
    that no shorter way reaches, so loops end, however long they are.
    """
    reads = (links.select("id_table", F.col("id_script").alias("reader"))
             .join(tables.select(F.col("id").alias("id_table")), "id_table")
             .join(jobs.select(F.col("id").alias("reader")), "reader"))
    next_jobs = written_tables(log).join(reads, "id_table").select("id_script", "reader").distinct()
    write_parquet(next_jobs, f"{folder}/next_jobs")
    next_jobs = spark.read.schema("id_script long, reader long").parquet(f"{folder}/next_jobs")
    step, schema = 1, "id_table long, id_script long, distance int"
    found = stale_sources(tables, links, jobs).select("id_table", "id_script").distinct()
    while True:
        write_parquet(found.withColumn("distance", F.lit(step)), f"{folder}/steps/{step}")
        last = spark.read.schema(schema).parquet(f"{folder}/steps/{step}")
        reached = spark.read.schema(schema).parquet(*[f"{folder}/steps/{k}" for k in range(1, step + 1)])
        if last.isEmpty():
            return (reached.join(tables.select(F.col("id").alias("id_table"), "table_name"), "id_table")
                    .join(jobs.select(F.col("id").alias("id_script"), "script_name"), "id_script")
                    .select("id_table", "table_name", "id_script", "script_name", "distance"))
        found = (last.join(next_jobs, "id_script").select("id_table", F.col("reader").alias("id_script")).distinct()
                 .join(reached, ["id_table", "id_script"], "left_anti"))
        step += 1


def _wanted_frame(spark: SparkSession, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    schema = T.StructType([T.StructField("script_name", T.StringType(), False),
                           T.StructField("table_name", T.StringType(), False)])
    return spark.createDataFrame(list(dict.fromkeys(pairs)), schema)


def missing_links(jobs: DataFrame, tables: DataFrame, links: DataFrame,
                  wanted: DataFrame) -> DataFrame:
    """Wanted (script_name, table_name) pairs that no registry link covers.

    A pair is covered when some job id carrying the script name is linked to
    some table id carrying the table name. new_script: no job has the name;
    table_known: some table has the name. Names match exactly.
    """
    named_links = (links.select("id_script", "id_table")
                   .join(jobs.select(F.col("id").alias("id_script"), "script_name"), "id_script")
                   .join(tables.select(F.col("id").alias("id_table"), "table_name"), "id_table")
                   .select("script_name", "table_name").distinct())
    absent = wanted.join(named_links, ["script_name", "table_name"], "left_anti")
    job_names = jobs.select("script_name").distinct().withColumn("_job", F.lit(True))
    table_names = tables.select("table_name").distinct().withColumn("_tab", F.lit(True))
    return (absent.join(job_names, "script_name", "left").join(table_names, "table_name", "left")
            .select("script_name", "table_name",
                    F.col("_job").isNull().alias("new_script"),
                    F.col("_tab").isNotNull().alias("table_known")))


def _next_ids(df: DataFrame, start: int, order: list[str]) -> DataFrame:
    # The rows numbered here are the few registry entries one run inserts.
    return df.withColumn("id", (F.lit(start) + F.row_number().over(Window.orderBy(*order))).cast("bigint"))


def register_missing(spark: SparkSession, jobs: DataFrame, tables: DataFrame, links: DataFrame,
                     pairs: Iterable[tuple[str, str]] = C.WantedLinks().pairs,
                     customer: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Register absent jobs and job-table links.

    Returns (report, new_jobs, new_links). New jobs carry last_date_run
    1970-01-01 (never ran). A link joins the smallest job id with the name to
    the smallest table id with the name; a pair whose table is not
    registered gets its job but no link. Running again on the extended
    registry registers nothing.
    """
    wanted = _wanted_frame(spark, pairs)
    report = missing_links(jobs, tables, links, wanted)
    max_job = jobs.agg(F.max("id")).first()[0] or 0
    max_link = links.agg(F.max("id")).first()[0] or 0
    new_jobs = _next_ids(report.filter("new_script").select("script_name").distinct(), max_job,
                         ["script_name"])
    new_jobs = new_jobs.select("id", "script_name", F.lit(customer).cast("string").alias("customer"),
                               ntz(C.NEVER_RAN).alias("last_date_run"))
    job_ids = (jobs.select("id", "script_name").unionByName(new_jobs.select("id", "script_name"))
               .groupBy("script_name").agg(F.min("id").alias("id_script")))
    table_ids = tables.groupBy("table_name").agg(F.min("id").alias("id_table"))
    to_link = (report.filter("table_known").join(job_ids, "script_name").join(table_ids, "table_name")
               .select("id_script", "id_table").distinct())
    new_links = _next_ids(to_link, max_link, ["id_script", "id_table"]).select("id", "id_script", "id_table")
    return report, new_jobs, new_links


def resolve_ids(names: DataFrame, tables: DataFrame, column: str = "table_name") -> DataFrame:
    """Registry id for each distinct non-NULL name; matches counts the ids.

    id_table is set only when exactly one registry row carries the name.
    """
    distinct_names = names.select(column).filter(F.col(column).isNotNull()).distinct()
    ids = tables.groupBy(F.col("table_name").alias(column)).agg(
        F.count(F.lit(1)).alias("matches"), F.min("id").alias("_id"))
    out = distinct_names.join(ids, column, "left")
    return out.select(column, F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
                      F.when(F.col("matches") == 1, F.col("_id")).alias("id_table"))


def advance_last_date_run(jobs: DataFrame, links: DataFrame, tables: DataFrame,
                          script_name: str = C.MART_SCRIPT_NAME) -> DataFrame:
    """Move the job's last run mark to the newest source version it read.

    For jobs named script_name: the greatest of the current mark and every
    linked table's last_date_update, NULLs ignored. Other jobs are unchanged.
    """
    newest = (links.select("id_script", "id_table")
              .join(tables.select(F.col("id").alias("id_table"), "last_date_update"), "id_table")
              .groupBy("id_script").agg(F.max("last_date_update").alias("_newest")))
    out = jobs.join(newest, jobs["id"] == newest["id_script"], "left")
    mark = F.when(F.col("script_name") == script_name,
                  F.greatest(F.col("last_date_run"), F.col("_newest"))).otherwise(F.col("last_date_run"))
    return out.select("id", "script_name", "customer", mark.alias("last_date_run"))


def mark_run(jobs: DataFrame, script_name: str, version: dt.datetime | None) -> DataFrame:
    """Set the last-run mark of the job to the source version it read, unless the mark is newer already."""
    mark = F.when(F.col("script_name") == script_name,
                  F.greatest(F.col("last_date_run"), F.lit(version).cast("timestamp_ntz"))).otherwise(F.col("last_date_run"))
    return jobs.withColumn("last_date_run", mark)
