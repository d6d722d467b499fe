"""The call-record fact, its staging slice and the mart as stored tables.

Layouts: the fact is Parquet partitioned by `start_day` (the calendar date of
start_time), so look-back extracts and day filters prune whole folders. The
mart is Parquet partitioned by `mart_day` (the date of dt_d); readers drop
that column and see the mart's twelve columns.

Both are changed in place, by whole days: `replace_days` writes the new rows of
some days and leaves the files of all others alone. Parquet can't store a day
without rows, so each replaced day also gets a marker, a row that is NULL
throughout, which `read_fact` and `read_mart` skip.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callmart import schemas
from callmart.functions.timefns import ntz
from callmart.sources.tables import write_parquet

FILES_PER_DAY = 8  # a merge writes each day in at most this many files, by as many tasks


def split_valid(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fact rows, quarantined rows): a NULL call_id or start_time is quarantined."""
    ok = F.col("call_id").isNotNull() & F.col("start_time").isNotNull()
    return calls.filter(ok), calls.filter(~ok)


def load_call_records(raw: DataFrame, fact_path: str, quarantine_path: str) -> None:
    """Validate raw records and write the fact partitioned by start day.

    The declared schema is checked before anything is written; a missing or
    retyped column raises SchemaMismatch. Every valid row is written once,
    repeats and re-deliveries included, with start_day added.
    """
    calls = schemas.conform(raw, schemas.CALL_RECORDS, "call_records")
    good, bad = split_valid(calls)
    write_parquet(bad, quarantine_path)
    write_fact(good, fact_path)


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The fact with its declared columns plus start_day."""
    declared = T.StructType([*schemas.CALL_RECORDS.fields, T.StructField("start_day", T.DateType())])
    df = spark.read.schema(declared).parquet(fact_path)
    return df.select(*[f.name for f in schemas.CALL_RECORDS.fields], "start_day").filter("call_id is not null")


def replace_days(rows: DataFrame, days: DataFrame, path: str) -> None:
    """Replace the days listed in days by rows, in the table at path; both have the table's day column.

    rows must not reach beyond days, except to days that are new. Rows may be
    derived from the table itself: the old files of a day go when all new ones
    are written. A run that ends half-way has replaced some of the days, and
    running it again replaces them all.
    """
    (column,) = days.columns
    marked = rows.unionByName(days.distinct(), allowMissingColumns=True)
    _overwrite_days(marked.hint("rebalance", column), column, path)


def _overwrite_days(rows: DataFrame, column: str, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def latest_versions(rows: DataFrame, key: str = "call_id", version: str = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest version; exact repeats collapse.

    max_by is a partial aggregate, so each task keeps one candidate per key
    before the shuffle.
    """
    best = rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), F.col(version)).alias("_row"))
    return best.select("_row.*")


def newest_by_day(rows: DataFrame, places: DataFrame, days: DataFrame) -> DataFrame:
    """The newest version of every call in rows, on its start_day, and a marker for each of the days.

    places has (call_id, loaded_at, start_day) of all versions of calls that may
    have moved. Whole rows are shuffled once, to the files of their day: moves are
    found in places, and a note on each day that a call has left removes it there.
    """
    cols = [f.name for f in schemas.CALL_RECORDS.fields]
    newest = F.max(F.struct("loaded_at", "start_day")).alias("newest")
    left = (places.groupBy("call_id").agg(newest, F.collect_set(F.struct("start_day")).alias("days")).filter(F.size("days") > 1)
            .select("call_id", "newest", F.explode("days.start_day").alias("start_day"))
            .filter(~F.col("start_day").eqNullSafe(F.col("newest.start_day")))
            .select("call_id", "newest.loaded_at", "start_day", F.lit(True).alias("left")))
    noted = (rows.withColumn("left", F.lit(False)).unionByName(left, allowMissingColumns=True)
             .unionByName(days, allowMissingColumns=True)
             .withColumn("part", F.pmod("call_id", F.lit(FILES_PER_DAY))).repartition("start_day", "part"))
    return (noted.groupBy("start_day", "part", "call_id")
            .agg(F.max_by(F.struct(*cols, "left"), F.struct("loaded_at", "left")).alias("row"))
            .filter(~F.coalesce("row.left", F.lit(False))).select(*[f"row.{c}" for c in cols], "start_day"))


def upsert_call_records(spark: SparkSession, fact_path: str, batch: DataFrame) -> None:
    """Merge a batch into the stored fact by call_id, keeping each call's newest version.

    The fact holds one row per call, or nothing yet. Only the days that have a
    call of the batch, before or after, are read whole and written again; the
    others are searched for its call ids and keep their files. Merging a batch
    again changes nothing. Rows without call_id are left out.
    """
    cols = [f.name for f in schemas.CALL_RECORDS.fields]
    rows = batch.select(*cols).filter("call_id is not null").withColumn("start_day", F.to_date("start_time"))
    places = rows.select("call_id", "loaded_at", "start_day")
    if path_exists(spark, fact_path):
        fact = read_fact(spark, fact_path)
        places = places.union(fact.select(*places.columns).join(rows.select("call_id"), "call_id", "left_semi"))
        # One row per calendar day; as literals they prune the folders that are read.
        touched = [r[0] for r in places.select("start_day").distinct().collect()]
        if not touched:
            return
        days = spark.createDataFrame([(d,) for d in touched], "start_day date")
        within = F.col("start_day").isin([d for d in touched if d]) | (F.col("start_day").isNull() & F.lit(None in touched))
        rows = fact.filter(within).unionByName(rows)
    else:
        days = places.select("start_day").distinct()
    _overwrite_days(newest_by_day(rows, places, days), "start_day", fact_path)


def write_fact(calls: DataFrame, path: str) -> None:
    """Write call records as the fact, partitioned by start day."""
    cols = [f.name for f in schemas.CALL_RECORDS.fields]
    rows = calls.select(*cols).withColumn("start_day", F.to_date("start_time"))
    write_parquet(rows.hint("rebalance", "start_day"), path, ["start_day"])


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def create_like(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table with schema at path unless one exists."""
    if not path_exists(spark, path):
        write_parquet(spark.createDataFrame([], schema), path)


def stage_snapshot(spark: SparkSession, slice_df: DataFrame, staging_path: str) -> DataFrame:
    """Replace the staging table with the slice and return the staged table.

    The staging table is created like the fact first if absent; an empty
    slice still replaces it, keeping the declared schema. Reading the written
    table back cuts the lineage of the later steps.
    """
    create_like(spark, staging_path, schemas.CALL_RECORDS)
    cols = [f.name for f in schemas.CALL_RECORDS.fields]
    write_parquet(slice_df.select(*cols), staging_path)
    return spark.read.schema(schemas.CALL_RECORDS).parquet(staging_path)


def write_mart(mart: DataFrame, path: str) -> None:
    """Write mart rows partitioned by day, in few files per day; a large day is split over tasks."""
    write_parquet(_with_day(mart).hint("rebalance", "mart_day"), path, ["mart_day"])


def _with_day(mart: DataFrame) -> DataFrame:
    return mart.select(*[f.name for f in schemas.MART.fields]).withColumn("mart_day", F.to_date("dt_d"))


def _stored_mart(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(T.StructType([*schemas.MART.fields, T.StructField("mart_day", T.DateType())])).parquet(path)


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """Read a mart written by write_mart, or a flat mart table, with its 12 columns."""
    rows = _stored_mart(spark, path).filter("dt_d is not null or mart_day is null")
    return rows.select(*[f.name for f in schemas.MART.fields])


def replace_mart_days(window: DataFrame, days: DataFrame, path: str) -> None:
    """Replace the days(mart_day) of the stored mart by the rows of window."""
    replace_days(_with_day(window), days, path)


def mart_days_from(spark: SparkSession, path: str, cutoff: str) -> DataFrame:
    """The days (mart_day) of the stored mart from the cutoff on, without an upper bound; only folder names are read."""
    days = _stored_mart(spark, path).select("mart_day") if path_exists(spark, path) else spark.createDataFrame([], "mart_day date")
    return days.filter(F.col("mart_day") >= F.to_date(F.lit(cutoff))).distinct()


def clear_window(spark: SparkSession, path: str, cutoff: str) -> None:
    """Delete the refresh window from the stored mart: every day at or after the cutoff. Rows with a NULL day stay."""
    replace_mart_days(spark.createDataFrame([], schemas.MART), mart_days_from(spark, path, cutoff), path)
