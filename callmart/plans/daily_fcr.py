"""First-contact resolution scored day by day, as contacts come in.

A contact is resolved unless the same number gets in touch on the same topic
within 24 hours. So a day's scores depend on that day and the next, and only the
last contact of each number and topic can still change: it is stored with a mark
and carried over. Scoring a day reads its own contacts and the day before, never
the history, and equals one run over all days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.operators.sequences import next_start
from callmart.sources.tables import write_parquet

COLUMNS = ("call_id", "loaded_at", "start_time", "from_phone", "custom1")
SCORES = ("call_id long, loaded_at timestamp_ntz, start_time timestamp_ntz, from_phone string, custom1 string, "
          "first_fcr int, fcr int, corrected_on date, last boolean, day date")


def store_contacts(contacts: DataFrame, path: str) -> DataFrame:
    """Store contacts in a folder for each day, in the columns that scoring reads, and return the stored table."""
    rows = contacts.select(*COLUMNS).withColumn("start_day", F.to_date("start_time"))
    write_parquet(rows.hint("rebalance", "start_day"), path, ["start_day"])
    return contacts.sparkSession.read.schema(rows.schema).parquet(path).filter("call_id is not null")


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """(call_id, loaded_at, first_fcr, fcr, corrected_on) of all scored contacts."""
    return spark.read.schema(SCORES).parquet(path).select("call_id", "loaded_at", "first_fcr", "fcr", "corrected_on")


def _scored(spark: SparkSession, path: str, day: dt.date) -> DataFrame | None:
    """The stored scores of one day, opened without a look at the other days; None if it has none."""
    try:
        return spark.read.schema(SCORES).option("basePath", path).parquet(f"{path}/day={day}")
    except AnalysisException:
        return None


def score_day(contacts: DataFrame, day: dt.date, path: str) -> None:
    """Score the directed contacts of one day and correct the scores of the day before, in the table at path.

    Days are scored in order. Scoring the latest day again replaces its scores
    and corrects the day before anew, so an interrupted run can be repeated.
    """
    spark = contacts.sparkSession
    rows = contacts.filter(F.to_date("start_time") == F.lit(day)).select(*COLUMNS, F.lit(day).alias("day"))
    before = _scored(spark, path, day - dt.timedelta(days=1))
    if before is not None:
        rows = rows.unionByName(before.filter("last").select(*COLUMNS, "day"))
    own = F.col("day") == F.lit(day)
    followed = F.coalesce(F.col("next_start") <= F.col("start_time") + F.make_dt_interval(F.lit(0), F.lit(24)), F.lit(False))
    scored = next_start(rows).select(
        *COLUMNS, F.when(own & followed, 0).otherwise(1).alias("first_fcr"), F.when(followed, 0).otherwise(1).alias("fcr"),
        F.when(~own & followed, F.lit(day)).alias("corrected_on"), (F.col("next_start").isNull() | ~own).alias("last"), "day")
    if before is not None:
        scored = scored.unionByName(before.filter("not last"))
    (scored.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))
