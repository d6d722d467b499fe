"""Data-quality reports over call records and the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart import config as C
from callmart.functions import calls as X
from callmart.functions.timefns import seconds_between
from callmart.operators.classify import directed_calls

TIME_COLUMNS = ("queue_time", "pending_time", "talk_time", "hold_time", "acw_time", "duration")


def unknown_dispositions(calls: DataFrame) -> DataFrame:
    """Outcome codes outside the known list, with counts and first and last start."""
    d = X.outcome()
    return (calls.filter(~d.isin(*C.KNOWN_DISPOSITIONS))
            .groupBy("disposition")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.min("start_time").alias("first_start"),
                 F.max("start_time").alias("last_start")))


def null_time_profile(calls: DataFrame) -> DataFrame:
    """Per tenant: rows, NULLs in each timing field, rows with a negative one."""
    negative = F.lit(False)
    for c in TIME_COLUMNS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    short = {"queue_time": "null_queue", "pending_time": "null_pending", "talk_time": "null_talk",
             "hold_time": "null_hold", "acw_time": "null_acw", "duration": "null_duration"}
    return calls.groupBy("tenant_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(short[c]) for c in TIME_COLUMNS],
        F.count_if(negative).cast("bigint").alias("negative"))


def lost_stage_gaps(calls: DataFrame) -> DataFrame:
    """Directed disconnects without talk whose lost stage cannot be decided.

    Such a row fits none of the three stage rules (no wait, queue only,
    ringing), because a wait is NULL or negative.
    """
    d = X.outcome()
    q, p = F.col("queue_time"), F.col("pending_time")
    decided = ((p == 0) & (q == 0)) | ((p == 0) & (q > 0)) | (p > 0)
    rows = directed_calls(calls).filter(d.isin(*C.DISCONNECT_DISPOSITIONS) & (F.col("talk_time") == 0))
    return rows.filter(~F.coalesce(decided, F.lit(False))).select("call_id", "loaded_at", "queue_time",
                                                                   "pending_time")


MART_KEY = ("dt_d", "dt_n_h", "client", "tenant", "service", "media_type", "call_type", "metric_order")


def mart_key_check(mart: DataFrame) -> DataFrame:
    """Mart keys carried by more than one row (NULL equals NULL); empty means valid."""
    return (mart.groupBy(*MART_KEY).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))


def late_arrivals(calls: DataFrame, day_count: int = 2) -> DataFrame:
    """Rows loaded after the refresh look-back had stopped covering their start day.

    Late: loaded_at at or after midnight of the start date plus day_count + 1
    days. Per start date: how many, and the longest delay in whole seconds.
    """
    start_day = F.to_date("start_time")
    window_end = start_day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(day_count + 1))
    late = calls.filter(F.col("loaded_at") >= window_end)
    return (late.groupBy(start_day.alias("start_day"))
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.max(seconds_between("start_time", "loaded_at")).alias("max_delay_s")))


def mart_vs_history_diff(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare a freshly computed mart with the stored one per day, client and metric.

    Both marts are tagged and unioned, then summed in one grouped aggregate,
    so there is no join: NULL days and clients group with each other, each
    side is partially summed before the single shuffle, and repeated stored
    keys simply add up. status is only_fresh, only_stored, changed (row
    count, numerator or denominator differ) or same.
    """
    keys = ["dt_d", "client", "metric_order", "metric_name"]

    def side(mart: DataFrame, name: str) -> DataFrame:
        return mart.select(*keys, "chisl", "znam", F.lit(name).alias("_side"))

    is_fresh = F.col("_side") == "fresh"
    dec = "decimal(38,6)"
    out = side(fresh, "fresh").unionByName(side(stored, "stored")).groupBy(*keys).agg(
        F.count_if(is_fresh).cast("bigint").alias("fresh_rows"),
        F.count_if(~is_fresh).cast("bigint").alias("stored_rows"),
        F.sum(F.when(is_fresh, F.col("chisl"))).cast(dec).alias("fresh_chisl"),
        F.sum(F.when(~is_fresh, F.col("chisl"))).cast(dec).alias("stored_chisl"),
        F.sum(F.when(is_fresh, F.col("znam"))).cast(dec).alias("fresh_znam"),
        F.sum(F.when(~is_fresh, F.col("znam"))).cast(dec).alias("stored_znam"))
    zero = F.lit(0).cast(dec)
    chisl_diff = (F.coalesce("fresh_chisl", zero) - F.coalesce("stored_chisl", zero)).cast(dec)
    znam_diff = (F.coalesce("fresh_znam", zero) - F.coalesce("stored_znam", zero)).cast(dec)
    same = (F.col("fresh_rows") == F.col("stored_rows")) \
        & F.col("fresh_chisl").eqNullSafe(F.col("stored_chisl")) \
        & F.col("fresh_znam").eqNullSafe(F.col("stored_znam"))
    status = (F.when(F.col("stored_rows") == 0, "only_fresh")
              .when(F.col("fresh_rows") == 0, "only_stored")
              .when(same, "same").otherwise("changed"))
    return out.withColumns({"chisl_diff": chisl_diff, "znam_diff": znam_diff, "status": status})
