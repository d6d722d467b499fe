"""Streaming hourly views of the call-record feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart import config as C
from callmart.functions import calls as X
from callmart.functions.timefns import add_hours, hour_start
from callmart.operators.measures import GROUP_KEYS, MART_MEASURES, enriched_calls, flagged_calls, measure

LATENESS_HOURS = 48
# What keeping hourly_volume current needs of each delivered call.
VOLUME_COLUMNS = ("call_id", "loaded_at", "start_time", "tenant_name", "media_type")
# A stream can't keep exact distinct counts, so unique conferences are left out.
STREAM_MEASURES = tuple(n for n in MART_MEASURES if n != "conference_unique")


def hourly_volume(calls: DataFrame, settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Calls per local hour, tenant and channel."""
    return (calls.groupBy(X.local_hour(settings).alias("dt_h"), "tenant_name", "media_type")
            .agg(F.count(F.lit(1)).alias("calls")))


def is_late(bound_hours: int = LATENESS_HOURS) -> Column:
    """Whether a record was loaded after the end of its hour plus the bound; depends on the record alone."""
    return F.col("loaded_at") > add_hours(hour_start("start_time"), bound_hours + 1)


def late_rows_hourly(stream: DataFrame, bound_hours: int = LATENESS_HOURS,
                     settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Late records per local hour and tenant, repeats and corrections included."""
    return (stream.filter(is_late(bound_hours)).groupBy(X.local_hour(settings).alias("dt_h"), "tenant_name")
            .agg(F.count(F.lit(1)).alias("late_rows")))


def punctual_measures(stream: DataFrame, dictionary: DataFrame, targets: DataFrame,
                      bound_hours: int = LATENESS_HOURS, settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """The mart's hourly measures over the records that aren't late.

    The watermark lets Spark forget an hour once no punctual record of a feed in
    load order can reach it.
    """
    rows = (flagged_calls(stream.filter(~is_late(bound_hours)), dictionary, targets, settings)
            .withColumn("_local", X.local_start(settings).cast("timestamp"))
            .withWatermark("_local", f"{bound_hours + 1} hours"))
    return (rows.groupBy(F.window("_local", "1 hour"), *GROUP_KEYS)
            .agg(*[measure(n).alias(n) for n in STREAM_MEASURES]).drop("window"))


def late_by_group(stream: DataFrame, dictionary: DataFrame, bound_hours: int = LATENESS_HOURS,
                  settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Late records per hourly group of the mart."""
    return (enriched_calls(stream.filter(is_late(bound_hours)), dictionary, settings)
            .groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("late_rows")))


def with_late_rows(measures: DataFrame, late: DataFrame) -> DataFrame:
    """Measures and late counts of the same groups in one row; groups with late records only are kept."""
    both = measures.unionByName(late, allowMissingColumns=True)
    return both.groupBy(*GROUP_KEYS).agg(*[F.max(n).alias(n) for n in STREAM_MEASURES],
                                         F.coalesce(F.sum("late_rows"), F.lit(0)).alias("late_rows"))
