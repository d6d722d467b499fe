"""Hourly summaries that answer for any period.

Shares within a threshold and distinct counts can't be added up from hour to
hour. These operators store a sketch per local hour and client instead, which can:
waits as a quantile sketch, callers and conferences as distinct-count sketches. Reports
merge the sketches of their period and never go back to the call records.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart import config as C
from callmart.functions import calls as X
from callmart.functions.timefns import month_start
from callmart.operators.analytics import answered_no_conference
from callmart.operators.classify import directed_calls

RANK_SIZE = 800  # keeps a share within about 0.4 percentage points of the exact one
DISTINCT_BITS = 14  # keeps a distinct count within about 0.8% (one standard deviation)


def _hourly(calls: DataFrame, settings: C.MartSettings, *summaries: Column) -> DataFrame:
    return calls.groupBy(X.local_hour(settings).alias("dt_h"), F.col("tenant_service_name").alias("client")).agg(*summaries)


def hourly_waits(calls: DataFrame, settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """(dt_h, client, answered, waits): answered inbound voice contacts, and a sketch of how long they waited."""
    rows = directed_calls(calls).filter((F.col("call_type") == "in") & (F.col("media_type") == "VOICE"))
    rows = rows.filter(answered_no_conference()).withColumn("_wait", X.wait_time().cast("bigint")).filter("_wait is not null")
    return _hourly(rows, settings, F.count(F.lit(1)).alias("answered"),
                   F.kll_sketch_agg_bigint("_wait", F.lit(RANK_SIZE)).alias("waits"))


def monthly_service_level(waits: DataFrame, thresholds: Iterable[int]) -> DataFrame:
    """(month, client, sl_sec, answered, within_share) from hourly_waits, for each threshold in seconds."""
    monthly = (waits.groupBy(month_start("dt_h").alias("month"), "client")
               .agg(F.sum("answered").alias("answered"), F.kll_merge_agg_bigint("waits", F.lit(RANK_SIZE)).alias("waits")))
    levels = F.array(*[F.struct(F.lit(t).cast("int").alias("sl_sec"),
                                F.kll_sketch_get_rank_bigint("waits", F.lit(t).cast("bigint")).alias("within_share"))
                       for t in sorted(set(thresholds))])
    return monthly.select("month", "client", "answered", F.inline(levels)).select(
        "month", "client", "sl_sec", "answered", "within_share")


def hourly_visitors(calls: DataFrame, settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """(dt_h, client, callers, conferences): sketches of the distinct caller numbers and conference interactions."""
    conference = F.when(F.col("disposition") == "CONFERENCED", F.col("global_interaction_id"))
    # The sketch leaves out empty texts, so it gets hashes; xxhash64 of NULL is a value and has to stay out.
    sketch = lambda c: F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), F.lit(DISTINCT_BITS))
    return _hourly(calls, settings, sketch(F.col("from_phone")).alias("callers"), sketch(conference).alias("conferences"))


def visitors_by_period(visitors: DataFrame) -> DataFrame:
    """(period, period_start, client, callers, conferences) from hourly_visitors, for each day, week and month."""
    day = F.to_date("dt_h")
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.cast("timestamp_ntz").alias("period_start"))
                        for name, start in (("day", day), ("week", F.trunc(day, "week")), ("month", F.trunc(day, "month")))])
    estimate = lambda c: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0)).cast("double").alias(c)
    return (visitors.select("client", "callers", "conferences", F.inline(periods))
            .groupBy("period", "period_start", "client").agg(estimate("callers"), estimate("conferences")))
