"""Operational reports built on directed call records.

All of them group by a local day or hour and the stored client name
(tenant_service_name), so they run on the fact alone: one scan, a partial
aggregate and one shuffle of the group keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callmart import config as C
from callmart.functions import calls as X
from callmart.operators.classify import directed_calls
from callmart.functions.timefns import seconds_between
from callmart.operators.sequences import first_contact_resolution, next_marked_start


def answered_no_conference() -> F.Column:
    fl = X.disposition_flag_columns(C.DEFAULT_MART, client=None)
    return (fl["flag_answer"] + fl["flag_with_talk"]) > 0


def channel_mix_daily(calls: DataFrame, settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Contacts per local day, client and channel, and each channel's share of the day."""
    daily = (directed_calls(calls)
             .groupBy(X.local_day(settings).alias("local_day"),
                      F.col("tenant_service_name").alias("client"), "media_type")
             .agg(F.count(F.lit(1)).alias("contacts")))
    # The share window holds the few channel rows of one client-day.
    day = Window.partitionBy("local_day", "client")
    return daily.withColumn("share", F.col("contacts") / F.sum("contacts").over(day))


def transfer_rate_daily(calls: DataFrame, settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Share of answered contacts transferred or forwarded, per local day, client, channel."""
    transferred = X.outcome().isin(*C.TRANSFER_DISPOSITIONS) & F.col("disposition").isNotNull()
    out = (directed_calls(calls)
           .groupBy(X.local_day(settings).alias("local_day"),
                    F.col("tenant_service_name").alias("client"), "media_type")
           .agg(F.count_if(answered_no_conference()).cast("bigint").alias("answered"),
                F.count_if(transferred).cast("bigint").alias("transferred")))
    return out.withColumn("rate", F.try_divide(F.col("transferred").cast("double"),
                                               F.col("answered").cast("double")))


def operator_hourly_load(calls: DataFrame, settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Per operator and local hour: contacts handled, answered, talk seconds."""
    rows = directed_calls(calls).withColumn("operator_id", X.operator_id())
    return (rows.filter(F.col("operator_id").isNotNull())
            .groupBy(X.local_hour(settings).alias("dt_h"), "operator_id")
            .agg(F.count(F.lit(1)).alias("contacts"),
                 F.count_if(answered_no_conference()).cast("bigint").alias("answered"),
                 F.sum("talk_time").alias("talk_s")))


def hourly_volume_profile(calls: DataFrame, settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Average daily volume by local hour of day per client, channel, direction."""
    local = X.local_start(settings)
    out = (directed_calls(calls)
           .groupBy(F.col("tenant_service_name").alias("client"), "media_type", "call_type",
                    F.hour(local).alias("hour_of_day"))
           .agg(F.count(F.lit(1)).alias("contacts"),
                F.count_distinct(F.to_date(local)).alias("active_days")))
    return out.withColumn("avg_per_day", F.col("contacts") / F.col("active_days"))


def service_level_by_threshold(calls: DataFrame, thresholds: tuple[int, ...] = (10, 20, 30, 60),
                               settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Answered inbound voice contacts reached within each threshold, per local day and client."""
    rows = directed_calls(calls).filter((F.col("call_type") == "in") & (F.col("media_type") == "VOICE"))
    rows = rows.filter(answered_no_conference())
    wait = X.wait_time()
    return rows.groupBy(X.local_day(settings).alias("local_day"),
                        F.col("tenant_service_name").alias("client")).agg(
        F.count(F.lit(1)).alias("answered"),
        *[F.count_if(wait <= t).cast("bigint").alias(f"within_{t}") for t in thresholds])


def lost_call_breakdown(calls: DataFrame, settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Inbound lost contacts by stage per local day, client and channel."""
    d = X.outcome()
    rows = directed_calls(calls).filter(F.col("call_type") == "in")
    queue = d == "ABANDONED_QUEUE"
    ring = d.isin(*C.LOST_RING_DISPOSITIONS)
    unreached = d.isin(*C.UNREACHED_DISPOSITIONS)
    short = (queue | ring | unreached) & (X.wait_time() < settings.short_wait_s)
    return rows.groupBy(X.local_day(settings).alias("local_day"),
                        F.col("tenant_service_name").alias("client"), "media_type").agg(
        F.count_if(d == "ABANDONED").cast("bigint").alias("lost_ivr"),
        F.count_if(queue).cast("bigint").alias("lost_queue"),
        F.count_if(ring).cast("bigint").alias("lost_ring"),
        F.count_if(unreached).cast("bigint").alias("unreached"),
        F.count_if(short).cast("bigint").alias("lost_short"))


def top_repeat_callers(calls: DataFrame, k: int = 10) -> DataFrame:
    """The k caller numbers with most contacts per client, ranked 1..k.

    Ties go to the smaller number. The rank filter lets Spark cut each
    client's candidates to k per task before the shuffle.
    """
    counts = (calls.filter(F.col("from_phone").isNotNull() & F.col("tenant_service_name").isNotNull())
              .groupBy(F.col("tenant_service_name").alias("client"), "from_phone")
              .agg(F.count(F.lit(1)).alias("contacts")))
    rank = Window.partitionBy("client").orderBy(F.col("contacts").desc(), F.col("from_phone").asc())
    return (counts.withColumn("caller_rank", F.row_number().over(rank))
            .filter(F.col("caller_rank") <= k))


def repeat_contact_rate(calls: DataFrame, hours: int = 24) -> DataFrame:
    """Monthly share of topic-tagged directed contacts repeated within `hours`, per client."""
    scored = first_contact_resolution(
        directed_calls(calls).select("call_id", "loaded_at", "start_time", "from_phone", "custom1",
                                     "tenant_service_name"), hours)
    out = (scored.filter(F.col("custom1").isNotNull())
           .groupBy(F.trunc(F.to_date("start_time"), "month").cast("timestamp_ntz").alias("month"),
                    F.col("tenant_service_name").alias("client"))
           .agg(F.count(F.lit(1)).alias("contacts"),
                F.count_if(F.col("fcr") == 0).cast("bigint").alias("repeated")))
    return out.withColumn("rate", F.col("repeated") / F.col("contacts"))


def approx_distinct_callers(calls: DataFrame, rsd: float = 0.01,
                            settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Estimated distinct caller numbers per local day and client (HyperLogLog++)."""
    return (calls.filter(F.col("from_phone").isNotNull())
            .groupBy(X.local_day(settings).alias("local_day"),
                     F.col("tenant_service_name").alias("client"))
            .agg(F.approx_count_distinct("from_phone", rsd).cast("double").alias("callers")))


def approx_unique_conferences(calls: DataFrame, rsd: float = 0.01,
                              settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Estimated distinct conference interactions per local day and tenant."""
    return (calls.filter(F.col("disposition") == "CONFERENCED")
            .groupBy(X.local_day(settings).alias("local_day"), "tenant_name")
            .agg(F.approx_count_distinct("global_interaction_id", rsd).cast("double").alias("conferences")))


def approx_wait_quantiles(calls: DataFrame, accuracy: int = 10_000,
                          settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Approximate median and 90th-percentile inbound wait per local day, client, channel."""
    wait = X.wait_time()
    rows = directed_calls(calls).filter((F.col("call_type") == "in") & wait.isNotNull())
    q = F.percentile_approx(wait, [0.5, 0.9], accuracy)
    out = rows.groupBy(X.local_day(settings).alias("local_day"),
                       F.col("tenant_service_name").alias("client"), "media_type").agg(q.alias("_q"))
    return out.select("local_day", "client", "media_type",
                      F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90"))


def callback_followup(calls: DataFrame, hours: int = 24, bucket_minutes: int = 60) -> DataFrame:
    """Each callback request with the first answered contact of the same number after it.

    reached_at is the start of the first answered directed contact, in either
    direction, of the requesting number that starts strictly after the
    request; followup_s is the wait in whole seconds and reached_in_time is 1
    when it came within `hours` (inclusive), else 0. A request from an unknown
    (NULL) number is never matched. Only requests and answered contacts can
    change the answer, so only they are shuffled.
    """
    answered = answered_no_conference()
    request = F.col("disposition") == "CALLBACK_REQUESTED"
    rows = directed_calls(calls).filter(answered | request).withColumn("_request", request)
    found = next_marked_start(rows, answered, "from_phone", bucket_minutes)
    reached = F.col("next_marked")
    in_time = reached <= F.col("start_time") + F.make_dt_interval(F.lit(0), F.lit(hours))
    return found.filter("_request").select(
        "call_id", "loaded_at", "start_time", F.col("tenant_service_name").alias("client"), "media_type",
        "call_type", "from_phone", reached.alias("reached_at"),
        seconds_between("start_time", reached).alias("followup_s"),
        F.when(in_time, 1).otherwise(0).alias("reached_in_time"))
