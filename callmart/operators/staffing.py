"""Operator and line capacity reports: load, answer rate, staff needed, concurrent calls, contact reasons."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callmart import config as C
from callmart.functions import calls as X
from callmart.functions.timefns import add_hours, add_seconds, hour_start, month_start
from callmart.operators.analytics import operator_hourly_load
from callmart.operators.classify import attribute_operator, directed_calls, service_time
from callmart.operators.joins import lookup_join
from callmart.sources.fact import latest_versions


def operator_answer_rate_hourly(calls: DataFrame, settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Share of each operator's contacts that were answered, per local hour."""
    return (operator_hourly_load(calls, settings)
            .select("dt_h", "operator_id", "contacts", (F.col("answered") / F.col("contacts")).alias("answer_rate")))


def contact_reasons_monthly(calls: DataFrame, settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Contacts per local month, client and topic, and the topic's share of the client's month.

    Topics are compared in lower case with runs of white space (any Unicode
    kind) as one space; contacts without a topic are left out.
    """
    topic = F.trim(F.regexp_replace(F.lower("custom1"), r"(?U)\s+", " "))
    counts = (directed_calls(calls).withColumn("topic", topic).filter(F.col("topic") != "")
              .groupBy(month_start(X.local_start(settings)).alias("month"),
                       F.col("tenant_service_name").alias("client"), "topic")
              .agg(F.count(F.lit(1)).alias("contacts")))
    # Joined rather than summed over a window, as free texts can be many in one month.
    totals = (counts.groupBy(F.col("month").alias("_month"), F.col("client").alias("_client"))
              .agg(F.sum("contacts").alias("_total")))
    same = (F.col("month") == F.col("_month")) & F.col("client").eqNullSafe(F.col("_client"))
    return (counts.join(totals, same)
            .select("month", "client", "topic", "contacts", (F.col("contacts") / F.col("_total")).alias("share")))


@F.pandas_udf(T.LongType())
def staff_needed(load: pd.Series, handle_s: pd.Series, within_s: pd.Series, share: pd.Series) -> pd.Series:
    """Fewest operators that answer `share` of the calls within `within_s` seconds, by the Erlang C formula.

    load is the offered traffic (calls x mean handling time / hour). All rows of
    a batch advance together, one operator at a time, until each has enough.
    """
    load, handle = load.to_numpy(float), handle_s.to_numpy(float)
    within, share = within_s.to_numpy(float), share.to_numpy(float)
    needed = np.zeros(len(load), dtype="int64")
    left = np.flatnonzero(handle > 0)
    blocked = np.ones(len(load))  # Erlang B: the chance that all n operators are busy, without a queue
    n = 0
    while len(left):
        n += 1
        a, b = load[left], blocked[left]
        blocked[left] = b = a * b / (n + a * b)
        with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
            waits = n * b / (n - a * (1 - b))
            enough = (n > a) & (1 - waits * np.exp(-(n - a) * within[left] / handle[left]) >= share[left])
        needed[left[enough]] = n
        left = left[~enough]
    return pd.Series(needed, dtype="Int64").mask(pd.Series(np.isnan(handle)))


def operators_needed_hourly(calls: DataFrame, targets: DataFrame,
                            settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Operators each client's inbound voice line needed per local hour to reach its service level.

    One row per client, hour and distinct goal (sl_perc percent within sl_sec
    seconds) valid on that day. load and operators are NULL where no call has
    all its handling times.
    """
    rows = service_time(directed_calls(calls)).filter(
        (F.col("call_type") == "in") & (F.col("media_type") == "VOICE") & F.col("tenant_service_name").isNotNull())
    hours = (rows.groupBy(X.local_hour(settings).alias("dt_h"), F.col("tenant_service_name").alias("client"))
             .agg(F.count(F.lit(1)).alias("contacts"), F.avg("service_time").alias("_handle")))
    goals = (targets.filter("call_type = 'in' and media_type = 'VOICE' and sl_sec >= 0 and sl_perc > 0 and sl_perc < 100")
             .select(F.col("client").alias("_client"), F.to_date("date_start").alias("_first"),
                     F.to_date("date_end").alias("_last"), "sl_sec", "sl_perc"))
    valid = (F.col("client") == F.col("_client")) & F.to_date("dt_h").between(F.col("_first"), F.col("_last"))
    planned = (lookup_join(hours, goals, valid, "inner")
               .select("dt_h", "client", "sl_sec", "sl_perc", "contacts", "_handle").distinct()
               .withColumn("load", F.col("contacts") * F.col("_handle") / 3600))
    share = F.col("sl_perc").cast("double") / 100
    return planned.select("dt_h", "client", "sl_sec", "sl_perc", "contacts", "load",
                          staff_needed("load", "_handle", F.col("sl_sec").cast("double"), share).alias("operators"))


def _daily_duty(shifts: DataFrame, settings: C.MartSettings) -> DataFrame:
    """Hours on duty per operator and local day; time that several shifts cover counts once."""
    day_end = lambda day: F.date_add(day, 1).cast("timestamp_ntz")
    local = (shifts.filter("operator_id is not null and date_end > date_start")
             .select("operator_id", add_hours("date_start", settings.offset_hours).alias("a"),
                     add_hours("date_end", settings.offset_hours).alias("b")))
    pieces = (local.withColumn("local_day", F.explode(F.sequence(F.to_date("a"), F.to_date("b"))))
              .select("operator_id", "local_day", F.greatest("a", F.col("local_day").cast("timestamp_ntz")).alias("a"),
                      F.least("b", day_end(F.col("local_day"))).alias("b")).filter("b > a"))
    before = Window.partitionBy("operator_id", "local_day").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    since = F.greatest("a", F.max("b").over(before))
    covered = pieces.select("operator_id", "local_day", F.timestamp_diff("MICROSECOND", since, F.col("b")).alias("us"))
    return (covered.groupBy("operator_id", "local_day")
            .agg((F.sum(F.greatest("us", F.lit(0))) / 3.6e9).alias("duty_hours")))


def operator_load_on_duty(calls: DataFrame, shifts: DataFrame,
                          settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Contacts and talk time per operator and local day, set against the hours on duty.

    Days with contacts but no duty, and with duty but no contacts, are kept.
    Shifts without an end, or not ending after they start, are ignored.
    """
    handled = (attribute_operator(directed_calls(calls)).filter(F.col("operator_id").isNotNull())
               .groupBy("operator_id", X.local_day(settings).alias("local_day"))
               .agg(F.count(F.lit(1)).alias("contacts"), F.sum("talk_time").alias("talk_s")))
    days = handled.join(_daily_duty(shifts, settings), ["operator_id", "local_day"], "full")
    hours = F.coalesce("duty_hours", F.lit(0.0))
    contacts = F.coalesce("contacts", F.lit(0))
    return days.select("local_day", "operator_id", contacts.cast("bigint").alias("contacts"), "talk_s",
                       hours.alias("duty_hours"), F.try_divide(contacts.cast("double"), hours).alias("contacts_per_hour"),
                       F.try_divide(F.col("talk_s").cast("double"), 3600 * hours).alias("talk_share"))


def _running(change: str, *keys: str) -> Column:
    return F.sum(change).over(Window.partitionBy(*keys[:-1]).orderBy(keys[-1])
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def peak_concurrent_calls(calls: DataFrame, settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Most simultaneous voice calls per tenant and local day, and when that number was first reached.

    Calls count in their newest version, from their start up to, not
    including, their end. Starts and ends are summed per instant and then run
    through hour by hour; a small table carries the calls still in progress
    from one hour to the next, so a large tenant's history is split over tasks.
    """
    newest = latest_versions(calls.select("call_id", "loaded_at", "tenant_name", "media_type", "start_time", "duration"))
    voice = newest.filter("media_type = 'VOICE' and duration > 0 and start_time is not null")
    changes = F.array(F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("starts")),
                      F.struct(add_seconds("start_time", "duration").alias("at"), F.lit(-1).alias("change"),
                               F.lit(0).alias("starts")))
    instants = (voice.select("tenant_name", F.inline(changes)).groupBy("tenant_name", "at")
                .agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
                .withColumn("hour", hour_start("at")))
    hours = instants.groupBy("tenant_name", "hour").agg(F.sum("change").alias("change"))
    carried = hours.select(F.col("tenant_name").alias("_tenant"), F.col("hour").alias("_hour"),
                           (_running("change", "tenant_name", "hour") - F.col("change")).alias("carried"))
    same = F.col("tenant_name").eqNullSafe(F.col("_tenant")) & (F.col("hour") == F.col("_hour"))
    busy = (instants.withColumn("busy", _running("change", "tenant_name", "hour", "at")).join(carried, same)
            .filter("starts > 0")
            .select("tenant_name", add_hours("at", settings.offset_hours).alias("at"),
                    (F.col("busy") + F.col("carried")).alias("busy")))
    return (busy.groupBy(F.to_date("at").alias("local_day"), "tenant_name")
            .agg(F.max("busy").alias("peak_calls"), F.min_by("at", F.struct(-F.col("busy"), "at")).alias("peak_time")))
