"""Hourly measures of the mart: one aggregate over flagged, enriched calls.

`flagged_calls` prepares the rows (direction, dictionary, flags, targets);
`hourly_measures` groups them by local hour and the five dimensions. Each
measure is a named aggregate in `MEASURE_BUILDERS`, so a job asks only for the
measures it reports and Spark computes nothing else. The group-by is a
partial aggregate before the shuffle and a final one after it, so a hot
tenant costs one partial row per task, not one row per call.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart import config as C
from callmart.functions import calls as X
from callmart.operators.classify import directed_calls
from callmart.operators.enrich import attach_targets, enrich_services

GROUP_KEYS = ("dt_d", "dt_n_h", "client", "tenant", "service", "media_type", "call_type")


def add_flags(rows: DataFrame, settings: C.MartSettings = C.DEFAULT_MART,
              client: str | None = "client") -> DataFrame:
    """Add the 22 disposition flags as integer columns."""
    return rows.withColumns(X.disposition_flag_columns(settings, client))


def enriched_calls(calls: DataFrame, dictionary: DataFrame,
                   settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Directed calls with dictionary attributes and local hour keys."""
    rows = enrich_services(directed_calls(calls), dictionary)
    dt_d, dt_n_h = X.local_hour_keys(settings)
    return rows.withColumns({"dt_d": dt_d, "dt_n_h": dt_n_h})


def flagged_calls(calls: DataFrame, dictionary: DataFrame, targets: DataFrame | None,
                  settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Enriched directed calls with their targets and the 22 flags."""
    rows = enriched_calls(calls, dictionary, settings)
    if targets is not None:
        rows = attach_targets(rows, targets, settings)
    return add_flags(rows, settings)


def _any(*flags: str) -> Column:
    """Count of rows where at least one of the flags is set."""
    total = F.col(flags[0])
    for f in flags[1:]:
        total = total + F.col(f)
    return F.sum(F.when(total > 0, 1).otherwise(0))


def _sum_flag(name: str) -> Column:
    return F.sum(F.col(name))


def _sl_hits() -> Column:
    answered = (F.col("flag_answer") + F.col("flag_with_talk")) >= 1
    return F.count_if(answered & (X.wait_time() <= F.col("sl_sec")))


def _topic_inbound() -> Column:
    return (F.col("call_type") == "in") & F.col("custom1").isNotNull()


def _count(expr: Column) -> Column:
    return expr.cast("bigint")


def _conference_legs() -> Column:
    return F.when(F.col("disposition") == "CONFERENCED", F.col("global_interaction_id"))


# Measure name -> builder of its aggregate. Counts are bigint; timing sums are
# NULL when every value is NULL; target sums stay decimal.
MEASURE_BUILDERS: dict[str, Callable[[], Column]] = {
    "new": lambda: _count(_sum_flag("flag_new_disposition")),
    "callback": lambda: _count(_sum_flag("flag_callback")),
    "conference": lambda: _count(_sum_flag("flag_conferenc")),
    "conference_unique": lambda: _count(F.count_distinct(_conference_legs())),
    "total": lambda: _count(_sum_flag("call_all")),
    "answered": lambda: _count(_any("flag_answer", "flag_with_talk")),
    "ivr_served": lambda: _count(_sum_flag("flag_answer_ivr")),
    "no_reply": lambda: _count(_sum_flag("flag_not_reply")),
    "lost": lambda: _count(_any("flag_lost_ivr", "flag_lost_que", "flag_lost_ring",
                                "flag_not_reach", "flag_no_talk")),
    "lost_ivr": lambda: _count(_any("flag_lost_ivr", "flag_no_talk_no_ring_no_que")),
    "lost_queue": lambda: _count(_any("flag_lost_que", "flag_no_talk_no_ring_with_que")),
    "lost_ring": lambda: _count(_any("flag_lost_ring", "flag_no_talk_with_ring")),
    "unreached": lambda: _count(_sum_flag("flag_not_reach")),
    "lost_short": lambda: _count(_any("flag_lost_que_short", "flag_no_talk_with_que_short")),
    "transferred": lambda: _count(_sum_flag("flag_transfer")),
    "autodial": lambda: _count(_sum_flag("flag_out_autodial")),
    "manual": lambda: _count(_sum_flag("flag_out_manual_call")),
    "disconnected": lambda: _count(_sum_flag("flag_disconnect")),
    "queue": lambda: _count(F.sum("queue_time")),
    "pending": lambda: _count(F.sum("pending_time")),
    "talk": lambda: _count(F.sum("talk_time")),
    "hold": lambda: _count(F.sum("hold_time")),
    "acw": lambda: _count(F.sum("acw_time")),
    "duration": lambda: _count(F.sum("duration")),
    "service_time": lambda: _count(F.sum("service_time")),
    "fcr_num": lambda: _count(F.sum(F.when(_topic_inbound(), F.col("fcr")).otherwise(0))),
    "fcr_den": lambda: _count(F.count_if(_topic_inbound() & (F.col("flag_answer") == 1))),
    "sl_hits": lambda: _count(_sl_hits()),
    "sl_sum": lambda: F.sum("sl_perc").cast("decimal(38,6)"),
    "lcr_sum": lambda: F.sum("lcr_perc").cast("decimal(38,6)"),
    "aht_sum": lambda: F.sum("aht_sec").cast("decimal(38,6)"),
    "sl_n": lambda: _count(F.count("sl_perc")),
    "lcr_n": lambda: _count(F.count("lcr_perc")),
    "aht_n": lambda: _count(F.count("aht_sec")),
}
MEASURE_NAMES = tuple(MEASURE_BUILDERS)


def measure(name: str) -> Column:
    """The aggregate expression of a named measure."""
    return MEASURE_BUILDERS[name]()


# Measures the mart reports, in catalogue order; the report adds the
# duration, service-time and first-contact-resolution measures.
MART_MEASURES = tuple(n for n in MEASURE_NAMES
                      if n not in ("duration", "service_time", "fcr_num", "fcr_den"))
REPORT_MEASURES = tuple(n for n in MEASURE_NAMES[:MEASURE_NAMES.index("sl_hits")])
TARGET_MEASURES = ("sl_hits", "sl_sum", "lcr_sum", "aht_sum", "sl_n", "lcr_n", "aht_n")


def hourly_measures(rows: DataFrame, names: Iterable[str] | None = None,
                    keys: Iterable[str] = GROUP_KEYS) -> DataFrame:
    """Group flagged rows by local hour and dimensions and compute measures.

    names picks measures from MEASURE_BUILDERS (the mart's 30 by default). NULL keys group
    together, as in SQL GROUP BY.
    """
    chosen = list(names) if names is not None else list(MART_MEASURES)
    return rows.groupBy(*keys).agg(*[measure(n).alias(n) for n in chosen])


def hourly_measure_table(calls: DataFrame, dictionary: DataFrame, targets: DataFrame | None,
                         names: Iterable[str] | None = None,
                         settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Hourly measures from the raw tables: direction, lookups, flags, group-by."""
    chosen = list(names) if names is not None else list(MART_MEASURES)
    rows = flagged_calls(calls, dictionary, targets, settings)
    return hourly_measures(rows, chosen)
