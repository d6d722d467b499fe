"""Metric catalogues: unpivot hourly measures into labelled metric rows.

Each metric is a declarative entry (order, type, label rule, numerator,
denominator). `mart_metrics` turns the whole catalogue into one
`inline(array(struct, ...))` generator, so the aggregate is read once and
each group yields its metric rows in the same stage, with no union of 22
scans and no distinct.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart import config as C

DEC = "decimal(38,6)"


def _ct(v: str) -> Column:
    return F.col("call_type") == v


def _mt(*v: str) -> Column:
    return F.col("media_type").isin(*v)


def _m(name: str) -> Column:
    return F.col(name)


def _label(*rules: tuple[Column | None, str]) -> Column:
    """First matching label, else NONAME; a rule of None always matches."""
    out = None
    for cond, label in rules:
        if cond is None:
            return F.lit(label) if out is None else out.otherwise(F.lit(label))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(C.NONAME))


def _plan(sum_col: str, n_col: str) -> tuple[Column, Column]:
    return (_m(sum_col) / F.lit(100), F.when(_m(sum_col).isNotNull(), _m(n_col)))


@dataclass(frozen=True)
class Metric:
    order: int
    metric_type: str
    label: Callable[[], Column]
    numerator: Callable[["MetricContext"], Column]
    denominator: Callable[["MetricContext"], Column]


@dataclass(frozen=True)
class MetricContext:
    sl_denominator: str = "add"


def _IN() -> Column:
    return _ct("in")


def _NULL(ctx: MetricContext) -> Column:
    return F.lit(None)


def _sl_den(ctx: MetricContext) -> Column:
    excluded = [_m("lost_ivr"), _m("ivr_served"), _m("lost_short")]
    den = _m("total")
    for e in excluded:
        den = den + e if ctx.sl_denominator == "add" else den - e
    return den


def _aht_fact(ctx: MetricContext) -> Column:
    email = _m("talk") + _m("acw")
    other = _m("pending") + _m("talk") + _m("hold") + _m("acw")
    return F.when(F.col("media_type") == "EMAIL", email).otherwise(other)


MART_CATALOGUE: tuple[Metric, ...] = (
    Metric(1, C.SERVICE_METRIC, lambda: _label((_IN(), "SL,факт")),
           lambda ctx: _m("sl_hits"), _sl_den),
    Metric(2, C.SERVICE_METRIC, lambda: _label((_IN(), "SL,план")),
           lambda ctx: _plan("sl_sum", "sl_n")[0], lambda ctx: _plan("sl_sum", "sl_n")[1]),
    Metric(3, C.SERVICE_METRIC, lambda: _label((_IN() & (F.col("media_type") != "EMAIL"), "LCR,факт")),
           lambda ctx: _m("lost") - _m("lost_short") - _m("lost_ivr"),
           lambda ctx: _m("total") - _m("lost_short") - _m("lost_ivr") - _m("ivr_served")),
    Metric(4, C.SERVICE_METRIC, lambda: _label((_IN() & (F.col("media_type") != "EMAIL"), "LCR,план")),
           lambda ctx: _plan("lcr_sum", "lcr_n")[0], lambda ctx: _plan("lcr_sum", "lcr_n")[1]),
    Metric(5, C.TIMING_METRIC, lambda: _label((None, "AHT,факт")),
           _aht_fact, lambda ctx: _m("answered")),
    Metric(6, C.TIMING_METRIC, lambda: _label((None, "AHT,план")),
           lambda ctx: _m("aht_sum"), lambda ctx: F.when(_m("aht_sum").isNotNull(), _m("aht_n"))),
    Metric(7, C.TIMING_METRIC, lambda: _label((_IN() & _mt("VOICE", "CHAT"), "AWT,факт")),
           lambda ctx: _m("queue") + _m("pending"),
           lambda ctx: _m("total") - _m("lost_ivr") - _m("ivr_served")),
    Metric(8, C.VOLUME_METRIC, lambda: _label(
        (_IN() & _mt("VOICE"), "КОЛИЧЕСТВО ЗВОНКОВ"),
        (_ct("out") & _mt("VOICE"), "КОЛИЧЕСТВО ВЫЗОВОВ"),
        (_IN() & _mt("CHAT"), "КОЛИЧЕСТВО ЧАТОВ/SMS"),
        (_IN() & _mt("EMAIL"), "КОЛИЧЕСТВО ВХОДЯЩИЕ"),
        (_ct("out") & _mt("EMAIL"), "КОЛИЧЕСТВО ИСХОДЯЩИХ")),
        lambda ctx: _m("total"), _NULL),
    Metric(9, C.VOLUME_METRIC, lambda: _label(
        (_IN() & _mt("VOICE"), "ЗАВЕРШЕНО в IVR"),
        (_IN() & _mt("CHAT"), "ЗАВЕРШЕНО ЧАТОВ/SMS в IVR")),
        lambda ctx: _m("lost_ivr"), _NULL),
    Metric(10, C.VOLUME_METRIC, lambda: _label(
        (_IN() & _mt("VOICE"), "ОБРАБОТАНО в IVR"),
        (_IN() & _mt("CHAT"), "ОБРАБОТАНО ЧАТ-БОТОМ")),
        lambda ctx: _m("ivr_served"), _NULL),
    Metric(11, C.VOLUME_METRIC, lambda: _label(
        (_IN() & _mt("VOICE"), "ПОСТУПИЛО ЗВОНКОВ"),
        (_IN() & _mt("CHAT"), "ПОСТУПИЛО ЧАТОВ/SMS")),
        lambda ctx: _m("total") - _m("lost_ivr") - _m("ivr_served"), _NULL),
    Metric(12, C.VOLUME_METRIC, lambda: _label(
        (_IN() & _mt("VOICE"), "ПРИНЯТЫЕ"),
        (_ct("out") & _mt("VOICE"), "КОЛИЧЕСТВО ДОЗВОНОВ (руч.)"),
        (_IN() & _mt("CHAT"), "ПРИНЯТЫЕ ЧАТЫ/SMS"),
        (_IN() & _mt("EMAIL"), "ОБРАБОТАНО")),
        lambda ctx: _m("answered"), _NULL),
    Metric(13, C.VOLUME_METRIC, lambda: _label((_IN() & _mt("VOICE", "CHAT"), "КОЛИЧЕСТВО ПОТЕРЯННЫХ")),
           lambda ctx: _m("lost_queue") + _m("lost_ring") + _m("unreached"), _NULL),
    Metric(14, C.VOLUME_METRIC, lambda: _label((_IN() & _mt("VOICE", "CHAT"), "потеряны в QUEUE")),
           lambda ctx: _m("lost_queue"), _NULL),
    Metric(15, C.VOLUME_METRIC, lambda: _label((_IN() & _mt("VOICE", "CHAT"), "потеряны в RING")),
           lambda ctx: _m("lost_ring"), _NULL),
    Metric(16, C.VOLUME_METRIC, lambda: _label((_IN() & _mt("VOICE", "CHAT"), "недозвоны")),
           lambda ctx: _m("unreached"), _NULL),
    Metric(17, C.VOLUME_METRIC, lambda: _label(
        (_IN() & _mt("VOICE", "CHAT"), "Количество коротких потерянных(<5 сек)")),
        lambda ctx: _m("lost_short"), _NULL),
    Metric(18, C.VOLUME_METRIC, lambda: _label((_IN() & _mt("VOICE"), "ЗАПРОШЕН CALLBACK")),
           lambda ctx: _m("callback"), _NULL),
    Metric(19, C.VOLUME_METRIC, lambda: _label(
        (_mt("VOICE", "CHAT"), "переведено"),
        (_mt("EMAIL"), "перенаправлено")),
        lambda ctx: _m("transferred"), _NULL),
    Metric(20, C.VOLUME_METRIC, lambda: _label((_IN() & _mt("EMAIL"), "ЗАКРЫТО БЕЗ ОТВЕТА")),
           lambda ctx: _m("no_reply"), _NULL),
    Metric(21, C.VOLUME_METRIC, lambda: _label((_IN() & _mt("EMAIL"), "НЕ РАСПРЕДЕЛЕНО")),
           lambda ctx: _m("disconnected"), _NULL),
    Metric(22, C.VOLUME_METRIC, lambda: _label((_ct("out") & _mt("VOICE"), "КОЛИЧЕСТВО АВТОДОЗВОНОВ")),
           lambda ctx: _m("autodial"), _NULL),
)

MART_KEYS = ("dt_d", "dt_n_h", "client", "tenant", "service", "media_type", "call_type")


def _unpivot(measures: DataFrame, keys: tuple[str, ...], catalogue: tuple[Metric, ...],
             ctx: MetricContext, value_type: str, order_type: str) -> DataFrame:
    structs = [
        F.struct(
            F.lit(m.order).cast(order_type).alias("metric_order"),
            F.lit(m.metric_type).alias("metric_type"),
            m.label().cast("string").alias("metric_name"),
            m.numerator(ctx).cast(value_type).alias("chisl"),
            m.denominator(ctx).cast(value_type).alias("znam"),
        )
        for m in catalogue
    ]
    return measures.select(*keys, F.inline(F.array(*structs)))


def mart_metrics(measures: DataFrame, settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """The mart's metric rows: 22 per group, minus those that do not apply.

    A metric applies when its label rule names it for the group's direction
    and channel; rows with zero or NULL values are kept.
    """
    ctx = MetricContext(sl_denominator=settings.sl_denominator)
    rows = _unpivot(measures, MART_KEYS, MART_CATALOGUE, ctx, DEC, "int")
    return rows.filter(F.col("metric_name") != C.NONAME)


def order_mart(rows: DataFrame) -> DataFrame:
    """Sort mart rows by day, hour, dimensions and metric order, NULLs last."""
    return rows.orderBy(*[F.col(c).asc_nulls_last() for c in (*MART_KEYS, "metric_order")])


# The report's eight slots. Labels follow the same NONAME convention, but the
# report keeps NONAME rows; slot 4 carries no label at all.
def _aht_applies() -> Column:
    return _mt("VOICE") | (_IN() & _mt("EMAIL", "CHAT"))


def _report_catalogue() -> tuple[Metric, ...]:
    return (
        Metric(1, C.SERVICE_METRIC, lambda: _label((_IN(), "SL")), _NULL,
               lambda ctx: _m("total") - _m("lost_ivr") - _m("ivr_served") - _m("lost_short")),
        Metric(2, C.SERVICE_METRIC, lambda: _label((_IN(), "SL_PLAN")), _NULL, _NULL),
        Metric(3, C.SERVICE_METRIC, lambda: _label((_IN() & (F.col("media_type") != "EMAIL"), "LCR")),
               lambda ctx: _m("lost") - _m("lost_short") - _m("lost_ivr"),
               lambda ctx: _m("total") - _m("lost_short") - _m("lost_ivr") - _m("ivr_served")),
        Metric(4, C.SERVICE_METRIC, lambda: F.lit(None).cast("string"), _NULL, _NULL),
        Metric(5, C.SERVICE_METRIC, lambda: _label((_IN() & _mt("VOICE"), "FCR")), _NULL, _NULL),
        Metric(6, C.TIMING_METRIC, lambda: _label((_aht_applies(), "AHT")),
               lambda ctx: _m("talk") + _m("pending") + _m("hold") + _m("acw"),
               lambda ctx: _m("answered")),
        Metric(7, C.TIMING_METRIC, lambda: _label((_aht_applies(), "AHT_PLAN")), _NULL, _NULL),
        Metric(8, C.TIMING_METRIC, lambda: _label((_IN() & _mt("VOICE"), "AWT")),
               lambda ctx: _m("queue") + _m("pending"),
               lambda ctx: _m("total") - _m("lost_ivr") - _m("ivr_served")),
    )


REPORT_CATALOGUE = _report_catalogue()
REPORT_KEYS = ("start_time", "year_txt", "quarter_txt", "month_name", "day_txt", "hour_txt",
               "tenant", "client", "service", "media_type", "call_type")


def report_metrics(measures: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The report's eight slots per group; NONAME rows are kept, order is text. extra names columns to carry along."""
    rows = _unpivot(measures, REPORT_KEYS + extra, REPORT_CATALOGUE, MetricContext(), "bigint", "string")
    return rows.select(*REPORT_KEYS, "metric_type", "metric_name", "chisl", "znam", "metric_order", *extra)
