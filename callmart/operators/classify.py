"""Row-level projections and filters over call records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart import config as C
from callmart.functions import calls as X
from callmart.functions.timefns import add_hours, add_seconds, ntz


def classify_direction(calls: DataFrame) -> DataFrame:
    """Add call_type: in, out, external, internal or other."""
    return calls.withColumn("call_type", X.direction())


def directed_calls(calls: DataFrame) -> DataFrame:
    """Keep inbound and outbound contacts, the scope of every metric.

    The direction is a pure function of two columns, so the filter runs in
    the scan's stage and Parquet skips nothing it needs.
    """
    return classify_direction(calls).filter(F.col("call_type").isin("in", "out"))


def local_times(calls: DataFrame, settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Add start_time_msk (start shifted to local time) and end_time_msk (plus duration)."""
    start_local = add_hours("start_time", settings.offset_hours)
    return (calls.withColumn("start_time_msk", start_local)
            .withColumn("end_time_msk", add_seconds("start_time_msk", "duration")))


def attribute_operator(calls: DataFrame) -> DataFrame:
    """Add operator_id: the callee login on inbound, the caller login on outbound."""
    return calls.withColumn("operator_id", X.operator_id())


def service_time(calls: DataFrame) -> DataFrame:
    """Add service_time = hold + ringing + talk + after-call work, NULL if any is NULL."""
    return calls.withColumn(
        "service_time",
        F.col("hold_time") + F.col("pending_time") + F.col("talk_time") + F.col("acw_time"))


def subject_flag(calls: DataFrame) -> DataFrame:
    """Add flag_subject: 1 when the contact carries a topic."""
    return calls.withColumn("flag_subject", X.flag(F.col("custom1").isNotNull()))


def filter_clients(calls: DataFrame, allow: tuple[str, ...] | None, deny: tuple[str, ...] = (),
                   column: str = "tenant_service_name") -> DataFrame:
    """Keep clients in allow (all when None) and not in deny; a NULL client is dropped."""
    c = F.col(column)
    cond = c.isNotNull()
    if allow is not None:
        cond = cond & c.isin(*allow)
    if deny:
        cond = cond & ~c.isin(*deny)
    return calls.filter(cond)


PARTITION_DAY = "start_day"


def filter_days(calls: DataFrame, first: str, last: str, column: str = "start_time") -> DataFrame:
    """Keep an inclusive range of whole days.

    Written as a bare comparison on the column, so Parquet row groups outside
    the range are skipped; on the day-partitioned fact the same range on
    start_day prunes whole partitions.
    """
    c = F.col(column)
    kept = calls.filter((c >= ntz(first)) & (c < ntz(last) + F.make_dt_interval(F.lit(1))))
    if column == "start_time" and PARTITION_DAY in calls.columns:
        day = F.col(PARTITION_DAY)
        kept = kept.filter((day >= F.lit(first[:10]).cast("date")) & (day <= F.lit(last[:10]).cast("date")))
    return kept


def lookback(calls: DataFrame, cutoff: str, column: str = "start_time") -> DataFrame:
    """Keep rows starting at or after cutoff, later days included.

    On the day-partitioned fact the cutoff's day also prunes partitions.
    """
    kept = calls.filter(F.col(column) >= ntz(cutoff))
    if column == "start_time" and PARTITION_DAY in calls.columns:
        kept = kept.filter(F.col(PARTITION_DAY) >= F.lit(cutoff[:10]).cast("date"))
    return kept


def report_scope(calls: DataFrame, settings: C.ReportSettings = C.DEFAULT_REPORT) -> DataFrame:
    """Directed contacts of the report's clients and days."""
    scoped = filter_days(calls, settings.first_day, settings.last_day)
    scoped = filter_clients(scoped, settings.allow_clients, settings.deny_clients)
    return directed_calls(scoped)
