"""The calendar KPI report and the service grid.

The report scopes directed contacts to its clients and days, scores first
contact resolution over that scope, groups by the raw start timestamp and
the stored client, tenant and service names, and unpivots eight metric
slots. The grid lists the month x dimension combinations with contacts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart import config as C
from callmart.functions.calendar import calendar_texts
from callmart.functions.timefns import month_start
from callmart.operators.classify import directed_calls, report_scope, service_time, subject_flag
from callmart.operators.measures import REPORT_MEASURES, add_flags, hourly_measures
from callmart.operators.metrics import REPORT_KEYS, report_metrics
from callmart.operators.sequences import first_contact_resolution

REPORT_GROUP = ("start_time", "client", "tenant", "service", "media_type", "call_type")


def scoped_contacts(calls: DataFrame, settings: C.ReportSettings = C.DEFAULT_REPORT) -> DataFrame:
    """The report's rows: scope filter, flags, service time and FCR score.

    The stored tenant_service_name, tenant_name_new and service_name_new
    become client, tenant and service. The conference-chat rule of the mart
    does not apply here.
    """
    rows = report_scope(calls, settings)
    rows = service_time(subject_flag(rows))
    rows = add_flags(rows, client=None)
    rows = first_contact_resolution(rows, settings.fcr_hours)
    return rows.withColumns({
        "client": F.col("tenant_service_name"),
        "tenant": F.col("tenant_name_new"),
        "service": F.col("service_name_new"),
    })


def report_measures(calls: DataFrame, settings: C.ReportSettings = C.DEFAULT_REPORT) -> DataFrame:
    """The report's measures per start timestamp, client, tenant, service, channel, direction."""
    return hourly_measures(scoped_contacts(calls, settings), REPORT_MEASURES, keys=REPORT_GROUP)


def fcr_measures(calls: DataFrame, settings: C.ReportSettings = C.DEFAULT_REPORT) -> DataFrame:
    """First-contact-resolution numerator and denominator per report group."""
    return hourly_measures(scoped_contacts(calls, settings), ("fcr_num", "fcr_den"), keys=REPORT_GROUP)


def kpi_report(calls: DataFrame, settings: C.ReportSettings = C.DEFAULT_REPORT) -> DataFrame:
    """Eight metric slots per report group with calendar text columns.

    Output columns: start_time, year_txt, quarter_txt, month_name, day_txt,
    hour_txt, tenant, client, service, media_type, call_type, metric_type,
    metric_name, chisl, znam, metric_order (text '1'..'8'), and the group's
    first-contact-resolution inputs fcr_num and fcr_den. NONAME rows stay.
    """
    measures = report_measures(calls, settings).withColumns(calendar_texts("start_time"))
    return report_metrics(measures.select(*REPORT_KEYS, *REPORT_MEASURES), ("fcr_num", "fcr_den"))


def calendar_columns(calls: DataFrame) -> DataFrame:
    """Add the report's calendar text columns of the stored start time."""
    return calls.withColumns(calendar_texts("start_time"))


def service_grid(calls: DataFrame) -> DataFrame:
    """Distinct month x client x tenant x service x channel x direction, sorted.

    The distinct is an aggregate with a partial step before the shuffle, so
    repeated rows collapse map-side. The final sort is a range shuffle of the
    (small) distinct rows.
    """
    rows = directed_calls(calls).select(
        month_start("start_time").alias("dt_m"),
        F.col("tenant_service_name").alias("client"),
        F.col("tenant_name_new").alias("tenant"),
        F.col("service_name_new").alias("service"),
        "media_type", "call_type")
    cols = ("dt_m", "client", "tenant", "service", "media_type", "call_type")
    return rows.distinct().orderBy(*[F.col(c).asc_nulls_last() for c in cols])
