"""Runnable jobs: each reads the tables under a root folder and returns its result.

Every function takes (spark, root), where root holds one `<table>.parquet`
per input table. Jobs that write tables put them in a fresh folder under the
session's `spark.checkpoint.dir` and return the written result read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.config import MartSettings
from callmart.operators import analytics, audit, classify, enrich, quality, registry, rollups, staffing, summaries, users
from callmart.operators import measures as M
from callmart.operators import metrics as metric_ops
from callmart.operators.sequences import contact_chains as chains_of
from callmart.operators.sequences import first_contact_resolution as fcr_of
from callmart.plans import daily_fcr, publish
from callmart.plans import mart as mart_plan
from callmart.plans import refresh as refresh_plan
from callmart.plans import report as report_plan
from callmart.plans import user_summary as summary_plan
from callmart.session import work_folder
from callmart.sources import fact as fact_io
from callmart.sources.tables import read_table, write_parquet

KEY = ("call_id", "loaded_at")
HOURLY_KEYS = list(M.GROUP_KEYS)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _calls(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "call_records")


# Row-level projections -------------------------------------------------------

def classify_direction(spark: SparkSession, root: str) -> DataFrame:
    """Direction of every call record."""
    return classify.classify_direction(_calls(spark, root)).select(*KEY, "call_type")


def directed_calls(spark: SparkSession, root: str) -> DataFrame:
    """Inbound and outbound records with all their columns and call_type."""
    return classify.directed_calls(_calls(spark, root))


def local_call_times(spark: SparkSession, root: str) -> DataFrame:
    """Local start and end time of every record."""
    return classify.local_times(_calls(spark, root)).select(*KEY, "start_time_msk", "end_time_msk")


def operator_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Handling operator of every directed record."""
    rows = classify.attribute_operator(classify.directed_calls(_calls(spark, root)))
    return rows.select(*KEY, "call_type", "operator_id")


def report_scope_filter(spark: SparkSession, root: str) -> DataFrame:
    """The report's directed contacts of allowed clients within its days."""
    rows = classify.report_scope(_calls(spark, root))
    return rows.select(*KEY, "start_time", "tenant_service_name", "call_type")


def calendar_columns(spark: SparkSession, root: str) -> DataFrame:
    """Calendar text columns of every record."""
    rows = report_plan.calendar_columns(_calls(spark, root))
    return rows.select(*KEY, "year_txt", "quarter_txt", "month_name", "day_txt", "hour_txt")


def service_time(spark: SparkSession, root: str) -> DataFrame:
    """Service time of every record."""
    return classify.service_time(_calls(spark, root)).select(*KEY, "service_time")


def disposition_flags(spark: SparkSession, root: str) -> DataFrame:
    """The 22 outcome flags of every enriched directed call."""
    rows = M.add_flags(M.enriched_calls(_calls(spark, root), _t(spark, root, "service_dict")))
    return rows.select(*KEY, "client", "tenant", "service", "media_type", "call_type", *M.X.FLAG_NAMES)


def dictionary_closed_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Service dictionary versions with open ends closed at 9999-12-31."""
    d = enrich.close_validity(_t(spark, root, "service_dict"))
    return d.select("tenant_name", "service_name", "client", "date_start", "date_end_closed")


def first_contact_resolution(spark: SparkSession, root: str) -> DataFrame:
    """FCR score of every directed contact."""
    rows = classify.directed_calls(_calls(spark, root)).select(*KEY, "start_time", "from_phone", "custom1")
    return fcr_of(rows).select(*KEY, F.col("fcr").cast("int").alias("fcr"))


# Lookups ---------------------------------------------------------------------

def enrich_services(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary attributes of every record, once per matching version."""
    rows = enrich.enrich_services(_calls(spark, root), _t(spark, root, "service_dict"))
    return rows.select(*KEY, *enrich.DICT_ATTRIBUTES)


def attach_targets(spark: SparkSession, root: str) -> DataFrame:
    """KPI targets of every enriched directed call."""
    rows = enrich.enrich_services(classify.directed_calls(_calls(spark, root)), _t(spark, root, "service_dict"))
    rows = enrich.attach_targets(rows, _t(spark, root, "kpi_targets"))
    return rows.select(*KEY, "client", "call_type", "media_type", *enrich.TARGET_COLUMNS)


def unmatched_calls(spark: SparkSession, root: str) -> DataFrame:
    """Records no dictionary version covers, by tenant and service."""
    return enrich.unmatched_calls(_calls(spark, root), _t(spark, root, "service_dict"))


def dictionary_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping dictionary version pairs."""
    return enrich.dictionary_overlaps(_t(spark, root, "service_dict"))


def dictionary_match_counts(spark: SparkSession, root: str) -> DataFrame:
    """Record counts by tenant and number of dictionary matches."""
    return enrich.dictionary_match_counts(_calls(spark, root), _t(spark, root, "service_dict"))


# Hourly measures ---------------------------------------------------------------

def _hourly(spark: SparkSession, root: str, names: list[str], with_targets: bool = True) -> DataFrame:
    targets = _t(spark, root, "kpi_targets") if with_targets else None
    m = M.hourly_measure_table(_calls(spark, root), _t(spark, root, "service_dict"), targets, names)
    return m.select(*HOURLY_KEYS, *names)


def hourly_measures(spark: SparkSession, root: str) -> DataFrame:
    """The 30 hourly measures behind the mart."""
    return _hourly(spark, root, list(M.MART_MEASURES))


def answered_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Answered inbound voice contacts per local hour and group."""
    m = _hourly(spark, root, ["answered"])
    return m.filter((F.col("call_type") == "in") & (F.col("media_type") == "VOICE"))


def timing_sums_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Queue, ringing, talk, hold and after-call-work sums per local hour and group."""
    return _hourly(spark, root, ["queue", "pending", "talk", "hold", "acw"])


def total_contacts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Contacts with a final outcome per local hour and group."""
    return _hourly(spark, root, ["total"])


def queue_ring_losses_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Contacts lost in queue and while ringing per local hour and group."""
    return _hourly(spark, root, ["lost_queue", "lost_ring"])


def ivr_outcomes_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Contacts ended in and served by the automated menu per local hour and group."""
    return _hourly(spark, root, ["lost_ivr", "ivr_served"])


def outbound_dials_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Outbound auto-dials and manual dials per local hour and group."""
    return _hourly(spark, root, ["autodial", "manual"])


def unique_conferences(spark: SparkSession, root: str) -> DataFrame:
    """Distinct conference interactions per local hour and group."""
    return _hourly(spark, root, ["conference_unique"], with_targets=False)


def service_level_hits(spark: SparkSession, root: str) -> DataFrame:
    """Answered contacts within the client's service-level threshold per local hour and group."""
    return _hourly(spark, root, ["sl_hits"])


def plan_measures(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted target sums and counts per local hour and group."""
    return _hourly(spark, root, ["sl_sum", "lcr_sum", "aht_sum", "sl_n", "lcr_n", "aht_n"])


def mart_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hourly measures unpivoted into the mart's labelled metric rows."""
    return metric_ops.mart_metrics(hourly_measures(spark, root))


def kpi_mart(spark: SparkSession, root: str) -> DataFrame:
    """The hourly KPI mart."""
    return mart_plan.kpi_mart(_calls(spark, root), _t(spark, root, "service_dict"),
                              _t(spark, root, "kpi_targets"))


def sorted_mart(spark: SparkSession, root: str) -> DataFrame:
    """The stored mart in its reporting order."""
    return metric_ops.order_mart(_t(spark, root, "mart_history"))


def kpi_plan_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Monthly actual versus plan of SL, LCR and AHT per client and channel."""
    settings = MartSettings(sl_denominator="subtract")
    return mart_plan.kpi_plan_vs_actual(mart_plan.kpi_mart(
        _calls(spark, root), _t(spark, root, "service_dict"), _t(spark, root, "kpi_targets"), settings))


# Report ----------------------------------------------------------------------

def kpi_report(spark: SparkSession, root: str) -> DataFrame:
    """The calendar KPI report."""
    return report_plan.kpi_report(_calls(spark, root))


def report_measures(spark: SparkSession, root: str) -> DataFrame:
    """The report's measures per group."""
    return report_plan.report_measures(_calls(spark, root))


def report_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The report's eight metric slots per group."""
    return kpi_report(spark, root).drop("fcr_num", "fcr_den")


def fcr_measures(spark: SparkSession, root: str) -> DataFrame:
    """First-contact-resolution numerator and denominator per report group."""
    return report_plan.fcr_measures(_calls(spark, root))


def service_grid(spark: SparkSession, root: str) -> DataFrame:
    """Sorted month x dimension combinations with directed contacts."""
    return report_plan.service_grid(_calls(spark, root))


# Sequences and operational reports --------------------------------------------

def contact_chains(spark: SparkSession, root: str) -> DataFrame:
    """Chains of one caller's contacts on one topic, at most 24 hours apart."""
    rows = classify.directed_calls(_calls(spark, root))
    out = chains_of(rows)
    return out.select("from_phone", "custom1", "chain_start", "chain_end", "contacts")


def repeat_contact_rate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly repeat-contact rate per client."""
    return analytics.repeat_contact_rate(_calls(spark, root)).select(
        "month", "client", "contacts", "repeated", "rate")


def channel_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily channel mix per client."""
    return analytics.channel_mix_daily(_calls(spark, root))


def transfer_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily transfer rate per client and channel."""
    return analytics.transfer_rate_daily(_calls(spark, root))


def operator_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    """Workload per operator and local hour."""
    return analytics.operator_hourly_load(_calls(spark, root))


def operator_answer_rate_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Share of each operator's contacts that were answered, per local hour."""
    return staffing.operator_answer_rate_hourly(_calls(spark, root))


def operator_load_on_duty(spark: SparkSession, root: str) -> DataFrame:
    """Each operator's daily load against their hours on duty."""
    return staffing.operator_load_on_duty(_calls(spark, root), _t(spark, root, "operator_shifts"))


def operators_needed_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Operators each client's inbound voice line needed per local hour."""
    return staffing.operators_needed_hourly(_calls(spark, root), _t(spark, root, "kpi_targets"))


def peak_concurrent_calls(spark: SparkSession, root: str) -> DataFrame:
    """Most simultaneous voice calls per tenant and local day."""
    return staffing.peak_concurrent_calls(_calls(spark, root))


def contact_reasons_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Contacts per month, client and topic."""
    return staffing.contact_reasons_monthly(_calls(spark, root))


def callback_followup(spark: SparkSession, root: str) -> DataFrame:
    """Whether and how soon each callback request was followed by an answered contact."""
    return analytics.callback_followup(_calls(spark, root))


def service_level_any_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Monthly service level at every threshold that a client has, from stored hourly summaries of waits."""
    path = work_folder(spark, "hourly_waits")
    write_parquet(summaries.hourly_waits(_calls(spark, root)), path)
    thresholds = _t(spark, root, "kpi_targets").select("sl_sec").filter("sl_sec is not null").distinct()
    return summaries.monthly_service_level(spark.read.parquet(path), [r[0] for r in thresholds.collect()])


def unique_callers_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Distinct callers and conferences per day, week and month, from stored hourly summaries."""
    path = work_folder(spark, "hourly_visitors")
    write_parquet(summaries.hourly_visitors(_calls(spark, root)), path)
    return summaries.visitors_by_period(spark.read.parquet(path))


def score_fcr_by_day(spark: SparkSession, root: str) -> DataFrame:
    """First-contact resolution scored one day after another, each from its own contacts and the day before."""
    folder = work_folder(spark, "score_fcr_by_day")
    contacts = daily_fcr.store_contacts(classify.directed_calls(_calls(spark, root)), folder + "/contacts")
    for (day,) in contacts.select("start_day").distinct().orderBy("start_day").collect():
        daily_fcr.score_day(contacts.filter(F.col("start_day") == F.lit(day)), day, folder + "/scores")
    return daily_fcr.read_scores(spark, folder + "/scores")


def hourly_volume_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average daily volume by local hour of day."""
    return analytics.hourly_volume_profile(_calls(spark, root))


def service_level_by_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Answered inbound voice contacts within 10, 20, 30 and 60 seconds."""
    return analytics.service_level_by_threshold(_calls(spark, root))


def lost_call_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Inbound lost contacts by stage."""
    return analytics.lost_call_breakdown(_calls(spark, root))


def top_repeat_callers(spark: SparkSession, root: str) -> DataFrame:
    """Top ten caller numbers per client."""
    return analytics.top_repeat_callers(_calls(spark, root)).select(
        "client", "from_phone", "contacts", F.col("caller_rank").cast("int").alias("caller_rank"))


def approx_distinct_callers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct caller numbers per local day and client."""
    return analytics.approx_distinct_callers(_calls(spark, root))


def approx_wait_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile inbound wait."""
    return analytics.approx_wait_quantiles(_calls(spark, root))


def approx_unique_conferences(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct conference interactions per local day and tenant."""
    return analytics.approx_unique_conferences(_calls(spark, root))


# Quality -----------------------------------------------------------------------

def unknown_dispositions(spark: SparkSession, root: str) -> DataFrame:
    """Outcome codes outside the known list."""
    return quality.unknown_dispositions(_calls(spark, root))


def null_time_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing and negative timing fields per tenant."""
    return quality.null_time_profile(_calls(spark, root))


def lost_stage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Directed disconnects whose lost stage cannot be decided."""
    return quality.lost_stage_gaps(_calls(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Records loaded after the look-back stopped covering their start day."""
    return quality.late_arrivals(_calls(spark, root), day_count=2)


def mart_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Repeated mart keys of the stored mart."""
    return quality.mart_key_check(_t(spark, root, "mart_history"))


def mart_vs_history_diff(spark: SparkSession, root: str) -> DataFrame:
    """Audit a reload: the mart rebuilt from the call records against the stored mart."""
    return quality.mart_vs_history_diff(kpi_mart(spark, root), _t(spark, root, "mart_history"))


def daily_kpi_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPI ratios of the stored mart."""
    return rollups.daily_kpi_rollup(_t(spark, root, "mart_history"))


def monthly_kpi_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly KPI ratios of the stored mart."""
    return rollups.monthly_kpi_rollup(_t(spark, root, "mart_history"))


# Registry and audit ------------------------------------------------------------

def stale_sources(spark: SparkSession, root: str) -> DataFrame:
    """Job-table pairs whose source changed after the job's last run."""
    return registry.stale_sources(_t(spark, root, "tables_info"), _t(spark, root, "scripts_and_tables"),
                                  _t(spark, root, "scripts_info"))


def stale_jobs_downstream(spark: SparkSession, root: str) -> DataFrame:
    """All jobs that each changed table makes stale, directly or through other jobs, with their distance."""
    return registry.stale_downstream(spark, _t(spark, root, "tables_info"), _t(spark, root, "scripts_and_tables"),
                                     _t(spark, root, "scripts_info"), _t(spark, root, "run_log"),
                                     work_folder(spark, "stale_jobs_downstream"))


def register_missing_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Register absent jobs and links; returns the pairs that were missing.

    The extended registry is written under the work folder; registering
    again against it finds nothing missing.
    """
    jobs, tables, links = (_t(spark, root, "scripts_info"), _t(spark, root, "tables_info"),
                           _t(spark, root, "scripts_and_tables"))
    report, new_jobs, new_links = registry.register_missing(spark, jobs, tables, links)
    out = work_folder(spark, "register_missing_jobs")
    write_parquet(report, out + "/report")
    write_parquet(jobs.unionByName(new_jobs), out + "/scripts_info")
    write_parquet(links.unionByName(new_links), out + "/scripts_and_tables")
    return spark.read.parquet(out + "/report").select("script_name", "table_name", "new_script", "table_known")


def resolve_registry_ids(spark: SparkSession, root: str) -> DataFrame:
    """Registry ids of the table names in failure records."""
    return registry.resolve_ids(_t(spark, root, "run_errors"), _t(spark, root, "tables_info"))


def advance_last_date_run(spark: SparkSession, root: str) -> DataFrame:
    """The job registry with the mart job's run mark advanced, as written."""
    jobs = registry.advance_last_date_run(_t(spark, root, "scripts_info"), _t(spark, root, "scripts_and_tables"),
                                          _t(spark, root, "tables_info"))
    out = work_folder(spark, "advance_last_date_run") + "/scripts_info"
    write_parquet(jobs, out)
    return spark.read.parquet(out)


def run_status(spark: SparkSession, root: str) -> DataFrame:
    """One status row per job run."""
    return audit.run_status(_t(spark, root, "run_log"), _t(spark, root, "scripts_info"))


def table_run_status(spark: SparkSession, root: str) -> DataFrame:
    """Write outcomes per target table."""
    return audit.table_run_status(_t(spark, root, "run_log"), _t(spark, root, "tables_info"))


def error_records(spark: SparkSession, root: str) -> DataFrame:
    """Error-log rows tied to their audit rows."""
    return audit.error_records(_t(spark, root, "run_errors"), _t(spark, root, "run_log"),
                               _t(spark, root, "tables_info"))


def open_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs still open and their open steps."""
    return audit.open_runs(_t(spark, root, "run_log"))


TIMEOUT_AS_OF = "2024-01-20 12:00:00"


def fail_timed_out_runs(spark: SparkSession, root: str) -> DataFrame:
    """The audit trail with timed-out runs closed as failed, as written beside its new error records."""
    log, errors = audit.fail_timed_out_runs(_t(spark, root, "run_log"), TIMEOUT_AS_OF)
    out = work_folder(spark, "fail_timed_out_runs")
    write_parquet(errors, out + "/errors")
    write_parquet(log, out + "/run_log")
    return spark.read.parquet(out + "/run_log")


# Tables written by jobs -------------------------------------------------------

def restate_service_names(spark: SparkSession, root: str) -> DataFrame:
    """The fact with its stored service names corrected from the dictionary, as written."""
    out = work_folder(spark, "restate_service_names") + "/fact"
    fact_io.write_fact(enrich.restate_service_names(_calls(spark, root), _t(spark, root, "service_dict")), out)
    return fact_io.read_fact(spark, out).drop("start_day")


def load_call_records(spark: SparkSession, root: str) -> DataFrame:
    """Validated fact rows, written partitioned by start day, read back."""
    out = work_folder(spark, "load_call_records")
    raw = spark.read.parquet(f"{root.rstrip('/')}/call_records.parquet")
    fact_io.load_call_records(raw, out + "/fact", out + "/quarantine")
    return fact_io.read_fact(spark, out + "/fact")


STAGE_AS_OF = dt.datetime(2024, 1, 20, 12, 0, 0)


def stage_lookback_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Replace the staging table with the look-back slice and return it."""
    cutoff = refresh_plan.cutoff_for(STAGE_AS_OF, 2)
    slice_df = classify.lookback(_calls(spark, root), cutoff.strftime("%Y-%m-%d %H:%M:%S"))
    return fact_io.stage_snapshot(spark, slice_df, work_folder(spark, "stage_lookback_snapshot") + "/staging")


def stored_mart(spark: SparkSession, root: str, job: str) -> str:
    """Load the mart history into a day-partitioned mart of its own and return its path."""
    path = work_folder(spark, job) + "/mart"
    fact_io.write_mart(_t(spark, root, "mart_history"), path)
    return path


def clear_mart_window(spark: SparkSession, root: str) -> DataFrame:
    """The stored mart after the refresh window was deleted from it."""
    cutoff = refresh_plan.cutoff_for(STAGE_AS_OF, 2)
    path = stored_mart(spark, root, "clear_mart_window")
    fact_io.clear_window(spark, path, cutoff.strftime("%Y-%m-%d %H:%M:%S"))
    return fact_io.read_mart(spark, path)


REFRESH_AS_OF = dt.datetime(2024, 1, 20, 12, 0, 0)


def refresh_paths(spark: SparkSession, mart: str) -> refresh_plan.RefreshPaths:
    """Paths for a refresh of the mart at this path."""
    out = work_folder(spark, "refresh")
    return refresh_plan.RefreshPaths(mart=mart, staging=out + "/staging", registry_out=out + "/registry",
                                     audit_out=out + "/audit")


def run_refresh(spark: SparkSession, root: str, paths: refresh_plan.RefreshPaths, **kw):
    return refresh_plan.refresh_mart(
        spark, _calls(spark, root), _t(spark, root, "service_dict"), _t(spark, root, "kpi_targets"),
        _t(spark, root, "tables_info"), _t(spark, root, "scripts_info"), _t(spark, root, "scripts_and_tables"),
        paths, REFRESH_AS_OF, **kw)


def refresh_mart(spark: SparkSession, root: str) -> DataFrame:
    """The mart after one incremental refresh of the stored mart."""
    result = run_refresh(spark, root, refresh_paths(spark, stored_mart(spark, root, "refresh_mart")))
    return fact_io.read_mart(spark, result.mart_path)


def refresh_mart_first_run(spark: SparkSession, root: str) -> DataFrame:
    """The mart after the first refresh of a new deployment: no mart yet, and a job the registry lacks."""
    paths = refresh_paths(spark, work_folder(spark, "refresh_mart_first_run") + "/mart")
    result = run_refresh(spark, root, paths, script_name="calc_mart_new_deployment")
    return fact_io.read_mart(spark, result.mart_path)


def log_mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The run log with one refresh of the stored mart entered, also if it fails."""
    paths = refresh_paths(spark, stored_mart(spark, root, "log_mart_refresh"))
    log_path = work_folder(spark, "log_mart_refresh") + "/run_log"
    try:
        run_refresh(spark, root, paths)
    finally:
        events = spark.read.parquet(paths.audit_out)
        write_parquet(audit.extend_log(_t(spark, root, "run_log"), events, _t(spark, root, "tables_info")), log_path)
    return spark.read.parquet(log_path)


def publish_mart(spark: SparkSession, root: str) -> DataFrame:
    """The stored mart as published: without rows that would distort sums, laid out for reports on one client."""
    out = work_folder(spark, "publish_mart")
    publish.publish_mart(_t(spark, root, "mart_history"), out + "/mart", out + "/quarantine")
    return spark.read.parquet(out + "/mart")


def rebuild_late_mart_days(spark: SparkSession, root: str) -> DataFrame:
    """The stored mart with the days rebuilt that calls reached after the refresh had passed them."""
    path = stored_mart(spark, root, "rebuild_late_mart_days")
    refresh_plan.rebuild_late_days(_calls(spark, root), _t(spark, root, "service_dict"), _t(spark, root, "kpi_targets"),
                                   _t(spark, root, "tables_info"), path)
    return fact_io.read_mart(spark, path)


# Demo user summary ---------------------------------------------------------------

def merge_users_products(spark: SparkSession, root: str) -> DataFrame:
    """Users left-joined to products."""
    return users.merge_users_products(_t(spark, root, "users"), _t(spark, root, "products"))


def mean_age_income_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Mean age and income of users by sex."""
    return users.mean_by(_t(spark, root, "users"), "sex", ("age", "income"))


def user_summary(spark: SparkSession, root: str) -> DataFrame:
    """CSV stages of the demo summary; returns the by-sex summary."""
    out = work_folder(spark, "user_summary")
    paths = summary_plan.SummaryPaths(out + "/users.csv", out + "/products.csv", out + "/sum.csv",
                                      out + "/pivot_users.csv")
    return summary_plan.user_summary(spark, _t(spark, root, "users"), _t(spark, root, "products"), paths)


def users_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Users written to CSV and read back with the declared schema."""
    out = work_folder(spark, "users_csv_round_trip") + "/users.csv"
    return summary_plan.users_csv_round_trip(spark, _t(spark, root, "users"), out)

