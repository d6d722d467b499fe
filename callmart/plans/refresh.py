"""Incremental refresh of the hourly mart, with an audit trail.

One run:

1. registers the job and its source link if the registry lacks them;
2. checks freshness: the source table must have been updated after the
   job's last run, and gives the look-back `day_count`;
3. fixes the cutoff once, from `as_of`: midnight of as_of's day minus
   day_count days;
4. extracts calls starting at or after cutoff minus the local-time offset
   (so the local hours 00-02 of the cutoff day are rebuilt too) and replaces
   the staging table with them;
5. computes the mart rows of the window from the staged slice;
6. replaces the mart's days from the cutoff on by the new rows, in place. Files
   of earlier days aren't touched, so the cost doesn't grow with the mart's age.
   A run that stops part-way has replaced some of the days or none, and a rerun
   with the same as_of gives the same mart as one run;
7. sets the job's last-run mark to the version of the source table noted in
   step 2, so a load that came in meanwhile is refreshed next time.

If the source has nothing new, the mart isn't written at all. The first refresh
starts without a mart.

Each step writes audit events (status 1 started, 3 done, 2 failed, with the
error text); on failure every open step is failed and the error re-raised.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart import config as C
from callmart import schemas
from callmart.functions.calls import local_day
from callmart.operators.classify import directed_calls, lookback
from callmart.operators.registry import mark_run, register_missing, stale_sources
from callmart.plans.mart import kpi_mart
from callmart.sources.fact import mart_days_from, replace_mart_days, stage_snapshot
from callmart.sources.tables import write_parquet


def cutoff_for(as_of: dt.datetime, day_count: int) -> dt.datetime:
    """Midnight of as_of's day minus day_count days."""
    midnight = dt.datetime(as_of.year, as_of.month, as_of.day)
    return midnight - dt.timedelta(days=day_count)


def _fmt(ts: dt.datetime) -> str:
    return ts.strftime("%Y-%m-%d %H:%M:%S")


@dataclass
class AuditLog:
    """Audit events of one run, kept in order and written as one table."""

    process_key: str
    id_script: int | None = None
    clock: callable = field(default=lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    events: list[tuple] = field(default_factory=list)
    open_steps: dict[tuple[str, str | None], bool] = field(default_factory=dict)

    def _add(self, log_type: str, table: str | None, status: int,
             exception_text: str | None = None, description: str | None = None) -> None:
        self.events.append((self.process_key, log_type, self.id_script, table, len(self.events) + 1,
                            self.clock(), status, exception_text, description))

    def start(self, log_type: str, table: str | None = None) -> None:
        self._add(log_type, table, C.STATUS_STARTED)
        self.open_steps[(log_type, table)] = True

    def done(self, log_type: str, table: str | None = None, description: str | None = None) -> None:
        self._add(log_type, table, C.STATUS_DONE, description=description)
        self.open_steps.pop((log_type, table), None)

    def fail_open(self, error: BaseException) -> None:
        text = f"{type(error).__name__}: {error}"
        for log_type, table in list(self.open_steps):
            self._add(log_type, table, C.STATUS_FAILED, text, f"{log_type} step failed")
        self.open_steps.clear()

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.events, schemas.AUDIT_EVENTS)


@dataclass(frozen=True)
class RefreshPaths:
    """Where a run reads and writes. mart is the day-partitioned mart that is refreshed in place."""

    mart: str
    staging: str
    registry_out: str
    audit_out: str


@dataclass
class RefreshResult:
    process_key: str
    stale: bool
    cutoff: dt.datetime | None
    mart_path: str
    audit: DataFrame
    jobs: DataFrame
    links: DataFrame


def extract_window(calls: DataFrame, cutoff: dt.datetime, settings: C.MartSettings) -> DataFrame:
    """Calls whose local start falls on or after the cutoff day (any later day too)."""
    first_stored = cutoff - dt.timedelta(hours=settings.offset_hours)
    return lookback(calls, _fmt(first_stored))


def refresh_mart(spark: SparkSession, calls: DataFrame, dictionary: DataFrame, targets: DataFrame,
                 tables: DataFrame, jobs: DataFrame, links: DataFrame, paths: RefreshPaths,
                 as_of: dt.datetime, script_name: str = C.MART_SCRIPT_NAME,
                 table_name: str = C.MART_SOURCE_TABLE, process_key: str | None = None,
                 settings: C.MartSettings = C.DEFAULT_MART,
                 stop_after: str | None = None) -> RefreshResult:
    """Run one incremental refresh; see the module docstring for the steps.

    stop_after ('stage' or 'mart') ends the run after that step without
    committing the rest, as an interrupted run would.
    """
    key = process_key or str(uuid.uuid4())
    audit = AuditLog(key)
    _, new_jobs, new_links = register_missing(spark, jobs, tables, links, [(script_name, table_name)])
    jobs = jobs.unionByName(new_jobs)
    links = links.unionByName(new_links)
    id_row = jobs.filter(F.col("script_name") == script_name).agg(F.min("id")).first()
    audit.id_script = id_row[0] if id_row else None
    audit.start("script")
    try:
        read = tables.filter(F.col("table_name") == table_name)
        version = read.agg(F.max("last_date_update")).first()[0]
        fresh = stale_sources(tables, links, jobs, table_name, script_name)
        day_row = fresh.agg(F.max("day_count"), F.count(F.lit(1))).first()
        if not day_row[1]:
            audit.done("script", description="source not updated since the last run")
            return _finish(spark, audit, paths, key, False, None, jobs, links)
        if day_row[0] is None:
            raise ValueError(f"{table_name} has no look-back days (day_count) in the registry")
        day_count = int(day_row[0])
        cutoff = cutoff_for(as_of, day_count)

        audit.start("table", "temp_" + table_name)
        staged = stage_snapshot(spark, extract_window(calls, cutoff, settings), paths.staging)
        audit.done("table", "temp_" + table_name)
        if stop_after == "stage":
            return _finish(spark, audit, paths, key, True, cutoff, jobs, links, commit=False)

        audit.start("table", "mart_" + table_name)
        window = kpi_mart(staged, dictionary, targets, settings)
        replace_mart_days(window, mart_days_from(spark, paths.mart, _fmt(cutoff)), paths.mart)
        audit.done("table", "mart_" + table_name)
        if stop_after == "mart":
            return _finish(spark, audit, paths, key, True, cutoff, jobs, links, commit=False)

        jobs = mark_run(jobs, script_name, version)
        audit.done("script")
        return _finish(spark, audit, paths, key, True, cutoff, jobs, links)
    except Exception as error:
        audit.fail_open(error)
        write_parquet(audit.frame(spark), paths.audit_out)
        raise


def rebuild_late_days(calls: DataFrame, dictionary: DataFrame, targets: DataFrame, tables: DataFrame,
                      mart_path: str, table_name: str = C.MART_SOURCE_TABLE,
                      settings: C.MartSettings = C.DEFAULT_MART) -> None:
    """Rebuild the days of the stored mart that a refresh on the day of loading would no longer have covered.

    A refresh covers the local days from its own day minus the registered
    look-back. A call loaded later than that makes its whole day due for a
    rebuild from all calls; every other day keeps its files.
    """
    days_back = tables.filter(F.col("table_name") == table_name).agg(F.max("day_count")).first()[0]
    if days_back is None:
        raise ValueError(f"{table_name} has no look-back days (day_count) in the registry")
    day = local_day(settings)
    late = (directed_calls(calls).filter(F.date_add(day, int(days_back)) < F.to_date("loaded_at"))
            .select(day.alias("mart_day")).distinct())
    window = kpi_mart(calls.join(late, day == F.col("mart_day"), "left_semi"), dictionary, targets, settings)
    replace_mart_days(window, late, mart_path)


def _finish(spark: SparkSession, audit: AuditLog, paths: RefreshPaths, key: str, stale: bool,
            cutoff: dt.datetime | None, jobs: DataFrame, links: DataFrame,
            commit: bool = True) -> RefreshResult:
    if commit:
        write_parquet(jobs, paths.registry_out + "/scripts_info")
        write_parquet(links, paths.registry_out + "/scripts_and_tables")
    write_parquet(audit.frame(spark), paths.audit_out)
    return RefreshResult(key, stale, cutoff, paths.mart, spark.read.parquet(paths.audit_out), jobs, links)
