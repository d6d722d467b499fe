"""Audit trail operators: run status, table-step status, open runs, errors.

A run is identified by its process_key. The log holds one 'script' row per
run and one 'table' row per table the run writes; status 1 started, 2
failed, 3 done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callmart import config as C
from callmart.functions.timefns import ntz, seconds_between

MAX_EXCEPTION_CHARS = 10_000
MAX_DESCRIPTION_CHARS = 255


def _steps(log: DataFrame) -> DataFrame:
    return (log.filter(F.col("log_type") == "table")
            .groupBy("process_key")
            .agg(F.count(F.lit(1)).alias("steps"),
                 F.count_if(F.col("id_status_process") == C.STATUS_FAILED).alias("failed_steps"),
                 F.count_if(F.col("id_status_process") == C.STATUS_STARTED).alias("open_steps")))


def run_status(log: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row per run: job, start, end, status, steps, failed steps, duration."""
    runs = log.filter(F.col("log_type") == "script").select(
        "process_key", "id_script", "date_start", "date_end",
        F.col("id_status_process").alias("status"))
    names = jobs.select(F.col("id").alias("id_script"), "script_name")
    out = runs.join(_steps(log), "process_key", "left").join(names, "id_script", "left")
    return out.select(
        "process_key", "id_script", "script_name", "date_start", "date_end", "status",
        F.coalesce("steps", F.lit(0)).cast("bigint").alias("steps"),
        F.coalesce("failed_steps", F.lit(0)).cast("bigint").alias("failed_steps"),
        seconds_between("date_start", "date_end").alias("duration_s"))


def table_run_status(log: DataFrame, tables: DataFrame) -> DataFrame:
    """Per target table: done, failed and open writes and the last completion."""
    status = F.col("id_status_process")
    per_table = (log.filter(F.col("log_type") == "table").groupBy("id_table").agg(
        F.count_if(status == C.STATUS_DONE).cast("bigint").alias("done"),
        F.count_if(status == C.STATUS_FAILED).cast("bigint").alias("failed"),
        F.count_if(status == C.STATUS_STARTED).cast("bigint").alias("open_count"),
        F.max(F.when(status == C.STATUS_DONE, F.col("date_end"))).alias("last_done_end")))
    names = tables.select(F.col("id").alias("id_table"), "table_name")
    return (per_table.join(names, "id_table", "left")
            .select("id_table", "table_name", "done", "failed", "open_count", "last_done_end"))


def open_runs(log: DataFrame) -> DataFrame:
    """Runs still open, with how many of their table steps are open."""
    runs = log.filter((F.col("log_type") == "script") & (F.col("id_status_process") == C.STATUS_STARTED))
    out = runs.select("process_key", "id_script", "date_start").join(_steps(log), "process_key", "left")
    return out.select("process_key", "id_script", "date_start",
                      F.coalesce("open_steps", F.lit(0)).cast("bigint").alias("open_steps"))


def fail_timed_out_runs(log: DataFrame, as_of: str, limit_minutes: int = 50) -> tuple[DataFrame, DataFrame]:
    """(log, errors): open runs older than the limit marked as failed, with one error record per closed row.

    A timed-out run's open steps are closed with it; finished steps and other
    runs stay as they are. A second pass over the new log finds nothing to close.
    """
    is_open = F.col("id_status_process") == C.STATUS_STARTED
    oldest = ntz(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(limit_minutes))
    late = (log.filter((F.col("log_type") == "script") & is_open & (F.col("date_start") < oldest))
            .select(F.col("process_key").alias("_late")).distinct())
    marked = log.join(late, log["process_key"] == late["_late"], "left").withColumn(
        "_close", F.col("_late").isNotNull() & F.coalesce(is_open, F.lit(False)))
    closed = marked.withColumns({
        "id_status_process": F.when(F.col("_close"), C.STATUS_FAILED).otherwise(F.col("id_status_process")),
        "date_end": F.when(F.col("_close"), ntz(as_of)).otherwise(F.col("date_end"))}).select(*log.columns)
    errors = marked.filter("_close").select(
        "process_key", F.col("log_type").alias("type_log"), F.col("log_id").alias("id_log"),
        F.lit(f"TimeoutError: still open after {limit_minutes} minutes").alias("exception_text"),
        F.concat("log_type", F.lit(" timed out")).alias("description"))
    return closed, errors


def event_trail(events: DataFrame) -> DataFrame:
    """Audit events in order, each failure followed by its error record.

    record tells them apart: 'event' rows carry the status, 'error' rows the
    texts as the error log stores them.
    """
    key = ["process_key", "log_type", "id_script", "table_name", "seq", "event_time"]
    rows = events.select(*key, F.lit("event").alias("record"), "id_status_process",
                         F.lit(None).cast("string").alias("exception_text"), F.lit(None).cast("string").alias("description"))
    errors = events.filter(F.col("id_status_process") == C.STATUS_FAILED).select(
        *key, F.lit("error").alias("record"), F.lit(None).cast("int").alias("id_status_process"),
        clean_text("exception_text", MAX_EXCEPTION_CHARS).alias("exception_text"),
        clean_text("description", MAX_DESCRIPTION_CHARS).alias("description"))
    return rows.unionByName(errors).orderBy("process_key", "seq", F.col("record").desc())


def clean_text(c: str, limit: int) -> F.Column:
    """The first `limit` characters of c with every apostrophe turned into '-'."""
    return F.translate(F.substring(F.col(c), 1, limit), "'", "-")


def error_records(errors: DataFrame, log: DataFrame, tables: DataFrame) -> DataFrame:
    """Error-log rows tied to their audit row.

    id_log is the log_id of the one log row with the same run and type (and,
    for table failures, a table whose registry name equals the failure's
    table name); NULL when none or several qualify.
    """
    names = tables.select(F.col("id").alias("id_table"), F.col("table_name").alias("_name"))
    script_key = F.lit("\u0000script")
    candidates = (log.join(names, "id_table", "left")
                  .withColumn("_key", F.when(F.col("log_type") == "script", script_key)
                              .otherwise(F.col("_name")))
                  .groupBy("process_key", "log_type", "_key")
                  .agg(F.count(F.lit(1)).alias("_n"), F.min("log_id").alias("_log_id")))
    keyed = errors.withColumn("_key", F.when(F.col("log_type") == "script", script_key)
                              .otherwise(F.col("table_name")))
    out = keyed.join(candidates, ["process_key", "log_type", "_key"], "left")
    return out.select(
        "process_key",
        F.col("log_type").alias("type_log"),
        F.when(F.col("_n") == 1, F.col("_log_id")).alias("id_log"),
        clean_text("exception_text", MAX_EXCEPTION_CHARS).alias("exception_text"),
        clean_text("description", MAX_DESCRIPTION_CHARS).alias("description"))


def log_from_events(events: DataFrame, tables: DataFrame) -> DataFrame:
    """Fold audit events into log rows without log_id: one per run, and one per run and table.

    date_start is the first event, date_end the last event once the step left
    status 1, and the status is that of the latest event. id_table is NULL unless
    exactly one registered table has the name. seq orders the rows of a run.
    """
    names = (tables.groupBy("table_name").agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("_id"))
             .select("table_name", F.when(F.col("_n") == 1, F.col("_id")).alias("id_table")))
    steps = (events.groupBy("process_key", "log_type", "table_name").agg(
        F.max("id_script").alias("id_script"),
        F.min("seq").alias("seq"),
        F.min("event_time").alias("date_start"),
        F.max_by("event_time", "seq").alias("_last_time"),
        F.max_by("id_status_process", "seq").alias("id_status_process")))
    return steps.join(names, "table_name", "left").select(
        "log_type", F.when(F.col("log_type") == "script", F.col("id_script")).alias("id_script"), "id_table",
        "process_key", "date_start",
        F.when(F.col("id_status_process") != C.STATUS_STARTED, F.col("_last_time")).alias("date_end"),
        "id_status_process", "seq")


def extend_log(log: DataFrame, events: DataFrame, tables: DataFrame) -> DataFrame:
    """The run log with the runs of events added; their log_id counts on from the greatest.

    Runs that found nothing to do, with neither a table step nor a failure, and
    runs that the log has already are left out.
    """
    busy = (events.filter((F.col("log_type") == "table") | (F.col("id_status_process") == C.STATUS_FAILED))
            .select("process_key").distinct().join(log, "process_key", "left_anti"))
    first = Window.partitionBy("process_key")
    # A refresh has a handful of rows, so one task may number them.
    order = Window.orderBy(F.min("date_start").over(first), "process_key", "seq")
    new = log_from_events(events.join(busy, "process_key", "left_semi"), tables).withColumn("_n", F.row_number().over(order))
    last = log.agg(F.coalesce(F.max("log_id"), F.lit(0)).alias("_last"))
    new = new.join(last).withColumn("log_id", F.col("_last") + F.col("_n"))
    return log.unionByName(new.select(*log.columns))
