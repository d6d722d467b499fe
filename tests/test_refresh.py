"""Incremental refresh invariants on the small tables."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from callmart import jobs
from callmart.plans.refresh import cutoff_for, refresh_mart
from callmart.session import work_folder
from callmart.sources import fact
from callmart.sources.fact import clear_window, mart_days_from, read_mart, replace_mart_days, write_mart
from callmart.sources.tables import read_table
from tests.compare import rows_of_spark
from tests.helpers import calls


def files(path):
    """The data files of a stored table, with their times of change."""
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(path.removeprefix("file:") + "/**/part-*", recursive=True)}


def days_written(before, after):
    return {f.split("_day=")[1].split("/")[0] for f, t in after.items() if before.get(f) != t}


def test_cutoff_is_midnight_minus_days():
    assert cutoff_for(dt.datetime(2024, 1, 20, 12, 0), 2) == dt.datetime(2024, 1, 18)


def test_refresh_keeps_old_days_and_rebuilds_window(spark, small_root):
    paths = jobs.refresh_paths(spark, jobs.stored_mart(spark, small_root, "test_refresh"))
    before = files(paths.mart)
    result = jobs.run_refresh(spark, small_root, paths)
    assert before and min(days_written(before, files(paths.mart))) == "2024-01-18"
    mart = read_mart(spark, result.mart_path)
    old = read_table(spark, small_root, "mart_history")
    cutoff = F.lit("2024-01-18 00:00:00").cast("timestamp_ntz")
    assert result.stale
    kept_old = old.filter(F.col("dt_d").isNull() | (F.col("dt_d") < cutoff))
    assert rows_of_spark(mart.filter(F.col("dt_d").isNull() | (F.col("dt_d") < cutoff))) == rows_of_spark(kept_old)
    window = mart.filter(F.col("dt_d") >= cutoff)
    full = jobs.kpi_mart(spark, small_root).filter(F.col("dt_d") >= cutoff)
    assert rows_of_spark(window) == rows_of_spark(full)
    statuses = {r.id_status_process for r in result.audit.filter("log_type = 'script'").collect()}
    assert statuses == {1, 3}


@pytest.mark.parametrize("step", ["stage", "mart"])
def test_rerun_in_place_equals_one_refresh(spark, small_root, step):
    paths = jobs.refresh_paths(spark, jobs.stored_mart(spark, small_root, "test_rerun"))
    jobs.run_refresh(spark, small_root, paths, stop_after=step)
    rerun = read_mart(spark, jobs.run_refresh(spark, small_root, paths).mart_path)
    assert rows_of_spark(rerun) == rows_of_spark(jobs.refresh_mart(spark, small_root))


def test_nothing_is_written_without_new_source_data(spark, small_root):
    paths = jobs.refresh_paths(spark, jobs.stored_mart(spark, small_root, "test_nothing_new"))
    before = files(paths.mart)
    tables = {n: read_table(spark, small_root, n) for n in (
        "call_records", "service_dict", "kpi_targets", "tables_info", "scripts_info", "scripts_and_tables")}
    tables["scripts_info"] = tables["scripts_info"].withColumn("last_date_run", F.lit("2030-01-01").cast("timestamp_ntz"))
    result = refresh_mart(spark, *tables.values(), paths, jobs.REFRESH_AS_OF)
    assert not result.stale and files(paths.mart) == before


def test_first_refresh_starts_without_a_mart_and_marks_the_version_it_read(spark, small_root):
    paths = jobs.refresh_paths(spark, work_folder(spark, "test_first") + "/mart")
    result = jobs.run_refresh(spark, small_root, paths)
    assert read_mart(spark, result.mart_path).agg(F.min("dt_d")).first()[0] >= dt.datetime(2024, 1, 18)
    tables = read_table(spark, small_root, "tables_info").filter("table_name = 'call_detail'")
    mark = result.jobs.filter("script_name = 'calc_mart_call_detail'").agg(F.max("last_date_run")).first()[0]
    assert mark == tables.agg(F.max("last_date_update")).first()[0]


def test_cleared_days_are_empty_and_can_be_filled_again(spark, small_root):
    path = jobs.stored_mart(spark, small_root, "test_clear")
    mart = read_table(spark, small_root, "mart_history")
    cut = F.col("dt_d") >= F.lit("2024-01-01").cast("timestamp_ntz")
    clear_window(spark, path, "2024-01-01 00:00:00")
    clear_window(spark, path, "2024-01-01 00:00:00")
    assert rows_of_spark(read_mart(spark, path)) == rows_of_spark(mart.filter(~cut | F.col("dt_d").isNull()))
    replace_mart_days(mart.filter(cut), mart_days_from(spark, path, "2024-01-01"), path)
    assert rows_of_spark(read_mart(spark, path)) == rows_of_spark(mart)
    write_mart(mart.limit(0), path)
    assert read_mart(spark, path).count() == 0


def test_merge_rewrites_only_days_with_calls_of_the_batch(spark):
    at = lambda day, hour=12: dt.datetime(2024, 1, day, hour)
    call = lambda i, day, loaded, **more: dict(call_id=i, start_time=at(day), loaded_at=at(loaded), **more)
    path = work_folder(spark, "test_merge") + "/fact"
    first = [call(1, 1, 1), call(2, 2, 2), call(3, 3, 3), call(4, 4, 4), call(4, 4, 4)]
    # Call 2 moves to another day and leaves its own empty; an old version of call 3 comes late; call 5 is new.
    later = [call(2, 5, 6, disposition="SENT"), call(3, 6, 1), call(5, 5, 6), call(5, 5, 5, talk_time=9)]
    fact.upsert_call_records(spark, path, calls(spark, first))
    before = files(path)
    for _ in range(2):
        fact.upsert_call_records(spark, path, calls(spark, later))
        found = {(r.call_id, r.start_time.day, r.loaded_at.day, r.disposition) for r in fact.read_fact(spark, path).collect()}
        assert found == {(1, 1, 1, "CALLER_TERMINATED"), (2, 5, 6, "SENT"), (3, 3, 3, "CALLER_TERMINATED"),
                         (4, 4, 4, "CALLER_TERMINATED"), (5, 5, 6, "CALLER_TERMINATED")}
        assert fact.read_fact(spark, path).count() == 5
    assert not days_written(before, files(path)) & {"2024-01-01", "2024-01-04"}
