"""Staff needed by hand-worked and brute-force Erlang C values; rebuilt days; timed-out runs."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from callmart import jobs
from callmart.operators import audit
from callmart.operators.enrich import restate_service_names
from callmart.operators.staffing import operators_needed_hourly, staff_needed
from callmart.sources.tables import read_table
from tests.compare import rows_of_spark
from tests.helpers import calls, targets


def erlang_c(n, load):
    """Chance to wait, straight from the textbook sums."""
    last = load**n / math.factorial(n) * n / (n - load)
    return last / (sum(load**k / math.factorial(k) for k in range(n)) + last)


@pytest.mark.parametrize("load,handle,within,share", [
    (0.01, 36, 20, 0.8), (3.2, 180, 20, 0.8), (10, 240, 0, 0.9999), (25.5, 300, 30, 0.95), (4, 100, 10**6, 0.01)])
def test_staff_needed_is_the_smallest_that_meets_the_goal(load, handle, within, share):
    got = int(staff_needed.func(*[pd.Series([float(x)]) for x in (load, handle, within, share)])[0])
    level = lambda n: 1 - erlang_c(n, load) * math.exp(-(n - load) * within / handle)
    assert got > load and level(got) >= share
    assert got - 1 <= load or level(got - 1) < share


def test_hours_without_handling_time(spark):
    rows = calls(spark, [{"talk_time": None}, {"talk_time": 0, "start_time": None},
                         {"talk_time": 0, "tenant_service_name": "C1"}, {"tenant_service_name": None}])
    goals = targets(spark, [{}, {}, {"client": "C1"}, {"client": "C1", "date_end": None, "sl_sec": 5}])
    got = operators_needed_hourly(rows, goals).orderBy("client").collect()
    assert [(r.client, r.contacts, r.load, r.operators) for r in got] == [("C0", 1, None, None), ("C1", 1, 0.0, 0)]


def test_restating_names_twice_changes_nothing(spark, small_root):
    dictionary = read_table(spark, small_root, "service_dict")
    once = restate_service_names(read_table(spark, small_root, "call_records"), dictionary)
    assert rows_of_spark(restate_service_names(once, dictionary)) == rows_of_spark(once)


def test_timed_out_runs_close_once_with_one_error_per_row(spark, small_root):
    log = read_table(spark, small_root, "run_log")
    closed, errors = audit.fail_timed_out_runs(log, jobs.TIMEOUT_AS_OF)
    changed = closed.exceptAll(log)
    assert {r.log_id for r in changed.collect()} == {r.id_log for r in errors.collect()}
    assert errors.count() == changed.count() > 0
    again, more = audit.fail_timed_out_runs(closed, jobs.TIMEOUT_AS_OF)
    assert more.count() == 0 and again.exceptAll(closed).count() == 0


def test_late_days_are_rebuilt_and_the_rest_is_kept(spark, small_root):
    records = read_table(spark, small_root, "call_records").collect()
    back = read_table(spark, small_root, "tables_info").filter("table_name = 'call_detail'").agg(F.max("day_count")).first()[0]
    shift = pd.Timedelta(hours=3)
    directed = {("EXTERNAL", "INTERNAL"), ("EXTERNAL", None), ("INTERNAL", "EXTERNAL"), (None, "EXTERNAL")}
    late = {(r.start_time + shift).date() for r in records if (r.caller_phone_type, r.callee_phone_type) in directed
            and (r.loaded_at.date() - (r.start_time + shift).date()).days > back}
    is_late = F.coalesce(F.to_date("dt_d").isin(*late), F.lit(False))
    got, stored = jobs.rebuild_late_mart_days(spark, small_root), read_table(spark, small_root, "mart_history")
    assert late
    assert rows_of_spark(got.filter(~is_late)) == rows_of_spark(stored.filter(~is_late))
    assert rows_of_spark(got.filter(is_late)) == rows_of_spark(jobs.kpi_mart(spark, small_root).filter(is_late))
