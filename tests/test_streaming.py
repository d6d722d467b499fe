"""Streams over files that arrive between runs; the calls are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from callmart import schemas
from callmart.session import work_folder
from callmart.sources.fact import latest_versions
from callmart.streaming import hourly, versions
from tests.compare import rows_of_spark
from tests.helpers import calls


def at(day, hour=12):
    return dt.datetime(2024, 1, day, hour)


def call(i, day, loaded, **more):
    return dict(call_id=i, start_time=day and at(day), loaded_at=at(loaded, 20), **more)


ARRIVALS = [
    [call(1, 1, 1), call(2, 1, 1), call(3, 2, 2), call(3, 2, 2), call(4, None, 2), call(5, 9, 9)],
    # Call 2 moves to another day, call 4 gets a start, call 3 changes its channel, an old version of call 5 is late.
    [call(2, 3, 4), call(4, 3, 4), call(3, 2, 5, media_type="CHAT"), call(5, 8, 8), call(6, None, 6)],
    # Day 1, which call 2 has left, is computed anew; call 1 loses its start.
    [call(7, 1, 7), call(1, None, 8)],
]


def test_results_stay_current_over_restarts(spark):
    out, arrived = work_folder(spark, "test_current"), []
    for number, rows in enumerate(ARRIVALS + [[]]):
        if rows:
            calls(spark, rows).coalesce(1).write.mode("append").parquet(out + "/feed")
        arrived += rows
        stream = spark.readStream.schema(schemas.CALL_RECORDS).parquet(out + "/feed")
        versions.keep_current(stream, out + "/table", out + "/checkpoint", hourly.hourly_volume)
        found = versions.current_results(spark, out + "/table", "dt_h")
        want = hourly.hourly_volume(latest_versions(calls(spark, arrived)))
        assert rows_of_spark(found) == rows_of_spark(want), number
    days = {(r.batch, r.day and r.day.day) for r in spark.read.parquet(out + "/table/days").collect()}
    assert {d for b, d in days if b == 2} == {1, None}  # the last arrivals touch no other day


def test_current_results_need_no_stream_state(spark):
    out = work_folder(spark, "test_stateless")
    calls(spark, ARRIVALS[0]).write.parquet(out + "/feed")
    stream = spark.readStream.schema(schemas.CALL_RECORDS).parquet(out + "/feed")
    query = versions.keep_current(stream, out + "/table", out + "/checkpoint", hourly.hourly_volume)
    assert [(p.numInputRows, len(p.stateOperators)) for p in query.recentProgress] == [(len(ARRIVALS[0]), 0)]


def test_only_the_columns_of_the_stream_are_stored(spark):
    out = work_folder(spark, "test_narrow")
    calls(spark, ARRIVALS[0]).write.parquet(out + "/feed")
    stream = spark.readStream.schema(schemas.CALL_RECORDS).parquet(out + "/feed").select(*hourly.VOLUME_COLUMNS)
    versions.keep_current(stream, out + "/table", out + "/checkpoint", hourly.hourly_volume)
    assert set(spark.read.parquet(out + "/table/versions").columns) == {*hourly.VOLUME_COLUMNS, "batch", "day"}
    want = hourly.hourly_volume(latest_versions(calls(spark, ARRIVALS[0])))
    assert rows_of_spark(versions.current_results(spark, out + "/table", "dt_h")) == rows_of_spark(want)


def test_late_rows_are_counted_once_over_restarts(spark):
    out = work_folder(spark, "test_late")
    late = [call(1, 1, 9), call(2, 1, 1)], [call(3, 1, 9), call(4, 2, 9)], []
    for rows in late:
        if rows:
            calls(spark, rows).coalesce(1).write.mode("append").parquet(out + "/feed")
        stream = spark.readStream.schema(schemas.CALL_RECORDS).parquet(out + "/feed")
        versions.write_updates(hourly.late_rows_hourly(stream), out + "/updates", out + "/checkpoint")
    found = versions.latest_updates(spark.read.parquet(out + "/updates"), ["dt_h", "tenant_name"])
    assert {(r.dt_h, r.late_rows) for r in found.select("dt_h", F.col("late_rows")).collect()} == {(at(1, 15), 2), (at(2, 15), 1)}
