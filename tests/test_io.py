"""Sources and sinks: schema checks, quarantine, CSV round trip."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callmart import schemas
from callmart.session import work_folder
from callmart.sources import fact
from callmart.sources.tables import export_csv, read_csv, read_table
from tests.helpers import calls


def test_missing_column_fails_before_writing(spark, small_root):
    raw = read_table(spark, small_root, "call_records").drop("talk_time")
    out = work_folder(spark, "test_io")
    with pytest.raises(schemas.SchemaMismatch):
        fact.load_call_records(raw, out + "/fact", out + "/quarantine")
    assert not fact.path_exists(spark, out + "/fact")


def test_retyped_column_fails(spark, small_root):
    raw = read_table(spark, small_root, "call_records").withColumn("talk_time", F.col("talk_time").cast("int"))
    with pytest.raises(schemas.SchemaMismatch):
        schemas.conform(raw, schemas.CALL_RECORDS)


def test_null_keys_are_quarantined(spark):
    c = calls(spark, [dict(), dict(start_time=None), dict()])
    c = c.withColumn("call_id", F.when(F.col("call_id") == 3, None).otherwise(F.col("call_id")))
    out = work_folder(spark, "test_io")
    fact.load_call_records(c, out + "/fact", out + "/quarantine")
    assert fact.read_fact(spark, out + "/fact").count() == 1
    assert spark.read.parquet(out + "/quarantine").count() == 2


def test_csv_round_trip_keeps_text_nulls_and_microseconds(spark):
    # Made-up users for the test, with non-Latin text and edge values.
    rows = [(1, 3, "Анна Ли", 30, "F", 1234.56, dt.datetime(2021, 5, 6, 7, 8, 9, 123456)),
            (2, None, 'Jo "Quote", Smith', None, None, None, dt.datetime(2020, 1, 1)),
            (4, 1, "", 20, "", 1.0, dt.datetime(2020, 1, 1)),
            (5, 1, 'Two\nlines \r\n"x", \\e \\', 20, "\\e", 1.0, dt.datetime(2020, 1, 1)),
            (3, 9, " Padded  name ", 80, "M", 50000.0, dt.datetime(2022, 2, 2, 0, 0, 0, 1))]
    users = spark.createDataFrame(rows, schemas.USERS)
    path = work_folder(spark, "test_csv") + "/users.csv"
    export_csv(users, path)
    back = read_csv(spark, path, schemas.USERS)
    assert sorted(back.collect()) == sorted(users.collect())


def test_upsert_keeps_newest_version_and_is_idempotent(spark):
    t = dt.datetime(2024, 1, 1)
    old = calls(spark, [dict(loaded_at=t, disposition="ABANDONED")]).withColumn("call_id", F.lit(7).cast("long"))
    new = calls(spark, [dict(loaded_at=t + dt.timedelta(days=1), disposition="CALLER_TERMINATED")]) \
        .withColumn("call_id", F.lit(7).cast("long"))
    path = work_folder(spark, "test_upsert") + "/fact"
    for batch in (old, new, new):
        fact.upsert_call_records(spark, path, batch)
        last = fact.read_fact(spark, path).collect()
        assert [r.disposition for r in last] == [batch.first().disposition]


def test_merge_shuffles_whole_rows_once_and_follows_moved_calls(spark, capsys):
    at = lambda day: dt.datetime(2024, 1, day, 12)
    moves = [(1, 1, 1), (1, 2, 2), (1, 3, 3), (2, 1, 1), (2, 2, 2), (2, 1, 3), (3, 2, 1), (3, 2, 1)]
    rows = (calls(spark, [dict(call_id=c, start_time=at(day), loaded_at=at(loaded)) for c, day, loaded in moves])
            .withColumn("start_day", F.to_date("start_time")))
    newest = fact.newest_by_day(rows, rows.select("call_id", "loaded_at", "start_day"), rows.select("start_day").distinct())
    capsys.readouterr()
    newest.explain("formatted")
    steps = capsys.readouterr().out.split("\n\n")
    shuffles = [step for step in steps if ") Exchange" in step.split("\n")[0]]
    assert len(shuffles) > 1 and sum("disposition" in step for step in shuffles) == 1
    found = newest.collect()
    assert sorted((r.call_id, r.start_day.day, r.loaded_at.day) for r in found if r.call_id) == [(1, 3, 3), (2, 1, 3), (3, 2, 1)]
    assert sorted(r.start_day.day for r in found if r.call_id is None) == [1, 2, 3]
