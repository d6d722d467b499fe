"""Skew-safe sequence operators against a plain whole-partition window.

The input is made up for the test: a few numbers and topics (NULLs
included), one hot number with many contacts, and gaps around 24 hours, run
with several bucket widths so sequences cross many bucket boundaries.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from callmart.operators.sequences import contact_chains, first_contact_resolution, next_marked_start, next_start
from tests.compare import rows_of_spark
from tests.helpers import calls


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1)
    phones = ["HOT"] * 6 + ["A", "B", None, "anonymous"]
    topics = ["x", "y", None]
    rows = []
    for _ in range(n):
        step = rnd.choice([0, 1, 3600, 86399, 86400, 86401, 200000, rnd.randint(0, 300000)])
        start = t0 + dt.timedelta(seconds=rnd.randint(0, 20 * 86400))
        if rows and rnd.random() < 0.3:
            start = rows[-1]["start_time"] + dt.timedelta(seconds=step)
        rows.append(dict(start_time=start, from_phone=rnd.choice(phones), custom1=rnd.choice(topics)))
    rows += [dict(rows[0])] * 3  # exact repeats
    return rows


@pytest.mark.parametrize("bucket_minutes", [7, 60, 300, 2880])
def test_next_start_equals_whole_window_lead(spark, bucket_minutes):
    df = calls(spark, _rows())
    w = Window.partitionBy("from_phone", "custom1").orderBy("start_time", "call_id", "loaded_at")
    want = {(r.call_id,): r.n for r in df.select("call_id", F.lead("start_time").over(w).alias("n")).collect()}
    got = {(r.call_id,): r.next_start for r in next_start(df, bucket_minutes=bucket_minutes).collect()}
    assert got == want


@pytest.mark.parametrize("bucket_minutes", [13, 60, 420])
def test_chains_equal_whole_window_sessions(spark, bucket_minutes):
    df = calls(spark, _rows(seed=11))
    w = Window.partitionBy("from_phone", "custom1").orderBy("start_time", "call_id", "loaded_at")
    prev = F.lag("start_time").over(w)
    starts = F.when(prev.isNull() | (F.col("start_time") > prev + F.expr("INTERVAL 24 HOURS")), 1).otherwise(0)
    numbered = df.withColumn("_s", starts).withColumn("_chain", F.sum("_s").over(w))
    want = rows_of_spark(numbered.groupBy("from_phone", "custom1", "_chain").agg(
        F.min("start_time"), F.max("start_time"), F.count(F.lit(1))).drop("_chain"))
    got = rows_of_spark(contact_chains(df, bucket_minutes=bucket_minutes))
    assert got == want


def test_fcr_marks_last_contact_resolved(spark):
    df = calls(spark, [dict(start_time=dt.datetime(2024, 1, 1))])
    assert first_contact_resolution(df).first().fcr == 1


@pytest.mark.parametrize("bucket_minutes", [7, 60, 1440])
def test_next_marked_start_equals_brute_force(spark, bucket_minutes):
    rnd = random.Random(5)
    rows = _rows(seed=23)
    for r in rows:
        r["talk_time"] = rnd.choice([0, 0, 5])
    df = calls(spark, rows)
    got = {r.call_id: r.next_marked for r in
           next_marked_start(df, F.col("talk_time") > 0, bucket_minutes=bucket_minutes).collect()}
    seen = df.select("call_id", "from_phone", "start_time", "talk_time").collect()
    want = {}
    for r in seen:
        later = [o.start_time for o in seen if r.from_phone is not None and o.from_phone == r.from_phone
                 and o.talk_time > 0 and o.start_time > r.start_time]
        want[r.call_id] = min(later) if later else None
    assert got == want
    assert any(v is not None for v in got.values()) and any(v is None for v in got.values())
