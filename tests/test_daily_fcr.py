"""Day-by-day scores against one run over all days; the calls are made up for the test."""

import datetime as dt
import random

from callmart.operators.classify import directed_calls
from callmart.oracles import SCORE_FCR_BY_DAY_SQL
from callmart.plans.daily_fcr import COLUMNS, read_scores, score_day, store_contacts
from callmart.session import work_folder
from tests.compare import duck, rows_of_spark, rows_of_sql
from tests.helpers import calls


def test_days_scored_in_turn_equal_one_run(spark, small_root):
    draw, start = random.Random(7), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(150):
        day = draw.choice([0, 1, 2, 4])  # a day without contacts lies between
        rows.append(dict(call_id=i, from_phone=draw.choice(["a", "b", None]), custom1=draw.choice(["x", "X", None]),
                         start_time=start + dt.timedelta(days=day, hours=draw.choice([0, 6, 12, 23])),
                         loaded_at=start + dt.timedelta(days=9)))
    rows += rows[:5]  # delivered twice
    made, folder = calls(spark, rows), work_folder(spark, "test_daily_fcr")
    made.write.parquet(folder + "/calls")
    contacts = directed_calls(made)
    for day in (1, 2, 2, 3, 5, 5):  # an interrupted day is scored again
        score_day(contacts, dt.date(2024, 1, day), folder + "/scores")
    con = duck(small_root)
    con.execute(f"CREATE OR REPLACE VIEW call_records AS FROM read_parquet('{folder.removeprefix('file:')}/calls/*.parquet')")
    found = rows_of_spark(read_scores(spark, folder + "/scores"))
    assert found == rows_of_sql(con, SCORE_FCR_BY_DAY_SQL)
    assert sum(r[4] is not None for r in found) > 5


def test_contacts_are_stored_by_day_without_unread_columns(spark):
    folder = work_folder(spark, "test_contacts")
    made = calls(spark, [dict(call_id=i, start_time=dt.datetime(2024, 1, day, 23), loaded_at=dt.datetime(2024, 1, 9))
                         for i, day in enumerate([1, 1, 2])])
    stored = store_contacts(made, folder)
    assert set(spark.read.parquet(folder).columns) == {*COLUMNS, "start_day"}
    assert sorted((r.call_id, r.start_day.day) for r in stored.collect()) == [(0, 1), (1, 1), (2, 2)]
