"""Boundary rules of the lookups, flags and first-contact resolution."""

import datetime as dt

from pyspark.sql import functions as F

from callmart.operators import enrich
from callmart.operators.measures import flagged_calls, hourly_measures
from callmart.operators.sequences import first_contact_resolution
from tests.helpers import calls, dictionary, targets


def test_service_zero_matches_null_dictionary_service(spark):
    c = calls(spark, [dict(service_name="0"), dict(service_name=None)])
    d = dictionary(spark, [dict(service_name=None, service="General")])
    out = enrich.enrich_services(c, d).select("service").collect()
    assert [r.service for r in out] == ["General", "General"]


def test_call_at_date_end_matches_and_one_second_later_does_not(spark):
    end = dt.datetime(2024, 1, 2, 0, 0)
    c = calls(spark, [dict(start_time=end), dict(start_time=end + dt.timedelta(seconds=1))])
    d = dictionary(spark, [dict(date_end=end)])
    out = enrich.enrich_services(c, d).orderBy("call_id").select("client").collect()
    assert [r.client for r in out] == ["C0", None]


def test_overlapping_versions_duplicate_a_call(spark):
    c = calls(spark, [dict()])
    d = dictionary(spark, [dict(), dict(date_start=dt.datetime(2024, 1, 1), client="C9")])
    assert enrich.enrich_services(c, d).count() == 2


def test_target_with_open_end_never_matches(spark):
    c = calls(spark, [dict()])
    d = dictionary(spark, [dict()])
    t = targets(spark, [dict(date_end=None)])
    row = hourly_measures(flagged_calls(c, d, t), ["sl_sum", "sl_n"]).first()
    assert row.sl_sum is None and row.sl_n == 0


def _measures(spark, rows, names):
    c = calls(spark, rows)
    d = dictionary(spark, [dict()])
    t = targets(spark, [dict()])
    return hourly_measures(flagged_calls(c, d, t), names).first()


def test_undefined_with_null_talk_is_total_but_neither_answered_nor_lost(spark):
    m = _measures(spark, [dict(disposition="UNDEFINED", talk_time=None)], ["total", "answered", "lost"])
    assert (m.total, m.answered, m.lost) == (1, 0, 0)


def test_undefined_email_with_talk_is_not_answered(spark):
    m = _measures(spark, [dict(disposition="UNDEFINED", media_type="EMAIL", talk_time=30)], ["answered"])
    assert m.answered == 0


def test_zero_wait_short_abandon_rules(spark):
    queue = _measures(spark, [dict(disposition="ABANDONED_QUEUE")], ["lost_short"])
    silent = _measures(spark, [dict(disposition="UNDEFINED", talk_time=0)], ["lost_short"])
    assert (queue.lost_short, silent.lost_short) == (1, 0)


def test_repeat_after_exactly_24h_counts_and_one_second_more_does_not(spark):
    t0 = dt.datetime(2024, 1, 1, 10, 0)
    c = calls(spark, [dict(start_time=t0, from_phone="A"),
                      dict(start_time=t0 + dt.timedelta(hours=24), from_phone="A"),
                      dict(start_time=t0, from_phone="B"),
                      dict(start_time=t0 + dt.timedelta(hours=24, seconds=1), from_phone="B")])
    out = first_contact_resolution(c).orderBy("call_id").select("fcr").collect()
    assert [r.fcr for r in out] == [0, 1, 1, 1]


def test_null_phones_share_a_sequence(spark):
    t0 = dt.datetime(2024, 1, 1, 10, 0)
    c = calls(spark, [dict(start_time=t0, from_phone=None, custom1=None),
                      dict(start_time=t0 + dt.timedelta(hours=1), from_phone=None, custom1=None)])
    out = first_contact_resolution(c).orderBy("call_id").select(F.col("fcr")).collect()
    assert [r.fcr for r in out] == [0, 1]
