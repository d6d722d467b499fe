"""Sketch-based jobs against exact counts and ranks computed in DuckDB."""

import math

from callmart import jobs
from callmart.oracles import DIRECTED
from tests.compare import duck

LOCAL_DAY = "CAST(start_time + INTERVAL 3 HOUR AS DATE)"


def _by_key(rows, n_keys):
    return {tuple(r[:n_keys]): r[n_keys:] for r in rows}


def test_distinct_callers_within_five_percent(spark, small_root):
    exact = duck(small_root).execute(f"""SELECT {LOCAL_DAY}, tenant_service_name, count(DISTINCT from_phone)
        FROM call_records WHERE from_phone IS NOT NULL GROUP BY ALL""").fetchall()
    got = _by_key([tuple(r) for r in jobs.approx_distinct_callers(spark, small_root).collect()], 2)
    want = _by_key(exact, 2)
    assert got.keys() == want.keys()
    for k, (n,) in want.items():
        assert abs(got[k][0] - n) <= 0.05 * n


def test_unique_conferences_within_five_percent(spark, small_root):
    exact = duck(small_root).execute(f"""SELECT {LOCAL_DAY}, tenant_name, count(DISTINCT global_interaction_id)
        FROM call_records WHERE disposition = 'CONFERENCED' GROUP BY ALL""").fetchall()
    got = _by_key([tuple(r) for r in jobs.approx_unique_conferences(spark, small_root).collect()], 2)
    want = _by_key(exact, 2)
    assert got.keys() == want.keys()
    for k, (n,) in want.items():
        assert abs(got[k][0] - n) <= 0.05 * n


def test_wait_quantiles_within_rank_error(spark, small_root):
    waits = duck(small_root).execute(f"""WITH {DIRECTED}
        SELECT {LOCAL_DAY}, tenant_service_name, media_type, list(queue_time + pending_time)
        FROM directed WHERE call_type = 'in' AND queue_time + pending_time IS NOT NULL GROUP BY ALL""").fetchall()
    want = _by_key(waits, 3)
    got = _by_key([tuple(r) for r in jobs.approx_wait_quantiles(spark, small_root).collect()], 3)
    assert got.keys() == want.keys()
    for k, (values,) in want.items():
        n = len(values)
        for q, v in zip((0.5, 0.9), got[k]):
            at_most = sum(1 for w in values if w <= v)
            assert math.floor(q * n - 0.01 * n) <= at_most and at_most >= math.ceil(q * n - 0.01 * n - 1e-9)
            below = sum(1 for w in values if w < v)
            assert below <= math.ceil(q * n + 0.01 * n)
