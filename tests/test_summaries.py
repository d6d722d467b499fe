"""Reports from stored hourly summaries against exact figures computed in DuckDB."""

from callmart import jobs
from callmart.oracles import ANSWERED, DIRECTED
from tests.compare import duck

LOCAL = "(start_time + INTERVAL 3 HOUR)"


def test_service_level_at_any_threshold(spark, small_root):
    want = duck(small_root).execute(f"""WITH {DIRECTED}, waits AS (
        SELECT date_trunc('month', {LOCAL}) AS month, tenant_service_name AS client, queue_time + pending_time AS wait
        FROM directed WHERE call_type = 'in' AND media_type = 'VOICE' AND queue_time + pending_time IS NOT NULL
        AND (disposition IN ({ANSWERED})
          OR coalesce(disposition, 'UNDEFINED') IN ('SYSTEM_DISCONNECTED', 'UNDEFINED') AND talk_time > 0))
      SELECT CAST(month AS TIMESTAMP), client, sl_sec, count(*), avg(CASE WHEN wait <= sl_sec THEN 1.0 ELSE 0 END)
      FROM waits, (SELECT DISTINCT sl_sec FROM kpi_targets WHERE sl_sec IS NOT NULL) GROUP BY ALL""").fetchall()
    want = {r[:3]: r[3:] for r in want}
    found = {(r.month, r.client, r.sl_sec): r for r in jobs.service_level_any_threshold(spark, small_root).collect()}
    assert found.keys() == want.keys() and len(want) > 20
    for key, (answered, share) in want.items():
        assert found[key].answered == answered and abs(found[key].within_share - share) <= 0.02


def test_distinct_visitors_of_any_period(spark, small_root):
    con = duck(small_root)
    found = {(r.period, r.period_start, r.client): r for r in jobs.unique_callers_any_period(spark, small_root).collect()}
    rows = 0
    for period in ("day", "week", "month"):
        for start, client, callers, conferences in con.execute(f"""SELECT CAST(date_trunc('{period}', {LOCAL}) AS TIMESTAMP),
              tenant_service_name, count(DISTINCT from_phone),
              count(DISTINCT CASE WHEN disposition = 'CONFERENCED' THEN global_interaction_id END)
              FROM call_records GROUP BY ALL""").fetchall():
            row = found[period, start, client]
            assert abs(row.callers - callers) <= 0.05 * callers and abs(row.conferences - conferences) <= 0.05 * conferences
            rows += 1
    assert rows == len(found)
