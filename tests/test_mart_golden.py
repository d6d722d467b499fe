"""Twelve hand-worked calls of one hour and the mart rows they must give."""

import datetime as dt
from decimal import Decimal

from callmart import config as C
from callmart.plans.mart import kpi_mart
from tests.helpers import calls, dictionary, targets

# disposition, queue, pending, talk, hold, acw
GOLDEN = [
    ("CALLER_TERMINATED", 5, 5, 100, 10, 20),
    ("TRANSFERRED", 30, 2, 60, 0, 10),
    (None, 0, 1, 40, 0, 0),
    ("ABANDONED", 0, 0, 0, 0, 0),
    ("SELF_SERVICE", 0, 0, 0, 0, 0),
    ("ABANDONED_QUEUE", 4, 0, 0, 0, 0),
    ("NO_ANSWER", 2, 3, 0, 0, 0),
    ("SYSTEM_DISCONNECTED", 7, 0, 0, 0, 0),
    ("NETWORK_BUSY", 6, 0, 0, 0, 0),
    ("CALLBACK_REQUESTED", 15, 0, 0, 0, 0),
    ("CONFERENCED", 0, 0, 30, 0, 0),
    ("SOMETHING_NEW", 0, 0, 0, 0, 0),
]

EXPECTED = {
    1: (2, 12), 2: (10.26, 12), 3: (3, 6), 4: (0.48, 12), 5: (281, 3), 6: (2040, 12), 7: (80, 7),
    8: (9, None), 9: (1, None), 10: (1, None), 11: (7, None), 12: (3, None), 13: (4, None),
    14: (2, None), 15: (1, None), 16: (1, None), 17: (1, None), 18: (1, None), 19: (1, None),
}


def _inputs(spark):
    rows = [dict(disposition=d, queue_time=q, pending_time=p, talk_time=t, hold_time=h, acw_time=a)
            for d, q, p, t, h, a in GOLDEN]
    dim = dictionary(spark, [dict(), dict(service_name="S2", service="Support"),
                             dict(tenant_name="T1", client="C1", tenant="T1")])
    tgt = targets(spark, [
        dict(date_end=dt.datetime(2023, 12, 31)),
        dict(date_start=dt.datetime(2024, 1, 1), sl_sec=10, sl_perc=85.5, lcr_perc=4, aht_sec=170),
        dict(media_type="CHAT", sl_sec=30, sl_perc=90, lcr_perc=None, aht_sec=300),
    ])
    return calls(spark, rows), dim, tgt


def _as_number(v):
    return None if v is None else float(v) if isinstance(v, Decimal) else v


def test_golden_hour(spark):
    c, d, t = _inputs(spark)
    rows = kpi_mart(c, d, t).collect()
    assert len(rows) == 19
    got = {r.metric_order: (_as_number(r.chisl), _as_number(r.znam)) for r in rows}
    assert got == {k: (float(a), None if b is None else float(b)) for k, (a, b) in EXPECTED.items()}
    first = rows[0]
    assert (first.dt_d, first.dt_n_h, first.client, first.tenant, first.service) == (
        dt.datetime(2024, 1, 3), 0, "C0", "T0", "Sales")
    assert {r.metric_name for r in rows if r.metric_order == 12} == {"ПРИНЯТЫЕ"}


def test_subtracting_sl_denominator(spark):
    c, d, t = _inputs(spark)
    settings = C.MartSettings(sl_denominator="subtract")
    row = [r for r in kpi_mart(c, d, t, settings).collect() if r.metric_order == 1][0]
    assert float(row.znam) == 6
