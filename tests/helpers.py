"""Small hand-built inputs for unit tests."""

import datetime as dt

from callmart import schemas

CALL_DEFAULTS = dict(
    call_id=1, start_time=dt.datetime(2024, 1, 2, 21, 10), duration=0, queue_time=0, pending_time=0, talk_time=0,
    hold_time=0, acw_time=0, tenant_name="T0", service_name="S1", caller_phone_type="EXTERNAL",
    callee_phone_type="INTERNAL", caller_login_id=None, callee_login_id="op1", disposition="CALLER_TERMINATED",
    media_type="VOICE", global_interaction_id="G1", from_phone="P1", custom1="topic", tenant_service_name="C0",
    tenant_name_new="T0", service_name_new="S1", loaded_at=dt.datetime(2024, 1, 2, 22, 0),
)


def calls(spark, rows):
    cols = [f.name for f in schemas.CALL_RECORDS.fields]
    data = []
    for i, r in enumerate(rows):
        full = dict(CALL_DEFAULTS, call_id=i + 1)
        full.update(r)
        data.append(tuple(full[c] for c in cols))
    return spark.createDataFrame(data, schemas.CALL_RECORDS)


def dictionary(spark, rows):
    cols = [f.name for f in schemas.SERVICE_DICT.fields]
    base = dict(tenant_name="T0", service_name="S1", client="C0", tenant="T0", service="Sales", org_name="o",
                covenant="c", inn="i", kpp="k", date_start=dt.datetime(2023, 1, 1), date_end=None,
                flag_motiv=1, flag_monitoring=0, flag_act=1)
    return spark.createDataFrame([tuple(dict(base, **r)[c] for c in cols) for r in rows], schemas.SERVICE_DICT)


def targets(spark, rows):
    from decimal import Decimal
    cols = [f.name for f in schemas.KPI_TARGETS.fields]
    base = dict(client="C0", call_type="in", media_type="VOICE", date_start=dt.datetime(2023, 1, 1),
                date_end=dt.datetime(2024, 12, 31), sl_sec=20, sl_perc=Decimal("80.00"),
                lcr_perc=Decimal("5.00"), aht_sec=Decimal("180.00"))
    out = []
    for r in rows:
        full = dict(base, **r)
        for k in ("sl_perc", "lcr_perc", "aht_sec"):
            if full[k] is not None:
                full[k] = Decimal(str(full[k])).quantize(Decimal("0.01"))
        out.append(tuple(full[c] for c in cols))
    return spark.createDataFrame(out, schemas.KPI_TARGETS)
