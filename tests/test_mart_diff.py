"""The reload audit: a fresh mart against the stored one."""

import datetime as dt
from decimal import Decimal

from callmart import schemas
from callmart.operators.quality import mart_vs_history_diff

DAY = dt.datetime(2024, 1, 2)


def _mart(spark, rows):
    data = [(day, 10, client, "T", "S", "VOICE", "in", order, "kind", name, Decimal(c), Decimal(z))
            for day, client, order, name, c, z in rows]
    return spark.createDataFrame(data, schemas.MART)


def test_every_status_with_null_keys_and_repeated_stored_rows(spark):
    fresh = _mart(spark, [
        (DAY, "A", 1, "SL", "5", "10"),         # same after the stored halves add up
        (DAY, None, 1, "SL", "1", "2"),          # NULL client, changed numerator
        (None, "A", 2, "LCR", "3", "4"),         # NULL day, only fresh
        (DAY, "B", 1, "SL", "0", "0"),           # zero row, only fresh
    ])
    stored = _mart(spark, [
        (DAY, "A", 1, "SL", "2", "4"),
        (DAY, "A", 1, "SL", "3", "6"),
        (DAY, None, 1, "SL", "0.5", "2"),
        (DAY, "C", 1, "SL", "7", "7"),           # only stored
    ])
    got = {(r.dt_d, r.client, r.metric_order): r for r in mart_vs_history_diff(fresh, stored).collect()}
    assert len(got) == 5
    a = got[(DAY, "A", 1)]
    assert (a.status, a.fresh_rows, a.stored_rows) == ("changed", 1, 2)
    assert (a.chisl_diff, a.znam_diff) == (Decimal(0), Decimal(0))
    n = got[(DAY, None, 1)]
    assert (n.status, n.chisl_diff, n.znam_diff) == ("changed", Decimal("0.5"), Decimal(0))
    f = got[(None, "A", 2)]
    assert (f.status, f.stored_rows, f.stored_chisl, f.chisl_diff) == ("only_fresh", 0, None, Decimal(3))
    assert got[(DAY, "B", 1)].status == "only_fresh"
    c = got[(DAY, "C", 1)]
    assert (c.status, c.fresh_chisl, c.chisl_diff, c.znam_diff) == ("only_stored", None, Decimal(-7), Decimal(-7))


def test_identical_marts_are_all_same(spark):
    rows = [(DAY, "A", 1, "SL", "5", "10"), (DAY, None, 3, "LCR", "1", "3"), (None, None, 6, "AHT", "0", "0")]
    got = mart_vs_history_diff(_mart(spark, rows), _mart(spark, rows)).collect()
    assert {r.status for r in got} == {"same"} and len(got) == 3
