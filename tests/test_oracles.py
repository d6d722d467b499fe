"""Every job against its DuckDB reference SQL, on the small and the odd tables."""

import os

import pytest

from callmart import jobs
from callmart.oracles import ORACLES
from tests.compare import columns_of_sql, diff, duck, rows_of_spark, rows_of_sql


def _roots():
    base = os.environ["TEST_DATA_DIR"]
    roots = [os.path.join(base, "sf0.001")]
    odd = os.path.join(os.path.dirname(base.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(base, "odd")):
        roots.append(os.path.join(base, "odd"))
    elif os.path.isdir(odd):
        roots.append(odd)
    return roots


@pytest.mark.parametrize("root", _roots(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, root, name):
    con = duck(root)
    df = getattr(jobs, name)(spark, root)
    sql = ORACLES[name]
    assert df.columns == columns_of_sql(con, sql)
    problems = diff(rows_of_spark(df), rows_of_sql(con, sql))
    assert not problems, "\n".join(problems)
