"""Physical plan properties of the mart."""

from callmart import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_scans_the_fact_once_with_broadcast_lookups(spark, small_root):
    df = jobs.kpi_mart(spark, small_root)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert text.count("call_records.parquet") == 1
    assert "BroadcastHashJoin" in text
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_mart_reads_only_needed_columns(spark, small_root):
    df = jobs.kpi_mart(spark, small_root)
    text = df._jdf.queryExecution().sparkPlan().toString()
    for unused in ("custom1", "from_phone", "tenant_service_name"):
        assert unused not in text
