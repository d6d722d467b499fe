"""Published layout, refresh log, spreading staleness and lookups in large dimensions."""

import datetime as dt

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from callmart import jobs, schemas
from callmart.operators.audit import extend_log
from callmart.operators.registry import stale_downstream
from callmart.plans.publish import publish_mart
from callmart.session import work_folder
from callmart.sources.tables import read_table
from tests.compare import rows_of_spark


def test_one_client_is_found_in_few_row_groups_and_nothing_is_lost(spark, small_root):
    out = work_folder(spark, "test_publish")
    mart = read_table(spark, small_root, "mart_history")
    publish_mart(mart, out + "/mart", out + "/held")
    assert rows_of_spark(spark.read.parquet(out + "/mart", out + "/held")) == rows_of_spark(mart)
    groups = [g.statistics["client"] for f in ds.dataset(out.removeprefix("file:") + "/mart").get_fragments()
              for g in f.row_groups]
    clients = [r[0] for r in mart.select("client").distinct().collect()]
    read = [sum(g["min"] <= c <= g["max"] for g in groups) for c in clients]
    assert len(groups) > 8 and sum(read) / len(read) < len(groups) / 3
    publish_mart(spark.read.parquet(out + "/mart"), out + "/again", out + "/none")
    assert spark.read.parquet(out + "/none").count() == 0


def test_refreshes_are_entered_in_the_log_once(spark, small_root):
    log, tables = (read_table(spark, small_root, n) for n in ("run_log", "tables_info"))
    last = log.agg(F.max("log_id")).first()[0]
    job = jobs.log_mart_refresh(spark, small_root)
    script, *steps = job.filter(F.col("log_id") > last).orderBy("log_id").collect()
    assert job.count() == log.count() + 3 and [r.log_id for r in (script, *steps)] == [last + 1, last + 2, last + 3]
    assert script.log_type == "script" and script.id_script is not None and script.id_table is None
    assert all(r.id_script is None and r.process_key == script.process_key and r.id_status_process == 3 for r in steps)
    at = dt.datetime(2024, 1, 20)
    failing = [("k", "script", 5, None, 1, at, 1, None, None), ("k", "table", 5, "temp_x", 2, at, 1, None, None),
               ("k", "table", 5, "temp_x", 3, at, 2, "e", None), ("k", "script", 5, None, 4, at, 2, "e", None),
               ("idle", "script", 5, None, 1, at, 1, None, None), ("idle", "script", 5, None, 2, at, 3, None, None)]
    events = spark.createDataFrame(failing, schemas.AUDIT_EVENTS)
    longer = extend_log(log, events, tables)
    assert [r.id_status_process for r in longer.filter(F.col("log_id") > last).collect()] == [2, 2]
    longer.write.parquet(path := work_folder(spark, "test_log"))
    assert extend_log(spark.read.parquet(path), events, tables).count() == longer.count()


def test_staleness_spreads_through_loops(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    tables = spark.createDataFrame([(i, f"t{i}", 1, at(9 if i == 1 else 1)) for i in range(1, 6)], schemas.TABLES_INFO)
    scripts = spark.createDataFrame([(i, f"s{i}", None, at(5)) for i in range(1, 6)], schemas.SCRIPTS_INFO)
    # Each job reads the table of its number and writes the next; the fourth closes a loop, the fifth reads nothing stale.
    links = spark.createDataFrame([(i, i, i) for i in range(1, 6)], schemas.SCRIPTS_AND_TABLES)
    log = []
    for job, target in ((1, 2), (2, 3), (3, 4), (4, 2), (5, 1)):
        log += [(10 * job, "script", job, None, f"k{job}", at(5), at(5), 3), (10 * job + 1, "table", None, target, f"k{job}", at(5), at(5), 3)]
    found = stale_downstream(spark, tables, links, scripts, spark.createDataFrame(log, schemas.RUN_LOG), work_folder(spark, "test_stale"))
    assert {tuple(r)[::2] for r in found.collect()} == {(1, 1, 1), (1, 2, 2), (1, 3, 3), (1, 4, 4)}


@pytest.fixture
def nothing_is_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_large_dictionary_gives_the_same_rows(spark, small_root, request):
    names = ("enrich_services", "attach_targets", "dictionary_match_counts", "unmatched_calls")
    small = {n: rows_of_spark(getattr(jobs, n)(spark, small_root)) for n in names}
    request.getfixturevalue("nothing_is_broadcast")
    for name in names:
        assert rows_of_spark(getattr(jobs, name)(spark, small_root)) == small[name], name
    enriched = jobs.enrich_services(spark, small_root).withColumn("task", F.spark_partition_id())
    largest = enriched.groupBy("tenant").agg(F.count("*").alias("n"), F.countDistinct("task").alias("tasks")).orderBy(F.desc("n"))
    assert largest.filter("tenant is not null").first()["tasks"] > 1
