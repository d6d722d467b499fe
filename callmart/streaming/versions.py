"""Streaming operators over the call-record feed.

Exact repeats share call_id and loaded_at, so de-duplication keys on that pair.
A call can also be delivered again with a corrected outcome, at any time and
with another start. `keep_current` keeps results by day over the newest version
of every call: the stored rows tell the days that a call was ever on, and each
micro-batch computes only the days of its calls anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callmart.functions import calls as X

_FOLDERS = T.StructType([T.StructField("batch", T.LongType()), T.StructField("day", T.DateType())])
_REPEATED = "call_id long, newest struct<loaded_at: timestamp_ntz, day: date>, days array<struct<day: date>>, batch long"


def dedup_versions(stream: DataFrame) -> DataFrame:
    """One row per (call_id, loaded_at): each delivered version once, however late a copy comes."""
    return stream.dropDuplicates(["call_id", "loaded_at"])


def keep_current(stream: DataFrame, path: str, checkpoint: str, summarise: Callable[[DataFrame], DataFrame]):
    """Keep summarise(calls) current over the newest version of every call; read it with `current_results`.

    summarise must compute each local day from that day's calls alone. All columns
    of the stream are stored, so it should have only those that summarise reads,
    besides call_id, loaded_at and start_time. Each micro-batch stores its rows by
    day and looks up their call ids among all stored rows, in three narrow columns.
    Calls that came more than once are noted with their newest version and every
    day they were ever on; calls without a start have a NULL day. Then just the days
    of these notes and of the new rows are computed anew. Every micro-batch writes folders of its own, so a batch
    that is repeated after a restart changes nothing.
    """
    spark = stream.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:

        def write(df: DataFrame, name: str, *partitions: str) -> None:
            df.write.mode("overwrite").partitionBy(*partitions).parquet(f"{path}/{name}/batch={batch_id}")

        def read(name: str, schema: T.StructType | str) -> DataFrame:
            return spark.read.schema(schema).parquet(f"{path}/{name}").filter(F.col("batch") <= batch_id)

        write(batch.withColumn("day", X.local_day()).hint("rebalance", "day"), "versions", "day")
        stored, new = read("versions", T.StructType([*stream.schema.fields, *_FOLDERS.fields])), F.col("batch") == batch_id
        write(_repeated(stored, stored.filter(new)), "repeated")
        repeated = read("repeated", _REPEATED)
        # One row per calendar day; as literals they prune the folders that are read.
        days = stored.filter(new).select("day").union(repeated.filter(new).select(F.explode("days.day"))).distinct()
        touched = [r[0] for r in days.collect()]
        write(spark.createDataFrame([(d,) for d in touched], "day date"), "days")
        within = F.col("day").isin([d for d in touched if d]) | (F.col("day").isNull() & F.lit(None in touched))
        write(summarise(_newest(stored.filter(within), repeated).drop("batch", "day")), "results")

    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(update).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _repeated(stored: DataFrame, new: DataFrame) -> DataFrame:
    """(call_id, newest, days) of the calls in new that have more than one stored row."""
    ids = new.select(F.col("call_id").alias("_id"))
    return (stored.select("call_id", "loaded_at", "day").join(ids, F.col("call_id").eqNullSafe(F.col("_id")), "left_semi")
            .groupBy("call_id").agg(F.max(F.struct("loaded_at", "day")).alias("newest"),
                                    F.collect_set(F.struct("day")).alias("days"), F.count(F.lit(1)).alias("n"))
            .filter("n > 1").drop("n"))


def _newest(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """The rows that are the newest version of their call, each once. Only repeated calls have to be compared."""
    newest = repeated.groupBy(F.col("call_id").alias("_id")).agg(F.max("newest").alias("_newest"))
    marked = rows.join(newest, F.col("call_id").eqNullSafe(F.col("_id")), "left")
    current = F.struct("loaded_at", "day").eqNullSafe(F.col("_newest"))
    return (marked.filter(F.col("_newest").isNull()).select(*rows.columns)
            .union(marked.filter(F.col("_newest").isNotNull() & current).select(*rows.columns).dropDuplicates(["call_id"])))


def current_results(spark: SparkSession, path: str, day: str) -> DataFrame:
    """The results `keep_current` wrote at path: each day as the last batch that touched it left it."""
    last = (spark.read.schema("day date, batch long").parquet(f"{path}/days")
            .groupBy(F.col("day").alias("_day")).agg(F.max("batch").alias("_batch")))
    rows = spark.read.parquet(f"{path}/results")
    newest = F.to_date(day).eqNullSafe(F.col("_day")) & (F.col("batch") == F.col("_batch"))
    return rows.join(last, newest, "left_semi").drop("batch")


def write_stream(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None):
    """Append a stream to a Parquet table with exactly-once file commits.

    Runs all available input and stops; rerunning with the same checkpoint
    resumes after the last committed batch, so nothing is written twice.
    """
    w = (stream.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if partition_by:
        w = w.partitionBy(*partition_by)
    query = w.start(path)
    query.awaitTermination()
    return query


def write_updates(stream: DataFrame, path: str, checkpoint: str):
    """Write an update-mode stream as one folder per micro-batch.

    A replayed batch rewrites only its own folder, so the table stays exact
    after a restart; `latest_updates` reads the newest value of every key.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    query = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def latest_updates(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of every key across the micro-batch folders."""
    values = [c for c in updates.columns if c not in (*keys, "batch")]
    best = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return best.select(*keys, "_v.*")
