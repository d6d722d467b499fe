"""Mix sources to target weights with a proportionate-fair (Pfair) schedule.

Documents of each source form blocks. A source with weight w gets its j-th
block (from 0) in the window between slot j / w, its release, and slot
(j + 1) / w, its deadline. Slots go to the released block with the earliest
deadline, so after any number of slots each source is less than one block away
from its share. Windows follow from the exact weights over the whole run, so no
rounding adds up.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmart.session import work_folder

SCHEDULED = 1_000_000  # blocks of the schedule held at a time
BUCKETS = 256  # a source is numbered in this many parts, so no task holds a whole source
BROADCAST_ROWS = 1_000_000  # of a source's name and two numbers; a longer table is left to Spark


def pfair_slots(weights: dict[str | None, float], blocks: dict[str | None, int]) -> Iterator[tuple[str | None, int, int]]:
    """(source, block, slot) for all blocks in slot order: earliest deadline first among the released ones.

    A source that has run out leaves its slots to released blocks of others, or empty.
    """
    sources = sorted(blocks, key=lambda s: (str(s), s is None))
    total = sum(Fraction(weights[s]) for s in sources)
    steps = [(total / Fraction(weights[s])).as_integer_ratio() for s in sources]  # slots from block to block
    waiting = [(0, i, 0) for i, s in enumerate(sources) if blocks[s]]  # by release, each source's next block
    ready, slot = [], 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, i, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(j + 1) * steps[i][0] // steps[i][1]), i, j))
        _, i, j = heapq.heappop(ready)
        yield sources[i], j, slot
        slot += 1
        if j + 1 < blocks[sources[i]]:
            heapq.heappush(waiting, ((j + 1) * steps[i][0] // steps[i][1], i, j + 1))


def _stored_schedule(spark: SparkSession, weights: dict[str | None, float], blocks: dict[str | None, int]) -> DataFrame:
    """The schedule as a table (s, j, slot), written in parts, so that its length isn't bound by memory."""
    folder, slots = work_folder(spark, "schedule"), pfair_slots(weights, blocks)
    schema = "s string, j long, slot long"
    while part := list(islice(slots, SCHEDULED)):
        frame = pd.DataFrame(part, columns=["s", "j", "slot"]).astype({"s": object})
        spark.createDataFrame(frame, schema).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def mixed_positions(spark: SparkSession, docs: DataFrame, weights: dict[str | None, float] | None = None,
                    block_rows: int = 16, temper: float = 0.5) -> DataFrame:
    """docs (all columns) as `row`, with its source, block, slot and place in the block.

    Ordering by slot, then place, gives the mix. weights are the target weights
    by source, relative to each other; without them a source weighs its number
    of documents to the power `temper`. Every document gets a position: when a
    source runs out, its slots stay empty and the others go on. Sources that
    weights leaves out share the smallest weight. NULL is a source of its own.
    The number of sources, not of documents, must fit the driver, which works out
    the slots one by one.
    """
    sizes = {r["source"]: r["count"] for r in docs.groupBy("source").count().collect()}
    schema = "row struct<%s>, source string, block long, slot long, place int"
    if not sizes:
        inner = ", ".join(f"`{f.name.replace('`', '``')}`: {f.dataType.simpleString()}" for f in docs.schema)
        return spark.createDataFrame([], schema % inner)
    if weights is None:
        weights = {s: n**temper for s, n in sizes.items()}
    least = min((w for w in weights.values() if w > 0), default=1.0)
    used = {s: weights.get(s) or least for s in sizes}
    schedule = _stored_schedule(spark, used, {s: -(-n // block_rows) for s, n in sizes.items()})

    part = F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS))
    rows = docs.select(F.struct("*").alias("row"), "source", "doc_id", part.alias("part"))
    counts = docs.groupBy("source", part.alias("part")).count()
    before = F.coalesce(F.sum("count").over(Window.partitionBy("source").orderBy("part")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select(F.col("source").alias("s"), F.col("part").alias("p"), before.alias("before"))
    if len(sizes) * BUCKETS <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    number = F.row_number().over(Window.partitionBy("source", "part").orderBy("doc_id")) - 1
    numbered = (rows.withColumn("number", number)
                .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
                .select("row", "source", (F.col("before") + F.col("number")).alias("number")))
    blocks = numbered.select("row", "source", F.floor(F.col("number") / block_rows).alias("block"),
                             (F.col("number") % block_rows).cast("int").alias("place"))
    return (blocks.join(schedule, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("j")))
            .select("row", "source", "block", "slot", "place"))


def mix(spark: SparkSession, docs: DataFrame, weights: dict[str | None, float] | None = None, **settings) -> DataFrame:
    """docs, all rows and columns, sorted into the mix."""
    placed = mixed_positions(spark, docs, weights, **settings)
    return (placed.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place")
            .select(*[F.col("row")[name].alias(name) for name in docs.columns]))
