"""Per-caller contact sequences: next-contact lookups and chains.

A caller number and topic form a sequence ordered by start time. A plain
`Window.partitionBy(phone, topic)` would send every contact of one number to
one task, and a single robot line can hold a large share of all rows. These
operators split each sequence into fixed time buckets instead: the window
runs per (number, topic, bucket), and the only cross-bucket facts, the first
and last contact of each bucket, travel through a bucket-level table with one
row per (number, topic, bucket). That table stays small even for the hottest
number, and the big rows are shuffled once. The bucket width (an hour by
default) bounds the rows of one window partition: the hottest number's
contacts within one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY_COLS = ("_k1", "_k1n", "_k2", "_k2n")


def _bucket(bucket_minutes: int) -> Column:
    """Number of the bucket_minutes-wide time bucket holding start_time."""
    minutes = ((F.datediff(F.to_date("start_time"), F.lit("1970-01-01").cast("date")).cast("bigint") * 24
                + F.hour("start_time")) * 60 + F.minute("start_time"))
    return F.floor(minutes / F.lit(bucket_minutes)).cast("bigint")


def _keyed(rows: DataFrame, keys: tuple[str, str], bucket_minutes: int) -> DataFrame:
    """Add non-NULL key columns (NULL equals NULL) and the time bucket."""
    k1, k2 = keys
    return rows.withColumns({
        "_k1": F.coalesce(F.col(k1), F.lit("")), "_k1n": F.col(k1).isNull(),
        "_k2": F.coalesce(F.col(k2), F.lit("")), "_k2n": F.col(k2).isNull(),
        "_b": _bucket(bucket_minutes),
    })


def _order(order: tuple[str, ...]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def next_start(rows: DataFrame, keys: tuple[str, str] = ("from_phone", "custom1"),
               order: tuple[str, ...] = ("start_time", "call_id", "loaded_at"),
               bucket_minutes: int = 60) -> DataFrame:
    """Add next_start: start_time of the next row of the same number and topic.

    Rows are ordered by `order`; the last row of a sequence gets NULL. The
    result equals `lead('start_time')` over the whole sequence.
    """
    keyed = _keyed(rows, keys, bucket_minutes)
    in_bucket = Window.partitionBy(*_KEY_COLS, "_b").orderBy(*_order(order))
    keyed = keyed.withColumn("_next_in", F.lead("start_time").over(in_bucket))
    buckets = keyed.groupBy(*_KEY_COLS, "_b").agg(F.min("start_time").alias("_first"))
    across = Window.partitionBy(*_KEY_COLS).orderBy("_b")
    buckets = (buckets.withColumn("_next_first", F.lead("_first").over(across))
               .select(*_KEY_COLS, "_b", "_next_first"))
    joined = keyed.join(buckets, [*_KEY_COLS, "_b"], "left")
    return (joined.withColumn("next_start", F.coalesce("_next_in", "_next_first"))
            .drop(*_KEY_COLS, "_b", "_next_in", "_next_first"))


def first_contact_resolution(rows: DataFrame, hours: int = 24,
                             keys: tuple[str, str] = ("from_phone", "custom1"),
                             order: tuple[str, ...] = ("start_time", "call_id", "loaded_at"),
                             bucket_minutes: int = 60) -> DataFrame:
    """Add fcr: 0 when the same number contacts again on the same topic within
    `hours` (inclusive), else 1. The last contact of a sequence scores 1."""
    with_next = next_start(rows, keys, order, bucket_minutes)
    repeat = F.col("next_start") <= F.col("start_time") + F.make_dt_interval(F.lit(0), F.lit(hours))
    return with_next.withColumn("fcr", F.when(repeat, 0).otherwise(1)).drop("next_start")


def contact_chains(rows: DataFrame, hours: int = 24,
                   keys: tuple[str, str] = ("from_phone", "custom1"),
                   bucket_minutes: int = 60) -> DataFrame:
    """Group each number's contacts on one topic into chains.

    A chain starts at the first contact and at every contact starting more
    than `hours` after the previous one. One row per chain: the two key
    columns, chain_start, chain_end and contacts.
    """
    k1, k2 = keys
    if bucket_minutes > hours * 60:
        raise ValueError("a bucket must not be wider than the gap that ends a chain")
    gap = F.make_dt_interval(F.lit(0), F.lit(hours))
    # Contacts in one bucket are never further apart than the gap, so only
    # the gaps between buckets can end a chain.
    buckets = (_keyed(rows.select(k1, k2, "start_time"), keys, bucket_minutes).groupBy(*_KEY_COLS, "_b")
               .agg(F.min("start_time").alias("_first"), F.max("start_time").alias("_last"), F.count("*").alias("_n")))
    across = Window.partitionBy(*_KEY_COLS).orderBy("_b")
    previous = F.lag("_last").over(across)
    marked = buckets.withColumn("_starts", F.when(previous.isNull() | (F.col("_first") > previous + gap), F.col("_first")))
    chains = (marked.withColumn("chain_start", F.max("_starts").over(across)).groupBy(*_KEY_COLS, "chain_start")
              .agg(F.max("_last").alias("chain_end"), F.sum("_n").alias("contacts")))
    return chains.select(F.when(~F.col("_k1n"), F.col("_k1")).alias(k1), F.when(~F.col("_k2n"), F.col("_k2")).alias(k2),
                         "chain_start", "chain_end", "contacts")


def next_marked_start(rows: DataFrame, mark: Column, key: str = "from_phone",
                      bucket_minutes: int = 60) -> DataFrame:
    """Add next_marked: the earliest start_time of a marked row of the same key
    that starts strictly later. Rows with a NULL key get NULL.

    Inside a bucket a descending range frame over microseconds takes the
    minimum marked start of strictly later rows (a growing frame, linear in
    the bucket). The first marked start of each later bucket comes from the
    bucket-level table, one row per key and bucket.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                              F.col("start_time"))
    # A NULL key groups like any other key here and its result is cleared at
    # the end, so the key needs no NULL-safe copy.
    keyed = rows.withColumns({"_marked": F.when(mark, F.col("start_time")), "_b": _bucket(bucket_minutes),
                              "_t": micros})
    later_in = (Window.partitionBy(key, "_b").orderBy(F.col("_t").desc())
                .rangeBetween(Window.unboundedPreceding, -1))
    keyed = keyed.withColumn("_next_in", F.min("_marked").over(later_in))
    buckets = keyed.groupBy(key, "_b").agg(F.min("_marked").alias("_first_marked"))
    later_buckets = (Window.partitionBy(key).orderBy(F.col("_b").desc())
                     .rowsBetween(Window.unboundedPreceding, -1))
    buckets = (buckets.withColumn("_next_b", F.min("_first_marked").over(later_buckets))
               .select(key, "_b", "_next_b"))
    joined = keyed.join(buckets, [key, "_b"], "left")
    found = F.coalesce("_next_in", "_next_b")
    return (joined.withColumn("next_marked", F.when(F.col(key).isNotNull(), found))
            .drop("_b", "_t", "_marked", "_next_in", "_next_b"))
