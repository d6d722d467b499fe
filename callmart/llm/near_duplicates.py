"""Near-duplicate documents by SimHash, with pivot distance tables.

Fingerprints within `radius` bits of each other are linked, and linked
documents form groups. Copies share a fingerprint and are represented by it
once, so a text copied millions of times costs one row in the search.

The search is exact. The 64 bits are cut into blocks, and of radius + 2 blocks
two fingerprints within the radius agree in at least two; pairs that meet in a
pair of equal blocks are the candidates. Each fingerprint carries its Hamming
distances to fixed reference fingerprints (pivots). By the triangle inequality
a pair whose distances to any pivot differ by more than the radius is too far
apart, so most candidates fall by comparing these small numbers; survivors are
verified bit by bit.
"""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.llm.components import connected_components
from callmart.llm.fingerprint import simhash
from callmart.session import work_folder

PIVOTS = 12


def pivot_fingerprints(count: int = PIVOTS) -> list[int]:
    """Fixed reference fingerprints, as signed longs."""
    draw = random.Random(17)
    return [draw.getrandbits(64) - 2**63 for _ in range(count)]


def _block_pairs(fingerprint: Column, radius: int) -> Column:
    """Keys under which fingerprints within the radius meet: the values of each pair of blocks."""
    n = radius + 2
    cuts = [64 * i // n for i in range(n + 1)]
    blocks = [F.shiftrightunsigned(fingerprint, lo).bitwiseAND((1 << (hi - lo)) - 1)
              for lo, hi in zip(cuts, cuts[1:])]
    return F.array(*[F.struct(F.lit(k).alias("pair"), x.alias("x"), y.alias("y"))
                     for k, (x, y) in enumerate(combinations(blocks, 2))])


def fingerprint_links(classes: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b), a < b, between ids of classes(id, fingerprint) at most `radius` bits apart."""
    distances = F.array(*[F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))) for p in pivot_fingerprints()])
    keyed = (classes.filter(F.col("id").isNotNull())
             .select("id", "fingerprint", distances.alias("d"),
                     F.explode(_block_pairs(F.col("fingerprint"), radius)).alias("k"))
             .select("id", "fingerprint", "d", "k.*"))
    left, right = keyed.alias("l"), keyed.alias("r")
    apart = F.greatest(*[F.abs(F.col("l.d")[i] - F.col("r.d")[i]) for i in range(PIVOTS)])
    near = ((F.col("l.id") < F.col("r.id")) & (apart <= radius)
            & (F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))) <= radius))
    same = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in ("pair", "x", "y")]
    return (left.join(right, [*same, near]).select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct())


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of docs(doc_id, text).

    fingerprint is a signed long; component_id is the smallest doc_id reachable
    over links, the document's own included. NULL and empty texts share
    fingerprint 0 and are linked like any other. Repeated rows get equal
    results. A row without doc_id is returned with its group's component_id but
    links nothing by itself.
    """
    folder = work_folder(spark, "near_duplicates")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), simhash("text", width).alias("fingerprint")) \
        .write.parquet(f"{folder}/fingerprints")
    prints = spark.read.schema("doc_id long, fingerprint long").parquet(f"{folder}/fingerprints")
    prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).write.parquet(f"{folder}/classes")
    classes = spark.read.schema("fingerprint long, id long").parquet(f"{folder}/classes")
    groups = connected_components(spark, fingerprint_links(classes, radius), folder)
    classes.join(groups, F.col("id") == F.col("node"), "left") \
        .select("fingerprint", F.coalesce("component", "id").alias("component_id")) \
        .write.parquet(f"{folder}/groups")
    named = spark.read.schema("fingerprint long, component_id long").parquet(f"{folder}/groups")
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """docs without the near copies: of each group only the document with the smallest doc_id stays.

    All columns are kept. Rows that repeat the kept doc_id stay, as they are the same document.
    """
    groups = near_duplicate_groups(spark, docs, width, radius)
    copies = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, docs["doc_id"] == F.col("_copy"), "left_anti")
