"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connected_components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of links(a, b); component is the smallest node reachable.

    Alternates two star operations (hang every larger neighbour, then every
    smaller one, on a node's smallest neighbour) until the links stop changing,
    which takes a number of rounds logarithmic in the component size. Each
    round is one written table in folder, so a lost executor costs one round.
    Links of a node to itself and links with a NULL end are ignored.
    """
    a, b = F.col("a"), F.col("b")
    edges = (links.filter(a != b)
             .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    step, before = 0, None
    while True:
        path = f"{folder}/links-{step}"
        edges.write.parquet(path)
        edges = spark.read.schema("a long, b long").parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before or now[0] == 0:
            return edges.select(a.alias("node"), b.alias("component")).union(edges.select(b, b)).distinct()
        before, step = now, step + 1
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each neighbour larger than a node on the smallest of the node and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them; edges point from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
            .filter("a != b").distinct())
