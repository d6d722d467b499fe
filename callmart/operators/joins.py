"""Lookups of a fact in a dimension, with and without validity ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_DAYS = 7


def lookup_join(fact: DataFrame, dim: DataFrame, on: Column, how: str = "left") -> DataFrame:
    """Join a fact to a dimension; Spark sends the dimension to all tasks if its bytes allow it."""
    return fact.join(dim, on, how)


def fits_broadcast(dim: DataFrame) -> bool:
    """Whether Spark would send a table of this estimated size to all tasks."""
    limit = dim.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return dim._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= limit


def valid_at_join(fact: DataFrame, dim: DataFrame, same: Column, at: str, first: str, last: str, how: str = "left") -> DataFrame:
    """Join on `same` where the fact's time `at` lies within the dimension's range from first to last, inclusive.

    A dimension that fits is sent to all tasks and the range is tested there. A
    larger one has to be shuffled with the fact, and then all rows of one key
    would meet in one task. So time is cut into cells of a week: each range is
    listed in the cells that it covers, each fact row in the one it lies in, and
    they meet by key and cell. Every match is found once, as a fact row has one
    cell. Open ranges end with the fact's last row.
    """
    within = F.col(at).between(F.col(first), F.col(last))
    if fact.isStreaming or fits_broadcast(dim):
        return lookup_join(fact, dim, same & within, how)
    cell = lambda c: F.floor(F.datediff(c, F.lit("1970-01-01").cast("date")) / CELL_DAYS)
    begin, end = fact.agg(F.min(cell(F.col(at))), F.max(cell(F.col(at)))).first()
    if begin is None:
        return lookup_join(fact, dim, same & within, how)
    from_cell, to_cell = F.greatest(cell(F.col(first)), F.lit(begin)), F.least(cell(F.col(last)), F.lit(end))
    listed = dim.filter(from_cell <= to_cell).withColumn("_dim_cell", F.explode(F.sequence(from_cell, to_cell)))
    joined = lookup_join(fact.withColumn("_cell", cell(F.col(at))), listed, same & (F.col("_cell") == F.col("_dim_cell")) & within, how)
    return joined.drop("_cell", "_dim_cell")
