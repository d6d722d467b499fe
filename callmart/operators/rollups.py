"""Roll the hourly mart up to coarser periods.

The mart stores numerator and denominator separately, so any roll-up sums
both and divides last; averaging hourly ratios would weigh quiet hours like
busy ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.functions.timefns import month_start


def _ratio_rollup(mart: DataFrame, keys: list) -> DataFrame:
    out = (mart.filter(F.col("dt_d").isNotNull()).groupBy(*keys)
           .agg(F.sum("chisl").cast("decimal(38,6)").alias("chisl"),
                F.sum("znam").cast("decimal(38,6)").alias("znam")))
    ratio = F.when(F.col("znam") != 0, F.col("chisl").cast("double") / F.col("znam").cast("double"))
    return out.withColumn("ratio", ratio)


def daily_kpi_rollup(mart: DataFrame) -> DataFrame:
    """Daily sum(chisl), sum(znam) and their ratio per client and metric."""
    return _ratio_rollup(mart, ["dt_d", "client", "metric_order", "metric_name"])


def monthly_kpi_rollup(mart: DataFrame) -> DataFrame:
    """Monthly sums and ratio per client, channel, direction and metric."""
    return _ratio_rollup(mart, [month_start("dt_d").alias("month"), "client", "media_type", "call_type",
                                "metric_order", "metric_name"])
