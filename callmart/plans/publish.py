"""The stored mart, published for its readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callmart.sources.tables import write_parquet

MART_KEY = ("dt_d", "dt_n_h", "client", "tenant", "service", "media_type", "call_type", "metric_order")


def publish_mart(mart: DataFrame, path: str, quarantine_path: str, files: int = 16) -> None:
    """Write the mart's sound rows to path and hold the others back in quarantine_path.

    Rows without a day fit no report, and rows that share a key would be summed
    twice, with nothing to tell which of them is right; both are held back. The
    rest is dealt to files by ranges of client and day and sorted within them.
    Parquet keeps the smallest and largest client of each part of a file, so a
    report on one client skips nearly all others, and a large client is spread
    over several files.
    """
    copies = F.count(F.lit(1)).over(Window.partitionBy(*MART_KEY))
    checked = mart.withColumn("_sound", F.col("dt_d").isNotNull() & (copies == 1))
    write_parquet(checked.filter("not _sound").drop("_sound"), quarantine_path)
    order = ("client", "dt_d", "dt_n_h", "tenant", "service", "media_type", "call_type", "metric_order")
    sound = checked.filter("_sound").drop("_sound")
    write_parquet(sound.repartitionByRange(files, *order[:3]).sortWithinPartitions(*order), path)
