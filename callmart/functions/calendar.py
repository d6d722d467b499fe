"""Calendar text columns of the report, built from date parts (zone-free)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callmart import config as C
from callmart.functions.timefns import col


def month_name(ts: str | Column) -> Column:
    """Upper-case Russian name of ts's month."""
    names = F.array(*[F.lit(n) for n in C.RUSSIAN_MONTHS])
    return F.element_at(names, F.month(col(ts)))


def calendar_texts(ts: str | Column = "start_time") -> dict[str, Column]:
    """year_txt, quarter_txt, month_name, day_txt and hour_txt of ts."""
    c = col(ts)
    return {
        "year_txt": F.lpad(F.year(c).cast("string"), 4, "0"),
        "quarter_txt": F.quarter(c).cast("string"),
        "month_name": month_name(c),
        "day_txt": F.lpad(F.dayofmonth(c).cast("string"), 2, "0"),
        "hour_txt": F.lpad(F.hour(c).cast("string"), 2, "0"),
    }
