"""The hourly KPI mart: calls -> lookups -> flags -> hourly measures -> metric rows.

Physical shape: one scan of the fact (only the columns the flags need),
two broadcast hash joins against the dictionary and the targets, a
projection of the flags, a partial aggregate, one shuffle on the seven group
keys, the final aggregate and the metric generator. The distinct count of
conference legs adds an Expand but no second scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart import config as C
from callmart.operators.measures import flagged_calls, hourly_measures
from callmart.operators.metrics import mart_metrics

MART_INPUT_COLUMNS = (
    "call_id", "start_time", "duration", "queue_time", "pending_time", "talk_time", "hold_time",
    "acw_time", "tenant_name", "service_name", "caller_phone_type", "callee_phone_type",
    "caller_login_id", "callee_login_id", "disposition", "media_type", "global_interaction_id",
)


def kpi_mart(calls: DataFrame, dictionary: DataFrame, targets: DataFrame,
             settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Mart rows (dt_d, dt_n_h, five dimensions, metric, chisl, znam) from raw tables."""
    rows = flagged_calls(calls.select(*MART_INPUT_COLUMNS), dictionary, targets, settings)
    return mart_metrics(hourly_measures(rows), settings)


def kpi_plan_vs_actual(mart: DataFrame) -> DataFrame:
    """Monthly actual versus plan of SL, LCR and AHT per client and channel.

    Each ratio is sum(chisl) / sum(znam) over the month's hourly rows, so
    hours weigh by their volume; gap = actual - plan. NULL when a
    denominator is zero or missing.
    """
    month = F.trunc(F.to_date("dt_d"), "month").cast("timestamp_ntz").alias("month")
    wanted = {1: "sl_fact", 2: "sl_plan", 3: "lcr_fact", 4: "lcr_plan", 5: "aht_fact", 6: "aht_plan"}
    agg = []
    for order, name in wanted.items():
        num = F.sum(F.when(F.col("metric_order") == order, F.col("chisl")))
        den = F.sum(F.when(F.col("metric_order") == order, F.col("znam")))
        agg.append(F.try_divide(num.cast("double"), den.cast("double")).alias(name))
    monthly = (mart.filter(F.col("metric_order").between(1, 6) & F.col("dt_d").isNotNull())
               .groupBy(month, "client", "media_type").agg(*agg))
    return monthly.withColumns({
        "sl_gap": F.col("sl_fact") - F.col("sl_plan"),
        "lcr_gap": F.col("lcr_fact") - F.col("lcr_plan"),
        "aht_gap": F.col("aht_fact") - F.col("aht_plan"),
    })
