"""Time-bounded lookups: the service dictionary and the KPI targets.

Neither lookup is an as-of join. A call matching two overlapping dictionary
versions, or two overlapping targets, appears once per match; unmatched
calls stay, with NULL lookup columns. A dimension that is small enough goes to
all tasks, and the fact isn't shuffled; a larger one meets it by key and week
(`joins.valid_at_join`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart import config as C
from callmart.functions import calls as X
from callmart.functions.timefns import ntz
from callmart.operators.joins import lookup_join, valid_at_join

DICT_ATTRIBUTES = ("client", "tenant", "service", "org_name", "covenant", "inn", "kpp",
                   "flag_motiv", "flag_monitoring", "flag_act")
TARGET_COLUMNS = ("sl_sec", "sl_perc", "lcr_perc", "aht_sec")


def close_validity(dictionary: DataFrame) -> DataFrame:
    """Add date_end_closed: date_end, or 9999-12-31 when the range is open."""
    return dictionary.withColumn("date_end_closed", F.coalesce(F.col("date_end"), ntz(C.FAR_FUTURE)))


def enrich_services(calls: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach client, tenant, service and contract attributes to each call.

    Match: equal tenant_name, equal service_name with NULL read as '0' on both
    sides, and the stored start_time within [date_start, date_end], inclusive,
    NULL date_end open. Replaces any client/tenant/service columns the calls
    carry with the dictionary's.
    """
    dim = (close_validity(dictionary)
           .select(F.col("tenant_name").alias("_d_tenant_name"),
                   X.service_key("service_name").alias("_d_service_key"),
                   F.col("date_start").alias("_d_start"),
                   F.col("date_end_closed").alias("_d_end"),
                   *DICT_ATTRIBUTES))
    fact = calls.drop(*[c for c in DICT_ATTRIBUTES if c in calls.columns])
    fact = fact.withColumn("_c_service_key", X.service_key("service_name"))
    same = (fact["tenant_name"] == dim["_d_tenant_name"]) & (fact["_c_service_key"] == dim["_d_service_key"])
    joined = valid_at_join(fact, dim, same, "start_time", "_d_start", "_d_end")
    return joined.drop("_d_tenant_name", "_d_service_key", "_d_start", "_d_end", "_c_service_key")


def attach_targets(rows: DataFrame, targets: DataFrame,
                   settings: C.MartSettings = C.DEFAULT_MART) -> DataFrame:
    """Attach the client's KPI targets for direction, channel and local day.

    Match: equal client, call_type and media_type, and the local date of
    start_time within the dates of [date_start, date_end], inclusive. A NULL
    date_end never matches.
    """
    dim = targets.select(
        F.col("client").alias("_t_client"),
        F.col("call_type").alias("_t_call_type"),
        F.col("media_type").alias("_t_media_type"),
        F.to_date("date_start").alias("_t_first"),
        F.to_date("date_end").alias("_t_last"),
        *TARGET_COLUMNS)
    fact = rows.withColumn("_local_day", X.local_day(settings))
    same = ((fact["client"] == dim["_t_client"]) & (fact["call_type"] == dim["_t_call_type"])
            & (fact["media_type"] == dim["_t_media_type"]))
    joined = valid_at_join(fact, dim, same, "_local_day", "_t_first", "_t_last")
    return joined.drop("_t_client", "_t_call_type", "_t_media_type", "_t_first", "_t_last", "_local_day")


def restate_service_names(calls: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace the client, tenant and service names stored on calls by those of the dictionary.

    Only calls with exactly one matching version (as in enrich_services) change;
    the rest keep their stored names. The versions of a service are gathered
    into one row, so the join repeats no call.
    """
    version = F.struct("date_start", F.col("date_end_closed").alias("date_end"), "client", "tenant", "service")
    dim = (close_validity(dictionary)
           .groupBy(F.col("tenant_name").alias("_d_tenant"), X.service_key("service_name").alias("_d_service"))
           .agg(F.collect_list(version).alias("_versions")))
    same = (calls["tenant_name"] == dim["_d_tenant"]) & (X.service_key(calls["service_name"]) == dim["_d_service"])
    valid = F.filter("_versions", lambda v: F.col("start_time").between(v["date_start"], v["date_end"]))
    rows = lookup_join(calls, dim, same).withColumn("_valid", valid)
    stored = {"tenant_service_name": "client", "tenant_name_new": "tenant", "service_name_new": "service"}
    names = {c: F.when(F.size("_valid") == 1, F.col("_valid")[0][d]).otherwise(F.col(c)) for c, d in stored.items()}
    return rows.withColumns(names).select(*calls.columns)


def dictionary_match_counts(calls: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count call rows by tenant and by how many dictionary versions they match.

    The match count depends only on (tenant, service key, start_time), so the
    calls are pre-aggregated to those triples before the join; the join then
    touches each distinct triple once however many copies a call has.
    """
    keyed = (calls.groupBy("tenant_name", X.service_key("service_name").alias("_svc"), "start_time")
             .agg(F.count(F.lit(1)).alias("_rows")))
    dim = (close_validity(dictionary)
           .select(F.col("tenant_name").alias("_d_tenant_name"),
                   X.service_key("service_name").alias("_d_svc"),
                   F.col("date_start").alias("_d_start"),
                   F.col("date_end_closed").alias("_d_end")))
    same = (keyed["tenant_name"] == dim["_d_tenant_name"]) & (keyed["_svc"] == dim["_d_svc"])
    matched = (valid_at_join(keyed, dim, same, "start_time", "_d_start", "_d_end")
               .groupBy("tenant_name", "_svc", "start_time", "_rows")
               .agg(F.count("_d_start").alias("matches")))
    return (matched.groupBy("tenant_name", "matches")
            .agg(F.sum("_rows").cast("bigint").alias("calls")))


def unmatched_calls(calls: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Calls matching no dictionary version, by tenant and service."""
    dim = (close_validity(dictionary)
           .select(F.col("tenant_name").alias("_d_tenant_name"),
                   X.service_key("service_name").alias("_d_svc"),
                   F.col("date_start").alias("_d_start"),
                   F.col("date_end_closed").alias("_d_end")))
    fact = calls.select("tenant_name", "service_name", "start_time",
                        X.service_key("service_name").alias("_svc"))
    same = (fact["tenant_name"] == dim["_d_tenant_name"]) & (fact["_svc"] == dim["_d_svc"])
    orphans = valid_at_join(fact, dim, same, "start_time", "_d_start", "_d_end", "left_anti")
    return (orphans.groupBy("tenant_name", "service_name")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.min("start_time").alias("first_start"),
                 F.max("start_time").alias("last_start")))


def dictionary_overlaps(dictionary: DataFrame) -> DataFrame:
    """Pairs of dictionary versions whose validity ranges intersect.

    Ranges are inclusive at both ends (touching counts), NULL end open; a is
    the row with the earlier start, then earlier end (NULL last), then the
    smaller client. Pairs are formed only within one tenant and service key,
    so the self-join is an equi-join on that key.
    """
    d = (dictionary.select("tenant_name", "service_name", "client", "date_start", "date_end")
         .withColumn("_svc", X.service_key("service_name"))
         .withColumn("_end", F.coalesce(F.col("date_end"), ntz(C.FAR_FUTURE)))
         .withColumn("_rid", F.monotonically_increasing_id()))
    a = d.alias("a")
    b = d.alias("b")
    # Strict order (start, end with NULL last, client, row id) picks each pair once.
    a_first = (
        (F.col("a.date_start") < F.col("b.date_start"))
        | ((F.col("a.date_start") == F.col("b.date_start")) & (F.col("a._end") < F.col("b._end")))
        | ((F.col("a.date_start") == F.col("b.date_start")) & (F.col("a._end") == F.col("b._end"))
           & (F.col("a.client") < F.col("b.client")))
        | ((F.col("a.date_start") == F.col("b.date_start")) & (F.col("a._end") == F.col("b._end"))
           & (F.col("a.client") == F.col("b.client")) & (F.col("a._rid") < F.col("b._rid")))
    )
    cond = ((F.col("a.tenant_name") == F.col("b.tenant_name")) & (F.col("a._svc") == F.col("b._svc"))
            & (F.col("a.date_start") <= F.col("b._end")) & (F.col("b.date_start") <= F.col("a._end"))
            & a_first)
    return a.join(b, cond, "inner").select(
        F.col("a.tenant_name").alias("tenant_name"),
        F.col("a.service_name").alias("service_name"),
        F.col("a.date_start").alias("date_start_a"),
        F.col("a.date_end").alias("date_end_a"),
        F.col("a.client").alias("client_a"),
        F.col("b.date_start").alias("date_start_b"),
        F.col("b.date_end").alias("date_end_b"),
        F.col("b.client").alias("client_b"),
    )
