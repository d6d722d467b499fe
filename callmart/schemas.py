"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

NTZ = T.TimestampNTZType()
MART_DECIMAL = T.DecimalType(38, 6)
TARGET_DECIMAL = T.DecimalType(9, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CALL_RECORDS = _struct(
    ("call_id", T.LongType()),
    ("start_time", NTZ),
    ("duration", T.LongType()),
    ("queue_time", T.LongType()),
    ("pending_time", T.LongType()),
    ("talk_time", T.LongType()),
    ("hold_time", T.LongType()),
    ("acw_time", T.LongType()),
    ("tenant_name", T.StringType()),
    ("service_name", T.StringType()),
    ("caller_phone_type", T.StringType()),
    ("callee_phone_type", T.StringType()),
    ("caller_login_id", T.StringType()),
    ("callee_login_id", T.StringType()),
    ("disposition", T.StringType()),
    ("media_type", T.StringType()),
    ("global_interaction_id", T.StringType()),
    ("from_phone", T.StringType()),
    ("custom1", T.StringType()),
    ("tenant_service_name", T.StringType()),
    ("tenant_name_new", T.StringType()),
    ("service_name_new", T.StringType()),
    ("loaded_at", NTZ),
)

SERVICE_DICT = _struct(
    ("tenant_name", T.StringType()),
    ("service_name", T.StringType()),
    ("client", T.StringType()),
    ("tenant", T.StringType()),
    ("service", T.StringType()),
    ("org_name", T.StringType()),
    ("covenant", T.StringType()),
    ("inn", T.StringType()),
    ("kpp", T.StringType()),
    ("date_start", NTZ),
    ("date_end", NTZ),
    ("flag_motiv", T.IntegerType()),
    ("flag_monitoring", T.IntegerType()),
    ("flag_act", T.IntegerType()),
)

KPI_TARGETS = _struct(
    ("client", T.StringType()),
    ("call_type", T.StringType()),
    ("media_type", T.StringType()),
    ("date_start", NTZ),
    ("date_end", NTZ),
    ("sl_sec", T.IntegerType()),
    ("sl_perc", TARGET_DECIMAL),
    ("lcr_perc", TARGET_DECIMAL),
    ("aht_sec", TARGET_DECIMAL),
)

MART = _struct(
    ("dt_d", NTZ),
    ("dt_n_h", T.IntegerType()),
    ("client", T.StringType()),
    ("tenant", T.StringType()),
    ("service", T.StringType()),
    ("media_type", T.StringType()),
    ("call_type", T.StringType()),
    ("metric_order", T.IntegerType()),
    ("metric_type", T.StringType()),
    ("metric_name", T.StringType()),
    ("chisl", MART_DECIMAL),
    ("znam", MART_DECIMAL),
)

TABLES_INFO = _struct(
    ("id", T.LongType()),
    ("table_name", T.StringType()),
    ("day_count", T.IntegerType()),
    ("last_date_update", NTZ),
)

SCRIPTS_INFO = _struct(
    ("id", T.LongType()),
    ("script_name", T.StringType()),
    ("customer", T.StringType()),
    ("last_date_run", NTZ),
)

SCRIPTS_AND_TABLES = _struct(
    ("id", T.LongType()),
    ("id_script", T.LongType()),
    ("id_table", T.LongType()),
)

RUN_LOG = _struct(
    ("log_id", T.LongType()),
    ("log_type", T.StringType()),
    ("id_script", T.LongType()),
    ("id_table", T.LongType()),
    ("process_key", T.StringType()),
    ("date_start", NTZ),
    ("date_end", NTZ),
    ("id_status_process", T.IntegerType()),
)

RUN_ERRORS = _struct(
    ("process_key", T.StringType()),
    ("log_type", T.StringType()),
    ("table_name", T.StringType()),
    ("error_time", NTZ),
    ("exception_text", T.StringType()),
    ("description", T.StringType()),
)

ERROR_LOG = _struct(
    ("process_key", T.StringType()),
    ("type_log", T.StringType()),
    ("id_log", T.LongType()),
    ("exception_text", T.StringType()),
    ("description", T.StringType()),
)

USERS = _struct(
    ("id_user", T.LongType()),
    ("id_products", T.IntegerType()),
    ("name", T.StringType()),
    ("age", T.IntegerType()),
    ("sex", T.StringType()),
    ("income", T.DoubleType()),
    ("date_added", NTZ),
)

PRODUCTS = _struct(
    ("id_products", T.IntegerType()),
    ("name_product", T.StringType()),
    ("date_added", NTZ),
)

OPERATOR_SHIFTS = _struct(
    ("shift_id", T.LongType()),
    ("operator_id", T.StringType()),
    ("date_start", NTZ),
    ("date_end", NTZ),
)

# Audit events of a refresh, one row per state change of a run or a step.
AUDIT_EVENTS = _struct(
    ("process_key", T.StringType()),
    ("log_type", T.StringType()),
    ("id_script", T.LongType()),
    ("table_name", T.StringType()),
    ("seq", T.IntegerType()),
    ("event_time", NTZ),
    ("id_status_process", T.IntegerType()),
    ("exception_text", T.StringType()),
    ("description", T.StringType()),
)

TABLES = {
    "call_records": CALL_RECORDS,
    "service_dict": SERVICE_DICT,
    "kpi_targets": KPI_TARGETS,
    "mart_history": MART,
    "tables_info": TABLES_INFO,
    "scripts_info": SCRIPTS_INFO,
    "scripts_and_tables": SCRIPTS_AND_TABLES,
    "run_log": RUN_LOG,
    "run_errors": RUN_ERRORS,
    "users": USERS,
    "products": PRODUCTS,
    "operator_shifts": OPERATOR_SHIFTS,
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or carries it with another type."""


def validate(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Check that df has every column of schema with its declared type.

    Extra columns are allowed and kept; the check reads only the schema, so it
    costs no Spark job.
    """
    have = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        got = have.get(f.name.lower())
        if got is None:
            problems.append(f"missing column {f.name}")
        elif got != f.dataType:
            problems.append(f"column {f.name} is {got.simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Validate df against schema and select the declared columns in order."""
    validate(df, schema, table)
    return df.select(*[f.name for f in schema.fields])
