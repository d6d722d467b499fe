"""Row-set comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("call_records", "service_dict", "kpi_targets", "tables_info", "scripts_info", "scripts_and_tables",
          "run_log", "run_errors", "mart_history", "users", "products", "operator_shifts")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def columns_of_sql(con, sql):
    return [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff(spark_rows, sql_rows, limit: int = 5) -> list[str]:
    """Human-readable differences; empty when the row multisets agree."""
    out = []
    if len(spark_rows) != len(sql_rows):
        out.append(f"row count {len(spark_rows)} != {len(sql_rows)}")
    sa, sb = set(spark_rows), set(sql_rows)
    only_a = [r for r in spark_rows if r not in sb]
    only_b = [r for r in sql_rows if r not in sa]
    if only_a or only_b:
        # Rows equal up to float rounding count as equal.
        unmatched_b = list(only_b)
        rest_a = []
        for r in only_a:
            hit = next((i for i, s in enumerate(unmatched_b)
                        if len(s) == len(r) and all(close(x, y) for x, y in zip(r, s))), None)
            if hit is None:
                rest_a.append(r)
            else:
                unmatched_b.pop(hit)
        for r in rest_a[:limit]:
            out.append(f"only in spark: {r}")
        for r in unmatched_b[:limit]:
            out.append(f"only in sql:   {r}")
        if not rest_a and not unmatched_b and len(out) == 0:
            return []
    return out
