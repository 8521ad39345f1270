"""Compare a Spark job's rows with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

SOURCE_TABLES = ["supplier_master", "carrier_master", "customer_master", "product_master", "employee_master",
                 "order_headers", "order_lines", "shipments", "invoices", "payments", "commissions", "stock_moves"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


SPARK_TO_DUCK = {"bigint": "BIGINT", "int": "INTEGER", "smallint": "SMALLINT", "string": "VARCHAR",
                 "date": "DATE", "boolean": "BOOLEAN", "timestamp_ntz": "TIMESTAMP"}


def types_of_spark(df) -> list[str]:
    out = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        out.append(SPARK_TO_DUCK.get(t, t.upper()))
    return out


def types_of_sql(con, sql: str) -> list[str]:
    return [str(r[1]).replace(" ", "") for r in con.execute(f"DESCRIBE {sql}").fetchall()]


def diff(df, con, sql: str, limit: int = 5) -> str:
    """Empty when names, types and rows (as a multiset) agree; otherwise a short description."""
    cols, expected = rows_of_sql(con, sql)
    if cols != df.columns:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    if types_of_spark(df) != types_of_sql(con, sql):
        return f"types differ: spark {types_of_spark(df)} vs sql {types_of_sql(con, sql)}"
    got = rows_of_spark(df)
    if got == expected:
        return ""
    missing = list((expected - got).elements())[:limit]
    extra = list((got - expected).elements())[:limit]
    return (f"rows differ: spark {sum(got.values())} vs sql {sum(expected.values())}\n"
            f"  only in sql: {missing}\n  only in spark: {extra}")
