"""Comparing Spark results with DuckDB queries over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("retail_lines", "export_lines", "shop_customers", "shop_products", "shop_orders",
          "shop_order_items", "pending_orders", "pending_order_items")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm_value(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((0, "") if v is None else (1, str(type(v)), v) for v in row)


def as_multiset(rows) -> list[tuple]:
    return sorted(norm_rows(rows), key=sort_key)


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return duck(data_dir).execute(sql).fetchall()
