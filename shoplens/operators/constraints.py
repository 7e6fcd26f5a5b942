"""Integrity rules evaluated as queries.

Parquet tables enforce no keys or CHECK constraints, so each rule is a job
that returns the rows breaking it.  Loads run the rules first and either
stop or set the violating rows aside.  NULL handling follows SQL: a NULL
foreign key passes, a CHECK that evaluates to unknown passes, and NULLs
never collide in a UNIQUE rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values on more than one row ('duplicate') and NULL keys ('null'), with row counts."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counted.where(F.col(key).isNull() | (F.col("row_count") > 1))
    return bad.select(key, F.when(F.col(key).isNull(), "null").otherwise("duplicate").alias("violation"),
                      "row_count")


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` is NULL; an empty string is a value."""
    return df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))


def check_unique(df: DataFrame, col: str, id_col: str, out: str = "holder_count") -> DataFrame:
    """Non-NULL ``col`` values held by two or more distinct ``id_col`` values.

    Repeated rows of one holder are not a collision; values compare exactly.
    """
    holders = df.where(F.col(col).isNotNull()).select(col, id_col).distinct()
    return (holders.groupBy(col).agg(F.count(F.lit(1)).alias(out))
            .where(F.col(out) > 1))


def check_predicate(df: DataFrame, cond: Column) -> DataFrame:
    """Rows for which ``cond`` is false; unknown (NULL) passes."""
    return df.where(~cond)


def check_foreign_key(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL ``child_col`` has no parent row."""
    parents = parent.select(F.col(parent_col).alias("_parent_key"))
    present = child.where(F.col(child_col).isNotNull())
    return present.join(parents, present[child_col] == parents["_parent_key"], "left_anti")


def shop_violations(customers: DataFrame, products: DataFrame, orders: DataFrame,
                    items: DataFrame) -> DataFrame:
    """Every broken key or rule of the shop tables as ``(table_name, rule, id)``.

    ``id`` is the violating row's own key.  Rules: ``primary_key``,
    ``not_null_email``, ``unique_email``, ``price_positive`` and the foreign
    keys ``order_customer``, ``item_order`` and ``item_product``.
    """
    def tag(df: DataFrame, table: str, rule: str, id_col: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                         F.col(id_col).cast("bigint").alias("id"))

    def pk(df: DataFrame, table: str, key: str) -> DataFrame:
        return tag(check_primary_key(df, key).where(F.col("violation") == "duplicate"),
                   table, "primary_key", key)

    shared = check_unique(customers, "email", "customer_id").select("email")
    parts = [
        pk(customers, "customers", "customer_id"),
        pk(products, "products", "product_id"),
        pk(orders, "orders", "order_id"),
        pk(items, "order_items", "item_id"),
        tag(check_not_null(customers, ["email"]), "customers", "not_null_email", "customer_id"),
        tag(customers.join(shared, "email", "left_semi"), "customers", "unique_email", "customer_id"),
        tag(check_predicate(products, F.col("unit_price") > 0), "products", "price_positive", "product_id"),
        tag(check_foreign_key(orders, "customer_id", customers, "customer_id"),
            "orders", "order_customer", "order_id"),
        tag(check_foreign_key(items, "order_id", orders, "order_id"), "order_items", "item_order", "item_id"),
        tag(check_foreign_key(items, "product_id", products, "product_id"),
            "order_items", "item_product", "item_id"),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()
