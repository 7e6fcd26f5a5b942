"""Equi-joins between customers, orders, items and products.

No join carries a broadcast hint: customers and products grow with the data,
so the planner picks a broadcast only when statistics (or adaptive execution
at runtime) show a side is small, and a sort-merge join otherwise.  One customer
may place a large share of all orders.  Adaptive execution splits the orders of
such a key in inner and right joins only, so left and full joins are made from
these and the customers without orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_orders(customers: DataFrame, orders: DataFrame, how: str,
                    customer_cols: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Join customers to orders on ``customer_id`` with join type ``how``.

    The join is on an expression, so ``customer_id`` comes from the customer
    side: NULL for orders without a known customer in right and full joins.
    Repeated rows on either side multiply as pairs.
    """
    c, o = customers.alias("c"), orders.alias("o")
    splittable = {"left": "inner", "full": "right"}.get(how, how)
    joined = c.join(o, F.col("c.customer_id") == F.col("o.customer_id"), splittable)
    found = joined.select(*[F.col(f"c.{x}").alias(x) for x in customer_cols],
                          *[F.col(f"o.{x}").alias(x) for x in order_cols])
    if splittable == how:
        return found
    idle = customers.join(orders.select("customer_id").distinct(), "customer_id", "left_anti")
    types = {x: orders.schema[x].dataType for x in order_cols}
    return found.unionAll(idle.select(*customer_cols, *[F.lit(None).cast(types[x]).alias(x) for x in order_cols]))


def order_details(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with product name, quantity, the item's own price and discount."""
    o = orders.select("order_id")
    i = items.select("order_id", "product_id", "quantity", "unit_price", "discount_pct")
    p = products.select("product_id", "product_name")
    return (o.join(i, "order_id").join(p, "product_id")
            .select("order_id", "product_name", "quantity", "unit_price", "discount_pct"))


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of both inputs with duplicates removed (NULL equals NULL), as SQL UNION."""
    return a.unionByName(b).distinct()


def name_totals(orders: DataFrame, customers: DataFrame, fan_out: bool = True,
                key: str = "customer_name", value: str = "sales") -> DataFrame:
    """Total ``value`` per customer name after joining orders to customers by name.

    The customer table has one row per name and address, so with ``fan_out``
    an order is counted once per address of its customer, as the long-standing
    customer report counts it.  ``fan_out=False`` uses a semi join and gives
    true totals.  NULL names never match.
    """
    names = customers.select(key).where(F.col(key).isNotNull())
    if fan_out:
        # Count addresses per name first, so the join multiplies a sum, not rows.
        per_order = orders.groupBy(key).agg(F.sum(value).alias("_total"))
        addresses = names.groupBy(key).agg(F.count(F.lit(1)).alias("_addresses"))
        joined = per_order.join(addresses, key)
        return joined.select(key, (F.col("_total") * F.col("_addresses"))
                             .cast(per_order.schema["_total"].dataType).alias(f"total_{value}"))
    kept = orders.join(names.distinct(), key, "left_semi")
    return kept.groupBy(key).agg(F.sum(value).alias(f"total_{value}"))
