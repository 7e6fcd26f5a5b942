"""Jobs that keep the shop database: tables whose keys and rules hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.loading import Reference, TableRules, load_outcome, load_tables
from shoplens.session import new_run_dir
from shoplens.sources.tables import read_table

SHOP_RULES = (
    TableRules("customers", "customer_id", not_null={"missing_email": "email"}, unique={"email_taken": "email"}),
    TableRules("products", "product_id", checks={"price_not_positive": "unit_price > 0"}),
    TableRules("orders", "order_id", references=[Reference("unknown_customer", "customer_id", "customers")]),
    TableRules("order_items", "item_id", references=[Reference("unknown_order", "order_id", "orders", required=True),
                                                     Reference("unknown_product", "product_id", "products")]),
)

LOAD_SHOP_DATABASE_SQL = """WITH customers AS (
  SELECT customer_id, CASE WHEN email IS NULL THEN 'missing_email'
    WHEN customer_id > min(customer_id) OVER (PARTITION BY email) THEN 'email_taken' END AS refused_for
  FROM (SELECT DISTINCT * FROM shop_customers)),
products AS (SELECT product_id, CASE WHEN unit_price <= 0 THEN 'price_not_positive' END AS refused_for
  FROM (SELECT DISTINCT * FROM shop_products)),
orders AS (SELECT order_id, CASE WHEN customer_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id AND refused_for IS NULL) THEN 'unknown_customer' END AS refused_for
  FROM (SELECT DISTINCT * FROM shop_orders) o),
items AS (SELECT item_id, CASE
    WHEN NOT EXISTS (SELECT 1 FROM orders o WHERE o.order_id = i.order_id AND refused_for IS NULL) THEN 'unknown_order'
    WHEN product_id IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM products p WHERE p.product_id = i.product_id AND refused_for IS NULL) THEN 'unknown_product' END AS refused_for
  FROM (SELECT DISTINCT * FROM shop_order_items) i)
SELECT 'customers' AS table_name, customer_id AS id, refused_for FROM customers
UNION ALL SELECT 'products', * FROM products UNION ALL SELECT 'orders', * FROM orders
UNION ALL SELECT 'order_items', * FROM items"""


def load_shop_database(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Load the shop extracts into tables that enforce their rules; tell for every row whether it was loaded.

    The tables are stored under ``location``, by default a new folder.  Loading
    the same extracts again adds nothing.
    """
    location = location or new_run_dir(spark, "shop_database")
    load_tables(spark, {rules.name: read_table(spark, data_dir, f"shop_{rules.name}") for rules in SHOP_RULES},
                SHOP_RULES, location)
    return load_outcome(spark, SHOP_RULES, location)
