"""Jobs over the shop tables: customers, products, orders and order items."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import month_start, today
from shoplens.functions.tiers import price_tier
from shoplens.operators import aggregates as agg
from shoplens.operators import constraints, filters, joins
from shoplens.session import new_run_dir
from shoplens.sources.tables import insert_rows, read_table, table_counts


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- aggregates

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in (
        "retail_lines", "export_lines", "shop_customers", "shop_products", "shop_orders",
        "shop_order_items", "pending_orders", "pending_order_items"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every table of the data set."""
    return table_counts(spark, data_dir)


PRODUCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM shop_products"


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product categories of the catalog."""
    return agg.distinct_values(_t(spark, data_dir, "shop_products"), "category")


DELIVERED_REVENUE_SQL = """SELECT CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM shop_orders WHERE status = 'Delivered'"""


def delivered_revenue(spark: SparkSession, data_dir: str, status: str = "Delivered") -> DataFrame:
    """Total order amount over orders with one status (exact match)."""
    return agg.revenue(_t(spark, data_dir, "shop_orders"), status)


AVG_PRICE_BY_CATEGORY_SQL = """SELECT category, CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS average_price
FROM shop_products GROUP BY category"""


def avg_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean catalog unit price per category."""
    return agg.average_by(_t(spark, data_dir, "shop_products"), "category", "unit_price", "average_price")


STATUS_SUMMARY_SQL = """SELECT status, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM shop_orders GROUP BY status ORDER BY total_revenue DESC NULLS LAST"""


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and revenue per status, largest revenue first."""
    return agg.status_summary(_t(spark, data_dir, "shop_orders"))


PRICE_EXTREMES_SQL = """SELECT category, max(unit_price) AS max_price, min(unit_price) AS min_price
FROM shop_products GROUP BY category"""


def price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest unit price per category."""
    return agg.extremes_by(_t(spark, data_dir, "shop_products"), "category", "unit_price",
                           "max_price", "min_price")


CATEGORIES_ABOVE_AVG_PRICE_SQL = """SELECT category, CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS average_price
FROM shop_products GROUP BY category HAVING CAST(sum(unit_price) AS DOUBLE) / count(unit_price) > 2000"""


def categories_above_avg_price(spark: SparkSession, data_dir: str, threshold: float = 2000) -> DataFrame:
    """Categories whose mean unit price is strictly above ``threshold``."""
    return agg.average_by(_t(spark, data_dir, "shop_products"), "category", "unit_price",
                          "average_price", above=threshold)


DELIVERED_SPLIT_SQL = """SELECT CAST(sum(CASE WHEN status = 'Delivered' THEN 1 ELSE 0 END) AS BIGINT) AS delivered_orders,
       CAST(sum(CASE WHEN status <> 'Delivered' THEN 1 ELSE 0 END) AS BIGINT) AS not_delivered_orders
FROM shop_orders"""


def delivered_split(spark: SparkSession, data_dir: str, status: str = "Delivered") -> DataFrame:
    """Delivered and not-delivered order counts in one row."""
    return agg.status_split(_t(spark, data_dir, "shop_orders"), status)


# ------------------------------------------------------------------- filters

ALL_CUSTOMERS_SQL = "SELECT * FROM shop_customers"


def all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer row with every column, as stored."""
    return _t(spark, data_dir, "shop_customers")


CUSTOMER_DIRECTORY_SQL = "SELECT first_name, last_name, city FROM shop_customers"


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first name, last name and city."""
    return _t(spark, data_dir, "shop_customers").select("first_name", "last_name", "city")


DELIVERED_ORDERS_SQL = "SELECT * FROM shop_orders WHERE status = 'Delivered'"


def orders_with_status(spark: SparkSession, data_dir: str, status: str = "Delivered") -> DataFrame:
    """All orders whose status equals ``status`` exactly."""
    return filters.rows_equal(_t(spark, data_dir, "shop_orders"), "status", status)


ELECTRONICS_ABOVE_2000_SQL = """SELECT * FROM shop_products WHERE category = 'Electronics' AND unit_price > 2000"""


def category_products_above(spark: SparkSession, data_dir: str, category: str = "Electronics",
                            price: float = 2000) -> DataFrame:
    """Products of one category priced above ``price``."""
    return filters.products_above(_t(spark, data_dir, "shop_products"), category, price)


STATE_JOINERS_2024_SQL = """SELECT * FROM shop_customers
WHERE join_date >= DATE '2024-01-01' AND join_date < DATE '2025-01-01' AND state = 'Maharel'"""


def state_joiners(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2024, 1, 1),
                  end: dt.date = dt.date(2025, 1, 1), state: str = "Maharel") -> DataFrame:
    """Customers of one state who joined in ``[start, end)``."""
    return filters.customers_joined(_t(spark, data_dir, "shop_customers"), start, end, state)


ORDERS_IN_WINDOW_NOT_CANCELLED_SQL = """SELECT * FROM shop_orders
WHERE order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25' AND status <> 'Cancelled'"""


def orders_in_window_excluding(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2024, 8, 10),
                               end: dt.date = dt.date(2024, 8, 25), status: str = "Cancelled") -> DataFrame:
    """Orders dated in ``[start, end]`` whose status is not ``status``."""
    return filters.orders_between(_t(spark, data_dir, "shop_orders"), start, end, status)


CUSTOMERS_JOINED_2024_SQL = """SELECT * FROM shop_customers
WHERE join_date >= DATE '2024-01-01' AND join_date < DATE '2025-01-01'"""


def customers_joined_in_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Customers who joined in one calendar year, as a range on the stored date."""
    return filters.in_year(_t(spark, data_dir, "shop_customers"), "join_date", year)


def customers_by_join_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Customers who joined in one calendar year, filtered on the year of the date.

    The filter isn't pushed down to the scan, unlike that of :func:`customers_joined_in_year`.
    """
    return _t(spark, data_dir, "shop_customers").where(F.year("join_date") == year)


ORDERS_WITH_PENDING_SQL = """SELECT order_id, customer_id, order_date, status, total_amount FROM shop_orders
UNION ALL SELECT order_id, customer_id, DATE '2025-04-01', 'Pending', total_amount FROM pending_orders"""


def orders_with_pending(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2025, 4, 1)) -> DataFrame:
    """Append the pending orders to a stored copy of the order table, dated ``day``."""
    path = f"{new_run_dir(spark, 'order_insert')}/orders"
    stored = _t(spark, data_dir, "shop_orders")
    stored.write.parquet(path)
    new = _t(spark, data_dir, "pending_orders").select(
        "order_id", "customer_id", "total_amount", today(day).alias("order_date"), F.lit("Pending").alias("status"))
    insert_rows(stored.limit(0), new).write.mode("append").parquet(path)
    return spark.read.parquet(path)


CUSTOMER_RETENTION_SQL = """WITH orders AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM shop_orders WHERE customer_id IS NOT NULL
), cohorts AS (SELECT customer_id, min(month) AS cohort FROM orders GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS size FROM cohorts GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       count(*) AS active_customers, any_value(size) AS cohort_size, count(*) / any_value(size) AS retention
FROM orders JOIN cohorts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, month"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in later months."""
    months = (_t(spark, data_dir, "shop_orders").where("customer_id is not null")
              .select("customer_id", month_start("order_date").alias("month")).distinct())
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = (months.join(cohorts, "customer_id")
              .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
              .groupBy("cohort_month", "months_since").agg(F.count("*").alias("active_customers")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


DELIVERED_SALES_BY_MONTH_SQL = """WITH orders AS (SELECT DISTINCT * FROM shop_orders WHERE status = 'Delivered'),
items AS (SELECT DISTINCT * FROM shop_order_items)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month_start, p.category,
       count(DISTINCT o.order_id) AS order_count, CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS units,
       CAST(round(CAST(coalesce(sum(i.quantity * i.unit_price * (100 - i.discount_pct)), 0) AS DECIMAL(30, 2))
                  * CAST(0.01 AS DECIMAL(3, 2)), 2) AS DECIMAL(20, 2)) AS revenue
FROM items i JOIN orders o USING (order_id) LEFT JOIN shop_products p USING (product_id) GROUP BY 1, 2"""


def delivered_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue after discount of delivered orders per month and product category."""
    orders = (_t(spark, data_dir, "shop_orders").where("status = 'Delivered'").distinct()
              .select("order_id", month_start("order_date").alias("month_start")))
    items = _t(spark, data_dir, "shop_order_items").distinct()
    products = _t(spark, data_dir, "shop_products").select("product_id", "category")
    cents = F.col("quantity") * F.col("unit_price") * (100 - F.col("discount_pct"))
    return (items.join(orders, "order_id").join(products, "product_id", "left").groupBy("month_start", "category")
            .agg(F.countDistinct("order_id").alias("order_count"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
                 F.round(F.coalesce(F.sum(cents), F.lit(0)) / 100, 2).cast("decimal(20,2)").alias("revenue")))


PRODUCT_PRICE_TIERS_SQL = """SELECT product_id, product_name, unit_price,
       CASE WHEN unit_price < 1000 THEN 'Budget' WHEN unit_price <= 3000 THEN 'Mid-Range'
            WHEN unit_price > 3000 THEN 'Premium' END AS price_tier
FROM shop_products"""


def product_price_tiers(spark: SparkSession, data_dir: str, low: float = 1000,
                        high: float = 3000) -> DataFrame:
    """Each product labelled Budget, Mid-Range or Premium by unit price."""
    products = _t(spark, data_dir, "shop_products")
    return products.select("product_id", "product_name", "unit_price",
                           price_tier("unit_price", low, high).alias("price_tier"))


# --------------------------------------------------------------------- joins

ORDERS_WITH_CUSTOMER_SQL = """SELECT o.order_id, o.order_date, c.first_name, c.last_name, o.total_amount
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id"""


def orders_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with the name of the customer who placed them (inner join)."""
    return joins.customer_orders(_t(spark, data_dir, "shop_customers"), _t(spark, data_dir, "shop_orders"),
                                 "inner", ["first_name", "last_name"],
                                 ["order_id", "order_date", "total_amount"]).select(
        "order_id", "order_date", "first_name", "last_name", "total_amount")


CUSTOMERS_WITH_ORDERS_SQL = """SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.order_date,
       o.status, o.total_amount
FROM shop_customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id"""


def customers_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with each of their orders; NULL order columns when none."""
    return joins.customer_orders(_t(spark, data_dir, "shop_customers"), _t(spark, data_dir, "shop_orders"),
                                 "left", ["customer_id", "first_name", "last_name"],
                                 ["order_id", "order_date", "status", "total_amount"])


ORDERS_WITH_OPTIONAL_CUSTOMER_SQL = """SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.status
FROM shop_customers c RIGHT JOIN shop_orders o ON c.customer_id = o.customer_id"""


def orders_with_optional_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its customer's name; NULL customer columns when unknown."""
    return joins.customer_orders(_t(spark, data_dir, "shop_customers"), _t(spark, data_dir, "shop_orders"),
                                 "right", ["customer_id", "first_name", "last_name"], ["order_id", "status"])


CUSTOMERS_AND_ORDERS_SQL = """SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.status
FROM shop_customers c FULL JOIN shop_orders o ON c.customer_id = o.customer_id"""


def customers_and_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customers and all orders, matched where possible (full outer join)."""
    return joins.customer_orders(_t(spark, data_dir, "shop_customers"), _t(spark, data_dir, "shop_orders"),
                                 "full", ["customer_id", "first_name", "last_name"], ["order_id", "status"])


ORDER_LINE_DETAILS_SQL = """SELECT o.order_id, p.product_name, i.quantity, i.unit_price, i.discount_pct
FROM shop_orders o JOIN shop_order_items i ON o.order_id = i.order_id
JOIN shop_products p ON i.product_id = p.product_id"""


def order_line_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with product name, quantity, price charged and discount."""
    return joins.order_details(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "shop_order_items"),
                               _t(spark, data_dir, "shop_products"))


CUSTOMER_ORDER_UNION_SQL = """SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.status
FROM shop_customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
UNION
SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.status
FROM shop_customers c RIGHT JOIN shop_orders o ON c.customer_id = o.customer_id"""


def customer_order_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full customer-order report as a left and a right join united without duplicates."""
    customers, orders = _t(spark, data_dir, "shop_customers"), _t(spark, data_dir, "shop_orders")
    cols = (["customer_id", "first_name", "last_name"], ["order_id", "status"])
    left = joins.customer_orders(customers, orders, "left", *cols)
    right = joins.customer_orders(customers, orders, "right", *cols)
    return joins.union_distinct(left, right)


# ----------------------------------------------------------------- integrity

ORDER_TOTAL_MISMATCHES_SQL = """WITH items AS (SELECT DISTINCT * FROM shop_order_items),
orders AS (SELECT DISTINCT order_id, total_amount FROM shop_orders),
sums AS (SELECT order_id, sum(quantity * unit_price * (100 - discount_pct)) AS amount_x100
         FROM items GROUP BY order_id)
SELECT o.order_id, o.total_amount,
       CAST(round(coalesce(s.amount_x100, 0) * 0.01, 2) AS DECIMAL(20,2)) AS items_total
FROM orders o LEFT JOIN sums s ON o.order_id = s.order_id
WHERE o.total_amount IS DISTINCT FROM CAST(round(coalesce(s.amount_x100, 0) * 0.01, 2) AS DECIMAL(20,2))"""


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stored total differs from the sum of their item lines after discount.

    Each item line is worth ``quantity * unit_price * (100 - discount_pct) / 100``;
    lines with no quantity count nothing and an order without items totals 0.
    Repeated copies of an order or item row count once.  A NULL stored total
    always differs.  Sums are exact decimals, rounded to cents at the end.
    """
    orders = _t(spark, data_dir, "shop_orders").select("order_id", "total_amount").distinct()
    items = _t(spark, data_dir, "shop_order_items").distinct()
    line_x100 = F.col("quantity") * F.col("unit_price") * (F.lit(100) - F.col("discount_pct"))
    sums = items.groupBy("order_id").agg(F.sum(line_x100).alias("_x100"))
    items_total = F.round(F.coalesce(F.col("_x100"), F.lit(0)) * F.lit(0.01).cast("decimal(3,2)"), 2) \
        .cast("decimal(20,2)")
    joined = orders.join(sums, "order_id", "left").select("order_id", "total_amount",
                                                           items_total.alias("items_total"))
    return joined.where(~F.col("total_amount").eqNullSafe(F.col("items_total")))


DUPLICATE_OR_NULL_ORDER_IDS_SQL = """SELECT order_id, CASE WHEN order_id IS NULL THEN 'null' ELSE 'duplicate' END AS violation,
       count(*) AS row_count
FROM shop_orders GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1"""


def order_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids that are NULL or on more than one order row."""
    return constraints.check_primary_key(_t(spark, data_dir, "shop_orders"), "order_id")


CUSTOMERS_WITHOUT_EMAIL_SQL = "SELECT customer_id, first_name, last_name, email FROM shop_customers WHERE email IS NULL"


def customers_without_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with no email address."""
    return constraints.check_not_null(_t(spark, data_dir, "shop_customers"), ["email"]).select(
        "customer_id", "first_name", "last_name", "email")


SHARED_EMAILS_SQL = """SELECT email, count(DISTINCT customer_id) AS customer_count FROM shop_customers
WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT customer_id) > 1"""


def shared_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email addresses held by more than one customer."""
    return constraints.check_unique(_t(spark, data_dir, "shop_customers"), "email", "customer_id",
                                    "customer_count")


NON_POSITIVE_PRICES_SQL = "SELECT product_id, product_name, unit_price FROM shop_products WHERE NOT (unit_price > 0)"


def non_positive_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose unit price breaks the rule ``unit_price > 0``."""
    products = _t(spark, data_dir, "shop_products")
    return constraints.check_predicate(products, F.col("unit_price") > 0).select(
        "product_id", "product_name", "unit_price")


DANGLING_REFERENCES_SQL = """SELECT DISTINCT 'order_customer' AS relation, order_id AS child_id, customer_id AS parent_key
FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers)
UNION
SELECT DISTINCT 'item_order', item_id, order_id FROM shop_order_items
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION
SELECT DISTINCT 'item_product', item_id, product_id FROM shop_order_items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products)"""


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with an unknown customer and items with an unknown order or product."""
    customers, products = _t(spark, data_dir, "shop_customers"), _t(spark, data_dir, "shop_products")
    orders, items = _t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "shop_order_items")

    def rel(name: str, df: DataFrame, child: str, ref: str) -> DataFrame:
        return df.select(F.lit(name).alias("relation"), F.col(child).alias("child_id"),
                         F.col(ref).alias("parent_key"))

    parts = [
        rel("order_customer", constraints.check_foreign_key(orders, "customer_id", customers, "customer_id"),
            "order_id", "customer_id"),
        rel("item_order", constraints.check_foreign_key(items, "order_id", orders, "order_id"),
            "item_id", "order_id"),
        rel("item_product", constraints.check_foreign_key(items, "product_id", products, "product_id"),
            "item_id", "product_id"),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


SHOP_INTEGRITY_AUDIT_SQL = """WITH shared AS (
  SELECT email FROM shop_customers WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT customer_id) > 1)
SELECT 'customers' AS table_name, 'primary_key' AS rule, customer_id AS id FROM shop_customers GROUP BY customer_id HAVING count(*) > 1
UNION SELECT 'products', 'primary_key', product_id FROM shop_products GROUP BY product_id HAVING count(*) > 1
UNION SELECT 'orders', 'primary_key', order_id FROM shop_orders GROUP BY order_id HAVING count(*) > 1
UNION SELECT 'order_items', 'primary_key', item_id FROM shop_order_items GROUP BY item_id HAVING count(*) > 1
UNION SELECT 'customers', 'not_null_email', customer_id FROM shop_customers WHERE email IS NULL
UNION SELECT 'customers', 'unique_email', customer_id FROM shop_customers WHERE email IN (SELECT email FROM shared)
UNION SELECT 'products', 'price_positive', product_id FROM shop_products WHERE unit_price <= 0
UNION SELECT 'orders', 'order_customer', order_id FROM shop_orders o
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION SELECT 'order_items', 'item_order', item_id FROM shop_order_items i
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION SELECT 'order_items', 'item_product', item_id FROM shop_order_items i
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id)"""


def shop_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key and rule violation of the shop tables as (table_name, rule, id)."""
    return constraints.shop_violations(_t(spark, data_dir, "shop_customers"),
                                       _t(spark, data_dir, "shop_products"),
                                       _t(spark, data_dir, "shop_orders"),
                                       _t(spark, data_dir, "shop_order_items"))
