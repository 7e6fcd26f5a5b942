"""Jobs over the flat sales lines (``retail_lines``).

Two views of the lines are used.  *All lines* counts every staging line as
stored, exact repeats included.  *Loaded orders* keeps one row per order id,
its line with the lowest ``row_id``, as the normalized order table does
(see :func:`shoplens.operators.normalize.loaded_orders`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_month_first
from shoplens.operators import aggregates as agg
from shoplens.operators import filters, joins, normalize, ranking, subqueries
from shoplens.plans.sql_parts import LOADED_ORDERS_CTE, MONTH_FIRST_DATE, SLASH_DATE
from shoplens.sources.tables import describe_table, preview, read_table

# Percentiles reported by the sales distribution job.
SALES_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_lines")


def _loaded(spark: SparkSession, data_dir: str, columns=("customer_name", "product_id",
                                                         "sales", "quantity", "profit")) -> DataFrame:
    return normalize.loaded_orders(_lines(spark, data_dir), columns)


# ---------------------------------------------------------------- aggregates

SALES_BY_CATEGORY_SQL = "SELECT category, CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales FROM retail_lines GROUP BY category"


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per product category over all staging lines."""
    return agg.total_by(_lines(spark, data_dir), "category", "sales", "total_sales")


QUANTITY_FREQUENCY_SQL = "SELECT quantity, count(*) AS line_count FROM retail_lines GROUP BY quantity"


def quantity_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of staging lines for each quantity value."""
    return agg.count_by(_lines(spark, data_dir), "quantity", "line_count")


AVG_PROFIT_BY_REGION_SQL = """SELECT region, CAST(sum(profit) AS DOUBLE) / count(profit) AS avg_profit
FROM retail_lines GROUP BY region"""


def avg_profit_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean profit per sales line in each region."""
    return agg.average_by(_lines(spark, data_dir), "region", "profit", "avg_profit")


MONTHLY_SALES_SQL = f"""SELECT CAST(month({SLASH_DATE}) AS INTEGER) AS month,
       CAST(sum(sales) AS DECIMAL(20,2)) AS monthly_sales
FROM retail_lines GROUP BY 1 ORDER BY 1 NULLS FIRST"""


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per month number (years merged), slash dates only, in month order."""
    return agg.sales_by_month(_lines(spark, data_dir), ("/",))


DUPLICATE_ORDER_IDS_SQL = """SELECT order_id, count(*) AS duplicate_count
FROM retail_lines GROUP BY order_id HAVING count(*) > 1"""


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids on two or more staging lines, with their line count."""
    return agg.duplicate_keys(_lines(spark, data_dir), "order_id", "duplicate_count")


SINGLE_ORDER_CUSTOMERS_SQL = f"""WITH {LOADED_ORDERS_CTE}
SELECT customer_name, count(order_id) AS total_orders FROM loaded
GROUP BY customer_name HAVING count(order_id) = 1"""


def single_order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names with exactly one loaded order."""
    return agg.customers_with_n_orders(_loaded(spark, data_dir, ("customer_name",)), 1)


TOTAL_SALES_PROFIT_SQL = """SELECT CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales,
       CAST(sum(profit) AS DECIMAL(20,2)) AS total_profit,
       CASE WHEN sum(sales) <> 0 THEN CAST(sum(profit) AS DOUBLE) / CAST(sum(sales) AS DOUBLE) END AS margin
FROM retail_lines"""


def total_sales_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall sales, profit and margin of all staging lines."""
    return agg.performance(_lines(spark, data_dir))


CATEGORY_REGION_PERFORMANCE_SQL = """SELECT category, region, count(*) AS line_count,
       CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales,
       CAST(sum(profit) AS DECIMAL(20,2)) AS total_profit,
       CASE WHEN sum(sales) <> 0 THEN CAST(sum(profit) AS DOUBLE) / CAST(sum(sales) AS DOUBLE) END AS margin
FROM retail_lines GROUP BY category, region"""


def category_region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, sales, profit and margin per category and region."""
    return agg.performance(_lines(spark, data_dir), ("category", "region"), with_count=True)


SEGMENT_PERFORMANCE_SQL = """SELECT segment, count(*) AS line_count,
       CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales,
       CAST(sum(profit) AS DECIMAL(20,2)) AS total_profit,
       CASE WHEN sum(sales) <> 0 THEN CAST(sum(profit) AS DOUBLE) / CAST(sum(sales) AS DOUBLE) END AS margin
FROM retail_lines GROUP BY segment"""


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, sales, profit and margin per customer segment."""
    return agg.performance(_lines(spark, data_dir), ("segment",), with_count=True)


DISCOUNT_IMPACT_SQL = """SELECT discount, count(*) AS line_count,
       CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales,
       CAST(sum(profit) AS DECIMAL(20,2)) AS total_profit,
       CASE WHEN sum(sales) <> 0 THEN CAST(sum(profit) AS DOUBLE) / CAST(sum(sales) AS DOUBLE) END AS margin,
       CAST(count(*) FILTER (WHERE profit < 0) AS DOUBLE) / count(*) AS loss_share
FROM retail_lines GROUP BY discount"""


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, sales, profit, margin and share of loss lines per discount level."""
    return agg.discount_impact(_lines(spark, data_dir))


SALES_TREND_SQL = f"""SELECT CAST(date_trunc('month', {MONTH_FIRST_DATE}) AS DATE) AS month_start,
       CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales
FROM retail_lines GROUP BY 1"""


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per calendar month of the order date, years kept apart."""
    return agg.sales_trend(_lines(spark, data_dir), ("/", "-"))


def approx_distinct_customers_by_region(spark: SparkSession, data_dir: str,
                                        rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct customer names per region (HyperLogLog++)."""
    return agg.approx_distinct_by(_lines(spark, data_dir), "region", "customer_name", rsd,
                                  "approx_customers")


def approx_sales_quantiles(spark: SparkSession, data_dir: str,
                           probabilities=SALES_PROBABILITIES, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of line sales values over all staging lines."""
    return agg.approx_quantiles(_lines(spark, data_dir), "sales", probabilities, accuracy,
                                "sales_value")


# ------------------------------------------------------------------- filters

FIRST_TEN_LINES_SQL = "SELECT * FROM retail_lines ORDER BY row_id LIMIT 10"


def first_lines(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` staging lines by ``row_id``: the preview checked after a load."""
    return preview(_lines(spark, data_dir), n, ["row_id"])


TECHNOLOGY_LINES_SQL = """SELECT row_id, order_id, customer_name, product_id, category, sub_category,
       region, sales, profit FROM retail_lines WHERE category = 'Technology'"""


def category_lines(spark: SparkSession, data_dir: str, category: str = "Technology") -> DataFrame:
    """All staging lines of one product category."""
    return filters.rows_equal(_lines(spark, data_dir), "category", category).select(
        "row_id", "order_id", "customer_name", "product_id", "category", "sub_category",
        "region", "sales", "profit")


WEST_REGION_LINES_SQL = """SELECT row_id, order_id, customer_name, region, state, city, sales, profit
FROM retail_lines WHERE region = 'West'"""


def region_lines(spark: SparkSession, data_dir: str, region: str = "West") -> DataFrame:
    """All staging lines shipped to one region."""
    return filters.rows_equal(_lines(spark, data_dir), "region", region).select(
        "row_id", "order_id", "customer_name", "region", "state", "city", "sales", "profit")


LARGE_SALES_LINES_SQL = """SELECT row_id, order_id, customer_name, product_id, sales, quantity, profit
FROM retail_lines WHERE sales > 1000"""


def large_sales_lines(spark: SparkSession, data_dir: str, threshold: float = 1000) -> DataFrame:
    """Staging lines with sales strictly above ``threshold``."""
    return filters.rows_above(_lines(spark, data_dir), "sales", threshold).select(
        "row_id", "order_id", "customer_name", "product_id", "sales", "quantity", "profit")


LOSS_LINES_SQL = """SELECT row_id, order_id, product_id, category, sub_category, sales, discount, profit
FROM retail_lines WHERE profit < 0"""


def loss_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging lines that lost money (negative profit)."""
    return filters.loss_lines(_lines(spark, data_dir)).select(
        "row_id", "order_id", "product_id", "category", "sub_category", "sales", "discount", "profit")


TEXT_DATE_RANGE_LINES_SQL = f"""SELECT row_id, order_id, order_date, customer_name, sales, profit
FROM retail_lines WHERE {SLASH_DATE} BETWEEN DATE '2023-06-12' AND DATE '2023-07-17'"""


def text_date_range_lines(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2023, 6, 12),
                          end: dt.date = dt.date(2023, 7, 17)) -> DataFrame:
    """Staging lines whose slash-form text date lies in ``[start, end]``."""
    return filters.lines_between(_lines(spark, data_dir), start, end, ("/",)).select(
        "row_id", "order_id", "order_date", "customer_name", "sales", "profit")


MISSING_MEASURE_LINES_SQL = """SELECT row_id, order_id, product_id, sales, quantity, profit
FROM retail_lines WHERE sales IS NULL OR profit IS NULL"""


def missing_measure_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging lines missing their sales or profit value."""
    return filters.rows_missing(_lines(spark, data_dir), ["sales", "profit"]).select(
        "row_id", "order_id", "product_id", "sales", "quantity", "profit")


# ------------------------------------------------------------- normalization

_TEXT_COLUMNS = ("order_id", "customer_name", "segment", "country", "city", "state",
                 "postal_code", "region", "product_id", "product_name", "category", "sub_category")


_WHITE_SPACE = " \t\n\r\f\v\u00a0"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Trim text (empty becomes NULL), type the order date, label bad rows.

    ``bad_date`` is true when the order date is unreadable (month first, ``/``
    or ``-``, a real day); ``missing_measure`` when sales or profit is NULL.
    """
    def clean(c: str):
        return F.nullif(F.trim(F.col(c), F.lit(_WHITE_SPACE)), F.lit("")).alias(c)

    date = parse_month_first("order_date", ("/", "-"))
    return lines.select(
        "row_id", clean("order_id"), date.alias("order_date"),
        *[clean(c) for c in _TEXT_COLUMNS[1:]],
        "sales", "quantity", "discount", "profit",
        date.isNull().alias("bad_date"),
        (F.col("sales").isNull() | F.col("profit").isNull()).alias("missing_measure"))


def _clean_text(c: str) -> str:
    return f"nullif(trim({c}), '') AS {c}"


CLEAN_STAGING_SQL = f"""SELECT row_id, {_clean_text('order_id')}, {MONTH_FIRST_DATE} AS order_date,
       {', '.join(_clean_text(c) for c in _TEXT_COLUMNS[1:])},
       sales, quantity, discount, profit,
       ({MONTH_FIRST_DATE}) IS NULL AS bad_date,
       (sales IS NULL OR profit IS NULL) AS missing_measure
FROM retail_lines"""


def clean_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed, typed staging lines with bad-date and missing-measure labels."""
    return clean_lines(_lines(spark, data_dir))


CUSTOMER_RECORDS_SQL = """SELECT DISTINCT customer_name, segment, country, city, state, postal_code
FROM retail_lines"""


def customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer table: distinct name and address combinations with generated ids."""
    return normalize.extract_customers(_lines(spark, data_dir))


PRODUCT_RECORDS_SQL = """SELECT product_id, product_name, category, sub_category FROM retail_lines
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_id) = 1"""


def product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product table keyed by product id, described by its first line."""
    return normalize.extract_products(_lines(spark, data_dir))


CONFLICTING_DESCRIPTIONS_SQL = """WITH described AS (
  SELECT product_id, product_name, category, sub_category, count(*) AS line_count, min(row_id) AS first_row
  FROM retail_lines GROUP BY ALL)
SELECT product_id, product_name, category, sub_category, line_count,
       first_row = min(first_row) OVER (PARTITION BY product_id) AS kept
FROM described QUALIFY count(*) OVER (PARTITION BY product_id) > 1"""


def conflicting_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every description of the products that have more than one, and which one the product table keeps."""
    described = _lines(spark, data_dir).groupBy("product_id", "product_name", "category", "sub_category").agg(
        F.count("*").alias("line_count"), F.min("row_id").alias("first_row"))
    products = described.groupBy("product_id").agg(
        F.count("*").alias("descriptions"), F.min("first_row").alias("kept_row")).where("descriptions > 1")
    return described.join(products, "product_id").select(
        "product_id", "product_name", "category", "sub_category", "line_count",
        (F.col("first_row") == F.col("kept_row")).alias("kept"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """WITH held AS (SELECT DISTINCT order_id, product_id FROM retail_lines),
orders AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS order_count,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held)
         / (any_value(a.orders) * any_value(b.orders)) AS lift
FROM held x JOIN held y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN orders a ON a.product_id = x.product_id JOIN orders b ON b.product_id = y.product_id GROUP BY 1, 2"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the same order, and how much more often than chance they meet there.

    An order holds a few lines, so its pairs are few.
    """
    held = _lines(spark, data_dir).select("order_id", "product_id").distinct()
    orders = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    n_orders = held.select("order_id").distinct().count()
    pairs = (held.withColumnRenamed("product_id", "product_a").join(
        held.withColumnRenamed("product_id", "product_b"), "order_id").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count("*").alias("order_count")))
    return (pairs.join(orders.toDF("product_a", "a"), "product_a").join(orders.toDF("product_b", "b"), "product_b")
            .select("product_a", "product_b", "order_count",
                    (F.col("order_count").cast("double") * n_orders / (F.col("a") * F.col("b"))).alias("lift")))


def staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's position, name, type and nullability in the stored staging table."""
    return describe_table(_lines(spark, data_dir))


# ------------------------------------------------- loaded orders and subqueries

SALES_MODEL_ORDERS_SQL = f"""WITH {LOADED_ORDERS_CTE}
SELECT order_id, {MONTH_FIRST_DATE} AS order_date, customer_name, product_id, sales, quantity, profit
FROM loaded"""

CUSTOMER_TOTALS_SQL = f"""WITH {LOADED_ORDERS_CTE}
SELECT customer_name, CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales FROM loaded GROUP BY customer_name"""


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per customer name over the loaded orders."""
    return agg.total_by(_loaded(spark, data_dir, ("customer_name", "sales")),
                        "customer_name", "sales", "total_sales")


ABOVE_AVERAGE_ORDERS_SQL = f"""WITH {LOADED_ORDERS_CTE}
SELECT order_id, customer_name, product_id, sales, quantity, profit FROM loaded
WHERE sales * (SELECT count(sales) FROM loaded) > (SELECT sum(sales) FROM loaded)"""


def above_average_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded orders whose sales exceed the exact mean sales of all loaded orders."""
    return subqueries.above_average(_loaded(spark, data_dir), "sales")


ABOVE_AVERAGE_CUSTOMERS_SQL = f"""WITH {LOADED_ORDERS_CTE},
totals AS (SELECT customer_name, sum(sales) AS total_sales FROM loaded GROUP BY customer_name)
SELECT customer_name, CAST(total_sales AS DECIMAL(20,2)) AS total_sales FROM totals
WHERE total_sales * (SELECT count(total_sales) FROM totals) > (SELECT sum(total_sales) FROM totals)"""


def above_average_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose total sales exceed the mean of all customers' totals."""
    return subqueries.above_average(customer_totals(spark, data_dir), "total_sales")


LARGEST_ORDERS_PER_CUSTOMER_SQL = f"""WITH {LOADED_ORDERS_CTE}
SELECT order_id, customer_name, sales FROM loaded o
WHERE sales = (SELECT max(sales) FROM loaded i WHERE i.customer_name = o.customer_name)"""


def largest_orders_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's largest loaded orders, via a correlated scalar subquery."""
    orders = _loaded(spark, data_dir, ("customer_name", "sales"))
    return subqueries.group_max_rows(orders, "customer_name", "sales").select(
        "order_id", "customer_name", "sales")


def largest_orders_tuple_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rows via ``(customer_name, sales) IN (per-customer maxima)``."""
    orders = _loaded(spark, data_dir, ("customer_name", "sales"))
    maxima = subqueries.group_maxima(orders, "customer_name", "sales")
    return subqueries.rows_in(orders, maxima, ["customer_name", "sales"]).select(
        "order_id", "customer_name", "sales")


NAME_JOIN_RANK_SQL = f"""WITH {LOADED_ORDERS_CTE},
customers AS (SELECT DISTINCT customer_name, segment, country, city, state, postal_code FROM retail_lines),
totals AS (SELECT o.customer_name, sum(o.sales) AS total_sales FROM loaded o
           JOIN customers c ON o.customer_name = c.customer_name GROUP BY o.customer_name)
SELECT customer_name, CAST(total_sales AS DECIMAL(20,2)) AS total_sales,
       rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS sales_rank FROM totals"""


def name_join_rank(spark: SparkSession, data_dir: str, fan_out: bool = True) -> DataFrame:
    """Loaded-order sales per name joined to the customer table by name, ranked.

    With ``fan_out`` (the default, matching the long-standing customer report) a total is multiplied
    by the number of addresses of the name; see :func:`joins.name_totals`.
    """
    lines = _lines(spark, data_dir)
    orders = normalize.loaded_orders(lines, ("customer_name", "sales"))
    customers = lines.select(*normalize.CUSTOMER_COLUMNS).distinct()  # ids are not needed here
    totals = joins.name_totals(orders, customers, fan_out)
    return ranking.rank_rows(totals, "total_sales", "rank", ["customer_name"], out="sales_rank")


# -------------------------------------------------------------------- ranking

ROW_NUMBER_BY_SALES_SQL = f"""WITH {LOADED_ORDERS_CTE}
SELECT order_id, customer_name, sales,
       row_number() OVER (ORDER BY sales DESC NULLS LAST, order_id) AS row_num FROM loaded"""


def row_number_by_sales(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Number all loaded orders by sales, highest first, ties by order id."""
    orders = _loaded(spark, data_dir, ("customer_name", "sales"))
    return ranking.rank_rows(orders, "sales", "row_number", ["order_id"], out="row_num",
                             partitions=partitions).select("order_id", "customer_name", "sales", "row_num")


RANK_BY_SALES_SQL = f"""WITH {LOADED_ORDERS_CTE}
SELECT order_id, customer_name, sales,
       rank() OVER (ORDER BY sales DESC NULLS LAST) AS sales_rank FROM loaded"""


def rank_by_sales(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Rank all loaded orders by sales; ties share a rank and leave gaps."""
    orders = _loaded(spark, data_dir, ("customer_name", "sales"))
    return ranking.rank_rows(orders, "sales", "rank", ["order_id"], out="sales_rank",
                             partitions=partitions).select("order_id", "customer_name", "sales", "sales_rank")


DENSE_RANK_BY_SALES_SQL = f"""WITH {LOADED_ORDERS_CTE}
SELECT order_id, customer_name, sales,
       dense_rank() OVER (ORDER BY sales DESC NULLS LAST) AS sales_dense_rank FROM loaded"""


def dense_rank_by_sales(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Rank all loaded orders by sales; ties share a rank, no rank skipped."""
    orders = _loaded(spark, data_dir, ("customer_name", "sales"))
    return ranking.rank_rows(orders, "sales", "dense_rank", out="sales_dense_rank",
                             partitions=partitions).select(
        "order_id", "customer_name", "sales", "sales_dense_rank")


RANKED_CUSTOMERS_SQL = f"""WITH {LOADED_ORDERS_CTE},
totals AS (SELECT customer_name, sum(sales) AS total_sales FROM loaded GROUP BY customer_name)
SELECT customer_name, CAST(total_sales AS DECIMAL(20,2)) AS total_sales,
       rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS sales_rank FROM totals"""


def ranked_customers(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Customers ranked by total sales of their loaded orders."""
    return ranking.rank_rows(customer_totals(spark, data_dir), "total_sales", "rank",
                             ["customer_name"], out="sales_rank", partitions=partitions)


TOP_ORDER_PER_CUSTOMER_SQL = f"""WITH {LOADED_ORDERS_CTE}
SELECT order_id, customer_name, sales, rn FROM (
  SELECT order_id, customer_name, sales,
         row_number() OVER (PARTITION BY customer_name ORDER BY sales DESC NULLS LAST, order_id) AS rn
  FROM loaded) WHERE rn = 1"""


def top_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one largest loaded order per customer name (ties by order id)."""
    orders = _loaded(spark, data_dir, ("customer_name", "sales"))
    return ranking.top_per_group(orders, "customer_name", "sales", 1, "row_number",
                                 ["order_id"], out="rn").select("order_id", "customer_name", "sales", "rn")


TOP_THREE_ORDERS_PER_CUSTOMER_SQL = f"""WITH {LOADED_ORDERS_CTE}
SELECT order_id, customer_name, sales, rnk FROM (
  SELECT order_id, customer_name, sales,
         rank() OVER (PARTITION BY customer_name ORDER BY sales DESC NULLS LAST) AS rnk
  FROM loaded) WHERE rnk <= 3"""


def top_orders_per_customer(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each customer's loaded orders ranked ``n`` or better (ties may add rows)."""
    orders = _loaded(spark, data_dir, ("customer_name", "sales"))
    return ranking.top_per_group(orders, "customer_name", "sales", n, "rank", out="rnk").select(
        "order_id", "customer_name", "sales", "rnk")


# ------------------------------------------------------------- leaderboards

PRODUCTS_BY_SALES_SQL = """SELECT product_name, CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales
FROM retail_lines GROUP BY product_name ORDER BY total_sales DESC NULLS LAST"""


def products_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product name by total sales over all lines, highest first."""
    return ranking.leaderboard(_lines(spark, data_dir), "product_name", "sales", "total_sales")


CATEGORIES_BY_PROFIT_SQL = """SELECT category, CAST(sum(profit) AS DECIMAL(20,2)) AS total_profit
FROM retail_lines GROUP BY category ORDER BY total_profit DESC NULLS LAST"""


def categories_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category by total profit over all lines, highest first."""
    return ranking.leaderboard(_lines(spark, data_dir), "category", "profit", "total_profit")


TOP_CUSTOMERS_BY_LINES_SQL = """SELECT customer_name, CAST(sum(sales) AS DECIMAL(20,2)) AS total_purchase
FROM retail_lines GROUP BY customer_name
ORDER BY total_purchase DESC NULLS LAST, customer_name ASC NULLS FIRST LIMIT 10"""


def top_customers_by_lines(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customer names with the highest total sales over all lines."""
    return ranking.leaderboard(_lines(spark, data_dir), "customer_name", "sales", "total_purchase", k)


TOP_CUSTOMERS_SQL = f"""WITH {LOADED_ORDERS_CTE}
SELECT customer_name, CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales FROM loaded GROUP BY customer_name
ORDER BY total_sales DESC NULLS LAST, customer_name ASC NULLS FIRST LIMIT 10"""


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customer names with the highest total sales over the loaded orders."""
    orders = _loaded(spark, data_dir, ("customer_name", "sales"))
    return ranking.leaderboard(orders, "customer_name", "sales", "total_sales", k)


BOTTOM_CUSTOMERS_SQL = f"""WITH {LOADED_ORDERS_CTE}
SELECT customer_name, CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales FROM loaded GROUP BY customer_name
ORDER BY total_sales ASC NULLS FIRST, customer_name ASC NULLS FIRST LIMIT 10"""


def bottom_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customer names with the lowest total sales over the loaded orders."""
    orders = _loaded(spark, data_dir, ("customer_name", "sales"))
    return ranking.leaderboard(orders, "customer_name", "sales", "total_sales", k, ascending=True)


BEST_SUBCATEGORY_SQL = """SELECT sub_category, CAST(sum(profit) AS DECIMAL(20,2)) AS total_profit
FROM retail_lines GROUP BY sub_category
ORDER BY total_profit DESC NULLS LAST, sub_category ASC NULLS FIRST LIMIT 1"""


def best_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single most profitable product sub-category over all lines."""
    return ranking.leaderboard(_lines(spark, data_dir), "sub_category", "profit", "total_profit", 1)
