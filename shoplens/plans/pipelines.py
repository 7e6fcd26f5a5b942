"""Jobs that store tables: loads, model builds, order batches and layouts.

Each job writes into a fresh folder under the session's shared folder (see
:func:`shoplens.session.new_run_dir`), never over its own input, and returns
the stored result read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.dates import parse_month_first
from shoplens.operators import layout, normalize
from shoplens.operators.orders import adjust_stock, apply_batches
from shoplens.session import materialize, new_run_dir, path_exists
from shoplens.sources import landing
from shoplens.sources.files import copy_dataset
from shoplens.sources.headers import header_report, rows_by_header
from shoplens.sources.tables import read_table, save_table, table_path


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ------------------------------------------------------------ landing ingest

def ingest_landing_files(spark: SparkSession, data_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Load the CSV landing lines into a staging table and return its accepted rows.

    Bad files and lines go to the staging quarantine with a reason.  Files
    already loaded into ``staging_dir`` are skipped, so a rerun adds nothing.
    """
    staging_dir = staging_dir or new_run_dir(spark, "staging")
    landing.ingest(_t(spark, data_dir, "export_lines"), staging_dir)
    staged = landing.read_staging(spark, staging_dir)
    landing.load_report(staged)  # verifies columns and types; counts and previews the load
    return staged


# --------------------------------------------------------------- sales model

def write_sales_model(model: dict[str, DataFrame], location: str, database: str = "sales") -> dict[str, str]:
    """Store the model tables in ``database`` (created if absent) under ``location``."""
    return {name: save_table(df, database, name, location) for name, df in model.items()}


def build_sales_model(spark: SparkSession, data_dir: str, location: str | None = None,
                      previous_orders: DataFrame | None = None) -> DataFrame:
    """Normalize the staging lines into products, customers and orders; return the orders.

    Orders keep the first line (lowest ``row_id``) of each order id.
    """
    location = location or new_run_dir(spark, "sales_model")
    model = normalize.build_sales_model(_t(spark, data_dir, "retail_lines"), previous_orders)
    names = write_sales_model(model, location)
    return spark.table(names["orders"])


def customer_table(spark: SparkSession, data_dir: str, database: str = "sales") -> DataFrame:
    """Write the customer table (distinct names and addresses with ids) and return it."""
    location = new_run_dir(spark, "customers")
    name = save_table(normalize.extract_customers(_t(spark, data_dir, "retail_lines")), database,
                      "customers", location)
    return spark.table(name)


def product_table(spark: SparkSession, data_dir: str, database: str = "sales") -> DataFrame:
    """Write the product table and the report of ids with conflicting descriptions; return the table."""
    lines = _t(spark, data_dir, "retail_lines")
    location = new_run_dir(spark, "products")
    save_table(normalize.product_conflicts(lines), database, "product_conflicts", location)
    return spark.table(save_table(normalize.extract_products(lines), database, "products", location))


MERGE_COLUMNS = normalize.ORDER_COLUMNS


def merge_landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders plus, for each new order id in the landing files, its first new line.

    The stored order table (built from the staging lines) is written once;
    the merge then appends only the landed orders whose id it lacks, so the
    stored orders win and a repeated merge appends nothing.
    """
    run = new_run_dir(spark, "merge")
    orders_path = f"{run}/orders"
    normalize.build_sales_model(_t(spark, data_dir, "retail_lines"))["orders"].write.parquet(orders_path)
    staging = ingest_landing_files(spark, data_dir, f"{run}/staging")
    merge_orders(spark, staging, orders_path)
    return spark.read.parquet(orders_path)


def new_orders(spark: SparkSession, staged_lines: DataFrame, orders_path: str) -> DataFrame:
    """The first staged line of each order id that the order table at ``orders_path`` lacks, dated month first."""
    landed = staged_lines.withColumn("order_date", parse_month_first("order_date"))
    fresh = normalize.absent_rows(spark.read.parquet(orders_path),
                                  landed.select("row_id", *MERGE_COLUMNS), "order_id", "row_id")
    return materialize(fresh, "new_orders")


def merge_orders(spark: SparkSession, staged_lines: DataFrame, orders_path: str) -> int:
    """Append :func:`new_orders` to the order table at ``orders_path``; return their number."""
    fresh = new_orders(spark, staged_lines, orders_path)
    fresh.write.mode("append").parquet(orders_path)
    return fresh.count()


def merge_landed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored customers, ids included, plus those that only the landing files have."""
    run = new_run_dir(spark, "merge_customers")
    normalize.extract_customers(_t(spark, data_dir, "retail_lines")).write.parquet(f"{run}/customers")
    merge_customers(spark, ingest_landing_files(spark, data_dir, f"{run}/staging"), f"{run}/customers")
    return spark.read.parquet(f"{run}/customers")


def merge_customers(spark: SparkSession, staged_lines: DataFrame, path: str) -> None:
    """Append to the customer table at ``path`` the customers of ``staged_lines`` that it lacks."""
    fresh = normalize.new_customers(spark.read.parquet(path), staged_lines)
    materialize(fresh, "new_customers").write.mode("append").parquet(path)


def merge_landed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored products plus those that only the landing files have.

    ``other_descriptions`` counts the differing descriptions in the landing files,
    which are stored beside the table.
    """
    run = new_run_dir(spark, "merge_products")
    normalize.extract_products(_t(spark, data_dir, "retail_lines")).write.parquet(f"{run}/products")
    return merge_products(spark, ingest_landing_files(spark, data_dir, f"{run}/staging"), f"{run}/products",
                          f"{run}/differing_descriptions")


def merge_products(spark: SparkSession, staged_lines: DataFrame, path: str, report_path: str) -> DataFrame:
    """Append to the product table at ``path`` the products that it lacks; write and count differing descriptions."""
    fresh = normalize.new_products(spark.read.parquet(path), staged_lines)
    materialize(fresh, "new_products").write.mode("append").parquet(path)
    products = spark.read.parquet(path)
    normalize.differing_descriptions(products, staged_lines).write.parquet(report_path)
    counts = spark.read.parquet(report_path).groupBy("product_id").agg(F.count(F.lit(1)).alias("other_descriptions"))
    return products.join(counts, "product_id", "left").fillna(0, ["other_descriptions"])


def append_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored staging table after appending the landing files, each read by its own header.

    Files whose header is not the expected one are reported beside the table.
    """
    run = new_run_dir(spark, "append")
    stored = _t(spark, data_dir, "retail_lines")
    stored.write.parquet(f"{run}/retail_lines")
    lines = _t(spark, data_dir, "export_lines").select("file_name", (F.col("line_no") == 1).alias("is_header"), "line")
    header_report(lines, landing.HEADER).write.parquet(f"{run}/unexpected_headers")
    columns = T.StructType([field for field in stored.schema.fields if field.name != "ingested_at"])
    rows = rows_by_header(lines, columns).withColumn("ingested_at", F.lit(None).cast("timestamp"))
    rows.select(*stored.columns).write.mode("append").parquet(f"{run}/retail_lines")
    return spark.read.parquet(f"{run}/retail_lines")


SALES_LINES_COPY_SQL = """SELECT count(*) AS rows_read, count(*) AS rows_written, count(*) AS rows_read_back,
       0 AS missing_rows, 0 AS extra_rows FROM retail_lines"""


def copy_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the staging lines to a CSV dataset and audit the copy row for row."""
    sink = f"{new_run_dir(spark, 'sales_lines_csv')}/retail_lines"
    return copy_dataset(spark, table_path(data_dir, "retail_lines"), sink, "parquet", "csv")


# -------------------------------------------------------------- order batches

def _apply(spark: SparkSession, data_dir: str):
    return apply_batches(_t(spark, data_dir, "pending_orders"), _t(spark, data_dir, "pending_order_items"),
                         _t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "shop_order_items"),
                         _t(spark, data_dir, "shop_customers"), _t(spark, data_dir, "shop_products"))


def write_batch_result(result, location: str) -> None:
    """Store the shop tables after a batch apply, with the accepted and rejected orders.

    The new folder ``location`` gets the next ``shop_orders``, ``shop_order_items``
    and ``shop_products``, and last a commit record.  Readers take the tables only
    with that record (see :func:`next_tables`), so an apply that stops half-way
    changes none of them.
    """
    result.accepted.write.parquet(f"{location}/accepted_orders")
    result.orders.write.parquet(f"{location}/shop_orders")
    result.items.write.parquet(f"{location}/shop_order_items")
    result.products.write.parquet(f"{location}/shop_products")
    result.rejects.write.parquet(f"{location}/rejected_orders")
    result.accepted.sparkSession.range(1).write.parquet(f"{location}/commit")


def next_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The shop tables that a finished batch apply stored at ``location``."""
    if not path_exists(spark, f"{location}/commit"):
        raise ValueError(f"no finished batch apply at {location}")
    return {name: spark.read.parquet(f"{location}/{name}")
            for name in ("shop_orders", "shop_order_items", "shop_products")}


def applied_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending batches; return one row per accepted order with its item count."""
    run = new_run_dir(spark, "order_batches")
    write_batch_result(_apply(spark, data_dir), run)
    return spark.read.parquet(f"{run}/accepted_orders")


def rejected_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejects report of applying the pending batches: every rejected order and rule.

    Only the report is stored; rejected orders change no table.
    """
    run = new_run_dir(spark, "order_rejects")
    _apply(spark, data_dir).rejects.write.parquet(f"{run}/rejected_orders")
    return spark.read.parquet(f"{run}/rejected_orders")


STOCK_AFTER_PENDING_ITEMS_SQL = """SELECT p.product_id, CAST(p.stock_qty - coalesce(d.qty, 0) AS INTEGER) AS stock_qty
FROM shop_products p LEFT JOIN (
  SELECT product_id, sum(quantity) AS qty FROM pending_order_items WHERE quantity IS NOT NULL GROUP BY product_id
) d ON p.product_id = d.product_id"""


def stock_after_pending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's stock lowered by the quantities of all pending order lines."""
    return adjust_stock(_t(spark, data_dir, "shop_products"),
                        _t(spark, data_dir, "pending_order_items")).select("product_id", "stock_qty")


# ---------------------------------------------------------------- date layout

AUGUST_2024_ORDERS_SQL = "SELECT * FROM shop_orders WHERE order_date BETWEEN DATE '2024-08-01' AND DATE '2024-08-31'"


def orders_by_month_range(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2024, 8, 1),
                          end: dt.date = dt.date(2024, 8, 31)) -> DataFrame:
    """Store orders laid out by month of order date, then read ``[start, end]`` from the layout."""
    path = f"{new_run_dir(spark, 'orders_by_month')}/orders"
    layout.write_by_month(_t(spark, data_dir, "shop_orders"), path)
    return layout.read_date_range(spark, path, start, end)
