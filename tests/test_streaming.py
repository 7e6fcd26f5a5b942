"""Streams over files dropped by the test: restarts neither lose nor repeat input."""

from __future__ import annotations

import datetime as dt
import decimal

from shoplens.operators.orders import apply_batches
from shoplens.streaming import landing_ingest, monthly_sales, order_batches, sales_orders

D = decimal.Decimal
LINE_SCHEMA = "order_date string, sales decimal(10,2)"


def _drop(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_monthly_totals_survive_a_restart_and_late_lines(spark, tmp_path):
    src, ckpt, out = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    schema = spark.createDataFrame([], LINE_SCHEMA).schema
    # Made-up lines; the second drop holds a line for January landing months later.
    _drop(spark, [("1/5/2024", D("10.00")), ("2/1/2024", D("5.00")), ("junk", D("1.00"))], LINE_SCHEMA, src)
    monthly_sales.start(spark, src, schema, ckpt, out).awaitTermination()
    _drop(spark, [("1/30/2024", D("2.50")), ("3-3-2024", None)], LINE_SCHEMA, src)
    monthly_sales.start(spark, src, schema, ckpt, out).awaitTermination()
    monthly_sales.start(spark, src, schema, ckpt, out).awaitTermination()  # nothing new: no change
    got = {r.month_start: r.total_sales for r in monthly_sales.read_latest(spark, out).collect()}
    assert got == {dt.date(2024, 1, 1): D("12.50"), dt.date(2024, 2, 1): D("5.00"), None: D("1.00"),
                   dt.date(2024, 3, 1): None}


def test_orders_follow_their_first_line(spark, tmp_path):
    src, ckpt, out = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    schema = ("row_id long, order_id string, order_date string, customer_name string, product_id string, "
              "sales decimal(10,2), quantity int, profit decimal(10,2)")
    columns = spark.createDataFrame([], schema).schema

    def line(row_id, order_id, name):
        """A made-up sales line."""
        return row_id, order_id, "1/5/2024", name, "P-1", D("1.00"), 1, None

    def land(*lines):
        _drop(spark, lines, schema, src)
        sales_orders.start(spark, src, columns, ckpt, out).awaitTermination()
        return {r.order_id: r.customer_name for r in sales_orders.read_orders(spark, out).collect()}

    assert land(line(5, "A", "five"), line(7, "A", "seven"), line(9, "B", "nine")) == {"A": "five", "B": "nine"}
    assert land(line(3, "B", "three"), line(6, "A", "six"), line(5, "A", "five"), line(8, "b", "eight")) == {
        "A": "five", "B": "three", "b": "eight"}
    # As if a batch had been written again after a failure: its orders are there twice.
    spark.read.parquet(f"{out}/batch=0").write.parquet(f"{out}/batch=7")
    assert land(line(1, "A", None)) == {"A": None, "B": "three", "b": "eight"}
    assert sales_orders.read_orders(spark, out).where("order_id = 'A'").first().order_date == dt.date(2024, 1, 5)


def test_landing_stream_takes_each_file_once(spark, tmp_path):
    src, ckpt, staging = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "staging")
    header = ("Row ID,Order ID,Order Date,Customer Name,Segment,Country,City,State,Postal Code,Region,"
              "Product ID,Product Name,Category,Sub-Category,Sales,Quantity,Discount,Profit")
    line = "{},SO-1,3/1/2025,Ann,Consumer,US,Oslo,ST,01234,West,P-1,Pen,Office,Paper,1.50,2,0,0.10"
    schema = "file_name string, line_no long, line string"
    # Made-up landing files: a.csv and b.csv arrive apart; b.csv has a bad Sales value.
    _drop(spark, [("a.csv", 1, header), ("a.csv", 2, line.format(1)), ("a.csv", 3, line.format(2))], schema, src)
    landing_ingest.start(spark, src, ckpt, staging).awaitTermination()
    _drop(spark, [("b.csv", 1, header), ("b.csv", 2, line.format(3).replace("1.50", "$1"))], schema, src)
    landing_ingest.start(spark, src, ckpt, staging).awaitTermination()
    landing_ingest.start(spark, src, ckpt, staging).awaitTermination()
    accepted = landing_ingest.read_committed(spark, staging)
    assert sorted((r.file_name, r.row_id) for r in accepted.collect()) == [("a.csv", 1), ("a.csv", 2)]
    quarantined = landing_ingest.read_committed(spark, staging, "quarantine").collect()
    assert [(r.file_name, r.reason) for r in quarantined] == [("b.csv", "bad_sales")]


def test_order_batches_wait_for_late_rows_and_apply_once(spark, tmp_path):
    day, stamp = dt.date(2025, 1, 2), dt.datetime(2025, 1, 2, 9)
    order_schema = ("order_id long, batch_id long, customer_id long, order_date date, status string, "
                    "total_amount decimal(10,2), submitted_at timestamp")
    item_schema = ("item_id long, batch_id long, order_id long, product_id long, quantity int, "
                   "unit_price decimal(10,2), discount_pct int")
    # A made-up shop with one customer and two products.
    base = {"orders": spark.createDataFrame([], "order_id long, customer_id long, order_date date, "
                                                "status string, total_amount decimal(10,2)"),
            "items": spark.createDataFrame([], "item_id long, order_id long, product_id long, quantity int, "
                                               "unit_price decimal(10,2), discount_pct int"),
            "customers": spark.createDataFrame([(1,)], "customer_id long"),
            "products": spark.createDataFrame([(10, "Pen", "Office", D("1.00"), 50), (11, "Ink", "Office",
                                                D("2.00"), None)],
                                              "product_id long, product_name string, category string, "
                                              "unit_price decimal(10,2), stock_qty int")}
    src = {k: str(tmp_path / k) for k in ("orders", "items", "manifests")}
    state = str(tmp_path / "state")
    orders = [(100, 1, 1, day, "Pending", D("3.00"), stamp), (200, 2, 1, day, "Pending", D("1.00"), stamp),
              (201, 2, 1, day, "Pending", D("1.00"), stamp)]
    items = [(1000, 1, 100, 10, 3, D("1.00"), 0), (2000, 2, 200, 10, 1, D("1.00"), 0),
             (2001, 2, 201, 11, 4, D("2.00"), 0)]
    # Batch 2 is complete first and has to wait for batch 1.
    closes = "batch_id long, previous_batch_id long, order_rows long, item_rows long"
    _drop(spark, orders[1:], order_schema, src["orders"])
    _drop(spark, items[1:], item_schema, src["items"])
    _drop(spark, [(2, 1, 2, 2)], closes, src["manifests"])
    for q in order_batches.start(spark, src, state, base):
        q.awaitTermination()
    assert order_batches.committed_batches(spark, state).isEmpty()
    _drop(spark, orders[:1], order_schema, src["orders"])
    _drop(spark, items[:1], item_schema, src["items"])
    _drop(spark, [(1, 1, 1, 1)], closes, src["manifests"])
    for _ in range(2):
        for q in order_batches.start(spark, src, state, base):
            q.awaitTermination()
    stock = {r.product_id: r.stock_qty for r in order_batches.final_stock(spark, state, base["products"]).collect()}
    whole = apply_batches(spark.createDataFrame(orders, order_schema), spark.createDataFrame(items, item_schema),
                          base["orders"], base["items"], base["customers"], base["products"])
    assert stock == {r.product_id: r.stock_qty for r in whole.products.collect()} == {10: 46, 11: None}
    assert order_batches.read_part(spark, state, "orders").count() == 3
