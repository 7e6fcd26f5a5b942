"""What jobs must leave alone: other tables, stored rows, and orders without an id."""

import os
from collections import Counter

import pytest

from shoplens.operators.joins import customer_orders
from shoplens.operators.normalize import insert_if_absent
from shoplens.plans.sales import clean_lines
from shoplens.sources.tables import save_table


def test_other_tables_are_not_replaced(spark, tmp_path):
    rows = spark.range(5)
    spark.sql("CREATE DATABASE IF NOT EXISTS kept_db")
    rows.write.saveAsTable("kept_db.customers")
    with pytest.raises(ValueError, match="not written by this library"):
        save_table(rows, "kept_db", "customers", str(tmp_path / "a"))
    assert spark.table("kept_db.customers").count() == 5
    assert not (tmp_path / "a").exists()
    save_table(rows, "kept_db", "own", str(tmp_path / "a"))
    save_table(spark.range(7), "kept_db", "own", str(tmp_path / "b"))
    assert spark.table("kept_db.own").count() == 7
    assert spark.read.parquet(str(tmp_path / "a" / "own")).count() == 5


def test_missing_key_enters_once(spark):
    stored = spark.createDataFrame([("a", 1)], "order_id string, sales int")
    new = spark.createDataFrame([("a", 2, 1), (None, 3, 2), ("b", 4, 3)], "order_id string, sales int, row_id int")
    once = insert_if_absent(stored, new, "order_id", "row_id")
    twice = insert_if_absent(once, new, "order_id", "row_id")
    assert sorted(map(str, twice.collect())) == sorted(map(str, once.collect()))
    assert once.count() == 3


def test_left_and_full_joins_keep_repeats_and_idle_customers(spark):
    customers = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "customer_id long, name string")
    orders = spark.createDataFrame([(10, 1), (11, 1), (12, 9), (13, None)], "order_id long, customer_id long")
    for how in ("left", "full"):
        found = customer_orders(customers, orders, how, ["name"], ["order_id"])
        plain = customers.join(orders, customers.customer_id == orders.customer_id, how).select("name", "order_id")
        assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))


def test_all_white_space_is_trimmed(spark, sf01):
    from pyspark.sql import functions as F

    lines = spark.read.parquet(f"{sf01}/retail_lines.parquet").limit(1)
    cleaned = clean_lines(lines.withColumns({"city": F.lit("\t Rome \n"), "state": F.lit("\t")})).first()
    assert (cleaned.city, cleaned.state) == ("Rome", None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merges_keep_stored_customers_and_products(spark, folder, tmp_path):
    from shoplens.operators import normalize
    from shoplens.plans import pipelines

    data = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    lines = spark.read.parquet(f"{data}/retail_lines.parquet")
    staged = pipelines.ingest_landing_files(spark, data)
    keys = list(normalize.CUSTOMER_COLUMNS)

    path = str(tmp_path / "customers")
    normalize.extract_customers(lines).write.parquet(path)
    stored = set(spark.read.parquet(path).collect())
    for _ in range(2):
        pipelines.merge_customers(spark, staged, path)
        merged = spark.read.parquet(path).collect()
        assert stored <= set(merged) and len({r.customer_id for r in merged}) == len(merged)
        assert sorted(str(tuple(r)[1:]) for r in merged) == sorted(
            str(tuple(r)) for r in lines.select(*keys).union(staged.select(*keys)).distinct().collect())
    assert min(r.customer_id for r in set(merged) - stored) > max(r.customer_id for r in stored)

    path = str(tmp_path / "products")
    normalize.extract_products(lines).write.parquet(path)
    stored = set(spark.read.parquet(path).collect())
    first = pipelines.merge_products(spark, staged, path, str(tmp_path / "a")).collect()
    again = pipelines.merge_products(spark, staged, path, str(tmp_path / "b")).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    expected = {r[0]: tuple(r) for r in stored}
    new = [r for r in staged.orderBy("row_id", "file_name", "line_no").collect() if r.product_id is not None]
    for r in new:
        expected.setdefault(r.product_id, (r.product_id, r.product_name, r.category, r.sub_category))
    described = {(r.product_id, r.product_name, r.category, r.sub_category) for r in new}
    others = Counter(d[0] for d in described if d != expected[d[0]])
    assert sorted(str(tuple(r)) for r in first) == sorted(str((*row, others[key])) for key, row in expected.items())
