"""Small hand-built inputs with the awkward cases: ties, NULLs, bad dates, repeated keys."""

from __future__ import annotations

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_month_first
from shoplens.functions.tiers import price_tier
from shoplens.operators import aggregates as agg
from shoplens.operators import joins, normalize, ranking, subqueries

D = decimal.Decimal
LINE_SCHEMA = ("row_id long, order_id string, order_date string, customer_name string, segment string, "
               "country string, city string, state string, postal_code string, sales decimal(10,2)")


@pytest.fixture(scope="module")
def lines(spark):
    # Made-up sales lines covering a repeated order, bad dates, a NULL name and a NULL sale.
    rows = [(1, "A1", "1/5/2021", "Kim", "C", "US", "Oslo", "S", "01234", D("100.00")),
            (2, "A1", "1/5/2021", "Kim", "C", "US", "Oslo", "S", "01234", D("900.00")),
            (3, "A2", "01/20/2022", "Kim", "C", "US", "Lima", "S", "01234", D("100.00")),
            (4, "A3", "2/30/2021", "Lee", "C", "US", "Oslo", "S", "01234", D("50.00")),
            (5, "A4", "3-7-2021", "Lee", "C", "US", "Oslo", "S", "01234", None),
            (6, "A5", "3/7/2021", None, "C", "US", "Oslo", "S", "01234", D("70.00")),
            (7, "A6", "3/8/2021", "Noor", "C", "US", "Lima", "S", "01234", D("200.00"))]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _orders(lines):
    return normalize.loaded_orders(lines, ("customer_name", "sales"))


def test_duplicate_keys(lines):
    assert [tuple(r) for r in agg.duplicate_keys(lines, "order_id").collect()] == [("A1", 2)]


def test_sales_by_month_slash_only(lines):
    got = [tuple(r) for r in agg.sales_by_month(lines).collect()]
    assert got == [(None, D("50.00")), (1, D("1100.00")), (3, D("270.00"))]


def test_loaded_orders_keep_first_line(lines):
    first = normalize.first_per_key(lines, "order_id", "row_id", ["order_id", "sales"])
    assert sorted((r.order_id, r.sales) for r in first.collect()) == [
        ("A1", D("100.00")), ("A2", D("100.00")), ("A3", D("50.00")), ("A4", None),
        ("A5", D("70.00")), ("A6", D("200.00"))]


def test_customer_totals(lines):
    got = {r.customer_name: r.total for r in agg.total_by(_orders(lines), "customer_name", "sales").collect()}
    assert got == {"Kim": D("200.00"), "Noor": D("200.00"), None: D("70.00"), "Lee": D("50.00")}


def test_name_totals_fan_out_and_true_totals(lines):
    customers = normalize.extract_customers(lines)
    fan = {r.customer_name: r.total_sales for r in joins.name_totals(_orders(lines), customers).collect()}
    assert fan == {"Kim": D("400.00"), "Noor": D("200.00"), "Lee": D("50.00")}
    true = {r.customer_name: r.total_sales
            for r in joins.name_totals(_orders(lines), customers, fan_out=False).collect()}
    assert true["Kim"] == D("200.00")


def test_above_average_rows_and_groups(lines):
    orders = _orders(lines)
    assert [r.order_id for r in subqueries.above_average(orders, "sales").collect()] == ["A6"]
    totals = agg.total_by(orders, "customer_name", "sales", "total_sales")
    assert sorted(r.customer_name for r in subqueries.above_average(totals, "total_sales").collect()) == [
        "Kim", "Noor"]


def test_group_max_forms_agree(lines):
    orders = _orders(lines)
    correlated = {r.order_id for r in subqueries.group_max_rows(orders, "customer_name", "sales").collect()}
    maxima = subqueries.group_maxima(orders, "customer_name", "sales")
    tuple_in = {r.order_id for r in subqueries.rows_in(orders, maxima, ["customer_name", "sales"]).collect()}
    assert correlated == tuple_in == {"A1", "A2", "A3", "A6"}


def test_top_row_per_group(lines):
    top = ranking.top_per_group(_orders(lines), "customer_name", "sales", 1, "row_number", ["order_id"])
    assert sorted(r.order_id for r in top.collect()) == ["A1", "A3", "A5", "A6"]


@pytest.mark.parametrize("method,expected", [("rank", [1, 2, 2, 4, 5, 6]), ("dense_rank", [1, 2, 2, 3, 4, 5])])
def test_global_rank_fixture(lines, method, expected):
    ranked = ranking.rank_rows(_orders(lines), "sales", method, ["order_id"], out="r", partitions=3)
    got = {r.order_id: r.r for r in ranked.collect()}
    assert [got[o] for o in ["A6", "A1", "A2", "A5", "A3", "A4"]] == expected


@pytest.mark.parametrize("method", ["row_number", "rank", "dense_rank"])
def test_distributed_ranks_equal_single_window(spark, method):
    rnd = random.Random(7)
    # A third of the rows share one value, others tie often, some values are NULL.
    rows = [(f"o{i:05d}", None if i % 53 == 0 else (D("500.00") if i % 3 == 0 else D(rnd.randint(0, 300))))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "order_id string, sales decimal(10,2)")
    got = ranking.rank_rows(df, "sales", method, ["order_id"], out="r", partitions=7)
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[method]
    order = [F.col("sales").desc_nulls_last()] + ([F.col("order_id")] if method == "row_number" else [])
    want = df.withColumn("r", fn().over(Window.orderBy(*order)))
    assert {(r.order_id, r.r) for r in got.collect()} == {(r.order_id, r.r) for r in want.collect()}


def test_price_tier_boundaries(spark):
    df = spark.createDataFrame([(D("999.99"),), (D("1000.00"),), (D("3000.00"),), (D("3000.01"),), (None,),
                                (D("-5.00"),)], "p decimal(10,2)")
    got = [r.t for r in df.select(price_tier("p").alias("t")).collect()]
    assert got == ["Budget", "Mid-Range", "Mid-Range", "Premium", None, "Budget"]


def test_status_split_ignores_null_status(spark):
    df = spark.createDataFrame([("Delivered",), ("Pending",), (None,), ("delivered",)], "status string")
    row = agg.status_split(df, "Delivered").collect()[0]
    assert (row.delivered_orders, row.not_delivered_orders) == (1, 2)
    empty = agg.status_split(df.where("false"), "Delivered").collect()[0]
    assert (empty.delivered_orders, empty.not_delivered_orders) == (None, None)


def test_parse_month_first(spark):
    texts = ["1/5/2021", " 01/20/2022 ", "2/30/2021", "3-7-2021", "3/7-2021", "3/7/21", "n/a", "", None,
             "13/05/2022", "2/29/2024"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    both = [r.d for r in df.select(parse_month_first("t").alias("d")).collect()]
    assert both == [dt.date(2021, 1, 5), dt.date(2022, 1, 20), None, dt.date(2021, 3, 7), None, None, None,
                    None, None, None, dt.date(2024, 2, 29)]
    slash = [r.d for r in df.select(parse_month_first("t", ("/",)).alias("d")).collect()]
    assert slash[3] is None and slash[0] == dt.date(2021, 1, 5)


def test_approximate_results_within_bounds(spark, odd):
    from shoplens.plans import sales
    exact = {r.region: r.n for r in spark.read.parquet(f"{odd}/retail_lines.parquet")
             .groupBy("region").agg(F.countDistinct("customer_name").alias("n")).collect()}
    approx = {r.region: r.approx_customers for r in sales.approx_distinct_customers_by_region(spark, odd).collect()}
    assert set(approx) == set(exact)
    for region, n in exact.items():
        assert abs(approx[region] - n) <= 0.05 * n
    values = sorted(r.sales for r in spark.read.parquet(f"{odd}/retail_lines.parquet")
                    .where("sales IS NOT NULL").select("sales").collect())
    n = len(values)
    quantiles = sales.approx_sales_quantiles(spark, odd).orderBy("probability").collect()
    assert [q.probability for q in quantiles] == list(sales.SALES_PROBABILITIES)
    previous = None
    for q in quantiles:
        lo = sum(1 for v in values if v < q.sales_value)
        hi = sum(1 for v in values if v <= q.sales_value)
        target = q.probability * n
        assert q.sales_value in set(values)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
        assert previous is None or q.sales_value >= previous
        previous = q.sales_value


def test_insert_if_absent_keeps_stored_rows_and_is_idempotent(spark):
    stored = spark.createDataFrame([("A1", D("1.00"))], "order_id string, sales decimal(10,2)")
    new = spark.createDataFrame([(9, "A1", D("5.00")), (4, "B2", D("3.00")), (2, "B2", D("7.00"))],
                                "row_id long, order_id string, sales decimal(10,2)")
    once = normalize.insert_if_absent(stored, new, "order_id", "row_id")
    assert sorted(tuple(r) for r in once.collect()) == [("A1", D("1.00")), ("B2", D("7.00"))]
    twice = normalize.insert_if_absent(once, new, "order_id", "row_id")
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_year_range_equals_year_function(spark, odd):
    from shoplens.functions.dates import year_range

    customers = spark.read.parquet(f"{odd}/shop_customers.parquet")
    by_range = customers.where(year_range("join_date", 2024))
    by_function = customers.where(F.year("join_date") == 2024)
    assert by_range.exceptAll(by_function).count() == 0 and by_function.exceptAll(by_range).count() == 0


def test_today_is_fixed_by_as_of(spark):
    from shoplens.functions.dates import today

    row = spark.range(1).select(today(dt.date(2024, 5, 1)).alias("d"), today().alias("now")).first()
    assert row.d == dt.date(2024, 5, 1) and isinstance(row.now, dt.date)


def test_customer_ids_are_consecutive_and_stable(lines):
    first = {tuple(r)[1:]: r.customer_id for r in normalize.extract_customers(lines).collect()}
    again = {tuple(r)[1:]: r.customer_id for r in normalize.extract_customers(lines).collect()}
    assert first == again and sorted(first.values()) == list(range(1, len(first) + 1))
