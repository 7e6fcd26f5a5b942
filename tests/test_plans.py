"""Physical plans: filters reach the scan, only needed columns are read, no Python in SQL jobs."""

from __future__ import annotations

import datetime as dt

from shoplens.operators import layout
from shoplens.plans import sales, shop


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_metric(df, name: str) -> int:
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    leaves = plan.collectLeaves()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if "Scan" in leaf.nodeName() and leaf.metrics().contains(name):
            return leaf.metrics().apply(name).value()
    raise AssertionError(f"no scan metric {name}")


def test_equality_filter_is_pushed_and_columns_pruned(spark, sf01):
    plan = _plan(sales.category_lines(spark, sf01))
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,Technology)]" in plan
    assert "ingested_at" not in plan and "postal_code" not in plan


def test_year_range_is_pushed_to_the_scan(spark, sf01):
    plan = _plan(shop.customers_joined_in_year(spark, sf01))
    assert "GreaterThanOrEqual(join_date,2024-01-01)" in plan and "LessThan(join_date,2025-01-01)" in plan


def test_top_k_plans_as_take_ordered(spark, sf01):
    assert "TakeOrderedAndProject" in _plan(sales.top_customers_by_lines(spark, sf01))


def test_top_per_group_limits_each_task_before_the_shuffle(spark, sf01):
    plan = _plan(sales.top_orders_per_customer(spark, sf01))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_aggregates_are_partial_before_the_shuffle(spark, sf01):
    plan = _plan(sales.sales_by_category(spark, sf01))
    assert "partial_sum" in plan


def test_sql_jobs_run_without_python(spark, sf01):
    for job in (sales.clean_staging, sales.customer_totals, shop.shop_integrity_audit, sales.sales_trend):
        plan = _plan(job(spark, sf01))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_month_layout_prunes_other_months(spark, sf01, tmp_path):
    path = str(tmp_path / "orders")
    layout.write_by_month(spark.read.parquet(f"{sf01}/shop_orders.parquet"), path)
    df = layout.read_date_range(spark, path, dt.date(2024, 8, 1), dt.date(2024, 8, 31))
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in scan
    assert _scan_metric(df, "numPartitions") == 1
    whole = layout.read_all(spark, path)
    whole.collect()
    assert _scan_metric(whole, "numPartitions") > 12
    assert layout.read_all(spark, path).count() == spark.read.parquet(f"{sf01}/shop_orders.parquet").count()


def test_first_line_per_order_is_limited_before_the_shuffle(spark, sf01):
    plan = _plan(sales.customer_totals(spark, sf01))
    assert "WindowGroupLimit" in plan and "Partial" in plan
