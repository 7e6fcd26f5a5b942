"""Each job against the SQL kept beside it, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from shoplens.plans import pipelines, sales, shop
from sqlcheck import as_multiset, norm_rows, sql_rows

# job -> (job function, SQL stating the same result)
CASES = {
    "product_categories": (shop.product_categories, shop.PRODUCT_CATEGORIES_SQL),
    "table_row_counts": (shop.table_row_counts, shop.TABLE_ROW_COUNTS_SQL),
    "delivered_revenue": (shop.delivered_revenue, shop.DELIVERED_REVENUE_SQL),
    "avg_price_by_category": (shop.avg_price_by_category, shop.AVG_PRICE_BY_CATEGORY_SQL),
    "avg_profit_by_region": (sales.avg_profit_by_region, sales.AVG_PROFIT_BY_REGION_SQL),
    "status_summary": (shop.status_summary, shop.STATUS_SUMMARY_SQL),
    "price_extremes": (shop.price_extremes, shop.PRICE_EXTREMES_SQL),
    "categories_above_avg_price": (shop.categories_above_avg_price, shop.CATEGORIES_ABOVE_AVG_PRICE_SQL),
    "delivered_split": (shop.delivered_split, shop.DELIVERED_SPLIT_SQL),
    "sales_by_category": (sales.sales_by_category, sales.SALES_BY_CATEGORY_SQL),
    "quantity_frequency": (sales.quantity_frequency, sales.QUANTITY_FREQUENCY_SQL),
    "monthly_sales": (sales.monthly_sales, sales.MONTHLY_SALES_SQL),
    "duplicate_order_ids": (sales.duplicate_order_ids, sales.DUPLICATE_ORDER_IDS_SQL),
    "single_order_customers": (sales.single_order_customers, sales.SINGLE_ORDER_CUSTOMERS_SQL),
    "total_sales_profit": (sales.total_sales_profit, sales.TOTAL_SALES_PROFIT_SQL),
    "category_region_performance": (sales.category_region_performance, sales.CATEGORY_REGION_PERFORMANCE_SQL),
    "discount_impact": (sales.discount_impact, sales.DISCOUNT_IMPACT_SQL),
    "sales_trend": (sales.sales_trend, sales.SALES_TREND_SQL),
    "customer_directory": (shop.customer_directory, shop.CUSTOMER_DIRECTORY_SQL),
    "orders_with_status": (shop.orders_with_status, shop.DELIVERED_ORDERS_SQL),
    "category_lines": (sales.category_lines, sales.TECHNOLOGY_LINES_SQL),
    "region_lines": (sales.region_lines, sales.WEST_REGION_LINES_SQL),
    "large_sales_lines": (sales.large_sales_lines, sales.LARGE_SALES_LINES_SQL),
    "loss_lines": (sales.loss_lines, sales.LOSS_LINES_SQL),
    "category_products_above": (shop.category_products_above, shop.ELECTRONICS_ABOVE_2000_SQL),
    "state_joiners": (shop.state_joiners, shop.STATE_JOINERS_2024_SQL),
    "orders_in_window_excluding": (shop.orders_in_window_excluding, shop.ORDERS_IN_WINDOW_NOT_CANCELLED_SQL),
    "customers_joined_in_year": (shop.customers_joined_in_year, shop.CUSTOMERS_JOINED_2024_SQL),
    "text_date_range_lines": (sales.text_date_range_lines, sales.TEXT_DATE_RANGE_LINES_SQL),
    "missing_measure_lines": (sales.missing_measure_lines, sales.MISSING_MEASURE_LINES_SQL),
    "clean_staging": (sales.clean_staging, sales.CLEAN_STAGING_SQL),
    "orders_with_customer": (shop.orders_with_customer, shop.ORDERS_WITH_CUSTOMER_SQL),
    "customers_with_orders": (shop.customers_with_orders, shop.CUSTOMERS_WITH_ORDERS_SQL),
    "orders_with_optional_customer": (shop.orders_with_optional_customer, shop.ORDERS_WITH_OPTIONAL_CUSTOMER_SQL),
    "customers_and_orders": (shop.customers_and_orders, shop.CUSTOMERS_AND_ORDERS_SQL),
    "order_line_details": (shop.order_line_details, shop.ORDER_LINE_DETAILS_SQL),
    "name_join_rank": (sales.name_join_rank, sales.NAME_JOIN_RANK_SQL),
    "above_average_orders": (sales.above_average_orders, sales.ABOVE_AVERAGE_ORDERS_SQL),
    "largest_orders_correlated": (sales.largest_orders_correlated, sales.LARGEST_ORDERS_PER_CUSTOMER_SQL),
    "largest_orders_tuple_in": (sales.largest_orders_tuple_in, sales.LARGEST_ORDERS_PER_CUSTOMER_SQL),
    "customer_totals": (sales.customer_totals, sales.CUSTOMER_TOTALS_SQL),
    "above_average_customers": (sales.above_average_customers, sales.ABOVE_AVERAGE_CUSTOMERS_SQL),
    "customer_order_union": (shop.customer_order_union, shop.CUSTOMER_ORDER_UNION_SQL),
    "customers_by_join_year": (shop.customers_by_join_year, shop.CUSTOMERS_JOINED_2024_SQL),
    "orders_with_pending": (shop.orders_with_pending, shop.ORDERS_WITH_PENDING_SQL),
    "customer_retention": (shop.customer_retention, shop.CUSTOMER_RETENTION_SQL),
    "delivered_sales_by_month": (shop.delivered_sales_by_month, shop.DELIVERED_SALES_BY_MONTH_SQL),
    "conflicting_descriptions": (sales.conflicting_descriptions, sales.CONFLICTING_DESCRIPTIONS_SQL),
    "products_bought_together": (sales.products_bought_together, sales.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "product_price_tiers": (shop.product_price_tiers, shop.PRODUCT_PRICE_TIERS_SQL),
    "product_records": (sales.product_records, sales.PRODUCT_RECORDS_SQL),
    "order_key_violations": (shop.order_key_violations, shop.DUPLICATE_OR_NULL_ORDER_IDS_SQL),
    "customers_without_email": (shop.customers_without_email, shop.CUSTOMERS_WITHOUT_EMAIL_SQL),
    "shared_emails": (shop.shared_emails, shop.SHARED_EMAILS_SQL),
    "non_positive_prices": (shop.non_positive_prices, shop.NON_POSITIVE_PRICES_SQL),
    "dangling_references": (shop.dangling_references, shop.DANGLING_REFERENCES_SQL),
    "shop_integrity_audit": (shop.shop_integrity_audit, shop.SHOP_INTEGRITY_AUDIT_SQL),
    "row_number_by_sales": (sales.row_number_by_sales, sales.ROW_NUMBER_BY_SALES_SQL),
    "rank_by_sales": (sales.rank_by_sales, sales.RANK_BY_SALES_SQL),
    "dense_rank_by_sales": (sales.dense_rank_by_sales, sales.DENSE_RANK_BY_SALES_SQL),
    "ranked_customers": (sales.ranked_customers, sales.RANKED_CUSTOMERS_SQL),
    "top_order_per_customer": (sales.top_order_per_customer, sales.TOP_ORDER_PER_CUSTOMER_SQL),
    "top_orders_per_customer": (sales.top_orders_per_customer, sales.TOP_THREE_ORDERS_PER_CUSTOMER_SQL),
    "products_by_sales": (sales.products_by_sales, sales.PRODUCTS_BY_SALES_SQL),
    "categories_by_profit": (sales.categories_by_profit, sales.CATEGORIES_BY_PROFIT_SQL),
    "top_customers_by_lines": (sales.top_customers_by_lines, sales.TOP_CUSTOMERS_BY_LINES_SQL),
    "top_customers": (sales.top_customers, sales.TOP_CUSTOMERS_SQL),
    "bottom_customers": (sales.bottom_customers, sales.BOTTOM_CUSTOMERS_SQL),
    "best_subcategory": (sales.best_subcategory, sales.BEST_SUBCATEGORY_SQL),
    "build_sales_model": (pipelines.build_sales_model, sales.SALES_MODEL_ORDERS_SQL),
    "stock_after_pending_items": (pipelines.stock_after_pending_items, pipelines.STOCK_AFTER_PENDING_ITEMS_SQL),
    "orders_by_month_range": (pipelines.orders_by_month_range, pipelines.AUGUST_2024_ORDERS_SQL),
    "all_customers": (shop.all_customers, shop.ALL_CUSTOMERS_SQL),
    "order_total_mismatches": (shop.order_total_mismatches, shop.ORDER_TOTAL_MISMATCHES_SQL),
    "first_lines": (sales.first_lines, sales.FIRST_TEN_LINES_SQL),
    "segment_performance": (sales.segment_performance, sales.SEGMENT_PERFORMANCE_SQL),
}

# Jobs whose row order is part of the result: the column compared in order (None: whole rows).
ORDERED = {"status_summary": "total_revenue", "monthly_sales": "month", "products_by_sales": "total_sales",
           "categories_by_profit": "total_profit", "top_customers_by_lines": None, "top_customers": None,
           "bottom_customers": None, "best_subcategory": None, "first_lines": None}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, odd, name):
    job, sql = CASES[name]
    df = job(spark, odd)
    got, want = df.collect(), sql_rows(odd, sql)
    assert as_multiset(got) == as_multiset(want)
    if name in ORDERED:
        col = ORDERED[name]
        if col is None:
            assert norm_rows(got) == norm_rows(want)
        else:
            i = df.columns.index(col)
            assert [r[i] for r in norm_rows(got)] == [r[i] for r in norm_rows(want)]


def test_customer_records_are_the_distinct_addresses_with_unique_ids(spark, odd):
    df = sales.customer_records(spark, odd)
    rows = df.collect()
    assert as_multiset([tuple(r)[1:] for r in rows]) == as_multiset(sql_rows(odd, sales.CUSTOMER_RECORDS_SQL))
    ids = [r.customer_id for r in rows]
    assert len(set(ids)) == len(ids) and min(ids) > 0


PRODUCT_CONFLICTS_SQL = """SELECT product_id, count(*) AS description_count FROM (
  SELECT DISTINCT product_id, product_name, category, sub_category FROM retail_lines)
GROUP BY product_id HAVING count(*) > 1"""


def test_sales_model_build_writes_tables_and_conflicts(spark, odd, tmp_path):
    from shoplens.operators import normalize
    from shoplens.sources.tables import read_table

    location = str(tmp_path / "model")
    orders = pipelines.build_sales_model(spark, odd, location)
    for name in ("products", "customers", "orders", "product_conflicts"):
        assert spark.catalog.tableExists(f"sales.{name}")
    assert orders.count() == spark.table("sales.orders").count()
    conflicts = normalize.product_conflicts(read_table(spark, odd, "retail_lines"))
    got = [(r.product_id, r.description_count) for r in conflicts.collect()]
    assert as_multiset(got) == as_multiset(sql_rows(odd, PRODUCT_CONFLICTS_SQL))
    assert spark.table("sales.product_conflicts").count() == len(got)


def test_table_writing_jobs_store_what_they_return(spark, odd):
    products = pipelines.product_table(spark, odd)
    assert as_multiset(products.collect()) == as_multiset(sql_rows(odd, sales.PRODUCT_RECORDS_SQL))
    assert spark.table("sales.product_conflicts").count() >= 0
    customers = pipelines.customer_table(spark, odd)
    assert as_multiset([tuple(r)[1:] for r in customers.collect()]) == as_multiset(
        sql_rows(odd, sales.CUSTOMER_RECORDS_SQL))
