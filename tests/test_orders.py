"""Applying order batches, checked against a plain sequential apply."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter, defaultdict

import pytest

from shoplens.operators.orders import adjust_stock, apply_batches
from shoplens.sources.tables import read_table


def sequential_apply(pending, items, stored_orders, stored_items, customers, products):
    """Apply batches one after another, order by order, in plain Python."""
    order_ids = {r["order_id"] for r in stored_orders}
    item_ids = {r["item_id"] for r in stored_items}
    customer_ids = {r["customer_id"] for r in customers}
    product_ids = {r["product_id"] for r in products}
    accepted, rejects = {}, set()
    for batch in sorted({r["batch_id"] for r in pending} | {r["batch_id"] for r in items}):
        heads = [r for r in pending if r["batch_id"] == batch]
        lines = [r for r in items if r["batch_id"] == batch]
        head_count = Counter(r["order_id"] for r in heads)
        item_count = Counter(r["item_id"] for r in lines)
        broken = defaultdict(set)
        for r in heads:
            if head_count[r["order_id"]] > 1:
                broken[r["order_id"]].add("duplicate_order")
            if r["order_id"] in order_ids:
                broken[r["order_id"]].add("order_exists")
            if r["customer_id"] not in customer_ids:
                broken[r["order_id"]].add("unknown_customer")
        for r in lines:
            if item_count[r["item_id"]] > 1:
                broken[r["order_id"]].add("duplicate_item")
            if r["item_id"] in item_ids:
                broken[r["order_id"]].add("item_exists")
            if r["product_id"] not in product_ids:
                broken[r["order_id"]].add("unknown_product")
            if r["order_id"] not in head_count:
                broken[r["order_id"]].add("no_header")
        for oid in set(head_count) | {r["order_id"] for r in lines}:
            if broken[oid]:
                rejects |= {(batch, oid, rule) for rule in broken[oid]}
            else:
                mine = [r for r in lines if r["order_id"] == oid]
                accepted[(batch, oid)] = len(mine)
                order_ids.add(oid)
                item_ids |= {r["item_id"] for r in mine}
    return accepted, rejects


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batches_match_sequential_apply(spark, folder):
    import os
    d = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    t = {n: read_table(spark, d, n) for n in ("pending_orders", "pending_order_items", "shop_orders",
                                               "shop_order_items", "shop_customers", "shop_products")}
    result = apply_batches(t["pending_orders"], t["pending_order_items"], t["shop_orders"],
                           t["shop_order_items"], t["shop_customers"], t["shop_products"])
    want_acc, want_rej = sequential_apply(*[_rows(t[n]) for n in (
        "pending_orders", "pending_order_items", "shop_orders", "shop_order_items",
        "shop_customers", "shop_products")])
    got_acc = {(r.batch_id, r.order_id): r.item_count for r in result.accepted.collect()}
    got_rej = {(r.batch_id, r.order_id, r.rule) for r in result.rejects.collect()}
    assert got_acc == want_acc
    assert got_rej == want_rej
    # Accepted plus rejected order ids of each batch are all its order ids.
    all_keys = {(r.batch_id, r.order_id) for r in t["pending_orders"].select("batch_id", "order_id")
                .union(t["pending_order_items"].select("batch_id", "order_id")).collect()}
    assert set(got_acc) | {(b, o) for b, o, _ in got_rej} == all_keys
    assert not set(got_acc) & {(b, o) for b, o, _ in got_rej}


def _mk(spark, rows, schema):
    fixed = [tuple(decimal.Decimal(str(v)) if isinstance(v, float) else v for v in r) for r in rows]
    return spark.createDataFrame(fixed, schema)


ORDER_SCHEMA = "order_id long, customer_id long, order_date date, status string, total_amount decimal(10,2)"
PENDING_SCHEMA = ("order_id long, batch_id long, customer_id long, order_date date, status string, "
                  "total_amount decimal(10,2), submitted_at timestamp")
ITEM_SCHEMA = "item_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2), discount_pct int"
PENDING_ITEM_SCHEMA = ("item_id long, batch_id long, order_id long, product_id long, quantity int, "
                       "unit_price decimal(10,2), discount_pct int")
PRODUCT_SCHEMA = "product_id long, product_name string, category string, unit_price decimal(10,2), stock_qty int"


def _shop(spark):
    # A made-up shop: two customers, three products (one with unknown stock), one stored order.
    day = dt.date(2025, 1, 2)
    stamp = dt.datetime(2025, 1, 2, 10, 0)
    customers = spark.createDataFrame([(1, "Ana"), (2, "Bo")], "customer_id long, first_name string")
    products = _mk(spark, [(10, "Pen", "Office", 2.5, 100), (11, "Ink", "Office", 9.0, 5),
                           (12, "Pad", "Office", 4.0, None)], PRODUCT_SCHEMA)
    orders = _mk(spark, [(500, 1, day, "Delivered", 10.0)], ORDER_SCHEMA)
    items = _mk(spark, [(9000, 500, 10, 1, 2.5, 0)], ITEM_SCHEMA)
    return customers, products, orders, items, day, stamp


def test_one_order_with_two_items_lowers_two_stocks(spark):
    customers, products, orders, items, day, stamp = _shop(spark)
    pending = _mk(spark, [(501, 1, 1, day, "Pending", 11.5, stamp)], PENDING_SCHEMA)
    lines = _mk(spark, [(9001, 1, 501, 10, 1, 2.5, 0), (9002, 1, 501, 11, 1, 9.0, 0)], PENDING_ITEM_SCHEMA)
    r = apply_batches(pending, lines, orders, items, customers, products)
    assert r.orders.count() == 2 and r.items.count() == 3
    stock = {x.product_id: x.stock_qty for x in r.products.collect()}
    assert stock == {10: 99, 11: 4, 12: None}
    assert r.rejects.count() == 0


def test_unknown_product_changes_no_table(spark):
    customers, products, orders, items, day, stamp = _shop(spark)
    pending = _mk(spark, [(501, 1, 1, day, "Pending", 11.5, stamp)], PENDING_SCHEMA)
    lines = _mk(spark, [(9001, 1, 501, 10, 1, 2.5, 0), (9002, 1, 501, 77, 1, 9.0, 0)], PENDING_ITEM_SCHEMA)
    r = apply_batches(pending, lines, orders, items, customers, products)
    assert r.orders.count() == 1 and r.items.count() == 1
    assert {x.product_id: x.stock_qty for x in r.products.collect()} == {10: 100, 11: 5, 12: None}
    assert {(x.order_id, x.rule) for x in r.rejects.collect()} == {(501, "unknown_product")}


def test_unknown_customer_is_rejected(spark):
    customers, products, orders, items, day, stamp = _shop(spark)
    pending = _mk(spark, [(502, 1, 999, day, "Pending", 1.0, stamp)], PENDING_SCHEMA)
    lines = _mk(spark, [], PENDING_ITEM_SCHEMA)
    r = apply_batches(pending, lines, orders, items, customers, products)
    assert {(x.order_id, x.rule) for x in r.rejects.collect()} == {(502, "unknown_customer")}
    assert r.accepted.count() == 0


def test_later_batch_sees_earlier_acceptance_and_replay_rejects_all(spark):
    customers, products, orders, items, day, stamp = _shop(spark)
    # Order 600 arrives in batch 1 and again in batch 2; item 9100 is reused by order 601 in batch 3.
    pending = _mk(spark, [(600, 1, 1, day, "Pending", 1.0, stamp), (600, 2, 2, day, "Pending", 1.0, stamp),
                          (601, 3, 2, day, "Pending", 1.0, stamp), (602, 3, 2, day, "Pending", 1.0, stamp)],
                  PENDING_SCHEMA)
    lines = _mk(spark, [(9100, 1, 600, 10, 2, 2.5, 0), (9100, 3, 601, 10, 1, 2.5, 0),
                        (9101, 3, 602, 11, 1, 9.0, 0)], PENDING_ITEM_SCHEMA)
    r = apply_batches(pending, lines, orders, items, customers, products)
    assert {(x.batch_id, x.order_id) for x in r.accepted.collect()} == {(1, 600), (3, 602)}
    assert {(x.batch_id, x.order_id, x.rule) for x in r.rejects.collect()} == {
        (2, 600, "order_exists"), (3, 601, "item_exists")}
    again = apply_batches(pending, lines, r.orders, r.items, customers, r.products)
    assert again.accepted.count() == 0
    assert {(x.batch_id, x.order_id) for x in again.rejects.collect()} == {
        (1, 600), (2, 600), (3, 601), (3, 602)}


def test_adjust_stock_ignores_null_quantity_and_unknown_products(spark):
    _, products, _, _, _, _ = _shop(spark)
    deltas = spark.createDataFrame([(10, 3), (10, None), (11, 7), (99, 4)], "product_id long, quantity int")
    out = {x.product_id: x.stock_qty for x in adjust_stock(products, deltas).collect()}
    assert out == {10: 97, 11: -2, 12: None}
