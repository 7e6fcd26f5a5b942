"""Applying batches of pending orders to the shop tables, all-or-nothing per order.

A database would wrap each order in a transaction: insert the header, insert
its items, lower stock, and roll everything back if any statement breaks a
key or constraint.  Here a whole set of batches is applied as one set-based
job over immutable tables:

* Static rules are evaluated for all pending rows at once with joins and
  aggregates: a header is invalid if its ``order_id`` is on two headers of
  its batch (``duplicate_order``), already stored (``order_exists``) or its
  customer is unknown (``unknown_customer``); an item is invalid if its
  ``item_id`` is twice in its batch (``duplicate_item``), already stored
  (``item_exists``), its product is unknown (``unknown_product``) or no
  header of its batch carries its ``order_id`` (``no_header``).
* An order passing every static rule is a *candidate*.  Batches apply in
  ascending ``batch_id`` and each sees the orders and items accepted before
  it, so a candidate is rejected when an earlier batch accepted its order id
  or one of its item ids.  Only candidates sharing an id with another
  candidate can be affected; they are resolved by a short fixed-point loop in
  which a candidate is accepted once it is the earliest live occurrence of all
  its ids and rejected once an earlier occurrence is accepted.  The loop needs
  as many rounds as the longest chain of such conflicts, not one per batch.
* Accepted orders are appended with their items, and each product's stock
  falls by the accepted quantity.  Rejected orders change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize

ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "status", "total_amount")
ITEM_COLUMNS = ("item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct")
KEY = ["batch_id", "order_id"]


@dataclass
class BatchResult:
    """Outcome of applying pending batches.

    ``accepted``: one row per accepted order, its header plus ``item_count``.
    ``accepted_items``: the items of accepted orders.  ``rejects``: one row
    per rejected ``(batch_id, order_id, rule)``.  ``orders``, ``items`` and
    ``products``: the next state of the shop tables.
    """

    accepted: DataFrame
    accepted_items: DataFrame
    rejects: DataFrame
    orders: DataFrame
    items: DataFrame
    products: DataFrame


def adjust_stock(products: DataFrame, items: DataFrame, quantity: str = "quantity") -> DataFrame:
    """Lower each product's ``stock_qty`` by the summed ``quantity`` of ``items``.

    Quantities are summed per product first (map-side partial aggregation),
    so the join sees one delta per product.  Products without items keep
    their stock; NULL stock stays NULL; deltas for unknown products are
    ignored; stock may go negative.
    """
    deltas = (items.where(F.col(quantity).isNotNull()).groupBy("product_id")
              .agg(F.sum(quantity).alias("_delta")))
    joined = products.join(deltas, "product_id", "left")
    stock = (F.col("stock_qty") - F.coalesce(F.col("_delta"), F.lit(0))).cast("int")
    return joined.select(*[stock.alias(c) if c == "stock_qty" else F.col(c) for c in products.columns])


def _rule(df: DataFrame, name: str) -> DataFrame:
    return df.select("batch_id", "order_id", F.lit(name).alias("rule"))


def _static_rules(headers: DataFrame, items: DataFrame, stored_orders: DataFrame,
                  stored_items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    h = headers.select("batch_id", "order_id", "customer_id")
    i = items.select("batch_id", "order_id", "item_id", "product_id")
    dup_orders = h.groupBy(KEY).count().where(F.col("count") > 1)
    order_exists = h.join(stored_orders.select("order_id"), "order_id", "left_semi")
    unknown_customer = h.join(customers.select("customer_id"), "customer_id", "left_anti")
    dup_items = (i.join(i.groupBy("batch_id", "item_id").count().where(F.col("count") > 1),
                        ["batch_id", "item_id"], "left_semi"))
    item_exists = i.join(stored_items.select("item_id"), "item_id", "left_semi")
    unknown_product = i.join(products.select("product_id"), "product_id", "left_anti")
    no_header = i.join(h.select(*KEY), KEY, "left_anti")
    parts = [_rule(dup_orders, "duplicate_order"), _rule(order_exists, "order_exists"),
             _rule(unknown_customer, "unknown_customer"), _rule(dup_items, "duplicate_item"),
             _rule(item_exists, "item_exists"), _rule(unknown_product, "unknown_product"),
             _rule(no_header, "no_header")]
    return reduce(DataFrame.unionByName, parts)


def _candidate_ids(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Every order id and item id a candidate would store, as ``(batch_id, order_id, kind, id)``."""
    own = candidates.select(*KEY, F.lit("order").alias("kind"), F.col("order_id").alias("id"))
    held = (items.join(candidates, KEY, "left_semi")
            .select(*KEY, F.lit("item").alias("kind"), F.col("item_id").alias("id")))
    return own.unionByName(held)


def _resolve_conflicts(occurrences: DataFrame) -> DataFrame:
    """Accept or reject candidates that share an order or item id with another candidate.

    ``occurrences`` lists the shared ids of those candidates.  Returns the
    ``(batch_id, order_id)`` of the accepted ones.
    """
    status = materialize(occurrences.select(*KEY).distinct().withColumn("status", F.lit("open")),
                         "order_status")
    before = None
    while still_open := status.where(F.col("status") == "open").count():
        if still_open == before:
            raise RuntimeError(f"{still_open} conflicting orders can't be decided")
        before = still_open
        live = occurrences.join(status.where(F.col("status") != "rejected"), KEY)
        per_id = live.groupBy("kind", "id").agg(
            F.min("batch_id").alias("first_live"),
            F.min(F.when(F.col("status") == "accepted", F.col("batch_id"))).alias("first_accepted"))
        decision = (occurrences.join(per_id, ["kind", "id"])
                   .groupBy(*KEY).agg(
                       F.bool_or(F.coalesce(F.col("first_accepted") < F.col("batch_id"), F.lit(False)))
                       .alias("blocked"),
                       F.bool_and(F.col("first_live") == F.col("batch_id")).alias("ready")))
        status = (status.join(decision, KEY, "left")
                  .select(*KEY, F.when(F.col("status") != "open", F.col("status"))
                          .when(F.col("blocked"), "rejected")
                          .when(F.col("ready"), "accepted")
                          .otherwise("open").alias("status")))
        status = materialize(status, "order_status")
    return status.where(F.col("status") == "accepted").select(*KEY)


def apply_batches(pending_orders: DataFrame, pending_items: DataFrame, stored_orders: DataFrame,
                  stored_items: DataFrame, customers: DataFrame, products: DataFrame) -> BatchResult:
    """Apply all pending batches in ``batch_id`` order; see the module notes."""
    static = materialize(_static_rules(pending_orders, pending_items, stored_orders, stored_items,
                                       customers, products), "order_rules")
    all_orders = (pending_orders.select(*KEY).unionByName(pending_items.select(*KEY)).distinct())
    candidates = all_orders.join(static.select(*KEY), KEY, "left_anti")
    ids = _candidate_ids(candidates, pending_items)
    shared = ids.groupBy("kind", "id").count().where(F.col("count") > 1).select("kind", "id")
    conflicted = materialize(ids.join(shared, ["kind", "id"], "left_semi"), "order_conflicts")
    # Candidates outside any conflict are accepted; conflicted ones as resolved.
    accepted_keys = candidates.join(conflicted.select(*KEY), KEY, "left_anti")
    if not conflicted.isEmpty():
        accepted_keys = accepted_keys.unionByName(_resolve_conflicts(conflicted))
    accepted_keys = materialize(accepted_keys, "accepted_orders")

    item_counts = pending_items.groupBy(*KEY).agg(F.count(F.lit(1)).alias("item_count"))
    accepted = (pending_orders.join(accepted_keys, KEY, "left_semi")
                .join(item_counts, KEY, "left")
                .select("batch_id", *ORDER_COLUMNS,
                        F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint").alias("item_count")))
    accepted_items = pending_items.join(accepted_keys, KEY, "left_semi")

    # Rules that come from earlier batches, reported for every rejected order.
    first_accepted = accepted_keys.select(F.col("order_id"), F.col("batch_id").alias("_acc_batch"))
    order_again = (pending_orders.select(*KEY).join(first_accepted, "order_id")
                   .where(F.col("_acc_batch") < F.col("batch_id")))
    item_batches = accepted_items.select("item_id", F.col("batch_id").alias("_acc_batch"))
    item_again = (pending_items.select(*KEY, "item_id").join(item_batches, "item_id")
                  .where(F.col("_acc_batch") < F.col("batch_id")))
    rejects = (static.unionByName(_rule(order_again, "order_exists"))
               .unionByName(_rule(item_again, "item_exists"))
               .join(accepted_keys, KEY, "left_anti").distinct())

    orders_next = stored_orders.unionByName(accepted.select(*stored_orders.columns))
    items_next = stored_items.unionByName(accepted_items.select(*stored_items.columns))
    products_next = adjust_stock(products, accepted_items)
    return BatchResult(accepted, accepted_items, rejects, orders_next, items_next, products_next)
