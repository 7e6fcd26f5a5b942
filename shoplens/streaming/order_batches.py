"""Continuous apply of pending order batches as they complete.

Pending order headers and items land as files in two folders, and a batch
may arrive over several days.  The source system closes a batch by dropping
a manifest row ``(batch_id, previous_batch_id, order_rows, item_rows)`` once all
its rows were sent; the first batch names itself as its predecessor.  Three streams run:

* the header and item streams append every landed row to an arrival store,
  written per micro-batch (idempotent on replay);
* the manifest stream stores the manifests;
* whenever a closed batch has all its rows and the batch before it is applied,
  it is applied with
  :func:`shoplens.operators.orders.apply_batches` against the state left by
  earlier batches, and writes the accepted orders and items, the rejects and
  the new product stock under ``.../batch_id=<b>``; a commit marker for the
  batch is written last.

Every micro-batch of any of the three streams ends by applying whatever
batches have become ready, one at a time under a lock.  A batch with a
commit marker is never applied again, and a batch whose
outputs were written without a marker (a failure part-way) is redone from
scratch over its own folders, so a restart neither repeats nor skips a
batch.  Products (the catalog) are rewritten per batch; orders and items are
only appended.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.orders import apply_batches
from shoplens.session import path_exists

MANIFEST_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("previous_batch_id", T.LongType()),
    T.StructField("order_rows", T.LongType()),
    T.StructField("item_rows", T.LongType()),
])


def _arrivals(spark: SparkSession, state: str, kind: str, schema: T.StructType) -> DataFrame:
    path = f"{state}/arrivals/{kind}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])) \
        .parquet(path).drop("epoch")


def committed_batches(spark: SparkSession, state: str) -> DataFrame:
    """Batch ids listed in commit records; a group of batches commits with one record."""
    path = f"{state}/commits"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "batch_id long")
    return spark.read.parquet(path).select(F.col("applied_batch").alias("batch_id")).distinct()


def _applied(spark: SparkSession, state: str, part: str, base: DataFrame) -> DataFrame:
    path = f"{state}/{part}"
    if not path_exists(spark, path):
        return base
    done = spark.read.parquet(path).join(committed_batches(spark, state), "batch_id", "left_semi")
    return base.unionByName(done.select(*base.columns))


def _last_commit(spark: SparkSession, state: str) -> int:
    """The number of the latest commit record; 0 before the first."""
    path = f"{state}/commits"
    if not path_exists(spark, path):
        return 0
    return spark.read.parquet(path).agg(F.max("commit")).first()[0] or 0


def current_products(spark: SparkSession, state: str, products: DataFrame) -> DataFrame:
    """Products with stock as left by the latest commit."""
    path = f"{state}/products"
    if not path_exists(spark, path):
        return products
    commit = _last_commit(spark, state)
    return spark.read.parquet(f"{path}/commit={commit}").select(*products.columns) if commit else products


_APPLY_LOCK = threading.Lock()


def _manifests(spark: SparkSession, state: str) -> DataFrame:
    path = f"{state}/manifests"
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(T.StructType([*MANIFEST_SCHEMA.fields, T.StructField("epoch", T.LongType())])) \
        .parquet(path).select(*MANIFEST_SCHEMA.fieldNames()).distinct()


def apply_ready(spark: SparkSession, state: str, base: dict[str, DataFrame],
                order_schema: T.StructType, item_schema: T.StructType) -> list[int]:
    """Apply every closed batch whose rows have all arrived, each after its predecessor.

    A batch waits while the one before it is open, incomplete or unknown, so
    batches never apply out of order.  All ready batches are applied together by one
    set-based call, which gives the same result as applying them one by one.
    Returns the batch ids applied by this call.
    """
    with _APPLY_LOCK:
        # Only closed batches not yet applied reach the driver: a backlog, not the history.
        waiting = _manifests(spark, state).join(committed_batches(spark, state), "batch_id", "left_anti")
        closed = {r.batch_id: r for r in waiting.collect()}
        following = {r.previous_batch_id: b for b, r in closed.items() if r.previous_batch_id != b}
        done = committed_batches(spark, state).where(F.col("batch_id").isin(list(following))).collect()
        starts = [b for b, r in closed.items() if r.previous_batch_id == b] + [following[r.batch_id] for r in done]
        if not starts:
            return []
        heads = _arrivals(spark, state, "orders", order_schema)
        lines = _arrivals(spark, state, "items", item_schema)
        open_ids = list(closed)
        arrived = {}
        for kind, df in (("orders", heads), ("items", lines)):
            counts = df.where(F.col("batch_id").isin(open_ids)).groupBy("batch_id").count().collect()
            arrived[kind] = {r.batch_id: r["count"] for r in counts}
        ready = []
        for batch_id in starts:
            while (batch := closed.get(batch_id)) and arrived["orders"].get(batch_id, 0) >= batch.order_rows \
                    and arrived["items"].get(batch_id, 0) >= batch.item_rows:
                ready.append(batch_id)
                batch_id = following.get(batch_id)
        if ready:
            _apply_group(spark, state, base, ready, heads.where(F.col("batch_id").isin(ready)),
                         lines.where(F.col("batch_id").isin(ready)))
        return ready


def _apply_group(spark: SparkSession, state: str, base: dict[str, DataFrame], batch_ids: list[int],
                 heads: DataFrame, lines: DataFrame) -> None:
    stored_orders = _applied(spark, state, "orders", base["orders"])
    stored_items = _applied(spark, state, "items", base["items"])
    products = current_products(spark, state, base["products"])
    r = apply_batches(heads, lines, stored_orders, stored_items, base["customers"], products)

    def write(df: DataFrame, part: str) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch_id").parquet(f"{state}/{part}")

    write(r.accepted.select("batch_id", *base["orders"].columns), "orders")
    write(r.accepted_items.select("batch_id", *base["items"].columns), "items")
    write(r.rejects, "rejects")
    number = _last_commit(spark, state) + 1
    r.products.write.mode("overwrite").parquet(f"{state}/products/commit={number}")
    commit = spark.createDataFrame([(b,) for b in batch_ids], "applied_batch long").coalesce(1)
    commit.write.mode("overwrite").parquet(f"{state}/commits/commit={number}")


def start(spark: SparkSession, sources: dict[str, str], state: str, base: dict[str, DataFrame],
          available_now: bool = True) -> list[StreamingQuery]:
    """Start the three streams; ``sources`` maps ``orders``, ``items``, ``manifests`` to folders.

    ``base`` holds the stored shop tables: ``orders``, ``items``,
    ``customers`` and ``products``.  Every micro-batch of any stream first
    stores what it read (overwriting its own epoch folder on replay), then
    applies whatever batches have become ready.
    """
    order_schema = spark.read.parquet(sources["orders"]).schema
    item_schema = spark.read.parquet(sources["items"]).schema

    def store(kind: str):
        def write(batch: DataFrame, epoch: int) -> None:
            batch.write.mode("overwrite").parquet(f"{state}/{kind}/epoch={epoch}")
            apply_ready(spark, state, base, order_schema, item_schema)
        return write

    def run(df: DataFrame, name: str, fn) -> StreamingQuery:
        w = df.writeStream.option("checkpointLocation", f"{state}/checkpoints/{name}").foreachBatch(fn)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start()

    return [run(spark.readStream.schema(order_schema).parquet(sources["orders"]), "orders",
                store("arrivals/orders")),
            run(spark.readStream.schema(item_schema).parquet(sources["items"]), "items",
                store("arrivals/items")),
            run(spark.readStream.schema(MANIFEST_SCHEMA).parquet(sources["manifests"]), "manifests",
                store("manifests"))]


def final_stock(spark: SparkSession, state: str, products: DataFrame) -> DataFrame:
    """Stock per product after every committed batch."""
    return current_products(spark, state, products).select("product_id", "stock_qty")


def read_part(spark: SparkSession, state: str, part: str) -> DataFrame:
    """Committed ``orders``, ``items`` or ``rejects`` written by the stream."""
    data = spark.read.parquet(f"{state}/{part}")
    return data.join(committed_batches(spark, state), "batch_id", "left_semi")
