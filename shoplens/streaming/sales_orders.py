"""The order table kept current while sales lines land.

An order is its line with the lowest row id.  Its lines may land years apart and
in any order, so there is no watermark: the state keeps one row per order, in
RocksDB on the executors' disks.  Every micro-batch writes the orders that it
touched, with the row id they come from.  Of an order's versions the one with the
lowest row id is always the latest, so a batch that is written twice, or read
while it is being replaced, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.dates import parse_month_first
from shoplens.operators.normalize import ORDER_COLUMNS, first_per_key
from shoplens.session import path_exists, scoped_conf

_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def first_lines(lines: DataFrame) -> DataFrame:
    """The first line (lowest ``row_id``) of each order, its date parsed month first."""
    dated = lines.withColumn("order_date", parse_month_first("order_date"))
    first = F.min(F.struct("row_id", *[c for c in ORDER_COLUMNS if c != "order_id"])).alias("first")
    return dated.groupBy("order_id").agg(first).select("order_id", "first.*")


def start(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, table: str,
          files_per_trigger: int | None = None, available_now: bool = True,
          state_partitions: int | None = None) -> StreamingQuery:
    """Start the stream from Parquet files landing in ``source``.

    ``files_per_trigger`` bounds each micro-batch.  The number of
    ``state_partitions`` (default: the session's shuffle partitions) is fixed
    when the checkpoint is first created.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    orders = first_lines(reader.parquet(source).select("row_id", *ORDER_COLUMNS))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = (orders.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_changes))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    settings = _STATE | ({"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {})
    with scoped_conf(spark, settings):
        return writer.start()


def read_orders(spark: SparkSession, table: str) -> DataFrame:
    """The current order table.  Raises before the first batch is written."""
    if not path_exists(spark, table):
        raise ValueError(f"no orders at {table}: the stream has not written a batch yet")
    return first_per_key(spark.read.parquet(table), "order_id", "row_id", ORDER_COLUMNS)
