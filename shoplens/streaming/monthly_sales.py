"""Monthly sales totals kept current as sales lines land.

Lines may land up to a year after their order date and must still count in
their month, so there is no watermark: the aggregation state keeps one row
per calendar month (a bound set by the calendar, not by the data volume) for
as long as the job runs.  Every micro-batch writes the complete, small table
of monthly totals as a new snapshot; readers take the latest snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.dates import month_start, parse_month_first
from shoplens.session import scoped_conf


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Sales per calendar month of the text order date (NULL month for unreadable dates)."""
    month = month_start(parse_month_first("order_date", ("/", "-"))).alias("month_start")
    return lines.groupBy(month).agg(F.sum("sales").alias("total_sales"))


def start(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, table: str,
          files_per_trigger: int | None = None, available_now: bool = True,
          state_partitions: int = 8) -> StreamingQuery:
    """Start the stream from Parquet files landing in ``source``.

    Files are taken oldest first; ``files_per_trigger`` bounds each
    micro-batch.  Snapshots go to ``table/batch=<id>``.  The state holds one
    row per month, so it is kept in ``state_partitions`` partitions (fixed
    when the checkpoint is first created), whatever the session's shuffle
    partition count; input is pre-aggregated in every task before it reaches
    the state.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    totals = monthly_totals(reader.parquet(source).select("order_date", "sales"))

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(write_snapshot))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with scoped_conf(spark, {"spark.sql.shuffle.partitions": str(state_partitions)}):
        return writer.start()


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The latest snapshot of monthly totals."""
    snapshots = spark.read.parquet(table)
    latest = snapshots.groupBy().agg(F.max("batch").alias("batch"))
    return snapshots.join(latest, "batch", "left_semi").drop("batch")
