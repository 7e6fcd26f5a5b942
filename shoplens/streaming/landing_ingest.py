"""Continuous landing ingest: new landing files are parsed and appended as they arrive.

Each landing file arrives whole as rows ``(file_name, line_no, line)`` in a
Parquet file, so one micro-batch always holds complete files and the
per-file header check of :func:`shoplens.sources.landing.parse_lines`
applies unchanged.  Accepted rows and quarantined lines of micro-batch ``n``
are written in one pass to ``lines/batch=n`` (overwritten if the batch is
replayed after a failure), then a commit marker for ``n`` is written; readers only see
committed batches.  The stream's checkpoint records which files were taken,
so a restart resumes without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.session import path_exists
from shoplens.sources.landing import STORED_SCHEMA, classify_lines, split_outcomes

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def start(spark: SparkSession, source: str, checkpoint: str, staging: str,
          files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start ingesting landing files dropped (as Parquet line files) into ``source``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.parquet(source)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        classify_lines(batch).write.mode("overwrite").partitionBy("outcome") \
            .parquet(f"{staging}/lines/batch={batch_id}")
        spark.createDataFrame([(batch_id,)], "batch long").write.mode("overwrite") \
            .parquet(f"{staging}/commits/batch={batch_id}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_committed(spark: SparkSession, staging: str, part: str = "lines") -> DataFrame:
    """Rows of committed micro-batches: accepted ``lines`` or ``quarantine``."""
    if not path_exists(spark, f"{staging}/commits"):
        empty = spark.createDataFrame([], STORED_SCHEMA).drop("load_id")
        accepted, quarantine = split_outcomes(empty)
        return accepted if part == "lines" else quarantine
    commits = spark.read.schema("batch long").parquet(f"{staging}/commits")
    fields = [f for f in STORED_SCHEMA.fields if f.name != "load_id"]
    stored = T.StructType([*fields, T.StructField("batch", T.LongType())])
    data = spark.read.schema(stored).parquet(f"{staging}/lines")
    committed = data.join(commits.select("batch").distinct(), "batch", "left_semi").drop("batch")
    accepted, quarantine = split_outcomes(committed)
    return accepted if part == "lines" else quarantine


def staging_columns(staged: DataFrame) -> DataFrame:
    """The staging columns reported by the continuous ingest."""
    return staged.select("file_name", "line_no", "row_id", "order_id", "order_date", "customer_name",
                         "sales", "quantity", "discount", "profit")
