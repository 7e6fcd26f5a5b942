"""Ingesting raw CSV landing files of the sales export into the staging table.

Landing files arrive as text; here they are given as rows of
``(file_name, line_no, line)``, one per text line, line 1 being the header.
Parsing is done with Spark's own CSV field parser (``from_csv``) per line, so
a file of any size is spread over many tasks; only the header check needs
the file's first line, and it reaches the data lines through a join on
``file_name`` (broadcast by adaptive execution when the file list is small,
skew-split when one file is very large).

A file is accepted only if its header is exactly :data:`HEADER`.  A data
line of an accepted file is accepted when it has exactly 18 fields, an
integer Row ID, a plain decimal Discount, an integer or empty Quantity and a
plain decimal or empty Sales and Profit.  Everything else is quarantined with
the file, line number and a reason.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.session import path_exists
from shoplens.sources.headers import QUOTED

# Expected header of a sales export file, field by field.
HEADER_FIELDS = (
    "Row ID", "Order ID", "Order Date", "Customer Name", "Segment", "Country", "City", "State",
    "Postal Code", "Region", "Product ID", "Product Name", "Category", "Sub-Category",
    "Sales", "Quantity", "Discount", "Profit",
)
HEADER = ",".join(HEADER_FIELDS)

# Staging column for each header field, in file order.
FIELD_COLUMNS = (
    "row_id", "order_id", "order_date", "customer_name", "segment", "country", "city", "state",
    "postal_code", "region", "product_id", "product_name", "category", "sub_category",
    "sales", "quantity", "discount", "profit",
)

STAGING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("row_id", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in FIELD_COLUMNS[1:14]],
    T.StructField("sales", T.DecimalType(10, 2)),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.DecimalType(4, 2)),
    T.StructField("profit", T.DecimalType(10, 2)),
])

# Columns of the stored staging lines: classified lines plus the load they came in.
STORED_SCHEMA = T.StructType([
    *STAGING_SCHEMA.fields,
    T.StructField("reason", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("outcome", T.StringType()),
])

_INTEGER = r"^-?[0-9]+$"
_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Marker that never occurs in a line, so that from_csv keeps empty fields apart from NULL.
_NO_NULL = "\u0000"


def _field_count(text: Column) -> Column:
    """Number of comma-separated fields, commas inside quoted fields not counted."""
    bare = F.regexp_replace(text, QUOTED, "")
    return F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + 1


def lines_to_store(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """All lines but the headers of accepted files, with ``header_ok``: whether their file is accepted."""
    fits = F.regexp_replace("line", "\r$", "") == F.lit(header)
    headers = (lines.where(F.col("line_no") == 1).groupBy(F.col("file_name").alias("_file"))
               .agg(F.bool_and(fits).alias("header_ok")))
    return (lines.join(headers, F.col("file_name") == F.col("_file"), "left").drop("_file")
            .withColumn("header_ok", F.coalesce("header_ok", F.lit(False)))
            .where(~(F.col("header_ok") & (F.col("line_no") == 1))))


def classify_lines(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Every landing line once, as accepted staging row or quarantined line.

    Columns: the staging columns (NULL for quarantined lines), ``outcome``
    (``accepted`` or ``quarantined``), ``reason`` and the raw ``line`` (both
    NULL for accepted lines).  Header lines of accepted files are left out.
    Computing both outcomes in one projection parses each line exactly once.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    good = lines_to_store(lines, header)

    schema = ", ".join(f"f{i} string" for i in range(len(FIELD_COLUMNS)))
    options = {"escape": '"', "quote": '"', "nullValue": _NO_NULL, "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    parsed = good.select("file_name", "line_no", "line", "header_ok",
                         _field_count(text).alias("_n"),
                         F.from_csv(text, schema, options).alias("_f"))
    # Each step is its own projection: an expensive column used several times
    # above is then computed once per line instead of once per use.
    fields = parsed.select("file_name", "line_no", "line", "header_ok", "_n",
                           *[F.trim(F.col(f"_f.f{i}")).alias(c) for i, c in enumerate(FIELD_COLUMNS)])
    casts = {"row_id": "bigint", "quantity": "int", "sales": "decimal(10,2)",
             "discount": "decimal(4,2)", "profit": "decimal(10,2)"}
    typed = fields.select("*", *[F.col(c).try_cast(t).alias(f"_{c}") for c, t in casts.items()])

    def bad_number(c: str, shape: str, optional: bool) -> Column:
        wrong = ~F.coalesce(F.col(c).rlike(shape), F.lit(False)) | F.col(f"_{c}").isNull()
        return ~(F.coalesce(F.col(c), F.lit("")) == "") & wrong if optional else wrong

    reason = (F.when(~F.col("header_ok"), "bad_header")
              .when(F.col("_n") != len(FIELD_COLUMNS), "field_count")
              .when(bad_number("row_id", _INTEGER, False), "bad_row_id")
              .when(bad_number("quantity", _INTEGER, True), "bad_quantity")
              .when(bad_number("sales", _DECIMAL, True), "bad_sales")
              .when(bad_number("discount", _DECIMAL, False), "bad_discount")
              .when(bad_number("profit", _DECIMAL, True), "bad_profit"))
    labelled = typed.select("*", reason.alias("reason"))
    ok = F.col("reason").isNull()
    values = [F.when(ok, F.col(f"_{c}") if c in casts else F.nullif(F.col(c), F.lit(""))).alias(c)
              for c in FIELD_COLUMNS]
    return labelled.select("file_name", "line_no", *values,
                           F.when(ok, "accepted").otherwise("quarantined").alias("outcome"),
                           "reason", F.when(~ok, F.col("line")).alias("line"))


def parse_lines(lines: DataFrame, header: str = HEADER) -> tuple[DataFrame, DataFrame]:
    """Split landing lines into accepted staging rows and quarantined lines.

    Returns ``(accepted, quarantine)``: ``accepted`` has the columns of
    :data:`STAGING_SCHEMA`; ``quarantine`` has ``file_name``, ``line_no``,
    ``reason`` and the raw ``line``.
    """
    classified = classify_lines(lines, header)
    return split_outcomes(classified)


def split_outcomes(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, quarantine)`` views of classified lines."""
    accepted = classified.where(F.col("outcome") == "accepted").select(*STAGING_SCHEMA.fieldNames())
    quarantine = classified.where(F.col("outcome") == "quarantined").select(
        "file_name", "line_no", "reason", "line")
    return accepted, quarantine


def ingest(lines: DataFrame, staging_dir: str) -> str:
    """Append the lines of files not loaded before to the staging table.

    Layout under ``staging_dir``: ``lines/`` partitioned by ``load_id`` and
    ``outcome`` (accepted rows and quarantined lines, written in one pass),
    and ``loads/``, the list of loaded files per load, written last as the
    commit record.  Readers see only committed loads (see
    :func:`read_staging`), so a load that dies half-way leaves nothing
    visible, and a rerun over files already loaded adds nothing.  Before the
    commit the stored lines are counted, and a count other than that of the
    lines given is an error.  ``reports/`` keeps the counts of each load by
    outcome.  Returns the new ``load_id``.
    """
    spark = lines.sparkSession
    load_id = uuid.uuid4().hex
    loads_path = f"{staging_dir}/loads"
    if path_exists(spark, loads_path):
        done = spark.read.parquet(loads_path).select("file_name")
        lines = lines.join(done, "file_name", "left_anti")
    tag = F.lit(load_id).alias("load_id")
    classify_lines(lines).select("*", tag).write.mode("append") \
        .partitionBy("load_id", "outcome").parquet(f"{staging_dir}/lines")
    stored = spark.read.schema(STORED_SCHEMA).parquet(f"{staging_dir}/lines").where(F.col("load_id") == load_id) \
        if path_exists(spark, f"{staging_dir}/lines/load_id={load_id}") else spark.createDataFrame([], STORED_SCHEMA)
    counts = {row.outcome: row["count"] for row in stored.groupBy("outcome").count().collect()}
    expected = lines_to_store(lines).count()
    if sum(counts.values()) != expected:
        raise RuntimeError(f"load {load_id} stored {counts} of {expected} lines")
    spark.createDataFrame([(load_id, counts.get("accepted", 0), counts.get("quarantined", 0))],
                          "load_id string, accepted long, quarantined long").coalesce(1) \
        .write.mode("append").parquet(f"{staging_dir}/reports")
    lines.select("file_name").distinct().select("file_name", tag) \
        .write.mode("append").parquet(loads_path)
    return load_id


def read_staging(spark: SparkSession, staging_dir: str, part: str = "lines") -> DataFrame:
    """Committed rows of the staging table (``part="lines"``) or its quarantine."""
    accepted_part = part == "lines"
    data_path = f"{staging_dir}/lines"
    if not path_exists(spark, f"{staging_dir}/loads") or not path_exists(spark, data_path):
        schema = STAGING_SCHEMA if accepted_part else T.StructType([
            T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
            T.StructField("reason", T.StringType()), T.StructField("line", T.StringType())])
        return spark.createDataFrame([], schema)
    committed = spark.read.parquet(f"{staging_dir}/loads").select("load_id").distinct()
    data = spark.read.schema(STORED_SCHEMA).parquet(data_path).join(committed, "load_id", "left_semi") \
        .drop("load_id")
    accepted, quarantine = split_outcomes(data)
    return accepted if accepted_part else quarantine


def load_report(staging: DataFrame, n: int = 10) -> dict:
    """Post-load checks: row count, column names and types, and a preview.

    Raises when the staging columns or their types are not the declared ones.
    """
    columns = [(f.name, f.dataType.simpleString()) for f in staging.schema.fields]
    declared = [(f.name, f.dataType.simpleString()) for f in STAGING_SCHEMA.fields]
    if columns != declared:
        raise ValueError(f"staging columns {columns} differ from the declared {declared}")
    return {
        "row_count": staging.count(),
        "columns": columns,
        "preview": staging.orderBy("file_name", "line_no").limit(n).collect(),
    }
