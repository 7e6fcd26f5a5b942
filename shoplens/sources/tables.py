"""Table access: one Parquet dataset per table under a data folder.

The retail data set has a flat sales-line export (``retail_lines``), its raw
CSV landing lines (``export_lines``) and a shop database (customers,
products, orders, order items) with pending order batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The tables of the retail data set, in load order.
RETAIL_TABLES = (
    "retail_lines",
    "export_lines",
    "shop_customers",
    "shop_products",
    "shop_orders",
    "shop_order_items",
    "pending_orders",
    "pending_order_items",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def table_counts(spark: SparkSession, data_dir: str,
                 names: tuple[str, ...] = RETAIL_TABLES) -> DataFrame:
    """Row count of each table, exact repeats counted, as a post-load check.

    Each count is a scan-free metadata read for plain Parquet; the per-table
    results are combined into one small DataFrame of ``len(names)`` rows.
    """
    parts = [read_table(spark, data_dir, n).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def describe_table(df: DataFrame) -> DataFrame:
    """Each column's position, name, type and nullability, as rows."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields)]
    schema = T.StructType([
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (a top-k plan)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


#: Marks the tables that save_table registers.
_OWN_TABLE = "shoplens.saved"


def save_table(df: DataFrame, database: str, name: str, location: str) -> str:
    """Write ``df`` as Parquet to ``location/name`` and register it as ``database.name``.

    Creates the database when absent, with its own folder under ``location``
    (never the process's working folder).  The data folder must be new.  A table
    of that name that this function registered before is registered anew, and its
    files stay where they are; any other table of that name is an error, raised
    before anything is written.  Returns the qualified table name.
    """
    spark = df.sparkSession
    path = f"{location.rstrip('/')}/{name}"
    qualified = f"`{database}`.`{name}`"
    exists = spark.catalog.tableExists(f"{database}.{name}")
    if exists and not spark.sql(f"SHOW TBLPROPERTIES {qualified}").where(f"key = '{_OWN_TABLE}'").count():
        raise ValueError(f"{database}.{name} exists and was not written by this library")
    df.write.mode("errorifexists").parquet(path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location.rstrip('/')}/_{database}.db'")
    if exists:
        spark.sql(f"DROP TABLE {qualified}")
    spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}' TBLPROPERTIES ('{_OWN_TABLE}' = 'true')")
    return qualified


def insert_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to ``target`` by column name; unlisted columns become NULL."""
    aligned = rows.select([F.col(c).cast(target.schema[c].dataType) for c in rows.columns])
    return target.unionByName(aligned, allowMissingColumns=True).select(target.columns)
