"""Date layout: orders stored by calendar month so date-range reads skip data.

A database index on the order date lets a range query touch only matching
rows.  Parquet has no index; instead the rows are written in folders per
month of the date (``order_month=YYYY-MM-01``) and sorted by date inside each
file.  A range read then prunes whole month folders (partition pruning) and
skips row groups within a month by their min/max statistics (pushed filters).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONTH_COLUMN = "order_month"


def write_by_month(df: DataFrame, path: str, date_col: str = "order_date",
                   mode: str = "errorifexists") -> None:
    """Write ``df`` under ``path`` in one folder per month of ``date_col``.

    Rows are range-partitioned by (month, date) so each task writes a
    contiguous stretch of dates: a busy month is spread over several tasks
    and files instead of landing in one, and files cover narrow date ranges.
    """
    month = F.trunc(F.col(date_col), "month").alias(MONTH_COLUMN)
    (df.select("*", month)
       .repartitionByRange(F.col(MONTH_COLUMN), F.col(date_col))
       .sortWithinPartitions(date_col)
       .write.mode(mode).partitionBy(MONTH_COLUMN).parquet(path))


def read_date_range(spark: SparkSession, path: str, start: dt.date, end: dt.date,
                    date_col: str = "order_date") -> DataFrame:
    """Rows of a month layout with ``start <= date_col <= end``.

    The filter on the month column prunes folders; the filter on the date
    itself is pushed to the Parquet reader.
    """
    first_month = start.replace(day=1)
    df = spark.read.parquet(path)
    return (df.where((F.col(MONTH_COLUMN) >= F.lit(first_month)) & (F.col(MONTH_COLUMN) <= F.lit(end)))
              .where((F.col(date_col) >= F.lit(start)) & (F.col(date_col) <= F.lit(end)))
              .drop(MONTH_COLUMN))


def read_all(spark: SparkSession, path: str) -> DataFrame:
    """Every row of a month layout, without the month column."""
    return spark.read.parquet(path).drop(MONTH_COLUMN)
