"""A table stored by month that takes many small appends and merges their files.

Data files are never changed.  A version of the store is a short list of the
folders that hold each month's rows, and readers take the latest one.  So an
append or a merge shows all at once, and a reader that began before a merge goes
on with the files it knows.  Files that no version needs any more stay until
whoever runs the store removes them.
"""

from __future__ import annotations

import datetime as dt
import itertools
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.layout import MONTH_COLUMN, write_by_month
from shoplens.session import path_exists

MAX_FILE_BYTES = 128 << 20
_FOLDERS = "month string, load string"
#: Begins the names of loads that a merge has made.
_MERGED = "merged-"


def _versions(spark: SparkSession, location: str) -> list[int]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{location}/versions")
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in system.listStatus(path)] if system.exists(path) else []
    return sorted(int(name) for name in names if name.isdigit() and path_exists(spark, f"{location}/versions/{name}/_SUCCESS"))


def folders(spark: SparkSession, location: str) -> set[tuple[str, str]]:
    """The latest version: each month's folders as ``(month, load)``, a few per month."""
    versions = _versions(spark, location)
    return set(map(tuple, spark.read.schema(_FOLDERS).parquet(f"{location}/versions/{versions[-1]}").collect())) if versions else set()


def _commit(spark: SparkSession, location: str, load: str, replaced: set[tuple[str, str]]) -> None:
    """Make a version in which the folders of ``load`` stand for ``replaced``; if others commit first, do it again on theirs."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{location}/data/load={load}")
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in system.listStatus(path)]
    added = {(name.split("=", 1)[1], load) for name in names if name.startswith(f"{MONTH_COLUMN}=")}
    while True:
        versions, current = _versions(spark, location), folders(spark, location)
        rows = spark.createDataFrame(sorted((current - replaced) | added), _FOLDERS).coalesce(1)
        target = f"{location}/versions/{versions[-1] + 1 if versions else 0}"
        try:
            rows.write.mode("errorifexists").parquet(target)
            return
        except AnalysisException:
            if not path_exists(spark, target):
                raise


def append(df: DataFrame, location: str, date_col: str = "order_date") -> None:
    """Add the rows of ``df`` to the store."""
    load = uuid.uuid4().hex
    write_by_month(df, f"{location}/data/load={load}", date_col)
    _commit(df.sparkSession, location, load, set())


def _read_folders(spark: SparkSession, location: str, chosen: set[tuple[str, str]]) -> DataFrame:
    if not chosen:
        raise ValueError(f"the store at {location} has no such rows")
    paths = [f"{location}/data/load={load}/{MONTH_COLUMN}={month}" for month, load in sorted(chosen)]
    return spark.read.option("basePath", f"{location}/data").parquet(*paths)


def read(spark: SparkSession, location: str, months: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """All rows of the latest version, or those of the first to the last of ``months``; folders of others aren't listed."""
    chosen = folders(spark, location)
    if months:
        chosen = {(month, load) for month, load in chosen if str(months[0])[:7] <= month[:7] <= str(months[1])[:7]}
    return _read_folders(spark, location, chosen).drop("load")


def _files(spark: SparkSession, location: str, *keys: str) -> DataFrame:
    files = _read_folders(spark, location, folders(spark, location)).groupBy(
        MONTH_COLUMN, "load", "_metadata.file_path", "_metadata.file_size").count()
    return files.groupBy(*keys).agg(F.sum("count").alias("row_count"), F.count("*").alias("file_count"),
                                    F.sum("file_size").alias("bytes"))


def month_files(spark: SparkSession, location: str) -> DataFrame:
    """Per month its number of rows, files and bytes: ``order_month, row_count, file_count, bytes``."""
    return _files(spark, location, MONTH_COLUMN)


def merge_files(spark: SparkSession, location: str, max_bytes: int = MAX_FILE_BYTES, date_col: str = "order_date") -> list[str]:
    """Merge the small files of every month; return the months that had any.

    The merged files have at most about ``max_bytes`` and their rows are in order
    of the date.  Appends whose files are at least half as large, and what an
    earlier merge made, are left alone until further small files come; so a second
    run does nothing.  Rows may be appended meanwhile.
    """
    small: dict = {}
    for row in _files(spark, location, MONTH_COLUMN, "load").collect():  # one row per month and append
        if row.bytes < row.file_count * max_bytes / 2:
            small.setdefault(row[MONTH_COLUMN], []).append(row)
    small = {month: rows for month, rows in small.items()
             if sum(row.file_count for row in rows) > 1 and not (len(rows) == 1 and rows[0].load.startswith(_MERGED))}
    if not small:
        return []
    names = {month: str(month) if month else "__HIVE_DEFAULT_PARTITION__" for month in small}
    replaced = {(names[month], row.load) for month, rows in small.items() for row in rows}
    needed = {month: -(-sum(row.bytes for row in rows) // max_bytes) for month, rows in small.items()}
    first = dict(zip(needed, [0, *itertools.accumulate(needed.values())], strict=False))
    rows = _read_folders(spark, location, replaced).drop("load")
    # A month that needs several files is cut at dates with about as many rows between them.
    most = max(needed.values())
    cuts = rows.groupBy(F.col(MONTH_COLUMN).alias("month")).agg(
        F.percentile_approx(date_col, [n / most for n in range(1, most)] or [1.0]).alias("cuts"))
    targets = spark.createDataFrame([(month, first[month], needed[month]) for month in small], "target date, first int, needed int")
    targets = cuts.join(targets, F.col("month").eqNullSafe(F.col("target"))).drop("target")
    place = F.size(F.filter("cuts", lambda cut: cut < F.col(date_col)))
    file = F.col("first") + F.when(F.col("needed") > 1, F.floor(place * F.col("needed") / most)).otherwise(0)
    load = f"{_MERGED}{uuid.uuid4().hex}"
    (rows.join(F.broadcast(targets), F.col(MONTH_COLUMN).eqNullSafe(F.col("month")))
     .repartitionById(sum(needed.values()), file.cast("int")).select(rows.columns).sortWithinPartitions(MONTH_COLUMN, date_col)
     .write.partitionBy(MONTH_COLUMN).parquet(f"{location}/data/load={load}"))
    _commit(spark, location, load, replaced)
    return sorted(names.values())
