"""A ranking of customers by sales that is kept current from load to load.

Totals are cut into ranges.  Each range is stored with its number of customers,
and each customer with the number of those ahead within the range.  A rank is
that number plus all customers of higher ranges.  So a load sorts anew only the
ranges that its customers leave or enter; in all others ranks move by a sum.

Stored files are never changed.  Every load adds one row to the list of
versions, which names the folder of each range, so readers see a load whole or
not at all, and earlier rankings stay readable.  One load may run at a time.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import materialize, path_exists

#: About how many customers a range has when it is cut; one with twice as many different totals is cut again.
RANGE_CUSTOMERS = 1_000_000
_TOTAL = "decimal(20,2)"
_VERSION = (f"version long, load string, cuts array<{_TOTAL}>, "
            "ranges array<struct<number: int, folder: string, customers: long, totals: long>>")
_MEMBERS = f"customer_name string, total_sales {_TOTAL}, ahead long, range int"


def _versions(spark: SparkSession, location: str) -> DataFrame:
    path = f"{location}/versions"
    return spark.read.schema(_VERSION).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _VERSION)


def _members(spark: SparkSession, location: str, ranges: list[Row]) -> DataFrame:
    if not ranges:
        return spark.createDataFrame([], _MEMBERS)
    paths = [f"{location}/customers/folder={part.folder}/range={part.number}" for part in ranges]
    return spark.read.schema(_MEMBERS).option("basePath", f"{location}/customers").parquet(*paths).drop("folder")


def _range_of(total: Column, cuts: list) -> Column:
    """The number of a total's range: 0 for the highest, and one of its own for NULL after all others."""
    higher = F.filter(F.lit(cuts).cast(f"array<{_TOTAL}>"), lambda cut: cut > total) if cuts else F.array()
    return F.when(total.isNull(), len(cuts) + 1).otherwise(F.size(higher))


def _write(customers: DataFrame, location: str, cuts: list) -> list[Row]:
    """Store ``customer_name, total_sales`` by range, with the customers ahead in it; return the ranges written."""
    spark, folder = customers.sparkSession, f"f-{uuid.uuid4().hex}"
    placed = customers.withColumn("range", _range_of(F.col("total_sales"), cuts))
    higher = Window.partitionBy("range").orderBy(F.desc("total_sales")).rowsBetween(Window.unboundedPreceding, -1)
    # Counted per total first, so a total that very many share is one row in the window.
    totals = placed.groupBy("range", "total_sales").count().select(
        F.col("range").alias("in_range"), F.col("total_sales").alias("total"),
        F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("ahead"))
    (placed.join(totals, (F.col("range") == F.col("in_range")) & F.col("total_sales").eqNullSafe(F.col("total")))
     .select("customer_name", "total_sales", "ahead", "range").hint("rebalance", "range")
     .write.partitionBy("range").parquet(f"{location}/customers/folder={folder}"))
    written = spark.read.schema(_MEMBERS).parquet(f"{location}/customers/folder={folder}")
    return (written.groupBy(F.col("range").alias("number"), F.lit(folder).alias("folder"))
            .agg(F.count("*").alias("customers"), F.count_distinct("ahead").alias("totals")).collect())


def _cuts(customers: DataFrame, range_customers: int) -> list:
    """Totals that part the customers into ranges of about the same size, highest first."""
    parts = -(-customers.count() // range_customers)
    if parts < 2:
        return []
    shares = [part / parts for part in range(1, parts)]
    found = customers.agg(F.percentile_approx("total_sales", shares, max(10_000, 10 * parts))).first()[0]
    return sorted(set(found or []), reverse=True)


def add_load(orders: DataFrame, location: str, load: str, range_customers: int = RANGE_CUSTOMERS) -> None:
    """Add the ``customer_name, sales`` of new orders to the ranking at ``location``, made if absent.

    A load whose name was counted before is skipped, so a failed job can be run
    again.  Names compare exactly and NULL is one customer.
    """
    spark = orders.sparkSession
    versions = _versions(spark, location)
    if not versions.where(F.col("load") == load).isEmpty():
        return
    last = versions.orderBy(F.desc("version")).first()
    added = orders.groupBy("customer_name").agg(F.sum("sales").cast(_TOTAL).alias("total_sales"))
    if last is None:
        added = materialize(added, "customer-totals")
        number, cuts = 0, _cuts(added, range_customers)
        ranges = _write(added, location, cuts)
    else:
        number, cuts = last.version + 1, last.cuts
        before = _members(spark, location, last.ranges)
        stored = before.select(F.col("customer_name").alias("name"), F.col("total_sales").alias("total"), "range")
        total = F.coalesce(F.col("total") + F.col("total_sales"), "total", "total_sales").cast(_TOTAL)
        moved = materialize(
            added.join(stored, F.col("customer_name").eqNullSafe(F.col("name")), "left")
            .select("customer_name", total.alias("total_sales"), F.array("range", _range_of(total, cuts)).alias("ranges")),
            "moved-customers")
        changed = {row[0] for row in moved.select(F.explode("ranges")).distinct().collect()}
        names = moved.select(F.col("customer_name").alias("name"))
        stay = (_members(spark, location, [part for part in last.ranges if part.number in changed])
                .join(names, F.col("customer_name").eqNullSafe(F.col("name")), "left_anti"))
        ranges = [part for part in last.ranges if part.number not in changed]
        if changed:
            ranges += _write(stay.select("customer_name", "total_sales").union(moved.drop("ranges")), location, cuts)
    if last is not None and any(part.totals > 2 * range_customers for part in ranges):
        customers = _members(spark, location, ranges).select("customer_name", "total_sales")
        cuts = _cuts(customers, range_customers)
        ranges = _write(customers, location, cuts)
    version = [(number, load, cuts, [tuple(part) for part in sorted(ranges, key=lambda part: part.number)])]
    spark.createDataFrame(version, _VERSION).coalesce(1).write.mode("append").parquet(f"{location}/versions")


def read_ranking(spark: SparkSession, location: str, load: str | None = None) -> DataFrame:
    """The ranking after ``load``, by default the last: ``customer_name, total_sales, sales_rank``.

    Equal totals share a rank and leave a gap; customers without any known sales come last.
    """
    versions = _versions(spark, location)
    last = (versions.where(F.col("load") == load) if load else versions).orderBy(F.desc("version")).first()
    if last is None:
        raise ValueError(f"the ranking at {location} has no load {load or ''}".rstrip())
    counts = [part.customers for part in last.ranges]
    higher = zip([part.number for part in last.ranges], itertools.accumulate(counts, initial=0), strict=False)
    offsets = F.broadcast(spark.createDataFrame(list(higher), "range int, higher long"))  # one row per range
    return _members(spark, location, last.ranges).join(offsets, "range").select(
        "customer_name", "total_sales", (F.col("higher") + F.col("ahead") + 1).alias("sales_rank"))
