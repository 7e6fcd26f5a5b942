"""Find the rows in which two tables differ, cheaply where they agree.

Rows are dealt to buckets by their hash.  Each bucket is summed up in a row count
and a checksum that doesn't depend on the order of its rows, so every task sends
a few numbers per bucket.  In buckets whose sums differ the hashes of rows are
counted, and only rows whose hash one side has more often are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize

#: More buckets leave fewer equal rows beside a different one, at some memory per task.
BUCKETS = 1 << 16
#: Most differing hashes that are sent whole to every executor.
BROADCAST_ROWS = 1_000_000


def row_hash(df: DataFrame) -> Column:
    """A hash of all columns of ``df``.  It passes over NULL, so which columns are NULL is hashed too."""
    return F.xxhash64(*df.columns, *[F.isnull(c) for c in df.columns])


def _hashed(df: DataFrame) -> DataFrame:
    return df.withColumn("_hash", row_hash(df))


def differing_buckets(source: DataFrame, copy: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Per bucket of different content, its number of rows on either side: ``bucket, source_rows, copy_rows``.

    One more row, whose ``bucket`` is NULL, has the numbers of all equal buckets together.
    """
    low, high = F.col("_hash").bitwiseAND(0xFFFFFFFF), F.shiftright("_hash", 32)

    def sums(df: DataFrame, side: str) -> DataFrame:
        return _hashed(df).groupBy(F.pmod("_hash", F.lit(buckets)).alias("bucket")).agg(
            F.count("*").alias(f"{side}_rows"), F.sum(low).alias(f"{side}_low"), F.sum(high).alias(f"{side}_high"))

    both = sums(source, "source").join(sums(copy, "copy"), "bucket", "full")
    same = (F.col("source_rows") == F.col("copy_rows")) & (F.col("source_low") == F.col("copy_low")) & (
        F.col("source_high") == F.col("copy_high"))
    return both.groupBy(F.when(~F.coalesce(same, F.lit(False)), F.col("bucket")).alias("bucket")).agg(
        F.coalesce(F.sum("source_rows"), F.lit(0)).alias("source_rows"), F.coalesce(F.sum("copy_rows"), F.lit(0)).alias("copy_rows"))


def differing_rows(source: DataFrame, copy: DataFrame, found: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """The distinct rows of the buckets ``found`` that one side has more often, with ``missing`` and ``extra``.

    ``missing`` counts the rows that ``copy`` lacks, ``extra`` those that ``source``
    lacks; repeated rows count each time, and NULL equals NULL.
    """
    wanted = F.broadcast(found.where("bucket is not null").select("bucket"))  # never more rows than buckets
    sides = [_hashed(df.select(*source.columns)).withColumn("_copied", F.lit(number)) for df, number in ((source, -1), (copy, 1))]

    def more_often(rows: list[DataFrame], *columns: str) -> DataFrame:
        return rows[0].union(rows[1]).groupBy(*columns).agg(F.sum("_copied").alias("_more")).where("_more <> 0")

    # Most rows of these buckets are equal too: whole rows are moved only where their hashes differ in number.
    chosen = [side.select("_hash", "_copied", F.pmod("_hash", F.lit(buckets)).alias("bucket"))
              .join(wanted, "bucket", "left_semi").select("_hash", "_copied") for side in sides]
    hashes = materialize(more_often(chosen, "_hash").select("_hash"), "differing_hashes")
    few = F.broadcast(hashes) if hashes.count() <= BROADCAST_ROWS else hashes
    counts = more_often([side.join(few, "_hash", "left_semi").drop("_hash") for side in sides], *source.columns)
    return counts.select(
        *source.columns, F.greatest(-F.col("_more"), F.lit(0)).alias("missing"), F.greatest("_more", F.lit(0)).alias("extra"))


def copy_differences(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """Per ``key`` with a difference, the rows missing from and extra in ``copy``: ``key, missing_rows, extra_rows``."""
    copy = copy.select(*source.columns)
    found = materialize(differing_buckets(source, copy), "differing_buckets")
    return differing_rows(source, copy, found).groupBy(key).agg(
        F.sum("missing").alias("missing_rows"), F.sum("extra").alias("extra_rows"))
