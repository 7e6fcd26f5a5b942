"""Rankings: global ranks, top rows per group and top-k leaderboards.

A window with no ``PARTITION BY`` moves every row into one task.  The global
ranks here are distributed instead:

1. The rows are range-partitioned on a *total* sort order (the ranked value,
   then a unique tie-breaker), so even a value shared by a third of all rows
   is spread over many partitions.  Each partition is sorted locally and its
   rows are numbered in order; the result is written once to the shared
   folder so that partition boundaries stay fixed for the next steps.
2. Per-partition row counts (one row per partition, a bound fixed by the
   partition count) give each partition its starting offset, and are
   broadcast back.
3. ``rank`` takes, for each value, the position of its first row
   (a partially aggregated ``min`` per value joined back); ``dense_rank``
   numbers the distinct values with the same machinery and joins back.

Top rows per group use a partitioned window followed by a filter on the rank,
which Spark turns into a partial per-task limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import materialize

_METHODS = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}


def _order(value: str, descending: bool, tie_break: Sequence[str] = ()) -> list[Column]:
    first = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    return [first, *[F.col(c).asc_nulls_first() for c in tie_break]]


def global_positions(df: DataFrame, order: Sequence[Column], partitions: int | None = None,
                     out: str = "position") -> DataFrame:
    """Add the 0-based position of each row in ``order``, computed without a single-task sort.

    ``order`` must be a total order over the rows (ties broken by a unique
    column), otherwise positions among tied rows are arbitrary.  ``partitions``
    fixes the number of ranges; by default the session's shuffle partition
    count is used and adaptive execution may merge small neighbouring ranges.
    """
    # Without a count, adaptive execution may merge neighbouring small ranges; merged
    # partitions still hold contiguous ranges in order, and ids are taken in that same stage.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = (ranged.sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()))
    ranged = materialize(ranged, "ranked")
    ranged = ranged.withColumn("_local", F.col("_local") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_local", "_offset"))


def rank_rows(df: DataFrame, value: str, method: str, tie_break: Sequence[str] = (),
              descending: bool = True, out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Rank all rows by ``value`` (highest first by default, NULLs after all values).

    ``method`` is ``row_number`` (ties broken by ``tie_break`` ascending, which
    must make the order total), ``rank`` (ties share a rank, gaps follow) or
    ``dense_rank`` (ties share a rank, no gaps).  Ranks are ``bigint``.
    """
    if method == "row_number":
        if not tie_break:
            raise ValueError("row_number needs a tie_break that makes the order total")
        placed = global_positions(df, _order(value, descending, tie_break), partitions, "_pos")
        return placed.withColumn(out, F.col("_pos") + 1).drop("_pos")
    if method == "rank":
        key = tie_break or [c for c in df.columns if c != value]
        placed = global_positions(df, _order(value, descending, key), partitions, "_pos")
        firsts = placed.groupBy(value).agg(F.min("_pos").alias("_first")).withColumnRenamed(value, "_v")
        joined = placed.join(firsts, placed[value].eqNullSafe(firsts["_v"]))
        return joined.withColumn(out, F.col("_first") + 1).drop("_pos", "_first", "_v")
    if method == "dense_rank":
        values = df.select(F.col(value).alias("_v")).distinct()
        placed = global_positions(values, _order("_v", descending), partitions, "_pos")
        joined = df.join(placed, df[value].eqNullSafe(placed["_v"]))
        return joined.withColumn(out, F.col("_pos") + 1).drop("_pos", "_v")
    raise ValueError(f"unknown ranking method {method!r}")


def top_per_group(df: DataFrame, keys: str | Sequence[str], value: str, n: int, method: str,
                  tie_break: Sequence[str] = (), out: str = "rnk") -> DataFrame:
    """Rows ranked ``n`` or better within each group, by ``value`` descending, NULLs last.

    With ``rank`` ties may give more than ``n`` rows per group; with
    ``row_number`` ``tie_break`` decides between equal values.  The filter
    directly on the rank lets Spark cut each group to ``n`` rows in every
    task before the shuffle, so a hot group does not reach one task whole.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*_order(value, True, tie_break))
    ranked = df.withColumn(out, _METHODS[method]().over(w).cast("bigint"))
    return ranked.where(F.col(out) <= n)


def leaderboard(df: DataFrame, keys: str | Sequence[str], value: str, out: str,
                k: int | None = None, ascending: bool = False) -> DataFrame:
    """Sum ``value`` per group and order the groups by the total.

    Highest first (NULL totals last) or, with ``ascending``, lowest first
    (NULL totals first); equal totals are ordered by the keys ascending with
    NULL first.  With ``k`` only the first ``k`` groups are kept, which Spark
    plans as a per-task top-k merged in one small final step.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    totals = df.groupBy(*keys).agg(F.sum(value).alias(out))
    first = F.col(out).asc_nulls_first() if ascending else F.col(out).desc_nulls_last()
    ordered = totals.orderBy(first, *[F.col(c).asc_nulls_first() for c in keys])
    return ordered if k is None else ordered.limit(k)
