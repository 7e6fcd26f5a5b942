"""Grouped measures.

All of them are hash aggregates with a map-side partial step, so a hot group
(one company holds about a tenth of all sales lines) is pre-aggregated in
every task before the shuffle and never concentrates raw rows in one task.

Money is summed exactly as decimal; ratios and means are computed from the
exact sums and counts as ``double(sum) / count``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import month_start, parse_month_first


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def exact_mean(value: str) -> Column:
    """Mean of the non-NULL values: exact sum over count, as double; NULL if none."""
    return F.sum(value).cast("double") / F.count(value)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double; NULL when either is NULL or the denominator is 0."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def distinct_values(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Distinct values (NULL is one value), compared exactly."""
    return df.select(*_cols(cols)).distinct()


def count_rows(df: DataFrame) -> DataFrame:
    """One row: the number of rows, repeats included."""
    return df.groupBy().agg(F.count(F.lit(1)).alias("row_count"))


def total_by(df: DataFrame, keys: str | Sequence[str], value: str, out: str = "total") -> DataFrame:
    """Exact sum of non-NULL ``value`` per group; NULL when a group has none."""
    return df.groupBy(*_cols(keys)).agg(F.sum(value).alias(out))


def average_by(df: DataFrame, keys: str | Sequence[str], value: str, out: str = "average",
               above=None) -> DataFrame:
    """Exact mean of non-NULL ``value`` per group, optionally only groups strictly above ``above``."""
    out_df = df.groupBy(*_cols(keys)).agg(exact_mean(value).alias(out))
    return out_df if above is None else out_df.where(F.col(out) > F.lit(float(above)))


def count_by(df: DataFrame, keys: str | Sequence[str], out: str = "line_count") -> DataFrame:
    """Number of rows per group."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(out))


def extremes_by(df: DataFrame, keys: str | Sequence[str], value: str,
                max_name: str = "max_value", min_name: str = "min_value") -> DataFrame:
    """Largest and smallest non-NULL ``value`` per group."""
    return df.groupBy(*_cols(keys)).agg(F.max(value).alias(max_name), F.min(value).alias(min_name))


def revenue(orders: DataFrame, status: str, amount: str = "total_amount") -> DataFrame:
    """One row: exact sum of ``amount`` over orders of one status; NULL if none match."""
    return (orders.where(F.col("status") == F.lit(status))
            .groupBy().agg(F.sum(amount).alias("total_revenue")))


def status_summary(orders: DataFrame) -> DataFrame:
    """Order count and revenue per status, largest revenue first (NULL revenue last)."""
    return (orders.groupBy("status")
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_last()))


def status_split(orders: DataFrame, status: str) -> DataFrame:
    """Matching and non-matching status counts in one row.

    A NULL status falls in neither count; with no input rows both are NULL,
    as ``SUM(CASE ...)`` gives.
    """
    hit = F.col("status") == F.lit(status)
    return orders.groupBy().agg(
        F.sum(F.when(hit, 1).otherwise(0)).cast("bigint").alias("delivered_orders"),
        F.sum(F.when(~hit, 1).otherwise(0)).cast("bigint").alias("not_delivered_orders"))


def duplicate_keys(df: DataFrame, keys: str | Sequence[str], out: str = "duplicate_count") -> DataFrame:
    """Key values occurring on two or more rows, with their row count."""
    return count_by(df, keys, out).where(F.col(out) > 1)


def customers_with_n_orders(orders: DataFrame, n: int = 1, key: str = "customer_name",
                            order_col: str = "order_id") -> DataFrame:
    """Groups with exactly ``n`` non-NULL order ids."""
    return (orders.groupBy(key).agg(F.count(order_col).alias("total_orders"))
            .where(F.col("total_orders") == n))


def performance(lines: DataFrame, keys: Sequence[str] = (), with_count: bool = False) -> DataFrame:
    """Total sales, total profit and margin (profit / sales), overall or per group."""
    measures = [F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit")]
    if with_count:
        measures.insert(0, F.count(F.lit(1)).alias("line_count"))
    out = lines.groupBy(*keys).agg(*measures)
    return out.withColumn("margin", ratio(F.col("total_profit"), F.col("total_sales")))


def discount_impact(lines: DataFrame) -> DataFrame:
    """Per discount level: lines, sales, profit, margin and the share of loss-making lines."""
    out = lines.groupBy("discount").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"))
    return out.select(
        "discount", "line_count", "total_sales", "total_profit",
        ratio(F.col("total_profit"), F.col("total_sales")).alias("margin"),
        (F.col("loss_lines") / F.col("line_count")).alias("loss_share"))


def sales_by_month(lines: DataFrame, separators: tuple[str, ...] = ("/",)) -> DataFrame:
    """Sales per month number of the text order date, all years merged, in month order.

    Lines without a readable date form one NULL-month row, sorted first.
    """
    month = F.month(parse_month_first("order_date", separators)).alias("month")
    return (lines.groupBy(month).agg(F.sum("sales").alias("monthly_sales"))
            .orderBy(F.col("month").asc_nulls_first()))


def sales_trend(lines: DataFrame, separators: tuple[str, ...] = ("/", "-")) -> DataFrame:
    """Sales per calendar month of the text order date, years kept apart."""
    start = month_start(parse_month_first("order_date", separators)).alias("month_start")
    return lines.groupBy(start).agg(F.sum("sales").alias("total_sales"))


def approx_distinct_by(df: DataFrame, keys: str | Sequence[str], value: str,
                       rsd: float = 0.01, out: str = "approx_count") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``value`` per group.

    State per group is a fixed-size sketch, so the cost does not grow with the
    number of distinct values.  ``rsd`` is the target relative standard
    deviation; 0.01 keeps estimates well within 5%.
    """
    return df.groupBy(*_cols(keys)).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias(out))


def approx_quantiles(df: DataFrame, value: str, probabilities: Sequence[float],
                     accuracy: int = 10000, out: str = "value") -> DataFrame:
    """Approximate percentiles of ``value``: one row per probability.

    Each result is a value present in the data whose rank lies within
    ``n / accuracy`` of ``p * n`` (Greenwald-Khanna summaries merged across
    tasks).  NULL only when there is no value.
    """
    probs = [float(p) for p in probabilities]
    agg = df.groupBy().agg(F.percentile_approx(value, probs, accuracy).alias("_q"))
    listed = agg.select(F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("_i", "probability"), "_q")
    return listed.select("probability",
                         F.element_at("_q", F.col("_i") + 1).cast(df.schema[value].dataType)
                         .alias(out))
