"""Row filters.  Each keeps plain column comparisons so they reach the scan.

Comparisons are exact (case, spaces and accents matter) and follow SQL's
three-valued logic: a NULL operand never satisfies a predicate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import date_in_range, parse_month_first, year_range


def rows_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly."""
    return df.where(F.col(col) == F.lit(value))


def rows_above(df: DataFrame, col: str, threshold) -> DataFrame:
    """Rows whose ``col`` is strictly above ``threshold``."""
    return df.where(F.col(col) > F.lit(threshold))


def loss_lines(lines: DataFrame, profit: str = "profit") -> DataFrame:
    """Lines with negative profit; zero and NULL profit are not losses."""
    return lines.where(F.col(profit) < 0)


def rows_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` is NULL."""
    return df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))


def products_above(products: DataFrame, category: str, price) -> DataFrame:
    """Products of ``category`` priced strictly above ``price``."""
    return products.where((F.col("category") == F.lit(category)) & (F.col("unit_price") > F.lit(price)))


def customers_joined(customers: DataFrame, start: dt.date, end: dt.date, state: str) -> DataFrame:
    """Customers of ``state`` whose join date is in ``[start, end)``."""
    return customers.where(date_in_range("join_date", start, end, end_inclusive=False)
                           & (F.col("state") == F.lit(state)))


def orders_between(orders: DataFrame, start: dt.date, end: dt.date,
                   exclude_status: str | None = None) -> DataFrame:
    """Orders dated in ``[start, end]``, optionally leaving out one status.

    ``status <> x`` is unknown for a NULL status, so such orders are left out too.
    """
    cond = date_in_range("order_date", start, end)
    if exclude_status is not None:
        cond = cond & (F.col("status") != F.lit(exclude_status))
    return orders.where(cond)


def in_year(df: DataFrame, col: str, year: int) -> DataFrame:
    """Rows whose date ``col`` falls in ``year``, as a pushed-down range."""
    return df.where(year_range(col, year))


def lines_between(lines: DataFrame, start: dt.date, end: dt.date,
                  separators: tuple[str, ...] = ("/",), col: str = "order_date") -> DataFrame:
    """Lines whose text date, read month first, lies in ``[start, end]``.

    The text stays text in the output; unreadable dates never match.
    """
    return lines.where(date_in_range(parse_month_first(col, separators), start, end))
