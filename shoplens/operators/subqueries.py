"""Subquery shapes: scalar, correlated scalar and tuple-IN subqueries.

Each is written as the subquery it is, and Catalyst rewrites it: scalar
subqueries run once and become literals, a correlated scalar subquery
becomes an aggregate plus join, and a tuple ``IN`` becomes a left semi join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def above_average(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` is strictly above the mean of the non-NULL values.

    The comparison is exact: ``value * count > sum`` in decimal arithmetic,
    which is ``value > sum / count`` without rounding the mean.
    """
    stats = df.groupBy().agg(F.sum(value).alias("s"), F.count(value).alias("n"))
    total = stats.select("s").scalar()
    count = stats.select("n").scalar()
    return df.where(F.col(value) * count > total)


def group_max_rows(df: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their group (correlated subquery).

    All tied maxima are kept; NULL keys and NULL values never qualify.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    outer, inner = df.alias("o"), df.alias("i")
    cond = None
    for k in keys:
        term = F.col(f"i.{k}") == F.col(f"o.{k}").outer()
        cond = term if cond is None else cond & term
    group_max = inner.where(cond).select(F.max(F.col(f"i.{value}"))).scalar()
    return outer.where(F.col(f"o.{value}") == group_max).select("o.*")


def group_maxima(df: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """The ``(keys..., max(value))`` tuples over non-NULL keys."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    present = df.where(F.col(value).isNotNull())
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return present.groupBy(*keys).agg(F.max(value).alias(value))


def rows_in(df: DataFrame, other: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose ``cols`` tuple occurs in ``other`` (``(a, b) IN (SELECT ...)``).

    A left semi join: each row appears at most once, NULL never matches.
    """
    return df.join(other.select(*cols), list(cols), "left_semi")
