"""Monthly forecasts from the same months of earlier years.

A month's forecast is the weighted mean of that month's amounts in up to
``YEARS`` years before, where each year counts less than the next by a fixed
factor.  Where amounts follow a trend a small factor is right, where they only
vary by chance a large one; so each year's factor is the one that would have
forecast the year before it best.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEARS = 5
#: How much a year counts against the one after it; with 0 the last year alone counts.
FACTORS = (0.0, 0.25, 0.5, 0.75, 1.0)


def complete_months(amounts: DataFrame, key: str) -> DataFrame:
    """``amounts`` (``key, year, month, amount``, one row per month) with 0 for the missing months of each year it has."""
    return (amounts.groupBy(key, "year").pivot("month", list(range(1, 13))).agg(F.sum("amount"))
            .select(key, "year", F.posexplode(F.array(*[F.coalesce(F.col(str(m)), F.lit(0)) for m in range(1, 13)])))
            .select(key, "year", (F.col("pos") + 1).alias("month"), F.col("col").cast("double").alias("amount")))


def forecast_years(amounts: DataFrame, key: str, years: Sequence[int]) -> DataFrame:
    """Forecasts for every month of ``years``: ``key, year, month, forecast``, each from earlier years alone.

    Keys without any earlier year have no rows.  Forecasts are never negative.
    """
    months = complete_months(amounts, key)
    targets = sorted({year - before for year in years for before in (0, 1)})
    age = F.col("target") - F.col("year") - 1
    tried = (months.withColumn("target", F.explode(F.lit(targets))).where(age.between(0, YEARS - 1))
             .withColumn("factor", F.explode(F.lit(list(FACTORS)))).withColumn("weight", F.pow("factor", age))
             .groupBy(key, "target", "month", "factor")
             .agg((F.sum(F.col("weight") * F.col("amount"))).alias("sum"), F.sum("weight").alias("weights"))
             .select(key, F.col("target").alias("year"), "month", "factor",
                     F.when(F.col("weights") > 0, F.greatest(F.col("sum") / F.col("weights"), F.lit(0.0))).alias("forecast")))
    # A few rows: one error per year and factor, over all keys.
    errors = (tried.withColumnRenamed(key, "_key").join(
        months.withColumnRenamed(key, "_own"), [F.col("_key").eqNullSafe(F.col("_own")), *[tried[c] == months[c] for c in ("year", "month")]])
        .groupBy((tried["year"] + 1).alias("year"), "factor").agg(F.sum(F.abs(F.col("forecast") - F.col("amount"))).alias("error")))
    best = errors.groupBy("year").agg(F.min_by("factor", F.struct("error", "factor")).alias("best"))
    return (tried.where(F.col("year").isin(list(years))).join(best, "year", "left")
            .where(F.col("factor") == F.coalesce("best", F.lit(FACTORS[-1]))).select(key, "year", "month", "forecast"))
