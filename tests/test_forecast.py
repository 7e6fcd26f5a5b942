"""Forecasts use earlier years only and are better than last year's sales."""

from __future__ import annotations

import datetime as dt

import pytest
from shoplens.operators.forecast import forecast_years

AMOUNTS = "shop string, year int, month int, amount long"


def forecasts(spark, rows, years):
    found = forecast_years(spark.createDataFrame(rows, AMOUNTS), "shop", years).collect()
    return {(r.shop, r.year, r.month): r.forecast for r in found}


def test_follows_a_trend_and_averages_chance(spark):
    growing = [(None, year, month, 100 * 2 ** (year - 2018)) for year in range(2018, 2024) for month in range(1, 13)]
    assert forecasts(spark, growing, [2024])[None, 2024, 5] == 3200
    varying = [("a", year, month, 100 + 10 * (-1) ** year) for year in range(2020, 2024) for month in range(1, 13)]
    assert forecasts(spark, varying, [2024])["a", 2024, 5] == pytest.approx(100)


def test_gaps_losses_and_later_years(spark):
    rows = [("a", 2023, 1, 50), ("b", 2023, 2, -9), ("c", 2024, 1, 7)]
    found = forecasts(spark, rows, [2024])
    assert found["a", 2024, 1] == 50 and found["a", 2024, 2] == 0 and found["b", 2024, 2] == 0
    assert {shop for shop, *_ in found} == {"a", "b"} and len(found) == 24
    assert forecasts(spark, [], [2024]) == {}
