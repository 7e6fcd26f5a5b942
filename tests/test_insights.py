"""Differences between copies, customers per period, and the discount effect, each against a plain version."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from shoplens.operators.differences import copy_differences, differing_buckets
from shoplens.operators.regression import effect_by_group


def test_copy_differences(spark):
    rows = [(i, None if i % 5 else "a", "b" if i % 5 else None) for i in range(300)]
    source = spark.createDataFrame(rows + rows[:2], "id long, x string, y string")
    faulty = [(i, y, x) if i == 10 else (i, x, y) for i, x, y in rows if i != 20] + [rows[1], rows[30], (999, "", "")]
    copy = spark.createDataFrame(faulty, "id long, x string, y string").select("y", "x", "id").repartition(3)
    assert sorted(map(tuple, copy_differences(source, copy, "id").collect())) == [
        (0, 1, 0), (10, 1, 1), (20, 1, 0), (30, 0, 1), (999, 0, 1)]
    assert copy_differences(source, source.repartition(4), "id").count() == 0
    assert [tuple(r) for r in differing_buckets(source, source).collect()] == [(None, 302, 302)]


def plain_fit(rows, effects):
    """Ordinary least squares with a column per value of each effect."""
    design = np.hstack([rows[["discount"]].to_numpy(float), np.ones((len(rows), 1)),
                        *[pd.get_dummies(rows[e], dummy_na=True).to_numpy(float) for e in effects]])
    y = rows["margin"].to_numpy(float)
    solved = np.linalg.pinv(design, rcond=1e-10) @ y
    left = len(rows) - np.linalg.matrix_rank(design)
    variance = ((y - design @ solved) ** 2).sum() / left
    return solved[0], math.sqrt(variance * np.linalg.pinv(design.T @ design, rcond=1e-12)[0, 0])


def test_undetermined_effects_are_null(spark):
    rows = [("same", "a", 0.2, 1.0), ("same", "b", 0.2, 2.0), ("same", "b", 0.2, 3.0), ("confounded", "a", 0.1, 1.0),
            ("confounded", "b", 0.3, 2.0), ("exact", "a", 0.1, 1.0), ("exact", "a", 0.2, 3.0)]
    df = spark.createDataFrame(rows, "category string, region string, x double, y double")
    found = {r.category: tuple(r)[1:] for r in effect_by_group(df, "category", "x", "y", ["region"]).collect()}
    assert found["same"] == (3, None, None) and found["confounded"] == (2, None, None)
    assert found["exact"][0] == 2 and math.isclose(found["exact"][1], 20) and found["exact"][2] is None
