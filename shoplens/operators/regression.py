"""Least squares with fixed effects, from sums that tasks can merge.

Lines that agree in all fixed effects are summed up in one row of means and
spreads.  That is all a fit needs, so it works on combinations of effects, not on
lines.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A cause that varies less than this share of its size, effects aside, isn't told apart from them.
_LEAST_SPREAD = 1e-12


def fit_cells(cells: pd.DataFrame, effects: Sequence[str]) -> tuple[int, float | None, float | None]:
    """The number of lines, the coefficient of ``x`` and its standard error.

    ``cells`` has per combination of effects the number ``n`` of lines, the means
    of ``x`` and ``y``, and their (co)variances ``xx``, ``xy`` and ``yy``.  What the
    effects explain is taken off the means; what is left, with the spread inside
    the cells, gives the coefficient.
    """
    n = cells["n"].to_numpy(float)
    columns = [np.ones((len(cells), 1))]
    columns += [pd.get_dummies(cells[effect], dummy_na=True).to_numpy(float) for effect in effects]
    design = np.hstack(columns) * np.sqrt(n)[:, None]
    means = cells[["x", "y"]].to_numpy(float) * np.sqrt(n)[:, None]
    solved, _, rank, _ = np.linalg.lstsq(design, means, rcond=1e-10)
    x, y = (means - design @ solved).T
    xx, xy, yy = (float(a @ b + n @ cells[name]) for a, b, name in ((x, x, "xx"), (x, y, "xy"), (y, y, "yy")))
    lines = int(n.sum())
    if xx <= _LEAST_SPREAD * float(means[:, 0] @ means[:, 0] + n @ cells["xx"]):
        return lines, None, None
    slope, left = xy / xx, lines - rank - 1
    return lines, slope, float(np.sqrt(max(yy - slope * xy, 0.0) / left / xx)) if left > 0 else None


def effect_by_group(rows: DataFrame, group: str, cause: str, result: str, effects: Sequence[str],
                    out: str = "effect") -> DataFrame:
    """Per ``group``, how much ``result`` changes with ``cause`` while all ``effects`` are held fixed.

    Returns ``group, line_count, <out>, std_error``, fitted by ordinary least
    squares over rows where neither ``cause`` nor ``result`` is NULL.  What the rows
    don't determine is NULL.
    """
    x, y = F.col(cause).cast("double"), F.col(result).cast("double")
    cells = rows.where(x.isNotNull() & y.isNotNull()).groupBy(group, *effects).agg(
        F.count("*").alias("n"), F.avg(x).alias("x"), F.avg(y).alias("y"), F.var_pop(x).alias("xx"),
        F.covar_pop(x, y).alias("xy"), F.var_pop(y).alias("yy"))
    kind = rows.schema[group].dataType.simpleString()

    def fit(found: pd.DataFrame) -> pd.DataFrame:
        lines, slope, error = fit_cells(found, effects)
        return pd.DataFrame({group: found[group].iloc[:1], "line_count": [lines], out: pd.array([slope], "Float64"),
                             "std_error": pd.array([error], "Float64")})

    return cells.groupBy(group).applyInPandas(fit, f"{group} {kind}, line_count long, {out} double, std_error double")
