"""Jobs about customers as people rather than spellings of their names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.operators.matching import PLACE_COLUMNS, match_names


def matched_customers(lines: DataFrame) -> DataFrame:
    """Every customer name in the sales lines with the customer's usual spelling and its number of lines.

    Exactly repeated lines count once.
    """
    return match_names(lines.select("row_id", "customer_name", *PLACE_COLUMNS).distinct())
