"""Price tier labels for catalog products."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier labels, from cheapest to most expensive.
BUDGET, MID_RANGE, PREMIUM = "Budget", "Mid-Range", "Premium"


def price_tier(price: Column | str, low: float = 1000, high: float = 3000) -> Column:
    """Budget below ``low``, Mid-Range from ``low`` to ``high`` inclusive, Premium above.

    A NULL price gets no tier (NULL), like a searched CASE without ELSE.
    """
    p = F.col(price) if isinstance(price, str) else price
    return (F.when(p < F.lit(low), BUDGET)
             .when(p <= F.lit(high), MID_RANGE)
             .when(p > F.lit(high), PREMIUM))
