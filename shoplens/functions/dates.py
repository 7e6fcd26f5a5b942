"""Date expressions for month-first text dates.

Sales exports write order dates month first, as ``M/d/yyyy`` and, from some
systems, ``M-d-yyyy``.  Parsing is strict: after trimming surrounding spaces
the text must be one- or two-digit month and day and a four-digit year with a
single kind of separator, and must name a real calendar day.  Anything else
(junk, two-digit years, ``2/30/2021``, ``13/05/2022``) yields NULL instead of
an error, so one bad line never fails a job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text shapes accepted for month-first dates, by separator set.
_SHAPES = {
    ("/",): r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    ("-",): r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$",
    ("/", "-"): r"^[0-9]{1,2}([/-])[0-9]{1,2}\1[0-9]{4}$",
}


def parse_month_first(col: Column | str, separators: tuple[str, ...] = ("/", "-")) -> Column:
    """Parse month-first text into a date; NULL when the text is not a real date.

    ``separators`` is ``("/",)`` for the slash form only, or ``("/", "-")``
    to accept either separator (used consistently within one value).
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    shape = _SHAPES[tuple(separators)]
    parsed = [F.try_to_date(text, f"M{sep}d{sep}yyyy") for sep in separators]
    value = parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)
    return F.when(text.rlike(shape), value)


def month_start(col: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def year_range(col: Column | str, year: int) -> Column:
    """``col`` falls in calendar ``year``, written as a range on the bare column.

    Unlike ``year(col) = n`` the range is pushed down to the Parquet scan and
    lets row groups and date-partitioned folders be skipped.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def date_in_range(col: Column | str, start: dt.date, end: dt.date,
                  end_inclusive: bool = True) -> Column:
    """``start <= col <= end`` (or ``< end``), with date literals for pushdown."""
    c = F.col(col) if isinstance(col, str) else col
    upper = c <= F.lit(end) if end_inclusive else c < F.lit(end)
    return (c >= F.lit(start)) & upper


def today(as_of: dt.date | None = None) -> Column:
    """The current date, or a fixed ``as_of`` date for repeatable runs."""
    return F.lit(as_of) if as_of is not None else F.current_date()
