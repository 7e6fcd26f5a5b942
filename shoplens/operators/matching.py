"""Find the spellings that mean the same customer.

Names are compared without case, accents and surplus white space.  Two of them
that differ by one typing error have a form in common: with the wrong character
left out, or with the swapped ones in alphabetical order.  Names are joined on
these forms, within places where both have bought, so no two names are compared
that don't match.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoplens.operators.components import connected_components
from shoplens.session import materialize

PLACE_COLUMNS = ("country", "state", "city")


def _without_marks(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))


def plain_name(name: str) -> str:
    """``name`` in lower case, without accents, its words parted by single spaces."""
    return " ".join(_without_marks(_without_marks(name).casefold()).split())


@F.pandas_udf(StringType())
def plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def _forms(name: Column) -> Column:
    """``kind, form`` of ``name``: what it has in common with names one typing error away.

    ``changed`` forms lack one character and keep its place, ``swapped`` ones have
    two neighbours in order, and ``shorter`` ones are whole names if a character
    was added.
    """
    places = F.sequence(F.lit(1), F.length(name))

    def part(start: Column, size: Column) -> Column:
        return F.substring(name, start, size)

    def without(place: Column) -> Column:
        return F.concat(part(F.lit(1), place - 1), part(place + 1, F.length(name)))

    def form(kind: str, text: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), text.alias("form"))

    def in_order(place: Column) -> Column:
        a, b = part(place, F.lit(1)), part(place + 1, F.lit(1))
        return F.concat(place, F.lit(":"), part(F.lit(1), place - 1), F.least(a, b), F.greatest(a, b),
                        part(place + 2, F.length(name)))

    return F.when(F.length(name) > 0, F.concat(
        F.transform(places, lambda place: form("changed", F.concat(place, F.lit(":"), without(place)))),
        F.transform(F.slice(places, F.lit(1), F.length(name) - 1), lambda place: form("swapped", in_order(place))),
        F.array_distinct(F.transform(places, lambda place: form("shorter", without(place))))))


def typing_errors(names: DataFrame, place_cols: Sequence[str] = PLACE_COLUMNS) -> DataFrame:
    """Pairs ``a, b`` that connect all plain ``name`` values one typing error apart with a place in common."""
    place = F.struct(*place_cols)
    seen = materialize(names.select("name", place.alias("place")).distinct(), "names_by_place")
    forms = materialize(seen.select("place", "name", F.inline(_forms(F.col("name")))), "name_forms")
    alike = forms.where("kind <> 'shorter'")
    # All names with one form are alike, so tying each to the smallest of them is enough.
    shared = (alike.groupBy("place", "kind", "form").agg(F.min("name").alias("b"), F.max("name").alias("last"))
              .where("last > b").drop("last"))
    longer = forms.where("kind = 'shorter'").select("place", F.col("name").alias("a"), F.col("form").alias("name"))
    return (alike.join(shared, ["place", "kind", "form"]).select(F.col("name").alias("a"), "b")
            .union(longer.join(seen, ["place", "name"]).select("a", F.col("name").alias("b")))
            .where("a <> b").distinct())


def match_names(lines: DataFrame, name_col: str = "customer_name",
                place_cols: Sequence[str] = PLACE_COLUMNS) -> DataFrame:
    """Every spelling in ``name_col`` with its customer's most frequent one: ``name_col, matched_name, line_count``.

    Spellings are one customer's if they are equal but for case, accents and
    white space, or, with a place in common, but for one typing error too;
    directly or through other spellings.  Of equally frequent spellings the first
    in code point order is taken.  Rows without a name are left out, and places
    with missing parts are not compared.
    """
    counts = materialize(lines.where(F.col(name_col).isNotNull()).groupBy(name_col, *place_cols)
                         .agg(F.count("*").alias("lines")), "spellings_by_place")
    spellings = materialize(counts.groupBy(name_col).agg(F.sum("lines").alias("line_count"))
                            .withColumn("name", plain_names(name_col)), "spellings")
    placed = counts.dropna(subset=list(place_cols)).join(spellings.select(name_col, "name"), name_col)
    groups = connected_components(typing_errors(placed, place_cols))
    grouped = spellings.join(groups, F.col("name") == F.col("node"), "left").select(
        name_col, "line_count", F.coalesce("root", "name").alias("customer"))
    first = F.min(F.struct(-F.col("line_count"), F.col(name_col).alias("name")))
    matched = grouped.groupBy("customer").agg(first["name"].alias("matched_name"))
    return grouped.join(matched, "customer").select(name_col, "matched_name", "line_count")
