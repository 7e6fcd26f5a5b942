"""Reading CSV lines by the header of their own file instead of by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A double-quoted CSV field, doubled quotes inside it included.  It never goes back, so long fields need no stack.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_NUMBERS = {T.LongType: r"^-?[0-9]+$", T.IntegerType: r"^-?[0-9]+$", T.DecimalType: r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"}


def split_fields(line: Column) -> Column:
    """The fields of a CSV line; quoted ones may hold commas and doubled quotes."""
    text = F.concat(F.lit(","), F.regexp_replace(line, "\r$", ""))
    fields = F.regexp_extract_all(text, F.lit(f",({QUOTED}(?=,|$)|[^,]*)"), F.lit(1))
    return F.transform(fields, lambda field: F.when(
        field.rlike(f"^{QUOTED}$"), F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')))
        .otherwise(field))


def header_names(lines: DataFrame) -> DataFrame:
    """Per file its header line and column names: lower case, with underscores for spaces and hyphens."""
    headers = lines.where("is_header").groupBy("file_name").agg(F.min("line").alias("header"))
    return headers.withColumn("names", F.transform(
        split_fields(F.col("header")), lambda name: F.lower(F.regexp_replace(name, "[ -]", "_"))))


def typed_text(text: Column, kind: T.DataType) -> Column:
    """``text`` as ``kind``; NULL where it is empty, no plain number for a number column, or out of range."""
    shape = _NUMBERS.get(type(kind))
    value = F.nullif(text, F.lit(""))
    return (F.when(value.rlike(shape), value) if shape else value).try_cast(kind)


def rows_by_header(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """The non-empty data lines of CSV files as ``file_name`` and the columns of ``schema``.

    ``lines`` has ``file_name, is_header, line``.  Headers that ``schema`` lacks
    are ignored; columns that a header or line lacks are NULL.
    """
    data = lines.where(~F.col("is_header") & (F.regexp_replace("line", "\r$", "") != ""))
    rows = (data.join(header_names(lines).select("file_name", "names"), "file_name", "left")
            .select("file_name", "names", split_fields(F.col("line")).alias("fields")))
    return rows.select("file_name", *[
        typed_text(F.get("fields", F.array_position("names", f.name).cast("int") - 1), f.dataType).alias(f.name)
        for f in schema.fields])


def header_report(lines: DataFrame, expected: str) -> DataFrame:
    """Files whose header is not ``expected``: the header, and the expected columns that it lacks or moves."""
    wanted = split_fields(F.lit(expected))
    wanted = F.transform(wanted, lambda name: F.lower(F.regexp_replace(name, "[ -]", "_")))
    return (header_names(lines).where(F.regexp_replace("header", "\r$", "") != expected)
            .select("file_name", "header", F.array_except(wanted, "names").alias("missing"),
                    F.filter(wanted, lambda name, i: F.array_contains("names", name)
                             & (F.array_position("names", name) != i + 1)).alias("moved")))
