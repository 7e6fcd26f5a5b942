"""Normalizing flat sales lines into order, customer and product tables.

The sales export repeats order, customer and product attributes on every
line.  The normalized model keeps one row per order (its first line, the one
with the lowest ``row_id``), one row per customer name and address, and one
row per product id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_month_first
from shoplens.operators.ranking import global_positions

# Columns of the normalized order table, in table order.
ORDER_COLUMNS = ("order_id", "order_date", "customer_name", "product_id",
                 "sales", "quantity", "profit")
# Columns that identify one customer record: a name at one address.
CUSTOMER_COLUMNS = ("customer_name", "segment", "country", "city", "state", "postal_code")
# Columns that describe one product.
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "sub_category")


def first_per_key(df: DataFrame, key: str | Sequence[str], order_col: str,
                  columns: Sequence[str]) -> DataFrame:
    """For each ``key``, the values of ``columns`` from its row with the lowest ``order_col``.

    A row number per key filtered to 1: Spark keeps only the first row per key
    in every task before the shuffle (a partial per-group limit), so a key
    shared by a third of all rows still ships at most one row per task.  Rows
    that tie on ``order_col`` must be exact copies (as repeated export lines
    are); any one of them is kept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in columns if c not in keys]
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(order_col)))
    return df.select(*keys, *rest, first.alias("_first")).where(F.col("_first") == 1).drop("_first")


def loaded_orders(lines: DataFrame, columns: Sequence[str] = ORDER_COLUMNS,
                  parse_dates: bool = False) -> DataFrame:
    """One row per order id: its line with the lowest ``row_id``.

    This mirrors loading lines into an order table keyed by ``order_id`` with
    insert-if-absent: later lines of a multi-line order are dropped, so every
    total over loaded orders misses them.  With ``parse_dates`` the text
    ``order_date`` becomes a date (month first, ``/`` or ``-``).
    """
    out = first_per_key(lines, "order_id", "row_id", ["order_id", *columns])
    if parse_dates and "order_date" in columns:
        out = out.withColumn("order_date", parse_month_first("order_date"))
    return out.select(*dict.fromkeys(["order_id", *columns]))


def extract_customers(lines: DataFrame, id_col: str = "customer_id") -> DataFrame:
    """Distinct customer name and address combinations, each with a generated id.

    NULL equals NULL in the distinct; one name with three addresses gives
    three rows.  Ids run 1 to n in the order of the values themselves, so a
    rebuild over the same lines gives every customer the same id.  The
    numbering is distributed (see :func:`global_positions`).
    """
    distinct = lines.select(*CUSTOMER_COLUMNS).distinct()
    order = [F.col(c).asc_nulls_first() for c in CUSTOMER_COLUMNS]
    numbered = global_positions(distinct, order, out="_position")
    return numbered.select((F.col("_position") + 1).alias(id_col), *CUSTOMER_COLUMNS)


def extract_products(lines: DataFrame) -> DataFrame:
    """One row per product id, described by its line with the lowest ``row_id``."""
    return first_per_key(lines, "product_id", "row_id", PRODUCT_COLUMNS)


def product_conflicts(lines: DataFrame) -> DataFrame:
    """Product ids carrying more than one distinct (name, category, sub-category).

    Descriptions compare exactly, so a second spelling of a name is a conflict.
    """
    described = lines.select(*PRODUCT_COLUMNS).distinct()
    return (described.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("description_count"),
                 F.sort_array(F.collect_set("product_name")).alias("product_names"))
            .where(F.col("description_count") > 1))


def absent_rows(stored: DataFrame, new: DataFrame, key: str, order_col: str) -> DataFrame:
    """The first new row (lowest ``order_col``) of each key absent from ``stored``.

    A NULL key is a key like any other.  Appending these rows to ``stored`` is an insert-if-absent: stored rows win,
    and a second run over the same new rows finds nothing to add.
    """
    columns = stored.columns
    first = first_per_key(new, key, order_col, [c for c in columns if c in new.columns])
    known = stored.select(F.col(key).alias("_known")).distinct()
    return first.join(known, F.col(key).eqNullSafe(F.col("_known")), "left_anti").select(*columns)


def insert_if_absent(stored: DataFrame, new: DataFrame, key: str, order_col: str) -> DataFrame:
    """Stored rows unchanged, plus the first new row of each absent key (see :func:`absent_rows`)."""
    return stored.unionByName(absent_rows(stored, new, key, order_col))


def new_customers(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers of ``lines`` that ``stored`` lacks, numbered on from its highest id (NULL equal to NULL)."""
    known = stored.select(*[F.col(c).alias(f"_{c}") for c in CUSTOMER_COLUMNS])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CUSTOMER_COLUMNS]
    highest = stored.agg(F.max("customer_id")).first()[0] or 0
    fresh = lines.select(*CUSTOMER_COLUMNS).distinct().join(known, same, "left_anti")
    return extract_customers(fresh).withColumn("customer_id", F.col("customer_id") + highest)


def new_products(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Products of ``lines`` that ``stored`` lacks, as first described (lowest row id, then file and line)."""
    described = lines.where("product_id is not null").groupBy("product_id").agg(
        F.min_by(F.struct(*PRODUCT_COLUMNS[1:]), F.struct("row_id", "file_name", "line_no")).alias("first"))
    return described.join(stored, "product_id", "left_anti").select("product_id", "first.*")


def differing_descriptions(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct descriptions in ``lines`` that are not the one ``products`` has for the id."""
    kept = products.select("product_id", F.struct(*PRODUCT_COLUMNS[1:]).alias("_kept"))
    return (lines.select(*PRODUCT_COLUMNS).distinct().join(kept, "product_id")
            .where(~F.struct(*PRODUCT_COLUMNS[1:]).eqNullSafe(F.col("_kept"))).drop("_kept"))


def build_sales_model(lines: DataFrame, previous_orders: DataFrame | None = None) -> dict[str, DataFrame]:
    """The normalized model of a set of sales lines, as lazy DataFrames.

    Returns ``products`` (first description per product id),
    ``product_conflicts`` (ids with more than one description), ``customers``
    (name and address combinations with ids) and ``orders`` (first line per
    order id, date parsed).  With ``previous_orders`` the stored orders win
    over new lines with the same id, so rebuilding over the same lines with
    the stored orders as input changes nothing.
    """
    dated = lines.withColumn("order_date", parse_month_first("order_date"))
    if previous_orders is None:
        orders = loaded_orders(dated)
    else:
        orders = insert_if_absent(previous_orders.select(*ORDER_COLUMNS),
                                  dated.select("row_id", *ORDER_COLUMNS), "order_id", "row_id")
    return {
        "products": extract_products(lines),
        "product_conflicts": product_conflicts(lines),
        "customers": extract_customers(lines),
        "orders": orders,
    }
