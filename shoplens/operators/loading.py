"""Loads that enforce keys and rules, refusing bad rows with everything that depends on them.

Parquet tables check nothing when rows are written.  Here each table declares
its key, rules and references, and a load judges the new rows before it stores
them.  Tables are loaded parents first and references are looked up in what is
stored, so a refused row's dependants are refused in turn, and a stored
reference always leads to a stored row, even when a load stops half-way.

Rows whose key is stored already are passed over.  So a load can be repeated:
after a stop it goes on where it was, and otherwise it adds nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import materialize, path_exists


@dataclass(frozen=True)
class Reference:
    """``column`` must be the key of a row of ``parent``; NULL passes unless the reference is ``required``."""

    rule: str
    column: str
    parent: str
    required: bool = False


@dataclass(frozen=True)
class TableRules:
    """What a table demands of its rows.  Each rule has the name that refused rows are marked with.

    Rules are tried in the order of the fields here and a row is refused for the
    first one it breaks.  ``checks`` are SQL conditions that must not be false.
    A ``unique`` value goes to the stored row that has it, else to the lowest key.
    """

    name: str
    key: str
    not_null: Mapping[str, str] = field(default_factory=dict)
    unique: Mapping[str, str] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)
    references: Sequence[Reference] = ()


#: Rules of every table on its key: it is not NULL, and different rows don't share one.
MISSING_KEY, KEY_TAKEN = "missing_key", "key_taken"


def _stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(path) if path_exists(spark, path) else like.limit(0)


def judge_rows(rows: DataFrame, rules: TableRules, stored: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` with ``refused_for``: NULL for those to load, else the first rule that they break.

    Exactly repeated rows are taken once.  Of different rows with one key the
    first in the order of their values is loaded.  ``parents`` has the stored keys
    of each referenced table, as its only column.
    """
    copies = Window.partitionBy(rules.key).orderBy(*[F.col(c).asc_nulls_first() for c in rows.columns])
    judged = rows.distinct().withColumn("_place", F.row_number().over(copies))
    broken = [(F.col(rules.key).isNull(), MISSING_KEY), (F.col("_place") > 1, KEY_TAKEN)]
    broken += [(F.col(column).isNull(), rule) for rule, column in rules.not_null.items()]
    for rule, column in rules.unique.items():
        # One row per value, so a value that many rows share only makes this side's match large.
        holders = (judged.select(column, F.col(rules.key).alias("_holder")).union(
            stored.select(column, F.lit(None).cast(rows.schema[rules.key].dataType)))
            .where(F.col(column).isNotNull()).groupBy(F.col(column).alias(f"_{rule}")).agg(
                F.min("_holder").alias(f"_{rule}_holder"), F.bool_or(F.col("_holder").isNull()).alias(f"_{rule}_stored")))
        judged = judged.join(holders, F.col(column) == F.col(f"_{rule}"), "left")
        broken.append((F.col(f"_{rule}_stored") | (F.col(f"_{rule}_holder") < F.col(rules.key)), rule))
    broken += [(~F.expr(condition), rule) for rule, condition in rules.checks.items()]
    for reference in rules.references:
        keys = parents[reference.parent].toDF(f"_{reference.rule}")
        judged = judged.join(keys, F.col(reference.column) == F.col(f"_{reference.rule}"), "left")
        missing = F.col(f"_{reference.rule}").isNull()
        broken.append((missing if reference.required else missing & F.col(reference.column).isNotNull(), reference.rule))
    first = F.coalesce(*[F.when(condition, F.lit(rule)) for condition, rule in broken])
    return judged.select(*rows.columns, first.alias("refused_for"))


def load_tables(spark: SparkSession, extracts: Mapping[str, DataFrame], schema: Sequence[TableRules], location: str) -> None:
    """Load ``extracts`` into the tables under ``location``, in the order of ``schema`` (parents first).

    ``location/<table>`` gets the loaded rows and ``location/refused/<table>``
    the refused ones, whole and with ``refused_for``.  A refused row is judged
    again by every load that brings it, so it is loaded once its parent is there,
    and it is noted once for each rule.  Only one load may run at a time.
    """
    keys: dict[str, DataFrame] = {}
    for rules in schema:
        path, refused_path = f"{location}/{rules.name}", f"{location}/refused/{rules.name}"
        stored = _stored(spark, path, extracts[rules.name])
        new = extracts[rules.name].join(stored.select(rules.key), rules.key, "left_anti").select(*stored.columns)
        judged = materialize(judge_rows(new, rules, stored, keys), f"judged_{rules.name}")
        judged.where("refused_for is null").drop("refused_for").write.mode("append").parquet(path)
        refused = judged.where("refused_for is not null")
        noted = _stored(spark, refused_path, refused)
        same = [refused[c].eqNullSafe(noted[c]) for c in refused.columns]
        materialize(refused.join(noted, same, "left_anti"), "newly_refused").write.mode("append").parquet(refused_path)
        keys[rules.name] = spark.read.schema(stored.schema).parquet(path).select(rules.key)


def load_outcome(spark: SparkSession, schema: Sequence[TableRules], location: str) -> DataFrame:
    """Every row that was brought, as ``table_name, id, refused_for``; the last is NULL for loaded rows."""
    def rows(rules: TableRules, path: str, refused_for: Column) -> DataFrame:
        return spark.read.parquet(path).select(
            F.lit(rules.name).alias("table_name"), F.col(rules.key).cast("long").alias("id"), refused_for.alias("refused_for"))

    found = None
    for rules in schema:
        loaded = rows(rules, f"{location}/{rules.name}", F.lit(None).cast("string"))
        refused = rows(rules, f"{location}/refused/{rules.name}", F.col("refused_for")).join(
            loaded.select("id"), "id", "left_anti").select(*loaded.columns)
        both = loaded.union(refused)
        found = both if found is None else found.union(both)
    return found
