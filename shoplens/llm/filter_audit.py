"""How quality filters work together: what each one removes, in every order.

A document is reduced to the set of filters that it fails, one bit per filter.
All that an order of filters does follows from how many documents have each
set, so the corpus is read once.  A recursive query then lengthens filter
prefixes by every letter not yet used and tells, for each set of failures, what
the new filter does to documents that have it.
"""

from __future__ import annotations

import hashlib
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import map_batches, read_table, utf8
from shoplens.session import materialize

#: One letter per filter; its bit in a mask of failures is its place here.
FILTERS = "ABCDE"
MIN_WORDS = 200
#: Least per cent of distinct words, and most per cent of capital letters.
MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 50, 3
_COPY = 1 << FILTERS.index("E")
_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#$%&*|"
_CONTINUATION = bytes(range(0x80, 0xC0))

#: Every prefix of every order of the filters, with what its last filter does to documents of each mask.
FILTER_STEPS_SQL = """WITH RECURSIVE steps (prefix, step, applied, mask, failed, earlier) AS (
  SELECT '', 0, 0, mask, false, false FROM {masks}
  UNION ALL
  SELECT concat(prefix, substr(:letters, place + 1, 1)), step + 1, applied | shiftleft(1, place), mask,
         mask & shiftleft(1, place) <> 0, mask & applied <> 0
  FROM (SELECT *, explode(filter(sequence(0, length(:letters) - 1), i -> applied & shiftleft(1, i) = 0)) AS place
        FROM steps))
SELECT prefix, step, right(prefix, 1) AS letter, mask,
       mask & applied = 0 AS kept, failed AND NOT earlier AS removed, failed AND earlier AS redundant,
       failed AND bit_count(mask) = 1 AS only_failure
FROM steps WHERE step > 0"""


def failure_mask(text: bytes) -> int:
    """The bits of the filters that look at one text only: too short, repetitive, shouting, or with odd symbols."""
    words = text.split()
    chars = len(text.translate(None, _CONTINUATION))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    failures = (len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
                100 * capitals > MAX_CAPITAL_PERCENT * chars, len(text.translate(None, _SYMBOLS)) < len(text))
    return sum(failed << place for place, failed in enumerate(failures))


def failure_cells(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang") -> DataFrame:
    """How many documents of each part fail each set of filters, as ``part, mask, docs, good, toxic``.

    The last filter removes copies: texts equal to that of a smaller id.  Equal
    texts fail the others alike, so per distinct text one document is counted
    without the copy's bit and all others with it.
    """
    def convert(batch: pa.RecordBatch) -> dict:
        texts = utf8(batch, "text")
        return {"doc_id": batch["doc_id"], "part": batch["part"], "mask": [*map(failure_mask, texts)],
                "digest": [hashlib.blake2b(text, digest_size=16).digest() for text in texts]}

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    known = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("is_good"), (F.max("toxic") == 1).alias("is_toxic"))
    masks = map_batches(rows, convert, f"doc_id {id_type}, part string, mask int, digest binary")
    alike = materialize(
        masks.join(known, "doc_id", "left").fillna(False, ["is_good", "is_toxic"])
        .groupBy("digest", "doc_id", "part", "mask", "is_good", "is_toxic").agg(F.count("*").alias("n")), "failures")
    columns = ("part", "mask", "is_good", "is_toxic", "n")
    firsts = (alike.where("doc_id is not null").groupBy("digest")
              .agg(F.min(F.struct("doc_id", *columns)).alias("first")).select("first.*"))
    copy = F.col("mask").bitwiseOR(_COPY)
    return (alike.select("part", F.when(F.col("doc_id").isNull(), F.col("mask")).otherwise(copy).alias("mask"),
                         *columns[2:])
            .union(firsts.select(*columns))
            .union(firsts.select("part", copy, "is_good", "is_toxic", -F.col("n")))
            .groupBy("part", "mask").agg(F.sum("n").alias("docs"), F.sum(F.expr("if(is_good, n, 0)")).alias("good"),
                                         F.sum(F.expr("if(is_toxic, n, 0)")).alias("toxic"))
            .where("docs > 0"))


def audit_filters(docs: DataFrame, labels: DataFrame, **columns: str) -> DataFrame:
    """What every filter does at every step of every order, per part of the corpus.

    Returns ``part, filter_order, step`` with the number of documents ``kept``
    after the step, ``removed`` by it, ``redundant`` (failing it, but removed
    before), ``unique_fails`` (failing this filter alone), ``good_lost`` and
    ``toxic_lost`` (removed here and labelled so), and ``shapley``, the filter's
    removals over all orders.  ``labels`` has ``doc_id, quality, toxic``.

    NULL and empty texts are texts without words, and a NULL part is the empty
    string.  Texts may be of any length.  A repeated row counts as often as it
    stands there; rows without an id are never copies.  Documents without a label
    are neither good nor toxic, other columns are ignored, and an empty table has
    no parts.
    """
    spark = docs.sparkSession
    cells = materialize(failure_cells(docs, labels, **columns), "failure-cells")
    masks = materialize(cells.select("mask").distinct(), "failure-masks")
    steps = materialize(spark.sql(FILTER_STEPS_SQL, {"letters": FILTERS}, masks=masks), "filter-steps")

    def total(count: str, condition: str) -> Column:
        return F.sum(F.when(F.col(condition), F.col(count)).otherwise(0))

    effects = steps.join(cells, "mask").groupBy("part", "prefix").agg(
        total("docs", "kept").alias("kept"), total("docs", "removed").alias("removed"),
        total("docs", "redundant").alias("redundant"), total("docs", "only_failure").alias("unique_fails"),
        total("good", "removed").alias("good_lost"), total("toxic", "removed").alias("toxic_lost"))
    # So many orders begin with a prefix of each length.
    orders = F.element_at(F.array(*[F.lit(math.factorial(len(FILTERS) - n)) for n in range(1, len(FILTERS) + 1)]),
                          F.length("prefix"))
    effects = materialize(effects.withColumns({"letter": F.right("prefix", F.lit(1)), "orders": orders}), "filter-effects")
    shapley = effects.groupBy("part", "letter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    whole = (steps.where(F.col("step") == len(FILTERS)).select(F.col("prefix").alias("filter_order")).distinct()
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("prefix", F.expr("left(filter_order, step)")))
    return effects.join(whole, "prefix").join(shapley, ["part", "letter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        "shapley")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effect of five quality filters in all 120 orders, per language."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
