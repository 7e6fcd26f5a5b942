"""Pack documents into as few token sequences as possible, cutting only those longer than a sequence.

The tasks encode the documents and number those of each length.  The counts of
all lengths, a few thousand numbers at most, are turned into a plan (see
:mod:`shoplens.llm.length_patterns`), and a document's length and number then
tell its place.  No document is moved to another task, and none waits for
another.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.encoding import tokenizer_file, word_encoder
from shoplens.llm.length_patterns import plan_sequences
from shoplens.llm.tables import read_table, small_side, utf8
from shoplens.session import materialize

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Tokens passed on at a time, which bounds the memory of a task.
BATCH_TOKENS = 1 << 20


def encode_pieces(docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text",
                  length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Documents as pieces of at most ``length`` tokens, each numbered among its task's pieces of equal length."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(length + 1, np.int64)
        for batch in batches:
            owners, found, tokens = [], [], 0
            for row, text in enumerate(utf8(batch, "text")):
                ids = encoder.encode(text, end_id)
                owners.append(row)
                found.append(ids)
                tokens += len(ids)
                if tokens >= BATCH_TOKENS:
                    yield pieces(batch["doc_id"], owners, found, seen, task)
                    owners, found, tokens = [], [], 0
            if owners:
                yield pieces(batch["doc_id"], owners, found, seen, task)

    def pieces(doc_ids: pa.Array, owners: list[int], found: list[np.ndarray], seen: np.ndarray, task: int) -> pa.RecordBatch:
        counts = np.array([-(-len(ids) // length) for ids in found])
        piece = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        sizes = np.minimum(np.repeat([len(ids) for ids in found], counts) - piece * length, length)
        number = np.empty(len(sizes), np.int64)
        for place, size in enumerate(sizes.tolist()):
            number[place] = seen[size]
            seen[size] += 1
        values, ends = np.concatenate(found), np.cumsum([0, *sizes])
        return pa.RecordBatch.from_pydict({
            "doc_id": doc_ids.take(pa.array(np.repeat(owners, counts))), "piece": pa.array(piece, pa.int32()),
            "start": pa.array(piece * length, pa.int64()), "length": pa.array(sizes, pa.int64()),
            "ids_crc32": pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64()),
            "task": pa.array(np.full(len(sizes), task), pa.int32()), "number": pa.array(number),
            "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int32)))})

    return rows.mapInArrow(convert, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, task int, "
                                    "number long, ids array<int>")


def pack_whole_documents(docs: DataFrame, tokenizer: str, *, length: int = SEQUENCE_TOKENS,
                         **options: str | int) -> DataFrame:
    """The pieces of all documents with their places in sequences of at most ``length`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset,
    ids``.  Only documents longer than a sequence are cut, into whole sequences
    and a rest.  NULL and empty texts consist of the end id alone.  Rows without
    an id and repeated rows are packed like any other, other columns are ignored,
    and an empty table gives no pieces.
    """
    pieces = materialize(encode_pieces(docs, tokenizer, length=length, **options), "pieces")
    counts = materialize(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    histogram = np.zeros(length + 1, np.int64)
    for size, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[size] = n
    plan = docs.sparkSession.sparkContext.broadcast(plan_sequences(histogram))

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.value.places(size.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (pieces.join(small_side(before, counts.count()), ["length", "task"])
            .withColumn("place", place("length", F.col("number") + F.col("before")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.*", "ids"))


def fewest_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document stand when all are packed into as few sequences as possible."""
    return pack_whole_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json")).drop("ids")
