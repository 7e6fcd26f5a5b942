"""Token ids of a corpus in ORC files, in document order.

ORC stores the ids with integer run-length encoding in stripes that tasks read
in parallel.  Row indexes and Bloom filters on the document id let a read of a
few documents skip the other stripes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.encoding import tokenizer_file, word_encoder
from shoplens.llm.tables import map_batches, read_table, utf8
from shoplens.session import new_run_dir

ORC_OPTIONS = {"compression": "zstd", "orc.create.index": "true", "orc.row.index.stride": "1000",
               "orc.bloom.filter.columns": "doc_id", "orc.stripe.size": str(32 << 20)}


def encode_documents(docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Documents in ascending id order as ``doc_id, file_start, n_tokens, ids``.

    Every document ends with the end id; NULL and empty texts consist of it
    alone.  ``file_start`` counts the ids before the document in its partition,
    which becomes one file or, if Spark limits their rows, several.  Rows without an id come first and repeated rows
    follow each other.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = word_encoder(tokenizer), 0
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = [encoder.encode(text) for text in utf8(part, "text")]
                ends = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "file_start": pa.array(start + ends[:-1]),
                    "n_tokens": pa.array(np.diff(ends)),
                    "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                    pa.array(np.concatenate(ids).view(np.int32)))})
                start += int(ends[-1])

    return (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
            .mapInArrow(encode, f"doc_id {id_type}, file_start long, n_tokens long, ids array<int>"))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, **columns: str) -> None:
    """Encode ``docs`` and write them to the new folder ``path``."""
    encode_documents(docs, tokenizer, **columns).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents as ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before this one.  A filter on
    ``doc_id`` reaches the files' indexes.
    """
    stored = spark.read.orc(path).withColumn("file", F.col("_metadata.file_path"))
    in_order = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = (stored.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("size"),
                                          F.min("file_start").alias("first_start"))
             # One task's rows may be in several files, and file_start counts from the first of them.
             .select("file", (F.coalesce(F.sum("size").over(in_order), F.lit(0)) - F.col("first_start")).alias("before")))
    return stored.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids")


def _checksums(batch: pa.RecordBatch) -> dict:
    ids = batch["ids"]
    values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
    return {"doc_id": batch["doc_id"], "start": batch["start"], "n_tokens": np.diff(ends),
            "ids_crc32": [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]}


def stored_token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokens of all documents, read them back, and report their place, number and checksum."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return map_batches(read_token_files(spark, path), _checksums,
                       "doc_id long, start long, n_tokens long, ids_crc32 long")
