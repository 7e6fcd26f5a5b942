"""Remove passages that an earlier document already has.

A passage is repeated when its windows of consecutive words are.  A count-min
sketch first tells which windows can be repeated at all: every task counts its
own, the counts are merged, and since they are never too low, no repeated window
is lost.  Only the windows that pass are shuffled and grouped exactly.

The sketch counts a window through its anchor, the word group inside it with the
smallest hash.  Equal windows have equal anchors, and neighbouring windows mostly
share theirs, so there are far fewer anchors than windows to count.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.sketch import MAX_SKETCH_BYTES, build_sketch
from shoplens.llm.tables import map_batches, read_table, utf8
from shoplens.llm.word_hashes import covered_words, mix, window_hashes, word_hashes

WINDOW_WORDS = 13
ANCHOR_WORDS = 7


def anchors(words: np.ndarray, window: int, size: int) -> np.ndarray:
    """For every window of ``window`` words, the smallest hash of its groups of ``size`` words."""
    groups = window_hashes(words, size)
    count = len(words) - window + 1
    if count <= 0:
        return groups[:0]
    smallest = groups[:count].copy()
    for shift in range(1, window - size + 1):
        np.minimum(smallest, groups[shift:shift + count], out=smallest)
    return smallest


def repeated_runs(rows: DataFrame, *, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS,
                  max_sketch_bytes: int = MAX_SKETCH_BYTES) -> DataFrame:
    """Runs of words, as ``doc_id, start, size``, whose windows also start in a document of smaller id.

    Each batch of documents decides by itself what it can: where two of its own
    documents share a window, only the first one's has to be compared with other
    batches.  So a window in a third of all documents is a few rows here.
    """
    def counted(text: bytes) -> np.ndarray:
        found = anchors(word_hashes(text), window, anchor)
        return found[np.diff(found, prepend=~found[:1]) != 0]

    shared = rows.sparkSession.sparkContext.broadcast(build_sketch(rows, counted, max_sketch_bytes))

    def candidates(batch: pa.RecordBatch) -> dict:
        keys, owners, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch, "text"), strict=True):
            words = word_hashes(text)
            passed = np.flatnonzero(shared.value.repeated(anchors(words, window, anchor)))
            if len(passed):
                keys.append(window_hashes(words, window)[passed])
                owners.append(np.full(len(passed), doc_id, np.int64))
                starts.append(passed)
        keys, owners, starts = map(np.concatenate, (keys, owners, starts))
        order = np.lexsort((owners, keys))
        keys, owners, starts = keys[order], owners[order], starts[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
        later = owners > np.repeat(owners[first], np.diff(np.append(first, len(keys))))
        run_owner, run_start, run_size = _runs(owners[later], starts[later], window)
        return {"key": np.concatenate([keys[~later], mix(run_owner) ^ mix(run_start)]).view(np.int64),
                "doc_id": np.concatenate([owners[~later], run_owner]),
                "start": np.concatenate([starts[~later], run_start]),
                "size": np.concatenate([np.zeros((~later).sum(), np.int64), run_size])}

    # A size of 0 stands for one window that other batches may have too.
    found = map_batches(rows, candidates, "key long, doc_id long, start int, size int")
    first = F.expr("min(if(size = 0, doc_id, null)) over (partition by key)")
    return (found.withColumn("first", first).where((F.col("size") > 0) | (F.col("doc_id") > F.col("first")))
            .select("doc_id", "start", F.when(F.col("size") > 0, F.col("size")).otherwise(window).alias("size")))


def _runs(owners: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join windows that start at neighbouring words of one document."""
    order = np.lexsort((starts, owners))
    owners, starts = owners[order], starts[order]
    begins = np.ones(len(owners), bool)
    begins[1:] = (np.diff(owners) != 0) | (np.diff(starts) > 1)
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(owners)) - 1 if len(first) else first
    return owners[first], starts[first], starts[last] - starts[first] + window


def remove_repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS, **options: int) -> DataFrame:
    """Per document ``doc_id, n_words, n_removed, kept``, the last its remaining words joined by spaces.

    A word goes when a window of ``window`` words around it also starts in a
    document with a smaller id; windows are judged on the texts as given.  Ids
    are integers.  Rows with the same id are taken as copies of one document,
    which do not remove each other's words.  Rows without an id stay whole, and
    NULL and empty texts have no words.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    runs = (repeated_runs(rows.where("doc_id is not null and text is not null"), window=window, **options)
            .groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes")))

    def cut(batch: pa.RecordBatch) -> dict:
        counts, removed, kept = [], [], []
        for text, starts, sizes in zip(utf8(batch, "text"), batch["starts"], batch["sizes"], strict=True):
            words = text.split()
            gone = np.zeros(len(words), bool)
            if starts.is_valid:
                starts, sizes = starts.values.to_numpy(), sizes.values.to_numpy()
                gone = covered_words(np.minimum(starts, len(words)), sizes, len(words))
            counts.append(len(words))
            removed.append(int(gone.sum()))
            kept.append(b" ".join(compress(words, ~gone)).decode())
        return {"doc_id": batch["doc_id"], "n_words": counts, "n_removed": removed, "kept": kept}

    return map_batches(rows.join(runs, "doc_id", "left"), cut,
                       "doc_id long, n_words long, n_removed long, kept string")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document an earlier one has already, and a digest of the others."""
    left = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
