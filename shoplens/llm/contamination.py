"""Find and remove benchmark passages in training documents.

Benchmark items are cut into windows of consecutive words, which go to every
task as a set of hashes.  The tasks slide the same windows over each document,
compare the words of every hit, and mark the document's words that lie in a
benchmark window.  Of a benchmark too large for that, every task gets a sketch of
the hashes, and the few windows that pass it are joined with the benchmark's.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.sketch import build_sketch
from shoplens.llm.tables import map_batches, read_table, utf8
from shoplens.llm.word_hashes import (
    LOWER, NOT_ALPHANUMERIC, covered_words, growing_windows, window_hashes, word_hashes, word_spans)
from shoplens.session import materialize

WINDOW_WORDS = 13
#: A document is contaminated when at least one in so many of its words is in a benchmark window.
WORDS_PER_HIT = 20
#: Most characters of benchmark text whose windows go to every task; those of more text are joined.
INDEX_CHARS = 2_000_000
#: Sketch cells per character of benchmark text, about 20 per window, so that one in 400 other windows passes.
_CELLS_PER_CHAR = 3.2
_FOUND = "text string, n_words long, hits array<struct<start: int, end: int>>, items array<string>"

_SPACED = bytes.maketrans(NOT_ALPHANUMERIC, b" " * len(NOT_ALPHANUMERIC))


def normal_words(text: bytes) -> list[bytes]:
    """Runs of digits, lower-cased ASCII letters and non-ASCII characters."""
    return text.translate(LOWER).translate(_SPACED).split()


class WindowIndex:
    """The distinct word windows of some benchmark items, found by hash and checked by their words."""

    def __init__(self, items: list[tuple[str | None, bytes]], size: int = WINDOW_WORDS):
        self.windows: dict[int, dict[bytes, set[str]]] = {}
        self.sizes: set[int] = set()
        for item, text in items:
            words = normal_words(text)
            hashes = word_hashes(b" ".join(words))
            for length, found in growing_windows(hashes, {min(size, len(words))} - {0}):
                self.sizes.add(length)
                for start, key in enumerate(found.tolist()):
                    owners = self.windows.setdefault(key, {}).setdefault(
                        b" ".join(words[start:start + length]), set())
                    if item is not None:
                        owners.add(item)
        self.keys = np.array(sorted(self.windows), np.uint64)

    def scan(self, text: bytes) -> tuple[int, np.ndarray, set[str]]:
        """The number of words, which of them lie in a window, and the items whose windows occur."""
        lower = text.translate(LOWER)
        hashes = word_hashes(lower, NOT_ALPHANUMERIC)
        hit, items = np.zeros(len(hashes), bool), set()
        words = None
        for length, found in growing_windows(hashes, self.sizes):
            place = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
            starts = []
            for start in np.flatnonzero(self.keys[place] == found).tolist():
                words = words or normal_words(text)
                owners = self.windows[int(found[start])].get(b" ".join(words[start:start + length]))
                if owners is not None:
                    starts.append(start)
                    items |= owners
            if starts:
                hit |= covered_words(np.array(starts), length, len(hashes))
        return len(hashes), hit, items


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                       window: int = WINDOW_WORDS, index_chars: int = INDEX_CHARS) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items found.

    Returns ``doc_id, text, n_words, hits, items``; ``hits`` lists runs of hit
    words as ``start, end`` (end exclusive) and ``items`` the sorted ids of the
    items.  The windows of a benchmark of up to ``index_chars`` characters go to
    every task, those of a larger one are joined, with the same result.  NULL and
    empty texts have no words, texts may be of any length, items without words
    have no windows, an item without an id marks words but is not listed, and
    repeated documents are each reported.  Other columns are ignored.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    schema = f"doc_id {found.schema['doc_id'].dataType.simpleString()}, {_FOUND}"
    if (items.agg(F.sum(F.length("text"))).first()[0] or 0) > index_chars:
        return map_batches(_joined_windows(found, items, window), _mark_windows, schema)
    index = WindowIndex([(row.item, (row.text or "").encode()) for row in items.collect()], window)
    return map_batches(found, _scanner(docs.sparkSession.sparkContext.broadcast(index)), schema)


def _runs(hit: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist()
    return [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _scanner(index: Broadcast) -> Callable[[pa.RecordBatch], dict]:
    """Finds the windows of ``index`` in documents."""

    def scan(batch: pa.RecordBatch) -> dict:
        counts, runs, items = [], [], []
        for text in utf8(batch, "text"):
            count, hit, found = index.value.scan(text)
            counts.append(count)
            runs.append(_runs(hit))
            items.append(sorted(found))
        return {"doc_id": batch["doc_id"], "text": batch["text"], "n_words": counts, "hits": runs, "items": items}

    return scan


def _joined_windows(docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """``docs`` with the ``windows`` (``start, size``) that the items have too, and the ``items`` that have them."""
    def keys(text: bytes) -> np.ndarray:
        hashes = word_hashes(text.translate(LOWER), NOT_ALPHANUMERIC)
        return np.repeat(window_hashes(hashes, min(size, len(hashes))), 2)  # counted twice, as the sketch tells repeated keys

    def cut(batch: pa.RecordBatch) -> dict:
        made: dict[str, list] = {"words": [], "size": [], "item": []}
        for item, text in zip(batch["item"].to_pylist(), utf8(batch, "text"), strict=True):
            words = normal_words(text)
            length = min(size, len(words))
            windows = {b" ".join(words[start:start + length]) for start in range(len(words) - length + 1)} - {b""}
            made["words"] += windows
            made["size"] += [length] * len(windows)
            made["item"] += [item] * len(windows)
        return made

    windows = materialize(map_batches(items, cut, "words binary, size int, item string", rows=500), "benchmark-windows")
    sizes = {row.size for row in windows.select(F.col("size")).distinct().collect()}
    sketch = docs.sparkSession.sparkContext.broadcast(build_sketch(items, keys, cells_per_char=_CELLS_PER_CHAR))

    def candidates(batch: pa.RecordBatch) -> dict:
        made: dict[str, list] = {"digest": [], "start": [], "length": [], "words": []}
        for digest, text in zip(batch["digest"].to_pylist(), utf8(batch, "text"), strict=True):
            words = None
            for length, found in growing_windows(word_hashes(text.translate(LOWER), NOT_ALPHANUMERIC), sizes):
                for start in np.flatnonzero(sketch.value.repeated(found)).tolist():
                    words = words or normal_words(text)
                    for name, value in zip(made, (digest, start, length, b" ".join(words[start:start + length])), strict=True):
                        made[name].append(value)
        return made

    # Hits belong to a text, so copies of a document share them and rows need no id.
    docs = docs.withColumn("digest", F.sha2("text", 256))
    passed = map_batches(docs.select("digest", "text"), candidates, "digest string, start int, length int, words binary", rows=500)
    hits = materialize(passed.distinct().join(windows.select("words").distinct(), "words"), "benchmark-hits")
    places = hits.groupBy("digest").agg(F.collect_list(F.struct("start", F.col("length").alias("size"))).alias("windows"))
    owners = (hits.select("digest", "words").distinct().join(windows.where("item is not null"), "words")
              .select("digest", "item").distinct().groupBy("digest").agg(F.collect_list("item").alias("items")))
    return docs.join(places.join(owners, "digest", "left"), "digest", "left").select("doc_id", "text", "windows", "items")


def _mark_windows(batch: pa.RecordBatch) -> dict:
    counts, runs = [], []
    for text, windows in zip(utf8(batch, "text"), batch["windows"].to_pylist(), strict=True):
        count = len(word_spans(text.translate(LOWER), NOT_ALPHANUMERIC)[0])
        starts, sizes = (np.array([window[name] for window in windows or []], np.int64) for name in ("start", "size"))
        counts.append(count)
        runs.append(_runs(covered_words(starts, sizes, count)))
    return {"doc_id": batch["doc_id"], "text": batch["text"], "n_words": counts, "hits": runs,
            "items": [sorted(found or []) for found in batch["items"].to_pylist()]}


def n_hit() -> Column:
    """The number of words in the column ``hits``."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])


def is_contaminated(words_per_hit: int = WORDS_PER_HIT) -> Column:
    """Whether enough of a document's words were hit to give it up."""
    return (n_hit() > 0) & (words_per_hit * n_hit() >= F.col("n_words"))


def cut_spans(found: DataFrame) -> DataFrame:
    """``found`` with every run of hit words, and what stands between them, cut from its text."""

    def cut(batch: pa.RecordBatch) -> dict:
        texts = []
        for text, hits in zip(batch["text"].to_pylist(), batch["hits"].to_pylist(), strict=True):
            if hits:
                data = text.encode()
                starts, ends = word_spans(data.translate(LOWER), NOT_ALPHANUMERIC)
                for run in reversed(hits):
                    data = data[:starts[run["start"]]] + data[ends[run["end"] - 1]:]
                text = data.decode()
            texts.append(text)
        return {name: batch[name] for name in batch.schema.names} | {"text": texts}

    id_type = found.schema["doc_id"].dataType.simpleString()
    return map_batches(found, cut, f"doc_id {id_type}, {_FOUND}")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text",
                      **options: int | str) -> DataFrame:
    """``docs`` without the contaminated ones; the others keep all columns and their whole text."""
    found = find_contamination(docs.select(F.struct("*").alias("document"), F.col(text_col).alias("text")),
                               benchmark, id_col="document", **options)
    return found.where(~is_contaminated()).select("doc_id.*")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its benchmark hits and whether they make it contaminated."""
    found = find_contamination(read_table(spark, data_dir, "documents"),
                               read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", n_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))
