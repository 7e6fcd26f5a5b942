"""Pack documents into token sequences, with similar documents side by side.

Each document becomes a hashed vector of its character trigrams, projected to
three dimensions.  Its place on a Hilbert curve through that space is one
number, and documents with near numbers are similar.  A range sort on it gives
every task a stretch of the curve, whose documents fill sequences one after the
other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.encoding import tokenizer_file, word_encoder
from shoplens.llm.tables import map_batches, read_table, utf8
from shoplens.llm.word_hashes import LOWER, mix

SEQUENCE_TOKENS = 2048
DIMENSIONS, BITS = 3, 16
_BUCKETS = 4096
#: One direction of the projection per column: +1 or -1 for every hashed trigram.
_SIGNS = np.where(mix(np.arange(_BUCKETS * DIMENSIONS, dtype=np.uint64)) >> np.uint64(63), 1.0, -1.0).reshape(
    _BUCKETS, DIMENSIONS)


def text_point(text: bytes) -> np.ndarray:
    """The text's place in space, with whole coordinates of ``BITS`` bits."""
    raw = np.frombuffer(text.translate(LOWER), np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.zeros(DIMENSIONS, np.int64)
    trigrams = (raw[:-2] * 0x9E3779B1 + raw[1:-1] * 0x85EBCA77 + raw[2:] * 0xC2B2AE3D) >> 20
    counts = np.bincount(trigrams, minlength=_BUCKETS)
    place = counts @ _SIGNS / np.linalg.norm(counts)  # about standard normal in each direction
    return np.clip((place + 4) * (1 << BITS) / 8, 0, (1 << BITS) - 1).astype(np.int64)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The positions of whole points (one per row) along the Hilbert curve."""
    axes = [column.copy() for column in points.astype(np.int64).T]
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for axis in axes:
            far = (axis & level) != 0
            swap = np.where(far, 0, (axes[0] ^ axis) & low)
            if axis is not axes[0]:
                axis ^= swap
            axes[0] ^= np.where(far, low, swap if axis is not axes[0] else 0)
        level >>= 1
    for before, axis in zip(axes, axes[1:], strict=False):
        axis ^= before
    turn, level = np.zeros_like(axes[0]), 1 << (bits - 1)
    while level > 1:
        turn ^= np.where(axes[-1] & level, level - 1, 0)
        level >>= 1
    keys = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turn) >> bit & 1)
    return keys


class SequenceFiller:
    """Lays documents end to end into sequences of a fixed length."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence = length, first_sequence
        self.open: list[tuple] = []
        self.filled = 0

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        """Take a document and yield the pieces of every sequence that it completes."""
        start = 0
        while start < len(ids):
            piece = ids[start:start + self.length - self.filled]
            self.open.append((doc_id, start, piece, len(ids)))
            self.filled += len(piece)
            start += len(piece)
            if self.filled == self.length:
                yield from self._close(self.length)

    def _close(self, length: int) -> Iterator[tuple]:
        offset = 0
        while offset < length:
            doc_id, start, piece, size = self.open.pop(0)
            if len(piece) > length - offset:
                kept = length - offset
                self.open.insert(0, (doc_id, start + kept, piece[kept:], size))
                piece = piece[:kept]
            yield doc_id, start, piece, size, self.sequence, offset
            offset += len(piece)
        self.filled -= length
        self.sequence += 1

    def finish(self) -> Iterator[tuple]:
        """Close what is left as sequences whose lengths are powers of two, which need no padding."""
        while self.filled:
            yield from self._close(1 << (self.filled.bit_length() - 1))


def pack_documents(docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text",
                   length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents and their places in sequences of ``length`` tokens.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset,
    ids``: which ids of the document the piece holds, and where it stands in
    which sequence.  ``length`` should be a power of two.  Only the last tokens
    of a task go to shorter sequences.  NULL and empty texts consist of the end
    id alone; rows without an id and repeated rows are packed like any other,
    and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def place(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "text": batch["text"],
                "place": hilbert_keys(np.stack([text_point(text) for text in utf8(batch, "text")]))}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        filler = SequenceFiller(length, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                pieces = [piece for doc_id, text in zip(part["doc_id"].to_pylist(), utf8(part, "text"), strict=True)
                          for piece in filler.add(doc_id, encoder.encode(text))]
                yield _piece_batch(pieces, part.schema.field("doc_id").type)
        if filler.filled:
            yield _piece_batch(list(filler.finish()), part.schema.field("doc_id").type)

    return (map_batches(rows, place, f"doc_id {id_type}, text string, place long")
            .repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
            .mapInArrow(pack, f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, "
                              "sequence_id long, offset long, ids array<int>"))


def _piece_batch(pieces: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    doc_ids, starts, ids, sizes, sequences, offsets = zip(*pieces, strict=True) if pieces else [()] * 6
    lengths = [len(piece) for piece in ids]
    values = np.concatenate([np.empty(0, "<u4"), *ids]).astype(np.int32)
    columns = {"doc_id": (doc_ids, id_type), "start": (starts, pa.int64()), "length": (lengths, pa.int64()),
               "ids_crc32": ([zlib.crc32(piece) for piece in ids], pa.int64()),
               "doc_tokens": (sizes, pa.int64()), "sequence_id": (sequences, pa.int64()),
               "offset": (offsets, pa.int64())}
    ends = pa.array(np.cumsum([0, *lengths]), pa.int32())
    return pa.RecordBatch.from_pydict({name: pa.array(values, kind) for name, (values, kind) in columns.items()}
                                      | {"ids": pa.ListArray.from_arrays(ends, pa.array(values))})


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens stand in the packed sequences, with a checksum of each piece."""
    return pack_documents(read_table(spark, data_dir, "documents"),
                          tokenizer_file("word_bpe_49k.json")).drop("ids")
