"""Sketches of a corpus: hashes that can occur more than once, about how often each occurs, and chosen ids."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import map_batches, utf8
from shoplens.llm.word_hashes import mix

#: Cells per character of text, in each of the two rows, and most bytes of both.  A larger corpus
#: fills the sketch more and more keys look repeated, but none that is repeated is ever missed.
CELLS_PER_CHAR = 0.16
MAX_SKETCH_BYTES = 128 << 20
#: Documents counted at a time, which bounds the memory of a task.
BATCH_ROWS = 4000
#: About as many counted cells are added up in one task; a block with more is added up in parts first.
GROUP_CELLS = 64 << 20
_BLOCK = 1 << 16
#: Cells of an id filter for each id, how many of them an id marks, and cells that one built-in bitmap holds.
CELLS_PER_ID, MARKS_PER_ID, _BITMAP = 24, 8, 1 << 15


class CountSketch:
    """Which keys were counted twice or more, with two rows of one bit per cell."""

    def __init__(self, blocks: int):
        self.blocks = blocks
        self.bits = np.zeros((2 * blocks, _BLOCK // 8), np.uint8)

    @staticmethod
    def cells(keys: np.ndarray, blocks: int) -> list[np.ndarray]:
        """The cell of each key in both rows; the second row's follow the first's."""
        width = np.uint64(blocks * _BLOCK)
        return [keys % width, mix(keys) % width + width]

    def repeated(self, keys: np.ndarray) -> np.ndarray:
        """Whether the smaller of each key's two counts is over one."""
        bits = self.bits.reshape(-1)
        found = [bits[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1
                 for cell in self.cells(keys, self.blocks)]
        return (found[0] & found[1]).astype(bool)


def _count_cells(df: DataFrame, cells_of: Callable[[pa.RecordBatch], np.ndarray],
                 pack: Callable[[np.ndarray], np.ndarray], parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Count cells in every batch, add the counts up by block in the tasks, and pass them on packed.

    Counts stop at 65,535.  With several ``parts``, each block is added up in as many tasks first.
    """
    def count(batch: pa.RecordBatch) -> dict:
        cells = np.sort(cells_of(batch))
        numbers, starts = np.unique(cells >> np.uint64(16), return_index=True)
        found = np.split((cells & np.uint64(_BLOCK - 1)).astype(np.uint16), starts[1:]) if len(cells) else []
        return {"block": numbers.astype(np.int64), "cells": [part.tobytes() for part in found]}

    def result(group: pa.Table, values: np.ndarray) -> pa.Table:
        return pa.table({"block": group["block"][:1].cast(pa.int64()), "packed": pa.array([values.tobytes()], pa.binary())})

    def add_cells(group: pa.Table) -> np.ndarray:
        cells = np.frombuffer(b"".join(group["cells"].to_pylist()), np.uint16)
        return np.minimum(np.bincount(cells, minlength=_BLOCK), 65535).astype(np.uint16)

    def add_parts(group: pa.Table) -> np.ndarray:
        total = np.zeros(_BLOCK, np.int64)
        for value in group["packed"]:
            total += np.frombuffer(value.as_buffer(), np.uint16)
        return np.minimum(total, 65535).astype(np.uint16)

    schema = "block long, packed binary"
    cells = map_batches(df, count, "block long, cells binary", BATCH_ROWS)
    if parts == 1:
        merged = cells.groupBy("block").applyInArrow(lambda group: result(group, pack(add_cells(group))), schema)
    else:
        part = F.pmod(F.xxhash64("block", F.length("cells")), F.lit(parts))
        merged = (cells.withColumn("part", part).groupBy("block", "part")
                  .applyInArrow(lambda group: result(group, add_cells(group)), schema)
                  .groupBy("block").applyInArrow(lambda group: result(group, pack(add_parts(group))), schema))
    for row in merged.toLocalIterator():
        yield row.block, np.frombuffer(row.packed, np.uint8)


def _parts(cells: int, blocks: int) -> int:
    return -(-cells // (blocks * GROUP_CELLS)) or 1


def build_sketch(rows: DataFrame, keys_of: Callable[[bytes], np.ndarray],
                 max_bytes: int = MAX_SKETCH_BYTES, cells_per_char: float = CELLS_PER_CHAR) -> CountSketch:
    """Count the keys of every ``text`` in the tasks, merge the counts by block and gather the bits."""
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(min(max(chars * cells_per_char / _BLOCK, 1), max(max_bytes * 8 // (2 * _BLOCK), 1)))

    def cells(batch: pa.RecordBatch) -> np.ndarray:
        keys, counts = np.unique(np.concatenate([*map(keys_of, utf8(batch, "text"))]), return_counts=True)
        keys = np.concatenate([keys, keys[counts > 1]])  # a second one stands for all further ones
        return np.concatenate(CountSketch.cells(keys, blocks))

    sketch = CountSketch(blocks)
    for block, bits in _count_cells(rows, cells, lambda counts: np.packbits(counts > 1, bitorder="little"),
                                    _parts(chars, 2 * blocks)):
        sketch.bits[block] = bits
    return sketch


class FrequencyTable:
    """About how many sets have a key: never too few, and too many where keys share a cell."""

    def __init__(self, blocks: int):
        self.counts = np.zeros((blocks, _BLOCK), np.uint16)

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self.counts.reshape(-1)[keys % np.uint64(self.counts.size)]


def count_frequencies(sets: DataFrame, total: int, max_bytes: int = MAX_SKETCH_BYTES // 2) -> FrequencyTable:
    """Count the keys of all ``shingles``, packed sets with ``total`` keys together."""
    table = FrequencyTable(int(min(max(2 * total // _BLOCK, 1), max(max_bytes // (2 * _BLOCK), 1))))
    width = np.uint64(table.counts.size)
    found = _count_cells(sets.select("shingles"),
                         lambda batch: np.concatenate([*map(packed_set, batch["shingles"])]) % width,
                         lambda counts: counts, _parts(total, len(table.counts)))
    for block, counts in found:
        table.counts[block] = counts.view(np.uint16)
    return table


class IdFilter:
    """Tells chosen ids from others without a join that moves the rows.

    It never misses a chosen id and takes about one in 20,000 others for chosen, more where the
    filter would pass its greatest size.
    """

    def __init__(self, ids: DataFrame, count: int, max_bytes: int = MAX_SKETCH_BYTES):
        """Mark the ``count`` values of ``doc_id`` in the tasks and gather the bits."""
        self.bits = np.zeros((min(CELLS_PER_ID * count, 8 * max_bytes) // _BITMAP + 1, _BITMAP // 8), np.uint8)
        low, high = F.col("hash").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("hash", 32)
        steps = F.explode(F.sequence(F.lit(0), F.lit(MARKS_PER_ID - 1)))
        # Spark's bitmap functions count from 1.
        cells = (ids.select(F.xxhash64("doc_id").alias("hash"), steps.alias("step"))
                 .select(((low + F.col("step") * high) % (8 * self.bits.size) + 1).alias("cell")))
        found = (cells.groupBy(F.bitmap_bucket_number("cell").alias("bucket"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")))
        for row in found.toLocalIterator():
            self.bits[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Whether the ids with these values of ``xxhash64`` can be chosen ones."""
        low, high = hashes & 0xFFFFFFFF, hashes.view(np.uint64) >> np.uint64(32)
        found, bits = np.ones(len(hashes), bool), self.bits.reshape(-1)
        for step in range(MARKS_PER_ID):
            cell = (low + step * high.astype(np.int64)) % (8 * len(bits))
            found &= (bits[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
        return found


def packed_set(value: pa.BinaryScalar) -> np.ndarray:
    """The hashes in a binary value."""
    return np.frombuffer(value.as_buffer(), np.uint64)
