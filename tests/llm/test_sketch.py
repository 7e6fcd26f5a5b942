"""Counts are the same whether a block is added up at once or in parts."""

import numpy as np

from shoplens.llm import sketch
from shoplens.llm.word_hashes import shingle_set


def test_parts_give_the_same_sketch(spark, monkeypatch):
    rows = [(" ".join(f"w{(i * k) % 97}" for i in range(60)),) for k in range(1, 40)] + [(None,), ("",)]
    docs = spark.createDataFrame(rows, "text string").repartition(5)

    def keys(text):
        return shingle_set(text, 2)

    packed = spark.createDataFrame([(bytearray(keys((text or "").encode()).tobytes()),) for text, in rows],
                                   "shingles binary")
    whole, counts = sketch.build_sketch(docs, keys), sketch.count_frequencies(packed, 2000)
    monkeypatch.setattr(sketch, "GROUP_CELLS", 100)
    assert np.array_equal(sketch.build_sketch(docs, keys).bits, whole.bits) and whole.bits.any()
    again = sketch.count_frequencies(packed, 2000)
    assert np.array_equal(again.counts, counts.counts) and counts.counts.max() > 1
