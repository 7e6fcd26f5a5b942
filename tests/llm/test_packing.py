"""Packing keeps every token once, and the curve visits neighbouring cells."""

import itertools
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from shoplens.llm.encoding import END_ID, tokenizer_file
from shoplens.llm.packing import hilbert_keys, pack_documents


def test_curve_is_a_walk_through_all_cells():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_keys(cells, bits=3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_every_token_once(spark):
    rng = random.Random(5)
    texts = [None, "", "one two", "one two"] + [" ".join(rng.choices(["alpha", "beta", "gamma,"], k=rng.randrange(400)))
                                               for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, place string")
    path = tokenizer_file("word_bpe_49k.json")
    pieces = pack_documents(docs.repartition(3), path, length=64).collect()
    whole = Tokenizer.from_file(path)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert p.length == len(p.ids) > 0
    for i, text in enumerate(texts):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, END_ID]
        found = sorted(by_doc[i], key=lambda p: p.start)
        assert [x for p in found for x in p.ids] == ids
        assert [p.start for p in found] == [0, *itertools.accumulate(p.length for p in found)][:-1]
        assert {p.doc_tokens for p in found} == {len(ids)}
    for found in by_sequence.values():
        found.sort(key=lambda p: p.offset)
        ends = list(itertools.accumulate(p.length for p in found))
        assert [p.offset for p in found] == [0, *ends[:-1]]
        assert ends[-1] <= 64 and ends[-1].bit_count() == 1


def test_odd_rows(spark):
    path = tokenizer_file("word_bpe_49k.json")
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a")], "doc_id long, text string")
    assert sorted(str(p.doc_id) for p in pack_documents(docs, path).collect() if p.start == 0) == ["1", "1", "None"]
    assert pack_documents(docs.limit(0), path).count() == 0
