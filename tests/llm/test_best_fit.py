"""Packing whole documents: every token once, no needless cut, and hardly any padding."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm.best_fit import fewest_sequences, pack_whole_documents
from shoplens.llm.encoding import tokenizer_file
from shoplens.llm.length_patterns import fit_counts, full_patterns, plan_sequences


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_document_once(seed):
    rng = np.random.default_rng(seed)
    sizes = np.clip(rng.lognormal(5 + seed / 2, 1, 20_000).astype(int), 1, 2048)
    histogram = np.bincount(sizes, minlength=2049)
    plan = plan_sequences(histogram)
    size = np.repeat(np.arange(2049), histogram)
    number = np.concatenate([np.arange(n) for n in histogram])
    sequence, offset = plan.places(size, number)
    order = np.lexsort((offset, sequence))
    size, sequence, offset = size[order], sequence[order], offset[order]
    begins = np.diff(sequence, prepend=-1) > 0
    assert (offset[begins] == 0).all() and (offset[1:][~begins[1:]] == (offset + size)[:-1][~begins[1:]]).all()
    assert (offset + size).max() <= 2048
    assert plan.n_sequences == len(np.unique(sequence)) <= 1 + 1.002 * sizes.sum() / 2048


def test_patterns_are_full_and_fitted():
    patterns = full_patterns(np.arange(1, 65), 64)
    assert (patterns.sum(axis=1) == 64).all() and len(np.unique(patterns, axis=0)) == len(patterns)
    histogram = np.zeros(65, int)
    histogram[[40, 24, 64]] = 30, 30, 5
    patterns = full_patterns(np.flatnonzero(histogram), 64)
    assert np.allclose(sorted(fit_counts(patterns, histogram)), [5, 30])


def test_few_and_no_documents():
    assert plan_sequences(np.zeros(65, int)).n_sequences == 0
    histogram = np.zeros(65, int)
    histogram[60] = 3
    assert plan_sequences(histogram).n_sequences == 3


def check(pieces, texts, length):
    whole = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert set(by_doc) == set(range(len(texts)))
    total = 0
    for i, text in enumerate(texts):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        found = sorted(by_doc[i], key=lambda p: p.piece)
        assert [(p.piece, p.start, p.length) for p in found] == [
            (n, n * length, min(length, len(ids) - n * length)) for n in range(-(-len(ids) // length))]
        for p in found:
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes())
    for found in by_sequence.values():
        end = 0
        for p in sorted(found, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= length
    return len(by_sequence), total


def made_texts(count, most):
    rng = random.Random(5)
    return [None, "", "One two", "One two"] + [
        " ".join(rng.choices(["alpha", "beta", "gamma,"], k=rng.randrange(most))) for _ in range(count)]


def test_every_token_once(spark):
    texts = made_texts(300, 130)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, task string, piece int")
    pieces = pack_whole_documents(docs.repartition(5), tokenizer_file("word_bpe_49k.json"), length=64).collect()
    sequences, total = check(pieces, texts, 64)
    assert sequences <= 1.05 * total / 64 + 1
    assert all(len(p.ids) == p.length for p in pieces)


def test_registered_columns(spark, tmp_path):
    texts = made_texts(40, 5000)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    result = fewest_sequences(spark, str(tmp_path))
    assert result.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    sequences, total = check(result.collect(), texts, 2048)
    assert sequences <= 1.05 * total / 2048 + 1


def test_odd_rows(spark):
    path = tokenizer_file("word_bpe_49k.json")
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a")], "doc_id long, text string")
    assert sorted(str(p.doc_id) for p in pack_whole_documents(docs, path).collect()) == ["1", "1", "None"]
    assert pack_whole_documents(docs.limit(0), path).count() == 0
