"""Repeated passages against a plain search over all windows."""

import random
from collections import defaultdict

import pytest

from shoplens.llm.substrings import remove_repeated_passages


def plain_removal(rows, window):
    first = defaultdict(lambda: float("inf"))
    texts = [(doc_id, (text or "").split()) for doc_id, text in rows]
    for doc_id, words in texts:
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(first[key], doc_id)
    for doc_id, words in texts:
        gone = {i + j for i in range(len(words) - window + 1) if first[tuple(words[i:i + window])] < doc_id
                for j in range(window)}
        yield doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("options", [{}, {"max_sketch_bytes": 1}])
def test_matches_plain_search(spark, options):
    rng = random.Random(4)
    passages = [" ".join(f"p{k}_{i}" for i in range(rng.randrange(5, 30))) for k in range(12)]
    rows = [(1000, None), (1001, ""), (1002, "only three words"), (7, passages[0]), (7, passages[0])]
    for doc_id in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(str(rng.random()) for _ in range(9))
                 for _ in range(rng.randrange(1, 8))]
        rows.append((doc_id + 10, rng.choice([" ", "\n", "\t "]).join(parts)))
    rows += [(2000 + i, rows[20][1]) for i in range(40)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, start int").repartition(6)
    found = remove_repeated_passages(docs, window=8, anchor=4, **options).collect()
    assert sorted(map(tuple, found)) == sorted(plain_removal(rows, 8))


def test_rows_without_id_and_empty_table(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, text), (1, text), (2, text)], "doc_id long, text string")
    assert {(r.doc_id, r.n_removed) for r in remove_repeated_passages(docs).collect()} == {(None, 0), (1, 0), (2, 30)}
    assert remove_repeated_passages(docs.limit(0)).count() == 0
