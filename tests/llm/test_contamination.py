"""Benchmark windows in documents, compared with a plain search over word lists."""

import re

from shoplens.llm.contamination import cut_spans, drop_contaminated, find_contamination, is_contaminated, n_hit

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text, items, size=13):
    found, hit, own = words(text), set(), set()
    for item, item_text in items:
        item_words = words(item_text)
        length = min(size, len(item_words))
        windows = {tuple(item_words[i:i + length]) for i in range(len(item_words) - length + 1)} - {()}
        for i in range(len(found)):
            if tuple(found[i:i + length]) in windows:
                hit.update(range(i, i + length))
                own |= {str(item)} - {"None"}
    return len(found), len(hit), sorted(own)


PASSAGE = " ".join(f"w{i}" for i in range(20))
ITEMS = [(2, PASSAGE), (10, "Short ITEM"), (3, None), (4, "?!"), (None, "no id here"), (2, PASSAGE), (5, "Ünï cödé")]
DOCS = [
    (1, f"before {PASSAGE.upper().replace(' ', ', ')} after", 7),
    (2, "a short-item, twice: SHORT item", 7), (3, None, 7), (4, "", 7), (5, " ".join(PASSAGE.split()[:12]), 7),
    (6, "x " * 1000 + " ".join(PASSAGE.split()[4:18]), None), (7, "no id, here; ünï cödé Ünï cödé", 1),
    (None, "short item", 1), (1, f"before {PASSAGE.upper()} after", 7), (8, "clean text only", 7),
]


def test_matches_plain_search(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, items long")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    expected = sorted((str(d), *plain_search(t, ITEMS)) for d, t, _ in DOCS)
    for index_chars in (10**6, 40):
        rows = find_contamination(docs, items, index_chars=index_chars).withColumn("n_hit", n_hit()).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.items) for r in rows) == expected


def test_rule_and_cut(spark):
    docs = spark.createDataFrame([(1, f"Keep this. {PASSAGE}. And that."), (2, "y " * 1000 + PASSAGE)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    for index_chars in (10**6, 0):
        assert [r.doc_id for r in drop_contaminated(docs, items, index_chars=index_chars).collect()] == [2]
    found = find_contamination(docs, items)
    assert {r.doc_id: r.bad for r in found.select("doc_id", is_contaminated().alias("bad")).collect()} == {
        1: True, 2: False}
    assert cut_spans(found).where("doc_id = 1").first().text == "Keep this. . And that."


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, items).count() == 0
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert find_contamination(some, items).first().items == []
