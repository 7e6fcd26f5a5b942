"""Document measures against a plain count, and host verdicts."""

import random
import re

from shoplens.llm.quality import failing_hosts, keep_good_documents, measure_text


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_measures():
    rng = random.Random(1)
    texts = ["", " \n ", "one", "é日本 x\x1cy"] + [
        "".join(rng.choice(["a", "b", "#&", "é"]) + rng.choice(" \n\t") for _ in range(rng.randrange(60)))
        for _ in range(200)]
    for text in texts:
        assert measure_text(text) == plain_measures(text)
    assert measure_text(None) == (0, 0, 0, 0, 0)


def test_bad_hosts_lose_their_documents(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(f"good{h}", good) for h in range(8) for _ in range(20)]
    rows += [("bad", "short")] * 38 + [("bad", good)] * 2 + [("tiny", "short"), ("tiny", good), (None, good), (None, None)]
    docs = spark.createDataFrame([(i, h, t, True) for i, (h, t) in enumerate(rows)],
                                 "doc_id long, source string, text string, base_failed boolean")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    hosts = [r.source for r in kept.collect()]
    assert len(hosts) == 162 and "bad" not in hosts and "tiny" in hosts and None in hosts


def test_small_hosts_are_not_judged_by_chance(spark):
    rows = [(f"one{i}", i % 10 == 0) for i in range(200)] + [("three", True), ("three", True), ("three", False)]
    rows += [("bad", True)] * 30
    judged = spark.createDataFrame(rows, "host string, base_failed boolean")
    assert [r.host for r in failing_hosts(judged).collect()] == ["bad"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert keep_good_documents(docs).count() == 0
    assert failing_hosts(spark.createDataFrame([], "host string, base_failed boolean")).count() == 0
