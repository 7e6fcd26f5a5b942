"""The audit against applying every order of filters to every document, on rows made for the test."""

import itertools
import math
import random
import re

from shoplens.llm.filter_audit import FILTERS, audit_filters, failure_mask, filter_interactions

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
           "shapley"]


def made_documents():
    rng = random.Random(3)
    texts = [None, "", "x", "# é", " ".join(f"w{i}" for i in range(250)), " ".join(["UP", "low"] * 150),
             " ".join(f"Word{i} $" for i in range(220)), " ".join(["same"] * 199), "ü" * 300, "w " * 60_000,
             " ".join(f"é{i}" for i in range(200))]
    return [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(60)]


def failures(docs):
    """The letters of the filters that each document fails, by the rules as written."""
    found = {}
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found[doc_id] = {letter for letter, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search(r"[#$%&*|]", text) is not None,
            "E": any(other < doc_id and (t or "") == text for other, t, _ in docs)}.items() if fails}
    return found


def expected(docs, labels):
    good, toxic = ({row[0] for row in labels if row[place] == 1} for place in (1, 2))
    failed, rows = failures(docs), {}
    for part in {lang or "" for _, _, lang in docs}:
        members = [doc_id for doc_id, _, lang in docs if (lang or "") == part]
        shapley = dict.fromkeys(FILTERS, 0)
        for order in itertools.permutations(FILTERS):
            left = set(members)
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if letter in failed[i]}
                left -= gone
                shapley[letter] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in failed[i] for i in members) - len(gone),
                    sum(failed[i] == {letter} for i in members), len(gone & good), len(gone & toxic)]
        for (owner, order, step), row in rows.items():
            if owner == part:
                row.append(shapley[order[step - 1]])
    return {(*key, *row) for key, row in rows.items()}


def test_all_orders(spark):
    docs = made_documents()
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 60, 2)] + [(None, 1, 1), (1, None, 1)]
    result = audit_filters(
        spark.createDataFrame([(*row, "x", 1) for row in docs], "doc_id long, text string, lang string, mask string, n int"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert result.columns == COLUMNS
    rows = [tuple(row) for row in result.collect()]
    assert len(rows) == len(set(rows)) == 3 * math.factorial(5) * 5
    assert set(rows) == expected(docs, labels)


def test_repeated_rows_and_rows_without_id(spark):
    text = " ".join(f"w{i}" for i in range(300))
    docs = spark.createDataFrame([(1, text, "en"), (1, text, "en"), (2, text, "en"), (None, text, "en"), (None, text, "en")],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(2, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int")
    last = audit_filters(docs, labels).where("filter_order = 'ABCDE' and step = 5").first()
    assert (last.kept, last.removed, last.good_lost, last.shapley) == (4, 1, 1, 120)
    assert audit_filters(docs.limit(0), labels).count() == 0


def test_masks_of_odd_texts():
    assert failure_mask(b"") == 1
    assert failure_mask(b"A#") == 0b1101


def test_registered_columns(spark, tmp_path):
    docs = made_documents()
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    result = filter_interactions(spark, str(tmp_path))
    assert {tuple(row) for row in result.select(COLUMNS).collect()} == expected(docs, [(0, 1, 1)])
