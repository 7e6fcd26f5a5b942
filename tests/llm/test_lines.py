"""Repeated lines against a comparison of all lines."""

import random

import pytest

from shoplens.llm import lines
from shoplens.llm.lines import drop_repeated_lines, repeated_lines


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + 1:] == b[start + 1:] or a[start + 1:] == b[start:] or a[start:] == b[start + 1:]


def plain_repeats(rows, least):
    """Lines in order, each compared with all earlier ones that stay."""
    lines = sorted({(d, n, line) for d, text, _ in rows if d is not None and text is not None
                    for n, line in enumerate(text.split("\n")) if line.strip()})
    first, stay = {}, []
    for d, n, line in lines:
        if line in first:
            kept, exact = first[line]
            yield (d, n, *kept, exact)
            continue
        words = line.split(" ")
        near = next((x for x in stay if min(len(words), len(x[2])) >= least and one_edit(words, x[2])), None)
        first[line] = ((d, n), True) if near is None else (near[:2], False)
        if near is None:
            stay.append((d, n, words))
        else:
            yield (d, n, *near[:2], False)


def odd_documents():
    rng = random.Random(9)
    base = [[f"w{k}x{i}" for i in range(rng.randrange(3, 20))] for k in range(15)]
    rows = []
    for doc_id in range(80):
        lines = []
        for _ in range(rng.randrange(1, 6)):
            words = list(rng.choice(base))
            place = rng.randrange(len(words))
            match rng.randrange(6):
                case 0: words[place] = f"new{rng.randrange(3)}"
                case 1: words.insert(place, f"more{rng.randrange(3)}")
                case 2: del words[place]
                case 3: words[0] = words[-1] = "both"
            lines.append(" ".join(words))
        rows.append((doc_id, "\n".join(lines), "k"))
    return rows + [(900, None, "k"), (901, "", "k"), (902, "\n\n", "k"), (None, rows[0][1], "k"), rows[3]]


def test_matches_plain_comparison(spark):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string").repartition(5)
    found = sorted(set(map(tuple, repeated_lines(docs, least_words=5).collect())))  # one document comes twice
    assert found == sorted(plain_repeats(rows, 5))


def test_equal_lines_repeat_whatever_their_length(spark):
    lines = ["Contents", "a\tb\tc\td\te\tf\tg\th\ti", "これは空白のない長い一行の文章です。", "two words", " ", ""]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(reversed(lines))), (3, "two wordz")],
                                 "doc_id long, text string")
    assert sorted(map(tuple, repeated_lines(docs).collect())) == [
        (2, 5 - n, 1, n, True) for n in (3, 2, 1, 0)]


def test_only_lines_that_stay_take_others_out(spark):
    words = "one two three four five six seven eight nine".split()
    lines = [" ".join(["x"] * n + words[n:]) for n in range(7)]  # each is one word apart from the next
    docs = spark.createDataFrame([(n, line, "") for n, line in enumerate(lines)] + [(9, lines[1], "")],
                                 "doc_id long, text string, kind string")
    assert sorted(map(tuple, repeated_lines(docs).collect())) == [
        (1, 0, 0, 0, False), (3, 0, 2, 0, False), (5, 0, 4, 0, False), (9, 0, 0, 0, False)]


def test_text_without_spaces_is_compared_by_character(spark):
    text = "これは空白のない長い一行の文章です。"
    rows = [text, text.replace("長", "短"), text.replace("空白の", ""), "a" * 20_000, "a" * 20_001,
            "one\ttwo\tthree\tfour\tfive\tsix\tseven\teight", "one\ttwo\tthree\tfour\t5\tsix\tseven\teight"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert sorted(map(tuple, repeated_lines(docs).collect())) == [
        (1, 0, 0, 0, False), (4, 0, 3, 0, False), (6, 0, 5, 0, False)]


@pytest.mark.parametrize("bound", [0, 8, 11])
def test_long_lines_are_varied_alike(spark, monkeypatch, bound):
    monkeypatch.setattr(lines, "LONG_UNITS", bound)
    rows = odd_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string")
    assert sorted(set(map(tuple, repeated_lines(docs, least_words=5).collect()))) == sorted(plain_repeats(rows, 5))


def test_long_lines_are_varied_without_python(spark):
    rows = spark.createDataFrame([("a b c",), ("a c",), ("a x c",)], "units string").selectExpr("units as place", "units")
    found = lines.vary_long_lines(rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan and "InPandas" not in plan
    variants = {}
    for row in found.collect():
        variants.setdefault((row.place, row.kind), set()).add(row.variant)
    assert len(variants["a b c", "changed"]) == 3 and len(variants["a b c", "shorter"]) == 3
    assert variants["a c", "whole"] == variants["a b c", "shorter"] & variants["a x c", "shorter"]
    assert len(variants["a b c", "changed"] & variants["a x c", "changed"]) == 1


def test_dropping_lines(spark):
    line = "one two three four five six seven eight"
    docs = spark.createDataFrame(
        [(1, f"{line}\nshort"), (2, f"own text\n{line}\n{line} nine"), (3, line), (4, None), (5, ""), (None, line)],
        "doc_id long, text string")
    kept = drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {
        1: f"{line}\nshort", 2: "own text", 4: None, 5: "", None: line}
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_copies_with_blank_lines_are_dropped(spark):
    text = "first paragraph\n\n\t\nsecond paragraph\n\nthird"
    docs = spark.createDataFrame([(1, text), (2, text), (3, "\n\n")], "doc_id long, text string")
    assert sorted(map(tuple, drop_repeated_lines(docs).collect())) == [(1, text), (3, "\n\n")]
