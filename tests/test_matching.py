"""Name matching against comparing all pairs, on names and places made up for the test."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from shoplens.operators.matching import match_names, plain_name


def one_error_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1:] == a for i in range(len(b))) and len(b) == len(a) + 1
    wrong = [i for i in range(len(a)) if a[i] != b[i]]
    return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]]
                               and a[wrong[1]] == b[wrong[0]])


def all_pairs(rows):
    """Spelling -> (most frequent spelling of its customer, lines), by comparing every two spellings."""
    counts, places = Counter(name for name, *_ in rows if name is not None), {}
    for name, *place in rows:
        if name is not None and None not in place:
            places.setdefault(plain_name(name), set()).add(tuple(place))
    group = {name: {name} for name in counts}
    for a, b in itertools.combinations(counts, 2):
        x, y = plain_name(a), plain_name(b)
        if x == y or (one_error_apart(x, y) and places.get(x, set()) & places.get(y, set())):
            merged = group[a] | group[b]
            for name in merged:
                group[name] = merged
    return {name: (min(group[name], key=lambda other: (-counts[other], other)), counts[name]) for name in counts}


def misspelt(rng, name):
    i = rng.randrange(len(name))
    return rng.choice([name[:i] + name[i + 1:], name[:i] + "x" + name[i:], name[:i] + "x" + name[i + 1:],
                       name[:i] + name[i:i + 2][::-1] + name[i + 2:], name.upper(), f" {name.replace(' ', '   ')} "])


def test_equals_all_pairs(spark):
    rng = random.Random(2)
    names = ["Ana Løve", "Ana Love", "Åsa Groß", "Asa Gross", "José Peña", "Li", "Lo", "L", "Bo Ek", "Bo  Ek", "Eve Stone",
             "Eva Stone", "Ian Ng", "", " "]
    rows = []
    for _ in range(400):
        name = rng.choice(names)
        if name.strip() and rng.random() < 0.4:
            name = misspelt(rng, name)
        rows.append((rng.choice([None, name, name, name]), "US", rng.choice(["A", "B", None]), rng.choice("xyz")))
    lines = spark.createDataFrame(rows, "customer_name string, country string, state string, city string")
    found = {r.customer_name: (r.matched_name, r.line_count) for r in match_names(lines).collect()}
    assert found == all_pairs(rows)
    assert match_names(lines.limit(0)).count() == 0


def test_plain_name():
    assert plain_name(" JOSÉ\t PEÑA ") == "jose pena"
    assert plain_name("Løve") == "løve"
