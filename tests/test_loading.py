"""Loads with refusals: cascades, repeats, and later loads."""

from __future__ import annotations

import pytest

from shoplens.operators.loading import Reference, TableRules, load_outcome, load_tables
from shoplens.plans import shop_database
from sqlcheck import as_multiset, sql_rows

RULES = (
    TableRules("people", "id", not_null={"no_mail": "mail"}, unique={"mail_taken": "mail"}, checks={"too_young": "age >= 18"}),
    TableRules("visits", "visit", references=[Reference("unknown_person", "person", "people")]),
    TableRules("notes", "note", references=[Reference("unknown_visit", "visit", "visits", required=True)]),
)


def extracts(spark, people, visits=(), notes=()):
    """Made-up rows of three tables that refer to each other."""
    return {"people": spark.createDataFrame(people, "id long, mail string, age int"),
            "visits": spark.createDataFrame(visits, "visit long, person long"),
            "notes": spark.createDataFrame(notes, "note long, visit long")}


def outcome(spark, location):
    return {(r.table_name, r.id): r.refused_for for r in load_outcome(spark, RULES, location).collect()}


def test_refusals_spread_and_later_loads_mend_them(spark, tmp_path):
    location = str(tmp_path)
    first = extracts(spark, [(1, "a", 20), (1, "a", 20), (2, "a", 30), (3, None, 30), (4, "d", 3), (5, "e", None), (5, "x", 1),
                             (None, "n", 40)],
                     [(10, 1), (11, 2), (12, None), (13, 99)], [(100, 10), (101, 11), (102, None), (103, 12)])
    load_tables(spark, first, RULES, location)
    wanted = {("people", 1): None, ("people", 2): "mail_taken", ("people", 3): "no_mail", ("people", 4): "too_young",
              ("people", 5): None, ("people", None): "missing_key", ("visits", 10): None, ("visits", 11): "unknown_person",
              ("visits", 12): None, ("visits", 13): "unknown_person", ("notes", 100): None, ("notes", 101): "unknown_visit",
              ("notes", 102): "unknown_visit", ("notes", 103): None}
    assert outcome(spark, location) == wanted
    refused = spark.read.parquet(f"{location}/refused/people")
    assert {(r.id, r.mail, r.refused_for) for r in refused.collect()} >= {(5, "x", "key_taken"), (2, "a", "mail_taken")}
    before = refused.count()

    load_tables(spark, first, RULES, location)  # the same rows again
    assert outcome(spark, location) == wanted
    assert spark.read.parquet(f"{location}/people").count() == 2
    assert spark.read.parquet(f"{location}/refused/people").count() == before

    # Person 99 arrives, with the visit that was refused; person 0 wants a mail address that is stored.
    load_tables(spark, extracts(spark, [(99, "z", 50), (0, "a", 50)], [(13, 99)]), RULES, location)
    later = outcome(spark, location)
    assert later == wanted | {("people", 99): None, ("people", 0): "mail_taken", ("visits", 13): None}


def test_a_stopped_load_goes_on(spark, tmp_path):
    rows = extracts(spark, [(1, "a", 20)], [(10, 1)], [(100, 10)])
    load_tables(spark, rows, RULES[:1], str(tmp_path))  # as if it had stopped after the first table
    load_tables(spark, rows, RULES, str(tmp_path))
    assert set(outcome(spark, str(tmp_path)).values()) == {None}
    assert spark.read.parquet(f"{tmp_path}/people").count() == 1


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_shop_database(spark, folder, tmp_path, request):
    data_dir = request.getfixturevalue(folder)
    wanted = as_multiset(sql_rows(data_dir, shop_database.LOAD_SHOP_DATABASE_SQL))
    for _ in range(2):
        assert as_multiset(shop_database.load_shop_database(spark, data_dir, str(tmp_path)).collect()) == wanted
