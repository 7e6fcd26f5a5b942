"""The stored ranking equals one made from all orders, after every load."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from shoplens.operators.kept_ranking import add_load, read_ranking

ORDERS = "customer_name string, sales decimal(10,2)"


def plain_ranking(orders) -> set[tuple]:
    totals: dict = {}
    for name, sales in orders:
        totals.setdefault(name, []).extend([] if sales is None else [sales])
    totals = {name: sum(sales) if sales else None for name, sales in totals.items()}

    def ahead(total) -> int:
        return sum(other is not None and (total is None or other > total) for other in totals.values())
    return {(name, total, 1 + ahead(total)) for name, total in totals.items()}


@pytest.mark.parametrize("range_customers", [3, 1000])
def test_equals_a_full_ranking_after_each_load(spark, tmp_path, range_customers):
    rng, location, orders = random.Random(5), str(tmp_path / "ranking"), []
    loads = [[(rng.choice(["", None, *"abcdefghij"]), rng.choice([None, Decimal(rng.randint(-3, 9))])) for _ in range(size)]
             for size in (12, 1, 0, 8)]
    loads.append([(f"n{i}", Decimal(i % 9)) for i in range(30)])  # more totals than the ranges were cut for
    rankings = []
    for number, load in enumerate(loads):
        for _ in range(2):  # the second time changes nothing
            add_load(spark.createDataFrame(load, ORDERS), location, f"load {number}", range_customers)
        orders += load
        rankings.append(plain_ranking(orders))
        rows = read_ranking(spark, location).collect()
        assert len(rows) == len(rankings[-1]) and set(map(tuple, rows)) == rankings[-1]
    assert set(map(tuple, read_ranking(spark, location, "load 1").collect())) == rankings[1]


def test_a_load_writes_only_the_ranges_that_it_changes(spark, tmp_path):
    location = str(tmp_path / "ranking")
    add_load(spark.createDataFrame([(f"c{i:02}", Decimal(i)) for i in range(40)], ORDERS), location, "first", 10)
    add_load(spark.createDataFrame([("c01", Decimal(1))], ORDERS), location, "second", 10)
    written = sorted(len(list(folder.glob("range=*"))) for folder in (tmp_path / "ranking/customers").iterdir())
    assert written == [1, 4]


def test_starts_without_orders(spark, tmp_path):
    location = str(tmp_path / "ranking")
    add_load(spark.createDataFrame([], ORDERS), location, "none")
    assert read_ranking(spark, location).count() == 0
    add_load(spark.createDataFrame([("a", None)], ORDERS), location, "one")
    assert read_ranking(spark, location).collect() == [("a", None, 1)]
    with pytest.raises(ValueError):
        read_ranking(spark, location, "two")
