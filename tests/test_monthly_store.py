"""Appends and merges of a monthly store: readers see every row once, at any moment."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.operators import monthly_store
from sqlcheck import as_multiset


def made_rows(spark, start, count):
    day = dt.date(2024, 1, 15)
    return spark.createDataFrame([(start + i, day + dt.timedelta(days=i % 50), "x" * 50) for i in range(count)],
                                 "order_id long, order_date date, note string")


def test_merging_small_files(spark, tmp_path):
    location, rows = str(tmp_path), []
    with pytest.raises(ValueError):
        monthly_store.read(spark, location)
    for start in range(0, 600, 100):
        df = made_rows(spark, start, 100)
        rows += df.collect()
        monthly_store.append(df, location)
    columns = df.columns
    early = monthly_store.read(spark, location).select(columns)
    assert as_multiset(early.collect()) == as_multiset(rows)
    assert monthly_store.merge_files(spark, location) == ["2024-01-01", "2024-02-01", "2024-03-01"]
    assert as_multiset(early.collect()) == as_multiset(rows)  # a reader from before the merge
    assert as_multiset(monthly_store.read(spark, location).select(columns).collect()) == as_multiset(rows)
    assert [r.file_count for r in monthly_store.month_files(spark, location).collect()] == [1, 1, 1]
    version = monthly_store.folders(spark, location)
    assert monthly_store.merge_files(spark, location) == [] and monthly_store.folders(spark, location) == version

    monthly_store.append(made_rows(spark, 900, 5), location)  # January only
    assert monthly_store.merge_files(spark, location) == ["2024-01-01"]
    february = dt.date(2024, 2, 1), dt.date(2024, 2, 29)
    assert monthly_store.read(spark, location, february).count() == sum(r.order_date.month == 2 for r in rows)
    assert monthly_store.read(spark, location).count() == 605


def test_large_months_keep_several_files(spark, tmp_path):
    for start in range(0, 8000, 1000):
        monthly_store.append(made_rows(spark, start, 1000), str(tmp_path))
    whole = monthly_store.month_files(spark, str(tmp_path)).agg({"bytes": "sum"}).first()[0]
    monthly_store.merge_files(spark, str(tmp_path), max_bytes=whole // 6)
    found = monthly_store.month_files(spark, str(tmp_path)).collect()
    assert sum(r.row_count for r in found) == 8000 and 3 <= sum(r.file_count for r in found) <= 12


def test_appends_during_a_merge_stay(spark, tmp_path, monkeypatch):
    location = str(tmp_path)
    for start in (0, 100):
        monthly_store.append(made_rows(spark, start, 10), location)
    commit = monthly_store._commit

    def late_commit(*args):
        monkeypatch.setattr(monthly_store, "_commit", commit)
        monthly_store.append(made_rows(spark, 200, 10), location)
        commit(*args)

    monkeypatch.setattr(monthly_store, "_commit", late_commit)
    monthly_store.merge_files(spark, location)
    assert sorted(r.order_id for r in monthly_store.read(spark, location).collect()) == [
        *range(10), *range(100, 110), *range(200, 210)]
