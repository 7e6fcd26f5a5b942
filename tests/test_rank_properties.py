"""Distributed global ranks equal a single-task window on random inputs."""

from __future__ import annotations

import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import rank_rows

VALUES = st.one_of(st.none(), st.integers(min_value=-3, max_value=6))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(VALUES, min_size=0, max_size=60), partitions=st.integers(min_value=1, max_value=9))
def test_ranks_match_window(spark, values, partitions):
    rows = [(f"k{i:03d}", None if v is None else decimal.Decimal(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "order_id string, sales decimal(10,2)")
    for method, fn in (("row_number", F.row_number), ("rank", F.rank), ("dense_rank", F.dense_rank)):
        order = [F.col("sales").desc_nulls_last()] + ([F.col("order_id")] if method == "row_number" else [])
        want = {(r.order_id, r.r) for r in df.withColumn("r", fn().over(Window.orderBy(*order))).collect()}
        got = rank_rows(df, "sales", method, ["order_id"], out="r", partitions=partitions)
        assert {(r.order_id, r.r) for r in got.collect()} == want
