"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

from shoplens.__main__ import jobs, main


def test_jobs_are_discovered():
    names = set(jobs())
    assert {"customer_totals", "shop_integrity_audit", "applied_order_batches", "ingest_landing_files"} <= names
    assert "clean_lines" not in names


def test_run_writes_the_result(spark, odd, tmp_path):
    out = str(tmp_path / "totals")
    assert main(["run", "customer_totals", odd, "--out", out]) == 0
    from shoplens.plans.sales import customer_totals

    written = spark.read.parquet(out)
    assert written.exceptAll(customer_totals(spark, odd)).count() == 0
    assert written.count() == customer_totals(spark, odd).count()
