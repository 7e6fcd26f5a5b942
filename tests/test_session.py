"""Session helpers: the shared folder, run folders, one-pass materialization, scoped settings."""

from __future__ import annotations

from shoplens.session import materialize, new_run_dir, path_exists, scoped_conf, shared_dir


def test_run_folders_are_unique_and_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")
    assert not path_exists(spark, a)


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k").where("k <> 3")
    stored = materialize(df, "check")
    assert sorted(tuple(r) for r in stored.collect()) == sorted(tuple(r) for r in df.collect())
    assert "Range" not in stored._jdf.queryExecution().optimizedPlan().toString()
    assert materialize(df.where("false"), "empty").count() == 0


def test_scoped_conf_restores_settings(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with scoped_conf(spark, {key: "3", "spark.sql.ansi.enabled": spark.conf.get("spark.sql.ansi.enabled")}):
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == before
