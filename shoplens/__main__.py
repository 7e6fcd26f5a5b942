"""Run a job from the command line.

    python -m shoplens list
    python -m shoplens run customer_totals /data/retail [--show 20] [--out /path/result]

``run`` executes ``shoplens.plans.<module>.<job>(spark, data_dir)`` and either
shows the first rows or writes the whole result as Parquet to ``--out``.
Spark settings come from the usual ``spark-submit`` / ``SPARK_CONF`` means;
``spark.checkpoint.dir`` must name shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shoplens.plans import insights, pipelines, products, sales, shop, shop_database


def jobs() -> dict:
    """Every public ``job(spark, data_dir, ...)`` of the plans modules, by name."""
    found = {}
    for module in (sales, shop, pipelines, shop_database, products, insights):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shoplens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from shoplens.session import create_session

    spark = create_session()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
