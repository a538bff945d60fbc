"""Command line: build the warehouse or bring it up to date, run the quality suite, or run one query.

    python -m paylake build   --raw RAW --target OUT [--as-of 2026-02-01T00:00:00Z] [--refreshable]
    python -m paylake refresh --raw RAW --stored OLD --target NEW [--as-of ...]
    python -m paylake quality --raw RAW --target OUT [--as-of ...] [--existing]
    python -m paylake query NAME --raw RAW [--output PATH [--overwrite]] [--show 20] [--as-of ...]
    python -m paylake sql "SELECT ... FROM fact_transactions ..." (--raw RAW | --target OUT) [--as-of ...]
    python -m paylake list

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are those given to ``spark-submit`` (or the defaults in local runs).
"""

from __future__ import annotations

import argparse
import inspect
import sys


def query_names() -> list[str]:
    """Names of the queries that take raw tables, as the 'list' command prints them."""
    from paylake import jobs

    skip = {"warehouse", "build_target", "quality_report_for_build", "warehouse_refresh"}
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in skip)


def main(argv: list[str] | None = None) -> int:
    """Run one command; returns the process exit code."""
    parser = argparse.ArgumentParser(prog="python -m paylake", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("build", "refresh", "quality"):
        p = sub.add_parser(name)
        p.add_argument("--raw", required=True, help="folder holding the raw Parquet tables")
        p.add_argument("--target", required=True, help="output folder of the warehouse tables")
        p.add_argument("--as-of", default=None, help="build time (ISO text); default now")
        if name == "build":
            p.add_argument("--refreshable", action="store_true", help="record the applied raw rows, so that 'refresh' can follow")
        if name == "refresh":
            p.add_argument("--stored", required=True, help="the refreshable build or earlier refresh to start from")
        if name == "quality":
            p.add_argument("--existing", action="store_true", help="check the build already at --target")
    q = sub.add_parser("query")
    q.add_argument("name", help="query name, see 'list'")
    q.add_argument("--raw", required=True)
    q.add_argument("--as-of", default=None)
    q.add_argument("--output", default=None, help="write the result as Parquet here")
    q.add_argument("--overwrite", action="store_true", help="replace an existing --output")
    q.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    sql = sub.add_parser("sql", help="run Spark SQL over the models, registered as views")
    sql.add_argument("statement")
    source = sql.add_mutually_exclusive_group(required=True)
    source.add_argument("--raw", help="build the models lazily from these raw tables")
    source.add_argument("--target", help="read the models of an existing build")
    sql.add_argument("--as-of", default=None)
    sql.add_argument("--show", type=int, default=20)
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(query_names()))
        return 0

    from pyspark.sql import SparkSession

    from paylake import jobs

    spark = (SparkSession.builder.appName(f"paylake-{args.command}")
             .config("spark.ui.enabled", "false").getOrCreate())
    if args.command == "build":
        jobs.warehouse_build(spark, args.raw, as_of=args.as_of, target=args.target,
                             refreshable=args.refreshable).show(50, truncate=False)
    elif args.command == "refresh":
        jobs.warehouse_refresh(spark, args.raw, args.stored, args.target, as_of=args.as_of).show(50, truncate=False)
    elif args.command == "sql":
        from paylake.plans.warehouse import Warehouse

        if args.raw:
            wh = jobs.warehouse(spark, args.raw, as_of=args.as_of)
        else:
            wh = Warehouse.from_build(spark, args.target, as_of=args.as_of)
        wh.register_views()
        spark.sql(args.statement).show(args.show, truncate=False)
    elif args.command == "quality":
        if args.existing:
            report = jobs.quality_report_for_build(spark, args.target)
        else:
            report = jobs.quality_report(spark, args.raw, as_of=args.as_of, target=args.target)
        report.orderBy("status", "check_name").show(200, truncate=False)
        return 1 if report.where("status = 'error'").limit(1).count() else 0
    else:
        if args.name not in query_names():
            parser.error(f"unknown query {args.name!r}; see 'list'")
        fn = getattr(jobs, args.name)
        kwargs = {"as_of": args.as_of} if "as_of" in inspect.signature(fn).parameters else {}
        df = fn(spark, args.raw, **kwargs)
        if args.output:
            df.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
