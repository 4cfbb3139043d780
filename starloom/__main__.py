"""Command line: ``python -m starloom <command> ...``.

Commands:

- ``load SOURCES WAREHOUSE``: read the nine exports under SOURCES, load them into the
  warehouse at WAREHOUSE (all or nothing) and print the load report;
- ``report NAME WAREHOUSE``: print one report over the published warehouse;
- ``backfill SOURCES WAREHOUSE``: load the exports one purchase month at a time;
- ``extract SOURCES``: print each source's status and row count;
- ``sql WAREHOUSE STATEMENT``: run a query over the warehouse's tables, by their names.

Exports are Parquet unless ``--format csv`` is given; ``--source NAME=PATH`` reads one of
them from another file.

On a cluster, run it with ``spark-submit`` so the session picks up the cluster's
settings; ``--local N`` starts a local session with N cores instead.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from starloom.plans import analytics


def _session(args) -> SparkSession:
    if args.local:
        from starloom.session import local_session

        return local_session(cores=args.local, shuffle_partitions=args.local,
                             checkpoint_dir=args.work)
    builder = SparkSession.builder.appName("starloom")
    if args.work:
        builder = builder.config("spark.checkpoint.dir", args.work)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__.splitlines()[0])
    parser.add_argument("--local", type=int, default=0, help="run locally on N cores")
    parser.add_argument("--work", help="shared scratch folder (spark.checkpoint.dir)")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of the exports")
    parser.add_argument("--source", action="append", default=[], metavar="NAME=PATH",
                        help="file of one export, e.g. orders=/landing/orders.csv")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("load")
    p.add_argument("sources")
    p.add_argument("warehouse")
    p = sub.add_parser("report")
    p.add_argument("name", choices=sorted(analytics.REPORTS))
    p.add_argument("warehouse")
    p = sub.add_parser("backfill")
    p.add_argument("sources")
    p.add_argument("warehouse")
    p = sub.add_parser("extract")
    p.add_argument("sources")
    p = sub.add_parser("sql")
    p.add_argument("warehouse")
    p.add_argument("statement")
    args = parser.parse_args(argv)

    spark = _session(args)
    from starloom.jobs.warehouse_jobs import backfill_by_month
    from starloom.plans.load_run import LOADED, load_report, run_warehouse_load
    from starloom.plans.warehouse import Warehouse
    from starloom.sources import extract_sources, read_sources, source_paths
    from starloom.specs import SOURCES

    if args.command == "sql":
        Warehouse(spark, args.warehouse).register_views()
        spark.sql(args.statement).show(1000, truncate=False)
        return 0

    def paths() -> dict[str, str]:
        named = dict(entry.partition("=")[::2] for entry in args.source)
        if unknown := sorted(set(named) - set(SOURCES)):
            parser.error(f"unknown sources: {', '.join(unknown)}; known: {', '.join(SOURCES)}")
        return source_paths(args.sources, args.format) | named

    if args.command == "load":
        run = run_warehouse_load(Warehouse(spark, args.warehouse),
                                 read_sources(spark, paths(), args.format))
        load_report(spark, run).show(20, truncate=False)
        return 0 if run.outcome == LOADED else 1
    if args.command == "report":
        analytics.REPORTS[args.name](Warehouse(spark, args.warehouse).tables()).show(
            1000, truncate=False)
        return 0
    if args.command == "backfill":
        wh = Warehouse(spark, args.warehouse)
        backfill_by_month(spark, wh, read_sources(spark, paths(), args.format)).show(
            10000, truncate=False)
        return 0
    result = extract_sources(spark, paths(), args.format)
    result.status_frame(spark).show(truncate=False)
    return 0 if all(s == "loaded" for _, s, _ in result.status) else 1


if __name__ == "__main__":
    sys.exit(main())
