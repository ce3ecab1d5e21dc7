"""Command line: run the whole pipeline on a landing folder.

    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files ledgerline.zip \
        ledgerline/__main__.py <data_dir> [--audit-log DIR] [--export DIR]
    python -m ledgerline <data_dir> [--audit-log DIR] [--export DIR]
    python -m ledgerline --csv FILE [FILE ...] [--audit-log DIR] [--export DIR]

Runs cleaning, validation and the star schema on the extracts in
``data_dir`` or on CSV extracts, and prints the row flow of the run.  Runs
that name the same ``--audit-log`` share one log.  ``--export`` writes the
three BI views as headered CSV under that folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("data_dir", nargs="?", help="folder holding the landing tables as <name>.parquet")
    source.add_argument("--csv", nargs="+", metavar="FILE", help="headered CSV extracts to read instead")
    parser.add_argument("--audit-log", metavar="DIR", help="audit log to append to (default: a new one in the run folder)")
    parser.add_argument("--export", help="folder to write the BI views to as CSV (must not exist)")
    args = parser.parse_args(argv)

    from ledgerline.plans import jobs, mart, retail
    from ledgerline.sources.tables import temporary_tables

    spark = SparkSession.builder.appName("ledgerline").getOrCreate()
    landing = retail.landing_csv(spark, args.csv) if args.csv else retail.landing(spark, args.data_dir)
    run = jobs.new_run(spark, "cli", args.audit_log)
    with temporary_tables(spark):
        _, validated = jobs.run_stages(spark, landing, run)
        jobs.stage_sizes(run).orderBy("step").show(truncate=False)
    mart.publish_star(spark, validated, f"{run.root}/star")
    print(f"run folder: {run.root}")
    if args.export:
        bi = {name: spark.table(name) for name in ("orders_analysis_ready", "kpi_core", "discount_analysis")}
        mart.export_views(spark, bi, args.export).show(truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
