"""Command line: ``python -m vitrina crawl PAGES LOG_DIR OUT_DIR [--categories PATH]``.

Runs one crawl end to end (ingest the fetched pages, append them to the JSON-lines log,
report the run, clean the whole log and export the indexed CSV catalogue) and prints the
report of all runs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from vitrina.plans.crawl import crawl_to_catalog


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m vitrina")
    commands = parser.add_subparsers(dest="command", required=True)
    crawl = commands.add_parser("crawl", help="ingest fetched pages and export the catalogue")
    crawl.add_argument("pages", help="Parquet table of fetched pages")
    crawl.add_argument("log_dir", help="JSON-lines listing log folder (appended to)")
    crawl.add_argument("out_dir", help="folder for the CSV export, run report and quarantines")
    crawl.add_argument("--categories", help="Parquet table of shop categories, for the failure report")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("vitrina-crawl").getOrCreate()
    indexed = crawl_to_catalog(
        spark, args.pages, args.log_dir, args.out_dir, categories_path=args.categories
    )
    print(f"catalogue rows: {indexed.count()}")
    spark.read.parquet(f"{args.out_dir}/run_report").show(truncate=False)


if __name__ == "__main__":
    main()
