"""Command-line entry points for schedulers.

    python -m civicpulse weekly DATA_DIR WAREHOUSE
    python -m civicpulse daily DATA_DIR COLLECTIONS
    spark-submit --py-files civicpulse.zip civicpulse/__main__.py weekly DATA_DIR WAREHOUSE

``weekly`` runs the four analysis jobs in order and replaces their result
tables in WAREHOUSE; ``daily`` loads new requests and fire responses from the
feeds in DATA_DIR into the collections under COLLECTIONS (adopting the
tables of DATA_DIR on the first run). Both print one line per table.
"""

from __future__ import annotations

import argparse
import sys

from civicpulse.plans import incidents, ingest, jobs
from civicpulse.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="civicpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    weekly = sub.add_parser("weekly", help="run the weekly analysis jobs")
    weekly.add_argument("data_dir")
    weekly.add_argument("warehouse")
    weekly.add_argument("--quiet", action="store_true", help="do not display the reports")
    weekly.add_argument("--as-of", default=incidents.DEFAULT_AS_OF, metavar="YYYY-MM-DD",
                        help="day after the trailing year of the hourly profile")
    daily = sub.add_parser("daily", help="load new rows from the upstream feeds")
    daily.add_argument("data_dir")
    daily.add_argument("collections")
    args = parser.parse_args(argv)

    spark = build_session(f"civicpulse-{args.command}")
    if args.command == "weekly":
        for table, rows in jobs.run_weekly_analysis(spark, args.data_dir, args.warehouse,
                                                    show=not args.quiet, as_of=args.as_of):
            print(f"{table}\t{rows}")
    else:
        collections = ingest.adopt_collections(spark, args.data_dir, args.collections)
        for r in ingest.run_daily_ingest(spark, args.data_dir, collections,
                                         f"{args.collections}/_work"):
            print(f"{r.target}\tmark_before={r.mark_before}\trows={r.rows_appended}"
                  f"\tmark_after={r.mark_after}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
