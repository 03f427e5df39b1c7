"""Command line: run the six-report job or any query over a tables folder.

    python -m fleetlens reports --input 'feed/*.json' --output out/
    python -m fleetlens reports --day-files feed/2026-03-02.json --output out/
    python -m fleetlens reports --tables /data/tables --output out/
    python -m fleetlens query delay_by_line --tables /data/tables --output out/delay_by_line

``reports`` reads saved downloads (JSON files, or the feed_documents table of
a tables folder), flattens them once (rejected bodies are kept with their
reason in ``<output>/_flattened/outcome=quarantine``) and writes
task1..task6 under ``--output``.  Day files hold one download per line and their
day in their name; their reports go to ``<output>/<day>``.  ``query`` runs one query by name and writes its result as
Parquet.  Pass Spark settings through ``spark-submit`` or ``--conf k=v``.
"""

from __future__ import annotations

import argparse

from fleetlens.plans import catalog, jobs
from fleetlens.session import build_session
from fleetlens.sources import feed, tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetlens")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("reports", help="write the six fleet reports")
    rep.add_argument("--input", help="saved download files (path or glob)")
    rep.add_argument("--day-files", help="a file, or a folder of files, with one download per line")
    rep.add_argument("--tables", help="folder holding feed_documents.parquet")
    rep.add_argument("--output", required=True)
    qry = sub.add_parser("query", help="run one query and write it as Parquet")
    qry.add_argument("name", choices=sorted(catalog.QUERIES))
    qry.add_argument("--tables", required=True)
    qry.add_argument("--output", required=True)
    for p in (rep, qry):
        p.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    args = parser.parse_args(argv)
    spark = build_session("fleetlens", conf=dict(kv.split("=", 1) for kv in args.conf))
    if args.command == "reports":
        if sum(map(bool, (args.input, args.day_files, args.tables))) != 1:
            parser.error("give exactly one of --input, --day-files and --tables")
        if args.day_files:
            written = jobs.run_reports_on_day_files(spark, args.day_files, args.output)
        else:
            written = jobs.run_all_reports(feed.read_feed_files(spark, args.input) if args.input
                                           else tables.feed_documents(spark, args.tables), args.output)
        written.show(1000, truncate=False)
    else:
        catalog.QUERIES[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
