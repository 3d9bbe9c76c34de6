"""Command line: run the song-year jobs with ``spark-submit``.

    spark-submit --py-files yearcast.zip yearcast/cli.py [--format text] COMMAND ...

    local-analysis TRAIN TEST
    evaluate {plain,fused,scaled-clamped} TRAIN TEST
    profile TRAIN
    ingest OUT_DIR NAME=PATH [NAME=PATH ...]
    export-predictions TRAIN TEST OUT

(or ``python -m yearcast.cli ...`` with a local Spark).  Locations are Parquet
line tables (``line_id``, ``value``) or, with ``--format text``, plain text
exports.  The session comes from ``SparkSession.builder.getOrCreate()``, so
master, memory and ``spark.checkpoint.dir`` are set by the submitter.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from yearcast.functions.lines import DEFAULT_WIDTH
from yearcast.plans import ingest, songs


def build_parser() -> argparse.ArgumentParser:
    ap = argparse.ArgumentParser(prog="yearcast", description=__doc__.splitlines()[0])
    ap.add_argument("--format", choices=["parquet", "text"], default="parquet")
    ap.add_argument("--width", type=int, default=DEFAULT_WIDTH, help="number of features per line")
    sub = ap.add_subparsers(dest="command", required=True)
    la = sub.add_parser("local-analysis", help="profile, histogram, fit, first predictions, plain and clamped error")
    la.add_argument("train")
    la.add_argument("test")
    ev = sub.add_parser("evaluate", help="fit on TRAIN, mean absolute error on TEST")
    ev.add_argument("variant", choices=["plain", "fused", "scaled-clamped"])
    ev.add_argument("train")
    ev.add_argument("test")
    pr = sub.add_parser("profile", help="label profile and gap-filled histogram")
    pr.add_argument("train")
    ig = sub.add_parser("ingest", help="write typed rows and a quarantine per export")
    ig.add_argument("out_dir")
    ig.add_argument("sources", nargs="+", metavar="NAME=PATH")
    ex = sub.add_parser("export-predictions", help="write the predictions table of TEST")
    ex.add_argument("train")
    ex.add_argument("test")
    ex.add_argument("out")
    return ap


def print_rows(table) -> None:
    """Print every row, fetched partition by partition."""
    print(*table.columns, sep="\t")
    for row in table.toLocalIterator():
        print(*row, sep="\t")


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    fmt, width = args.format, args.width
    if args.command == "local-analysis":
        res = songs.local_analysis(spark, args.train, args.test, width, fmt)
        res.summary.show(truncate=False)
        print_rows(res.histogram)
        for row in res.leading_block:
            print(*row)
        for row in res.head:
            print(*row)
    elif args.command == "evaluate":
        job = {"plain": songs.evaluate_plain, "fused": songs.evaluate_fused,
               "scaled-clamped": songs.evaluate_scaled_clamped}[args.variant]
        job(spark, args.train, args.test, width, fmt=fmt).show(truncate=False)
    elif args.command == "profile":
        rows = songs.typed_rows(spark, args.train, width, fmt)
        songs.PR.profile(rows).show(truncate=False)
        print_rows(songs.PR.label_histogram(rows))
    elif args.command == "ingest":
        sources = dict(s.split("=", 1) for s in args.sources)
        ingest.ingest_exports(spark, sources, args.out_dir, width, fmt).show(truncate=False)
    elif args.command == "export-predictions":
        ingest.export_predictions(spark, args.train, args.test, args.out, width, fmt).show(20, truncate=False)


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"yearcast {args.command}").getOrCreate()
    run(spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
