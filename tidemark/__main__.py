"""Command line: run a named job or query.

    python -m tidemark list
    python -m tidemark job <name> --tables <folder> --out <dir>
    python -m tidemark job <name> --text <file-or-folder> --out <dir>
    python -m tidemark ingest <sensor_lines|car_lines|scan_lines> --tables <folder> --out <dir>
    python -m tidemark export-rolling --tables <folder> --sum <path> --min <path> --max <path>
    python -m tidemark stream-word-count --landing <folder> --root <folder> [--every 10s] [--close]

Run it with ``spark-submit`` on a cluster; without one, Spark starts locally.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidemark.plans import ingest, jobs
from tidemark.session import DEFAULT_CONF


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("tidemark")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen job."""
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    job = sub.add_parser("job")
    job.add_argument("name", choices=sorted(jobs.JOBS))
    source = job.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables")
    source.add_argument("--text")
    job.add_argument("--out", required=True)
    ing = sub.add_parser("ingest")
    ing.add_argument("feed", choices=sorted(ingest.FORMATS))
    ing.add_argument("--tables", required=True)
    ing.add_argument("--out", required=True)
    exp = sub.add_parser("export-rolling")
    exp.add_argument("--tables", required=True)
    for name in ("sum", "min", "max"):
        exp.add_argument(f"--{name}", required=True)
    words = sub.add_parser("stream-word-count")
    words.add_argument("--landing", required=True, help="folder that text files arrive in")
    words.add_argument("--root", required=True, help="shared folder for checkpoint, state and output")
    words.add_argument("--every", help="run continuously with this trigger interval, e.g. '10 seconds'")
    words.add_argument("--close", action="store_true", help="input has ended: print the windows still open, too")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs.JOBS)))
        return
    spark = _session()
    if args.command == "job":
        if args.tables:
            jobs.run_job(spark, args.name, args.tables, args.out)
        else:
            jobs.run_job_on_text(spark, args.name, args.text, args.out)
    elif args.command == "stream-word-count":
        from tidemark.plans.streams import start_text_word_count, run_text_word_count

        if args.every:
            start_text_word_count(spark, args.landing, args.root, args.every).awaitTermination()
        else:
            run_text_word_count(spark, args.landing, args.root, close=args.close).show(truncate=False)
    elif args.command == "ingest":
        ingest.run_ingest(spark, args.tables, args.feed, f"{args.out}/{args.feed}")
    else:
        jobs.run_rolling_stats_export(spark, args.tables, {"sum": args.sum, "min": args.min, "max": args.max})


if __name__ == "__main__":
    main()
