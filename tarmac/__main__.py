"""Command-line entry for the batch jobs and the histogram stream.

Run with ``spark-submit`` (or ``python -m tarmac`` where PySpark is installed);
the session comes from ``SparkSession.builder.getOrCreate()``, so the master
and every other setting come from the submit command or the cluster.

    python -m tarmac sql-report --countries C.csv --airports A.csv --runways R.csv --output OUT [--concurrent]
    python -m tarmac dataframe-report --countries C.csv --airports A.csv --runways R.csv --output OUT
    python -m tarmac device-report --input LOG --output OUT [--order compat|sorted|legacy] [--lenient]
    python -m tarmac histogram-stream --input DIR --checkpoint DIR --output DIR [--once]
"""

from __future__ import annotations

import argparse
import sys
import time

from pyspark.sql import SparkSession

from tarmac.plans import jobs
from tarmac.streaming import devices as streams


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tarmac", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("sql-report", "dataframe-report"):
        job = sub.add_parser(name)
        for table in jobs.AIRPORT_TABLES:
            job.add_argument(f"--{table}", required=True, help=f"{table} CSV file or folder")
        job.add_argument("--multiline", action="store_true", help="values may hold line breaks")
        job.add_argument("--output", required=True, help="folder that receives report1, report2, report3")
        if name == "sql-report":
            job.add_argument("--concurrent", action="store_true", help="load and write the reports at once")
    device = sub.add_parser("device-report")
    device.add_argument("--input", required=True, help="thermostat log file or folder")
    device.add_argument("--output", required=True, help="folder replaced by the histogram file")
    device.add_argument("--order", default="compat", choices=["compat", "sorted", "legacy"])
    device.add_argument("--lenient", action="store_true", help="drop malformed wiring lines instead of failing")
    stream = sub.add_parser("histogram-stream")
    stream.add_argument("--input", required=True, help="folder where log files arrive")
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    stream.add_argument("--output", required=True, help="folder of the published histogram")
    stream.add_argument("--once", action="store_true", help="process the files present now, then stop")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tarmac {args.command}").getOrCreate()
    started = time.monotonic()
    if args.command in ("sql-report", "dataframe-report"):
        paths = {table: getattr(args, table) for table in jobs.AIRPORT_TABLES}
        if args.command == "sql-report":
            jobs.sql_report_job(spark, paths, args.output, concurrent=args.concurrent, multiLine=args.multiline)
        else:
            jobs.dataframe_report_job(spark, paths, args.output, multiLine=args.multiline)
    elif args.command == "device-report":
        jobs.device_report_job(spark, args.input, args.output, args.order, "drop" if args.lenient else "fail")
    else:
        query = streams.start_histogram_stream(spark, args.input, args.checkpoint, args.output, available_now=args.once)
        query.awaitTermination()
    print(f"{args.command} finished in {time.monotonic() - started:.1f} s", file=sys.stderr)
    return 0


if __name__ == "__main__":
    sys.exit(main())
