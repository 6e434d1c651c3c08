"""Command line: run a report or start a streaming job.

    python -m pagepulse list
    python -m pagepulse run domain_statistics --tables /data/tables --out /data/reports/q1
    python -m pagepulse stream normalizer --source kafka:broker:9092/input_stream \\
        --sink kafka:broker:9092/output_stream --checkpoint /shared/cp/normalizer
    python -m pagepulse stream consumer --source kafka:broker:9092/output_stream \\
        --root /shared/tables --checkpoint /shared/cp/consumer

With ``spark-submit``, pass this file's path and the same arguments.
"""

from __future__ import annotations

import argparse
import sys

from pagepulse.functions.time import parse_range_bound
from pagepulse.plans import jobs, runs, stored
from pagepulse.session import build_session
from pagepulse.streaming import jobs as stream_jobs
from pagepulse.streaming import runs as stream_runs
from pagepulse.streaming.sources import KafkaTopic, ParquetFolder


def runnable() -> dict:
    """Every ``run_<name>`` function, by name."""
    found = {}
    for module in (runs, jobs, stored, stream_runs):
        for attr in dir(module):
            if attr.startswith("run_"):
                found.setdefault(attr[4:], getattr(module, attr))
    return found


def endpoint(text: str):
    """``kafka:<servers>/<topic>`` or a folder path."""
    if text.startswith("kafka:"):
        servers, _, topic = text[len("kafka:"):].rpartition("/")
        return KafkaTopic(servers, topic)
    return ParquetFolder(text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pagepulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list runnable reports and jobs")
    run = sub.add_parser("run", help="run one report over a folder of tables")
    run.add_argument("name")
    run.add_argument("--tables", required=True)
    run.add_argument("--start", type=parse_range_bound, help="begin of the range, for reports over one (ISO time or date)")
    run.add_argument("--end", type=parse_range_bound, help="end of the range")
    run.add_argument("--out", help="write the result as Parquet to this new path")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    stream = sub.add_parser("stream", help="start a streaming job and run until stopped")
    stream.add_argument("job", choices=["producer", "normalizer", "ingest", "consumer"])
    stream.add_argument("--source", required=True)
    stream.add_argument("--sink", help="topic or folder for producer and normalizer")
    stream.add_argument("--root", help="output folder for ingest (event table) and consumer (tables)")
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--once", action="store_true", help="process what is available, then stop")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(runnable())))
        return 0
    spark = build_session()
    if args.command == "run":
        bounds = {name: value for name in ("start", "end") if (value := getattr(args, name))}
        df = runnable()[args.name](spark, args.tables, **bounds)
        if args.out:
            df.write.parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0
    spark.streams.resetTerminated()  # queries that ended before are none of ours
    source = endpoint(args.source)
    if args.job in ("producer", "normalizer"):
        sink = endpoint(args.sink)
        sink = sink if isinstance(sink, KafkaTopic) else sink.folder
        start = stream_jobs.start_producer if args.job == "producer" else stream_jobs.start_normalizer
        queries = [start(spark, source, sink, args.checkpoint, trigger_once=args.once)]
    elif args.job == "ingest":
        queries = [
            stream_jobs.start_ingest(
                spark, source, f"{args.root}/events", f"{args.root}/quarantine", args.checkpoint, trigger_once=args.once
            )
        ]
    else:
        queries = stream_jobs.start_consumer(spark, source, args.root, args.checkpoint, trigger_once=args.once)
    while any(query.isActive for query in queries):
        spark.streams.awaitAnyTermination()  # raises the error of a query that failed
        spark.streams.resetTerminated()
    for query in queries:
        if query.exception():
            raise query.exception()
    return 0


if __name__ == "__main__":
    sys.exit(main())
